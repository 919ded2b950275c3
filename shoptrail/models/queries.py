"""Entry points that run each model on a data folder's star schema and log its metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    affinity,
    categories,
    forecast,
    propensity,
    recommendations,
    segments,
)
from shoptrail.sources.tables import DataFolder

# Backtests train on events before these timestamps and are evaluated on later events.
TRAINING_CUTOFF = datetime(2019, 10, 28)
FORECAST_START = datetime(2019, 11, 4)


def cart_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each cart event from the training cutoff on."""
    data = DataFolder(spark, data_dir)
    return propensity.predict_cart_purchases(
        data.facts, data.products, TRAINING_CUTOFF
    ).rows


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the two-week return probability of each user seen before the training cutoff."""
    return propensity.predict_user_returns(
        DataFolder(spark, data_dir).facts, TRAINING_CUTOFF
    ).rows


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each user seen before the training cutoff."""
    return recommendations.recommend(
        DataFolder(spark, data_dir).facts, TRAINING_CUTOFF
    ).rows


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar products for each product viewed in at least five sessions."""
    data = DataFolder(spark, data_dir)
    return affinity.similar_products(data.facts, data.products).rows


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on browsing and purchase activity."""
    return segments.segment_users(DataFolder(spark, data_dir).facts).rows


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly event counts per main category."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_hourly_traffic(
        data.facts, data.products, data.categories, FORECAST_START
    ).rows


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known main category and the one predicted from other products."""
    data = DataFolder(spark, data_dir)
    return categories.predict_categories(
        data.facts, data.products, data.categories
    ).rows
