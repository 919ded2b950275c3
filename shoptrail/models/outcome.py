"""The result type shared by all models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation metrics on held-out data.

    A metric is None when there is too little data to compute it.
    """

    rows: DataFrame
    quality: Mapping[str, float | None]


def report(
    model_name: str, df: DataFrame, metrics: Mapping[str, float | None]
) -> Predictions:
    """Log a model's evaluation metrics and return them with its predictions."""
    log.info("%s: %s", model_name, dict(metrics))
    return Predictions(df, metrics)
