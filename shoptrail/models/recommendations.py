"""Recommend unseen products to each user, based on groups of co-browsed products.

Groups are learned from the full browsing graph. A product's score for a user is the user's affinity
to its group times its popularity within the group, plus a global popularity term, so the model has
one row per product. Within a group the score is monotonic in popularity, so the most popular
products of a user's groups and of the whole catalogue contain the exact top `k`. This avoids a
cross join of users and products.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    ifnull,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.clock import timestamp_ntz_lit
from shoptrail.models.affinity import build_weighted_edges
from shoptrail.models.outcome import Predictions, report
from shoptrail.operators.communities import find_communities
from shoptrail.operators.lookups import look_up
from shoptrail.operators.ordered import add_row_number
from shoptrail.operators.ranking import ranking_order, top_k_per_group
from shoptrail.storage.scratch import Scratch, materialize

POPULARITY_WEIGHT = 2.0

# Smoothing term added to a user's product count to down-weight short histories.
HISTORY_PRIOR = 2

# Users with a longer history are salted. At most one user is broadcast per this many history rows.
HISTORY_PER_LANE = 20_000

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_CANDIDATE_COLUMNS = ["product_id", "share", "share_of_group"]
_RANKS_PER_ROW = 64


def recommend(facts: DataFrame, cutoff: datetime, k: int = 10) -> Predictions:
    """Recommend `k` previously unseen products per user, using the facts before `cutoff`.

    Reports the hit rate (the fraction of users who later interacted with a recommended product)
    for both the model and a popularity-only baseline.
    """
    is_history = col("event_time") < timestamp_ntz_lit(cutoff)
    history = facts.where(is_history)
    holdout = facts.where(~is_history)
    with Scratch(facts.sparkSession) as scratch:
        pairs = scratch.keep(history.select(*_USER_PRODUCT_KEY).distinct())
        catalogue = product_groups(history, pairs, scratch)
        ranked = _rank_by_popularity(catalogue, scratch)
        ranks = ranked.select("product_id", "group", "rank", "rank_in_group")
        seen = look_up(pairs, ranks, "product_id", spread="user_id")
        seen = scratch.keep(seen.drop("product_id"))
        users = scratch.keep(seen.groupBy("user_id").agg(count("*").alias("history")))

        overall = scratch.keep(
            _most_popular_unseen(seen, ranked, [], "rank", k, scratch)
        )
        identified = seen.where(col("user_id").isNotNull())
        related = _most_popular_unseen(
            identified, ranked, ["group"], "rank_in_group", k, scratch
        )
        candidate_lists = related.union(overall.withColumn("seen", lit(0)))
        recommended = materialize(_top_k_per_user(candidate_lists, users, k))

        baseline = _candidates(overall.repartition("user_id"))
        baseline = top_k_per_group(
            baseline, k, ["user_id"], ranking_order("share", "product_id")
        )
        baseline = scratch.keep(baseline.select(*_USER_PRODUCT_KEY))
        products = catalogue.select("product_id")
        test_pairs = look_up(
            holdout.select(*_USER_PRODUCT_KEY),
            products,
            "product_id",
            "user_id",
            "left_semi",
        )
        test_pairs = (
            test_pairs.distinct()
            .join(pairs, _USER_PRODUCT_KEY, "left_anti")
            .join(users, "user_id", "left_semi")
        )
        metrics = _hit_rates(
            test_pairs, hit_rate=recommended, popularity_hit_rate=baseline
        )
    return report("recommendations", recommended, metrics)


def product_groups(history: DataFrame, pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the model: each product's `group`, and its `share` and `share_of_group` of `pairs`.

    `pairs` holds the distinct user-product pairs in `history`. A product with no edges forms its
    own group.
    """
    edges = build_weighted_edges(history, scratch).toDF("node", "other", "weight")
    communities = find_communities(edges, scratch).toDF("product_id", "group")
    user_counts = scratch.keep(
        pairs.groupBy("product_id")
        .count()
        .join(communities, "product_id", "left")
        .withColumn("group", coalesce("group", "product_id"))
    )
    group_totals = user_counts.groupBy("group").agg(F.sum("count").alias("of_group"))
    return scratch.keep(
        look_up(user_counts, group_totals, "group", spread="product_id").select(
            "product_id",
            "group",
            (col("count") / user_counts.agg(F.sum("count")).scalar()).alias("share"),
            (col("count") / col("of_group")).alias("share_of_group"),
        )
    )


def _rank_by_popularity(catalogue: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each product's overall popularity `rank` and its `rank_in_group`."""
    order = ["descending", "product_id"]
    with_sort_key = catalogue.withColumn("descending", -col("share"))
    ranked = scratch.keep(add_row_number(with_sort_key, "rank", order))
    return scratch.keep(
        add_row_number(ranked, "rank_in_group", order, ["group"]).drop("descending")
    )


def _most_popular_unseen(
    seen: DataFrame,
    ranked: DataFrame,
    per: Sequence[str],
    rank_col: str,
    k: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each user's most popular unseen products as candidate arrays.

    If a user has `seen` n products of a ranking, only its first n + `k` need to be searched.
    Rankings are split into chunks so that row size stays bounded even for a crawler's history. Each
    chunk that starts within that depth yields one row for the user, with its first `k` unseen
    products.
    """
    keys = ["user_id", *per]
    chunk_id = floor((col(rank_col) - 1) / _RANKS_PER_ROW)
    chunks = scratch.keep(
        ranked.groupBy(*per, chunk_id.alias("stretch")).agg(
            sort_array(collect_list(struct(rank_col, *_CANDIDATE_COLUMNS))).alias(
                "products"
            )
        )
    )

    # Facts with a null user_id belong to no user's history, so they exclude no products.
    offset = when(
        col("user_id").isNotNull(), (col(rank_col) - 1) % _RANKS_PER_ROW
    ).cast("int")
    first_chunk = scratch.keep(
        seen.groupBy(*keys).agg(
            count("*").alias("seen"),
            collect_list(when(chunk_id == 0, offset)).alias("taken"),
        )
    )
    seen_in_later_chunks = (
        seen.where(chunk_id > 0)
        .groupBy(*keys, chunk_id.alias("stretch"))
        .agg(collect_list(offset).alias("taken"))
    )
    last_chunk_id = floor((col("seen") + k - 1) / _RANKS_PER_ROW)
    later_chunks = (
        first_chunk.where(last_chunk_id > 0)
        .select(
            *keys, "seen", explode(sequence(lit(1), last_chunk_id)).alias("stretch")
        )
        .join(seen_in_later_chunks, [*keys, "stretch"], "left")
    )
    user_chunks = first_chunk.withColumn("stretch", lit(0)).unionByName(
        scratch.keep(later_chunks)
    )

    seen_offsets = ifnull("taken", array())
    offsets = sequence(lit(0), least(size("products"), size(seen_offsets) + k) - 1)
    unseen_offsets = F.slice(array_except(offsets, seen_offsets), 1, k)
    return (
        look_up(user_chunks, chunks, [*per, "stretch"], spread="user_id")
        .withColumn(
            "unseen", transform(unseen_offsets, lambda index: get("products", index))
        )
        .select("user_id", "seen", *(f"unseen.{name}" for name in _CANDIDATE_COLUMNS))
    )


def _candidates(candidate_lists: DataFrame) -> DataFrame:
    """Explode the candidate arrays into one row per product."""
    other_cols = (
        name for name in candidate_lists.columns if name not in _CANDIDATE_COLUMNS
    )
    return candidate_lists.select(*other_cols, inline(arrays_zip(*_CANDIDATE_COLUMNS)))


def _top_k_per_user(candidate_lists: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` products. Arrays are exploded only in the task that ranks them."""
    users = users.withColumn("lanes", ceil(col("history") / HISTORY_PER_LANE))
    hot_users = broadcast(users.where("lanes > 1").drop("history"))
    replicated_users = users.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted = (
        candidate_lists.join(hot_users, "user_id", "left")
        .withColumn("lane", pmod(xxhash64("product_id"), ifnull("lanes", lit(1))))
        .drop("lanes")
        .repartition("user_id", "lane")
        .join(replicated_users, ["user_id", "lane"], "left")
    )
    affinity = col("seen") / (zeroifnull("history") + HISTORY_PRIOR)
    score = affinity * col("share_of_group") + POPULARITY_WEIGHT * col("share")
    scored = _candidates(salted).withColumn("score", score)
    order = ranking_order("score", "product_id")
    for keys in (["user_id", "lane"], ["user_id"]):
        # A product appears at most twice: in its group's ranking and in the overall ranking.
        top_candidates = top_k_per_group(scored, 2 * k, keys, order)
        deduplicated = top_candidates.groupBy(*keys, "product_id").agg(
            F.max("score").alias("score")
        )
        scored = top_k_per_group(deduplicated, k, keys, order)
    return scored.select("user_id", "position", "product_id", "score")


def _hit_rates(
    test_pairs: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Compute the fraction of test users with at least one hit, for each recommendation set."""
    for name, recommended in recommendations.items():
        hit_flags = recommended.select(*_USER_PRODUCT_KEY, lit(1).alias(name))
        test_pairs = test_pairs.join(hit_flags, _USER_PRODUCT_KEY, "left")
    hits = (F.max(name).alias(name) for name in recommendations)
    per_user = test_pairs.groupBy("user_id").agg(*hits)
    rates = (avg(zeroifnull(name)).alias(name) for name in recommendations)
    return per_user.agg(count("*").alias("test_users"), *rates).first().asDict()
