from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.operators import lookups
from tests.support import collect_sorted_rows, session_settings

NO_AUTO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_hot_key_and_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", 50)
    key_expr = "CASE WHEN id < 2000 THEN 0 WHEN id < 2900 THEN id END AS key"
    skewed_df = spark.range(3000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_AUTO_BROADCAST_OR_AQE):
        joined_df = lookups.look_up(skewed_df, lookup_df, "key", "id", how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )
        assert (
            max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
            < 1000
        )
