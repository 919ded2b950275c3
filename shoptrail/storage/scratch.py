"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates lineage. Its size on disk is also known,
so Spark can choose between a broadcast join and a shuffle.
"""

from __future__ import annotations

from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail.session import NO_SUCCESS_MARKER_OPTIONS, writing
from shoptrail.storage.filesystem import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="shoptrail-", ignore_cleanup_errors=True)


class Scratch:
    """A per-job temporary folder for intermediate tables.

    As a context manager, it is deleted on exit. Otherwise it persists until the application ends,
    so lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "shoptrail-")
        self._folder.delete_on_exit()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        self._folder.delete()

    def new_path(self) -> str:
        """Return a new, unique path under this folder."""
        return str(ManagedFolder(self.spark, str(self._folder)))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        with writing(self.spark):
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `keep`, but also return the observed row count, which rerun tasks may inflate."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, count("*").alias("rows")))
        return materialized_df, observation.get.get("rows", 0)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table that persists until the application ends."""
    return Scratch(df.sparkSession).keep(df)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, cleaned up when the application ends."""
    return Scratch(spark).new_path()
