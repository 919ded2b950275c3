"""SparkSession creation and configuration for shoptrail jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Joins on hot product or user keys rely on adaptive query execution to split skewed partitions.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Shuffle files are no longer needed once a table has been written.
_WRITE_SETTINGS = {
    **_SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Directories that are only exposed to readers once complete do not need a `_SUCCESS` marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

SETTINGS = {
    "spark.ui.enabled": "false",
    **_SKEW_SETTINGS,
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression costs more than planning a short report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_active_writes_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_temporary_setting_keys: dict[SparkSession, list[str]] = {}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's SparkSession. Omit `master` if `spark-submit` sets it."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply this library's write settings to a session while any write is active.

    Settings that are already explicitly configured on the session are not overridden.
    """
    with _active_writes_lock:
        if not _active_writes[spark]:
            unset_keys = [
                key for key in _WRITE_SETTINGS if spark.conf.get(key, None) is None
            ]
            for key in unset_keys:
                spark.conf.set(key, _WRITE_SETTINGS[key])
            _temporary_setting_keys[spark] = unset_keys
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _active_writes_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                for key in _temporary_setting_keys.pop(spark):
                    spark.conf.unset(key)
