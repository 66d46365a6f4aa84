"""Spark session set-up and the library's own tuning settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.voltloom.broadcastBytes"
LONG_SERIES_ROWS_KEY = "spark.voltloom.longSeriesRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_MIN_LONG_SERIES_ROWS = 100_000


def build_session(
    app_name: str = "voltloom",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Unspecified settings come from `spark-submit` and the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Building one frame generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "5000",
            **(settings or {}),
        }
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def build_local_session(
    cores: int, memory: str = "6g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for a single machine and small files."""
    jvm_options = (
        f"-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms{memory} -Xmn600m"
    )
    local_defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(
        master=f"local[{cores}]", settings=local_defaults | (settings or {})
    )


@contextmanager
def temporarily(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def get_long_series_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a series is split, by default half an average partition."""
    rows_per_partition = total_rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    default_threshold = max(rows_per_partition // 2, _MIN_LONG_SERIES_ROWS)
    return int(spark.conf.get(LONG_SERIES_ROWS_KEY, str(default_threshold)))
