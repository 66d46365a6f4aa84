"""Helpers for scanning many small files without launching one task per file."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from voltloom.session import temporarily

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 4


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing within this context to one task per core instead of one per folder."""
    return temporarily(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan to limit its task count, since Spark adds a 4 MB open cost for every file."""
    return df.coalesce(get_scan_parallelism(df.sparkSession))


def get_scan_parallelism(spark: SparkSession) -> int:
    """Return the scan task count: the shuffle partition count, but at least a few per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
