"""Load CSV dumps of readings into a table, quarantining rejected rows with a reason."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from voltloom.functions import signals
from voltloom.functions.numbers import floor_to, nan_as_null
from voltloom.functions.ticks import DAY
from voltloom.keys import CHANNEL_KEY
from voltloom.operators.lookups import Lookup
from voltloom.operators.staging import pin, materialize_as_parquet
from voltloom.sources.schemas import SCHEMAS
from voltloom.sources.stored import VersionedTable, partition_by_database_and_day

_READING_SCHEMA = SCHEMAS["readings"]
# `line` is the corrupt record column: the raw text of a line that could not be parsed.
_PARSED_SCHEMA = StructType([*_READING_SCHEMA, StructField("line", StringType())])
_QUARANTINE_SCHEMA = StructType([*_PARSED_SCHEMA, StructField("verdict", StringType())])
# `dump` is a hash of the source file's path and content.
_RECEIVED_SCHEMA = StructType([*_QUARANTINE_SCHEMA, StructField("dump", LongType())])

# RFC 4180, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_dumps(readings: DataFrame, output_dir: str) -> None:
    """Write readings as compressed CSV that round-trips through `DumpLoader` unchanged."""
    readings.select(*_READING_SCHEMA.names).write.options(
        **_CSV_OPTIONS, **_COMPRESSION_OPTIONS
    ).csv(output_dir)


class DumpLoader:
    """Incrementally load CSV dumps into the `accepted` and `quarantine` tables.

    A row's `verdict` is the first that applies: 'unparsable', 'bad_time', 'unknown_code',
    'repeat' (a duplicate of the first ingested row for its signal and tick), 'missing_value',
    'accepted'.
    """

    def __init__(self, spark: SparkSession, target_dir: str):
        self.spark = spark
        partition = partition_by_database_and_day()
        self.accepted = VersionedTable(
            spark, f"{target_dir}/accepted", _READING_SCHEMA, partition
        )
        self.quarantine = VersionedTable(
            spark, f"{target_dir}/quarantine", _QUARANTINE_SCHEMA, partition
        )
        self._received = VersionedTable(
            spark, f"{target_dir}/received", _RECEIVED_SCHEMA, partition
        )

    def load(self, dump_path: str, multi_line: bool = False) -> None:
        """Load the dumps at `dump_path`, skipping files that are unchanged since an earlier load.

        New lines are first classified together with the existing lines of the same partitions and
        written to the `received` table. Both output tables are derived from it, so a failed load
        can be completed by rerunning it.
        `multi_line` allows line breaks within quotes, but limits parallelism to one task per file.
        """
        lines = self._identified(dump_path, multi_line)
        affected_days = pin(
            lines.select("db", floor_to("date_time", DAY).alias("date_time")).distinct()
        )
        loaded_dumps = Lookup.of(
            self._received.read(near=affected_days).select("dump").distinct()
        )
        new_lines = loaded_dumps.join(
            lines, ["dump"], "left_anti", spread="digest"
        ).drop("file", "digest")

        def merge_and_classify(existing: DataFrame) -> DataFrame:
            return _classify_lines(existing.drop("verdict").unionByName(new_lines))

        self._received.rewrite(affected_days, merge_and_classify, arranged=True)
        received = self._received.read(near=affected_days)
        is_accepted = col("verdict") == "accepted"
        self.quarantine.rewrite(affected_days, lambda _: received.where(~is_accepted))
        self.accepted.rewrite(
            affected_days, lambda _: received.where(is_accepted), arranged=True
        )

    def report(self) -> DataFrame:
        """Return the stored row count and tick range per channel and verdict."""
        accepted = self.accepted.read().withColumn("verdict", lit("accepted"))
        return (
            accepted.unionByName(self.quarantine.read().drop("line"))
            .groupBy(*CHANNEL_KEY, "verdict")
            .agg(
                count("*").alias("n_rows"),
                F.min("date_time").alias("first_tick"),
                F.max("date_time").alias("last_tick"),
            )
        )

    def _identified(self, dump_path: str, multi_line: bool) -> DataFrame:
        # Malformed lines are kept, but a header that does not match the schema fails the load.
        # `nullValue` is a sentinel that never occurs, so only unquoted empty fields become null.
        options = {
            "enforceSchema": False,
            "nullValue": "\0null",
            "multiLine": multi_line,
        }
        reader = self.spark.read.options(
            **_CSV_OPTIONS, **options, columnNameOfCorruptRecord="line"
        )
        parsed = reader.csv(dump_path, _PARSED_SCHEMA, mode="PERMISSIVE")
        lines = materialize_as_parquet(
            parsed.withColumn("file", col("_metadata.file_path")), "dumps"
        )
        lines = lines.withColumn("digest", xxhash64(*_PARSED_SCHEMA.names))
        content_checksum = F.sum(col("digest").cast("decimal(38,0)"))
        file_hashes = lines.groupBy("file").agg(
            xxhash64("file", content_checksum).alias("dump")
        )
        return Lookup.of(file_hashes).join(lines, ["file"], spread="digest")


def _validate_fields(parsed: DataFrame) -> DataFrame:
    """Add a `verdict` column from row-level checks, null for rows that pass them all."""
    required_columns = [name for name in _READING_SCHEMA.names if name != "data_value"]
    is_malformed = reduce(or_, map(isnull, required_columns), isnotnull("line"))
    verdict = (
        when(is_malformed, "unparsable")
        .when(col("date_time") <= 0, "bad_time")
        .when(~signals.is_known_signal(), "unknown_code")
    )
    return parsed.withColumn("verdict", verdict)


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a verdict, in one shuffle that also clusters rows by table partition."""
    # Salt invalid rows to avoid skew: they are not deduplicated and may all share a tick or null key.
    salt = when(isnotnull("verdict"), xxhash64("src_seq", "line"))
    dedup_keys = ["day_part", *CHANNEL_KEY, "date_time", "data_type", "apart"]
    keyed = _validate_fields(lines).withColumns(
        {"day_part": partition_by_database_and_day(), "apart": salt}
    )
    row_number = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("src_seq"))
    verdict = (
        when(row_number > 1, "repeat")
        .when(nan_as_null("data_value").isNull(), "missing_value")
        .otherwise("accepted")
    )
    return keyed.repartitionByRange(*dedup_keys).withColumn(
        "verdict", coalesce("verdict", verdict)
    )
