"""Read and write per-unit CSV exports, each of which can be overwritten independently.

    <root>/series/export=<name>/             the time series
    <root>/metadata/export=<name>_Metadata/  the unit's catalog rows
    <root>/summaries/export=CycSum_<name>/   the cycle summary

A small export is a directory with one file. A large one is written by multiple tasks as part
files, each with a header. Reading the files in name order preserves row order. If an export
shrinks, its surplus part files contain only the header.
"""

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from voltloom.exports import csv_fields
from voltloom.exports.part_files import DRAFTS, PartFiles
from voltloom.exports.part_reader import read_parts
from voltloom.functions.names import from_folder, is_shortened, to_folder
from voltloom.functions.signals import label
from voltloom.keys import UNIT_KEY
from voltloom.operators.staging import materialize_with_metrics
from voltloom.plans.catalog.windows import metadata_column_names, get_window_metadata
from voltloom.plans.cycles.summary import (
    MEASURE_COLUMNS,
    summarize_cycles,
    summary_schema,
)
from voltloom.plans.frame.assembly import (
    STANDARD_LAYOUT,
    Layout,
    counts_toward_record_length,
    select_export_columns,
)
from voltloom.session import temporarily
from voltloom.sources.files import Folder

_EXPORT_COLUMN = "export"
# The path-encoded export name, and the lookup table for names that had to be truncated.
_STEM_COLUMN = "_stem"
_LONG_NAMES_DIR = "long_names"
# Avoid inlining the directory names in the query plan, which Spark traverses many times.
_NO_LOCAL_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": "0"}
# Skip Spark's per-row batch size check. The row limit already bounds batches of numeric rows.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


@dataclass(frozen=True)
class _ExportKind:
    folder: str
    prefix: str = ""
    suffix: str = ""

    def folder_of(self, stem_col: str) -> Column:
        return concat(
            lit(f"{_EXPORT_COLUMN}={self.prefix}"), col(stem_col), lit(self.suffix)
        )

    def stem_of(self, folder_col: str) -> Column:
        prefix_len = len(f"{_EXPORT_COLUMN}={self.prefix}")
        return col(folder_col).substr(
            lit(prefix_len + 1), length(folder_col) - prefix_len - len(self.suffix)
        )


_SERIES = _ExportKind("series")
_METADATA = _ExportKind("metadata", suffix="_Metadata")
_SUMMARIES = _ExportKind("summaries", prefix="CycSum_")


class ExportFolder:
    """CSV exports under a root directory that both Spark and PyArrow can access.

    Each `write_` method overwrites only the exports of the given `units`, which must contain the
    unit key and `export_name`. A unit with no rows gets a header-only export. Each file contains
    at most `block_rows` rows.
    """

    def __init__(self, spark: SparkSession, root: str, block_rows: int = 2_000_000):
        self.spark = spark
        self.root = Folder(spark, root)
        self.block_rows = block_rows

    def write_series(
        self, frame: DataFrame, units: DataFrame, layout: Layout = STANDARD_LAYOUT
    ) -> DataFrame:
        """Write each unit's time series and return the units with `n_rows` and `record_length`.

        Each unit or slice of `frame` is already contiguous and sorted, so rows are not shuffled.
        """
        export_df = _format_time_columns(select_export_columns(frame, layout))
        records_df = _build_csv_records(
            export_df,
            "Data_Point",
            layout.columns,
            counted=counts_toward_record_length(),
        )
        with temporarily(self.spark, _UNLIMITED_BATCH_BYTES_CONF):
            counts_df = self._write(
                _SERIES, records_df, [*map(label, layout.columns)], units
            )
        return counts_df.withColumnRenamed("n_counted", "record_length")

    def write_metadata(self, run_windows: DataFrame, units: DataFrame) -> None:
        """Write each unit's run windows with all catalog columns unchanged."""
        metadata_df = get_window_metadata(run_windows, units).drop("export_name")
        records_df = _build_csv_records(metadata_df, "row_index", metadata_df.columns)
        self._write(_METADATA, records_df, ["row_index", *run_windows.columns], units)

    def write_summaries(self, frame: DataFrame, units: DataFrame) -> None:
        """Write each unit's cycle summary, with cycles in order of first appearance."""
        cycles_df = summarize_cycles(frame, F.min("Data_Point").alias("first_point"))
        row_number = F.row_number().over(
            Window.partitionBy(*UNIT_KEY).orderBy("first_point")
        )
        summary_df = _format_time_columns(
            cycles_df.withColumn("row_index", row_number - 1)
        )
        columns = ["Cycle_Index", *MEASURE_COLUMNS]
        self._write(
            _SUMMARIES,
            _build_csv_records(summary_df, "row_index", columns),
            columns,
            units,
        )

    def read_series(self, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
        """Read all time series into one DataFrame with an `export_name` column."""
        return self._read(_SERIES, layout.schema())

    def read_frame(
        self, units: DataFrame, layout: Layout = STANDARD_LAYOUT
    ) -> DataFrame:
        """Read the given exported units' time series with their keys, opening only their files."""
        stems_df = units.withColumn(_STEM_COLUMN, to_folder("export_name"))
        exports_df = stems_df.select(
            *UNIT_KEY, _SERIES.folder_of(_STEM_COLUMN).alias("folder")
        )
        return self._records(_SERIES, exports_df, layout.schema())

    def read_metadata(self, run_windows_schema: StructType) -> DataFrame:
        """Read all metadata in the `get_window_metadata` format, given the run windows' schema."""
        column_names = ["row_index", *metadata_column_names(run_windows_schema.names)]
        data_types = [LongType(), *(field.dataType for field in run_windows_schema)]
        return self._read(
            _METADATA, StructType([*map(StructField, column_names, data_types)])
        )

    def read_summaries(self) -> DataFrame:
        return self._read(_SUMMARIES, summary_schema("Cycle_Index"))

    def _write(
        self,
        kind: _ExportKind,
        records_df: DataFrame,
        column_names: list[str],
        units: DataFrame,
    ) -> DataFrame:
        """Write the exports and return the units with `n_rows` and `n_counted`.

        All files are staged before any existing export is overwritten.
        """
        staging_dir = f"_drafts-{uuid.uuid4().hex}"
        header = csv_fields.header_line(column_names)
        part_files = PartFiles(
            self.root.uri, kind.folder, staging_dir, header, self.block_rows
        )
        count_cols = ["n_rows", "n_counted"]
        sorted_files = sort_array(collect_list(struct("first_row", "draft")))["draft"]
        staged = records_df.mapInArrow(
            lambda batches: part_files.draft(map(_serialize_csv_batch, batches)),
            from_arrow_schema(DRAFTS),
        ).groupBy(*UNIT_KEY)
        staged = staged.agg(
            sorted_files.alias("drafts"), *(F.sum(c).alias(c) for c in count_cols)
        )
        counts_df = units.join(staged, UNIT_KEY, "left").fillna(0, count_cols)
        with self.root.temporary(staging_dir):
            counts_df, metrics = materialize_with_metrics(
                counts_df.withColumn(_STEM_COLUMN, to_folder("export_name")),
                shortened=count_if(is_shortened(_STEM_COLUMN)),
            )
            if metrics["shortened"]:
                long_names_df = counts_df.where(is_shortened(_STEM_COLUMN)).select(
                    _STEM_COLUMN, "export_name"
                )
                long_names_df.write.parquet(self.root / _LONG_NAMES_DIR, mode="append")
            moves_df = counts_df.select(
                kind.folder_of(_STEM_COLUMN).alias("folder"), "drafts"
            )
            repartitioned_df = moves_df.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            repartitioned_df.mapInArrow(part_files.publish, "nothing int").collect()
        return counts_df.drop(_STEM_COLUMN, "drafts")

    def _read(self, kind: _ExportKind, schema: StructType) -> DataFrame:
        folder_names = pa.array(
            Folder(self.spark, self.root / kind.folder).names(), pa.string()
        )
        with temporarily(self.spark, _NO_LOCAL_RELATION_CONF):
            exports_df = self.spark.createDataFrame(pa.table({"folder": folder_names}))
        exports_df = exports_df.where(col("folder").startswith(f"{_EXPORT_COLUMN}="))
        exports_df = exports_df.withColumn(_STEM_COLUMN, kind.stem_of("folder"))
        name = from_folder(_STEM_COLUMN)
        if self.root.holds(_LONG_NAMES_DIR):
            long_names_df = self.spark.read.parquet(
                self.root / _LONG_NAMES_DIR
            ).distinct()
            exports_df = exports_df.join(long_names_df, _STEM_COLUMN, "left")
            name = coalesce(name, "export_name")
        return self._records(
            kind, exports_df.select(name.alias("export_name"), "folder"), schema
        )

    def _records(
        self, kind: _ExportKind, exports_df: DataFrame, schema: StructType
    ) -> DataFrame:
        """Read the records in each `folder` of `exports_df`, prepending its other columns."""
        # Use positional field names to avoid collisions with the columns used here.
        fields_by_alias = {f"_field{i}": field for i, field in enumerate(schema)}
        read_types = [csv_fields.read_as(field.dataType) for field in schema]
        read_schema = StructType([*map(StructField, fields_by_alias, read_types)])
        raw_df = read_parts(
            Folder(self.spark, self.root / kind.folder).uri, exports_df, read_schema
        )
        parsed_cols = (
            csv_fields.from_field(col(column), field.dataType).alias(field.name)
            for column, field in fields_by_alias.items()
        )
        return raw_df.select(*exports_df.drop("folder").columns, *parsed_cols)


def _format_time_columns(df: DataFrame) -> DataFrame:
    """Cast `DateTime` to decimal to avoid scientific notation. Scale 7 keeps tick precision."""
    return df.withColumn("DateTime", col("DateTime").cast("decimal(19,7)"))


def _build_csv_records(
    df: DataFrame, order_col: str, columns: list[str], counted: Column | bool = False
) -> DataFrame:
    fields = (csv_fields.as_field(df.schema[name]) for name in columns)
    return df.select(
        *UNIT_KEY,
        col(order_col).cast("long").alias("row"),
        struct(*(field.alias(f"field{i}") for i, field in enumerate(fields))).alias(
            "record"
        ),
        lit(counted).alias("counted"),
    )


def _serialize_csv_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.drop_columns("record").append_column(
        "line", csv_fields.as_lines(batch["record"])
    )
