"""Parquet readers that validate every file against the declared schema.

Spark infers a table's schema from one file and returns nulls for columns missing from the others.
These readers fill missing columns with a sentinel value that never occurs in lab data. The search
for sentinels runs on the executors and skips valid files using only their footer statistics.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, raise_error, when
from pyspark.sql.types import StructField, StructType

from voltloom.sources.files import Folder
from voltloom.sources.scans import coalesce_scan, limit_listing_parallelism
from voltloom.sources.schemas import SchemaError, validate_schema

_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7976931348623155E308",
    "string": "'\U0010ffff absent'",
}
_DB_PARTITION_PREFIX = "db="


def read_parquet(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a file, a folder or selected `partitions` of a folder, preserving undeclared columns.

    Raises a `SchemaError` if a declared column is missing or has the wrong type in any file.
    """
    table_name = path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    paths = [path] if partitions is None else [f"{path}/{name}" for name in partitions]
    options = {"basePath": path} if partitions else {}

    def read_with_schema(schema: StructType) -> DataFrame:
        with limit_listing_parallelism(spark):
            return spark.read.schema(schema).options(**options).parquet(*paths)

    if not paths:
        return read_with_schema(expected_schema)
    try:
        with limit_listing_parallelism(spark):
            merged_df = spark.read.options(**options, mergeSchema=True).parquet(*paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{table_name}: its files disagree on the type of a column"
        ) from error
    if partitions is None and len(merged_df._jdf.inputFiles()) == 1:
        validate_schema(merged_df.schema, expected_schema, table_name)
        return merged_df

    # Use the declared types for partition columns, since type inference would turn 007 into 7.
    partition_columns = {name.partition("=")[0] for name in partitions or ()}
    actual_schema = StructType(
        [
            expected_schema[f.name] if f.name in partition_columns else f
            for f in merged_df.schema
        ]
    )
    validate_schema(actual_schema, expected_schema, table_name)
    file_schema = StructType(
        [field for field in expected_schema if field.name not in partition_columns]
    )
    invalid_df = read_with_schema(_with_sentinel_defaults(file_schema)).where(
        reduce(or_, map(_is_column_missing, file_schema))
    )
    missing_column = coalesce(
        *(when(_is_column_missing(field), field.name) for field in file_schema)
    )
    error_message = concat_ws(" is missing in ", missing_column, "_metadata.file_path")
    (sample_error,) = (
        coalesce_scan(invalid_df.select(error_message.alias("found")))
        .agg(F.min("found"))
        .first()
    )
    if sample_error is not None:
        raise SchemaError(f"{table_name}: {sample_error}")
    return read_with_schema(actual_schema)


def list_db_partitions(
    spark: SparkSession, path: str, databases: Collection[str] | None = None
) -> list[str] | None:
    """List the `db=` partitions, optionally filtered to `databases`; None if not partitioned by db."""
    names = [
        name
        for name in Folder(spark, path).names()
        if name.startswith(_DB_PARTITION_PREFIX)
    ]
    if not names or databases is None:
        return names or None
    return [
        name
        for name in names
        if unquote(name.removeprefix(_DB_PARTITION_PREFIX)) in databases
    ]


def stream_parquet(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    table_name: str,
    **options: int,
) -> DataFrame:
    """Stream the files in a folder, failing on any row from a file that lacks a declared column."""
    df = (
        spark.readStream.schema(_with_sentinel_defaults(expected_schema))
        .options(**options)
        .parquet(path)
    )
    column_errors = (
        when(_is_column_missing(f), f"{table_name}: {f.name} is missing")
        for f in expected_schema
    )
    error_message = coalesce(*column_errors)

    def validate_column(name: str) -> Column:
        return (
            when(error_message.isNull(), col(name))
            .otherwise(raise_error(error_message))
            .alias(name)
        )

    return df.select(*map(validate_column, expected_schema.names))


def _with_sentinel_defaults(schema: StructType) -> StructType:
    def with_sentinel_default(field: StructField) -> StructField:
        metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType([*map(with_sentinel_default, schema)])


def _is_column_missing(field: StructField) -> Column:
    return col(field.name) == expr(
        _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    )
