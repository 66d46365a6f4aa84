"""Lazy loading of the lab's input tables."""

from collections.abc import Callable, Iterable
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from voltloom.operators.lookups import Lookup, collect_distinct_values
from voltloom.sources.parquet import list_db_partitions, read_parquet, stream_parquet
from voltloom.sources.schemas import (
    MEASUREMENT_TABLES,
    SCHEMAS,
    conform_to_schema,
    require_keys,
)

# Limit the size of IN filters: the list is sent to every task and prepared again for every file.
_MAX_FILTER_DATABASES = 256


class Tables:
    """Schema-validated DataFrames by table name, loaded lazily through `loader`."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    @staticmethod
    def in_folder(spark: SparkSession, folder: str) -> "Tables":
        """Open tables stored as `<folder>/<name>.parquet`, each a file or a folder of files.

        Measurement tables may be partitioned into `db=<name>` folders, which lets incremental
        jobs skip all files of the databases they do not need.
        """
        return _FolderTables(spark, folder)

    @staticmethod
    def arriving_in(
        spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> "Tables":
        """Open measurement tables as file streams, using the same layout as `in_folder`."""
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )

        def read_stream(name: str) -> DataFrame:
            df = stream_parquet(
                spark, table_path(folder, name), SCHEMAS[name], name, **options
            )
            return require_keys(df, name)

        return Tables(spark, read_stream)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        if name not in self._opened:
            self._opened[name] = _conform_to_schema(name, self._load(name))
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        updated = copy(self)
        updated._replaced = self._replaced | {
            name: _conform_to_schema(name, overrides[name]) for name in overrides
        }
        return updated

    def excluding(self, test_names: Iterable[str]) -> "Tables":
        """Return a copy that uses `test_names` in place of the stored exclusion list."""
        return self.replacing(
            excluded_tests=build_exclusion_list(self.spark, test_names)
        )

    def covering(self, segments: DataFrame, with_shelf: bool = False) -> "Tables":
        """Return a copy with the measurement tables pruned to the databases in `segments`.

        `with_shelf` indicates that the caller also needs the shelf sensors for those channels.
        """
        databases = collect_distinct_values(segments, "db")
        pruned_tables = {}
        filter_databases = _build_database_filter(databases, segments)
        for name in MEASUREMENT_TABLES:
            df = (
                self[name]
                if name in self._replaced
                else self._load_only(name, databases)
            )
            pruned_tables[name] = filter_databases(df)
        return self.replacing(**pruned_tables)

    def latest_events(self, databases: DataFrame) -> DataFrame:
        """Return step events that include at least the latest per test and `db` in `databases`."""
        return self["step_events"]

    def _load_only(self, name: str, databases: list[str]) -> DataFrame:
        """Load the measurements for `databases`. The result may include other databases too."""
        return self[name]


class _FolderTables(Tables):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, self._read)
        self._folder = folder

    def _read(self, name: str) -> DataFrame:
        path = table_path(self._folder, name)
        return read_parquet(
            self.spark, path, SCHEMAS[name], list_db_partitions(self.spark, path)
        )

    def _load_only(self, name: str, databases: list[str]) -> DataFrame:
        path = table_path(self._folder, name)
        partitions = list_db_partitions(self.spark, path, set(databases))
        if partitions is None:
            return self[name]
        return read_parquet(self.spark, path, SCHEMAS[name], partitions)


def build_exclusion_list(spark: SparkSession, test_names: Iterable[str]) -> DataFrame:
    names = lit([*test_names]).cast("array<string>")
    return spark.range(1).select(explode(names).alias("test_name"))


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a lab folder and validate its schema."""
    return Tables.in_folder(spark, folder)[name]


def _build_database_filter(
    databases: list[str], segments: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters to `databases`: an IN filter for few, a semi join for many."""
    if len(databases) <= _MAX_FILTER_DATABASES:
        is_listed = col("db").isin(databases)
        return lambda df: df.where(is_listed)
    database_lookup = Lookup.of(segments.select("db").distinct())
    is_in_range = col("db").between(min(databases), max(databases))
    return lambda df: database_lookup.join(
        df.where(is_in_range), ["db"], "left_semi", spread="date_time"
    )


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    # Labs add custom columns to `run_windows`, and exports pass them through.
    return conform_to_schema(df, SCHEMAS[name], name, keep_extra=name == "run_windows")
