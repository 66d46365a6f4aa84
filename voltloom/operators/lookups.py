"""Lookup joins: broadcast for small tables, otherwise sort-merge with optional salting for skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from voltloom.functions.names import quoted, unique_column_name
from voltloom.operators.staging import materialize_with_metrics
from voltloom.session import get_broadcast_threshold

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_SALT_BUCKETS = 8


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with an upper bound on its size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize the table and estimate its size."""
        materialized_df, metrics = materialize_with_metrics(
            table, size=estimate_hash_table_bytes(table)
        )
        return cls(materialized_df, metrics["size"])

    @property
    def is_small(self) -> bool:
        return self.size <= get_broadcast_threshold(self.table.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast or sort-merge join hint, depending on its size."""
        return broadcast(self.table) if self.is_small else self.table.hint("merge")

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread: str | None = None,
    ) -> DataFrame:
        """Join `df`, as the left side, to the lookup table.

        If the join key may be skewed, set `spread` to a column that varies within a key. A shuffle
        join is then salted by that column. This distributes hot keys across partitions and keeps
        later steps from reusing a partitioning by key, which would stop Spark from splitting
        skewed partitions further.
        """
        if spread is None or self.is_small:
            return df.join(self.hinted, [*on], how)
        salt_col = unique_column_name(df, "salt")
        replicated_df = self.table.withColumn(
            salt_col, explode(lit([*range(_SALT_BUCKETS)]))
        )
        salted_df = df.withColumn(salt_col, pmod(F.hash(spread), lit(_SALT_BUCKETS)))
        return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
            salt_col
        )


def estimate_hash_table_bytes(df: DataFrame, copies: Column | int = 1) -> Column:
    """Return an aggregate estimating hash table memory, with each row stored `copies` times."""
    fixed_bytes = _ROW_OVERHEAD_BYTES
    string_lengths = []
    fields = [(quoted(field.name), field.dataType) for field in df.schema]
    while fields:
        column, data_type = fields.pop()
        fixed_bytes += _FIELD_BYTES
        if isinstance(data_type, StructType):
            fields += [(column[field.name], field.dataType) for field in data_type]
        elif isinstance(data_type, StringType):
            string_lengths.append(zeroifnull(octet_length(column)))
        elif isinstance(data_type, (ArrayType, MapType, BinaryType)):
            raise TypeError(
                f"cannot measure a column of type {data_type.simpleString()}"
            )
    return zeroifnull(
        F.sum(sum(string_lengths, lit(fixed_bytes).cast("long")) * copies)
    )


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a data-skipping column, for use in a pushdown filter.

    There are no more values than the files that Spark has to list anyway to plan such a scan.
    """
    return [value for (value,) in df.select(column).distinct().collect()]
