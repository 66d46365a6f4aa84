"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, struct, when

from voltloom.operators import running
from voltloom.operators.series import Series


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Return the count `n`, the `mean` and linearly interpolated quantiles for each group.

    Spark's `percentile` holds a whole group in memory. This ranks the distinct values instead
    and interpolates between the two adjacent to each quantile. Keys may be null; null values are
    ignored. The input is read more than once, so checkpoint it with `pin` if it is expensive.
    """
    values_df = df.where(isnotnull(value_col)).select(
        struct(*keys).alias("_group"), value_col
    )
    ranked = (
        Series.of(values_df, ["_group"], value_col)
        .per_position(count("*").alias("_copies"))
        .scan(
            _up_to=running.total("_copies"),
            n=running.final_value(running.total("_copies")),
        )
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_up_to") > rank, col(value_col)))

    def quantile(fraction: float) -> Column:
        rank = fraction * (col("n") - 1)
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        ranked.rows.groupBy("_group", "n")
        .agg(
            (F.sum(col(value_col) * col("_copies")) / col("n")).alias("mean"),
            *(quantile(fraction).alias(name) for name, fraction in fractions.items()),
        )
        .select("_group.*", "n", "mean", *fractions)
    )
