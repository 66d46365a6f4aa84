"""Rolling aggregates over a trailing time window ending at each tick, in linear time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from voltloom.functions.numbers import floor_div
from voltloom.operators.running import Running
from voltloom.operators.series import Series


def rolling_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    window_ticks: int,
    per_tick: Sequence[Column],
    **aggregates: tuple[Callable[..., Running], Column],
) -> DataFrame:
    """Reduce rows with `per_tick`, then aggregate each tick with those up to `window_ticks` before it.

    Each of `aggregates` pairs `running.total`, `lowest` or `highest` with the value to aggregate.

    A sliding window frame would rescan the whole window for every row. Instead, time is split into
    blocks of `window_ticks`, so a tick's window is a prefix of its own block plus a suffix of the
    previous block. Every row is duplicated and shifted forward by one block; a forward scan over
    the original rows then gives the prefix, and a backward scan over the copies gives the suffix.
    """
    is_shifted = col("_echo")
    duplicated_df = df.withColumn("_echo", explode(lit([False, True]))).withColumn(
        "date_time", col("date_time") + when(is_shifted, window_ticks).otherwise(0)
    )
    prefix_aggs = {
        name: agg_fn(when(~is_shifted, value))
        for name, (agg_fn, value) in aggregates.items()
    }
    suffix_aggs = {
        f"_echoed_{name}": agg_fn(when(is_shifted, value), backwards=True)
        for name, (agg_fn, value) in aggregates.items()
    }
    tick_series = Series.of(
        duplicated_df, keys, ties=["_echo"], source=keys[0]
    ).per_position(*per_tick)
    block_series = tick_series.with_columns(
        _block=floor_div("date_time", window_ticks)
    ).subdivide("_block")
    combined_cols = {
        name: agg.combine(col(name), col(f"_echoed_{name}"))
        for name, agg in prefix_aggs.items()
    }
    result_df = (
        block_series.scan(**prefix_aggs, **suffix_aggs)
        .rows.where(~is_shifted)
        .withColumns(combined_cols)
    )
    return result_df.select(
        *(name for name in result_df.columns if not name.startswith("_"))
    )
