"""A running sum that is clamped between two bounds after every step.

No window function can express this, since each row depends on the previous row's clamped result.
However, "add, then clamp" is closed under composition: any number of such steps equals one step
`x -> clamp(x + shift, low, high)`. Steps are therefore composed within each slice, then across
the slices of each series, and the two results are combined.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, row_number, struct

from voltloom.functions.numbers import clamp
from voltloom.operators.lookups import Lookup
from voltloom.operators.series import SLICE_COLUMN, Series

_STEP_COLUMNS = ["_shift", "_low", "_high"]


def saturating_sum(
    series: Series,
    delta: Column,
    low: float,
    high: float,
    output_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the keys, the `keep` columns and the clamped running sum of `delta`, starting at `low`."""

    def compose_within_slices(df: DataFrame) -> DataFrame:
        steps_df = df.select(
            *dict.fromkeys([*series.partition, *series.order, *keep]),
            delta.cast("double").alias("_shift"),
            lit(float(low)).alias("_low"),
            lit(float(high)).alias("_high"),
        )
        return _compose_cumulative_steps(steps_df, series.partition, series.order)

    def apply_step(initial: Column) -> Column:
        return clamp(initial + col("_shift"), col("_low"), col("_high"))

    series = series.cluster()
    df, initial = compose_within_slices(series.rows), lit(float(low))
    if series.long_rows is not None:
        slice_steps_df = (
            compose_within_slices(series.long_rows)
            .groupBy(*series.partition)
            .agg(max_by(struct(*_STEP_COLUMNS), struct(*series.order)).alias("step"))
            .select(*series.partition, "step.*")
        )
        slice_window = Window.partitionBy(*series.keys).orderBy(SLICE_COLUMN)
        carries_df = _compose_cumulative_steps(
            slice_steps_df, series.keys, [SLICE_COLUMN]
        ).select(
            *series.partition,
            lag(apply_step(initial)).over(slice_window).alias("_entry"),
        )
        df = Lookup.of(carries_df).join(df, series.partition, "left")
        initial = coalesce("_entry", initial)
    return df.select(*series.keys, *keep, apply_step(initial).alias(output_col))


def _compose_cumulative_steps(
    steps_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replace each step with the composition of its key's steps up to and including it."""
    # The window also co-locates each key's rows in a single partition.
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    flagged_df = steps_df.withColumn("_is_first", is_first).sortWithinPartitions(
        *keys, *order
    )
    return flagged_df.mapInArrow(_compose_batches, flagged_df.schema)


def _compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carry = np.zeros((len(_STEP_COLUMNS), 1))
    for batch in batches:
        batch_steps = np.stack([batch[name].to_numpy() for name in _STEP_COLUMNS])
        is_first = np.append(True, batch["_is_first"].to_numpy(zero_copy_only=False))
        steps = _prefixes(np.hstack([carry, batch_steps]), is_first)
        carry = steps[:, -1:]
        for name, values in zip(_STEP_COLUMNS, steps[:, 1:]):
            field_idx = batch.schema.get_field_index(name)
            batch = batch.set_column(
                field_idx, batch.schema.field(name), pa.array(values)
            )
        yield batch


def _prefixes(steps: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Compose steps with a segmented prefix scan, doubling the stride over O(log n) array passes."""
    indices = np.arange(len(is_first))
    offset_in_segment = indices - np.maximum.accumulate(np.where(is_first, indices, 0))
    stride = 1
    while (active_idx := np.flatnonzero(offset_in_segment >= stride)).size:
        shift, low, high = steps[:, active_idx]
        composed = steps[:, active_idx - stride] + shift
        composed[1:] = np.clip(composed[1:], low, high)
        steps[:, active_idx] = composed
        stride *= 2
    return steps
