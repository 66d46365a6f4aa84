"""Mix sources according to target weights, with a cap on how often each source is repeated.

Targets are computed by water-filling: each source grows in proportion to its weight until it
reaches its cap. Every document is repeated for its source's whole number of epochs, and documents
get one extra copy in seeded hash order until the target is met. The result is within half a
document of the target, avoiding the variance of independent Bernoulli sampling.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from voltloom.functions.names import unique_column_name
from voltloom.llm.columns import has_words, text_or_empty, extract_words
from voltloom.llm.stages import materialize
from voltloom.operators.lookups import Lookup
from voltloom.operators.staging import pin

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightsFn = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 62
# The sampling cutoff is found in three passes: the top ten hash bits, the next ten, then the rest.
_HISTOGRAM_SHIFTS = (52, 42, 0)


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightsFn:
    """Return a function that assigns weights by source name. The `None` key matches null sources."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    names = [name for name in weights if name is not None]

    def add_weights(sources: DataFrame) -> DataFrame:
        values = lit([float(weights[name]) for name in names]).cast("array<double>")
        named_weight = map_from_arrays(lit(names).cast("array<string>"), values)[
            col("source")
        ]
        null_weight = when(col("source").isNull(), float(weights.get(None, others)))
        return sources.withColumn(
            "weight", coalesce(named_weight, null_weight, lit(float(others)))
        )

    return add_weights


def round_robin_weights(pattern: Sequence[float]) -> WeightsFn:
    """Return a function that cycles `pattern` over the sources in code point order, nulls last."""
    if min(pattern) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = pin(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        sizes = dict(partitioned.groupBy("range").count().collect())
        offsets = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
        )
        local_index = row_number().over(Window.partitionBy("range").orderBy(order)) - 1
        weight_index = (lit([*offsets])[col("range")] + local_index) % len(pattern)
        return partitioned.withColumn(
            "weight", lit([*map(float, pattern)])[weight_index]
        ).drop("range")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights_fn: WeightsFn,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `repeats` and `source` per row.

    Sizes are in words. A budget of `scale` times the total word count is split across sources by
    weight, with each capped at `max_epochs` times its own size; if all are capped, the mix falls
    short of the budget. `repeats` is the number of copies of the row in the mix, and `taken` is
    the number of words those copies contribute.

    Rows without words, including null texts, are never sampled. A null `source` is treated as a
    separate source. Duplicate rows are each counted and get the same sampling decision. The result
    depends on the seed, but not on row order or partitioning.
    """
    doc_sizes = _stage_document_sizes(docs, seed)
    quotas = _compute_quotas(doc_sizes, weights_fn, scale, max_epochs)
    joined = quotas.join(doc_sizes, ["origin"], spread="draw")
    repeats = _repeat_count(col("quota"), col("draw"), col("size") > 0)
    return joined.select(
        "doc_id",
        "size",
        "quota.source_size",
        "quota.target",
        (repeats * col("size")).alias("taken"),
        repeats.alias("repeats"),
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    weights_fn: WeightsFn,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, with all its columns, repeated as many times as `plan_mix` specifies."""
    key_col, quota_col, hash_col, copy_col = (
        unique_column_name(docs, n) for n in ("origin", "quota", "draw", "copy")
    )
    quotas = _compute_quotas(
        _stage_document_sizes(docs, seed), weights_fn, scale, max_epochs
    )
    quota_lookup = Lookup(quotas.table.toDF(key_col, quota_col), quotas.size)
    keyed_docs = docs.withColumns(
        {key_col: _source_key(), hash_col: _sample_hash(seed)}
    )
    joined = quota_lookup.join(keyed_docs, [key_col], spread=hash_col)
    repeats = _repeat_count(col(quota_col), col(hash_col), has_words(text_or_empty()))
    exploded = joined.withColumn(copy_col, explode(array_repeat(lit(True), repeats)))
    return exploded.drop(key_col, quota_col, hash_col, copy_col)


def water_fill(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add a `target` word count for each source, based on its `source_size` and `weight`.

    Each iteration caps the sources that reach their limit at the current level, then raises the
    level to redistribute the remaining budget among the rest.
    """
    if scale < 0 or max_epochs < 1:
        raise ValueError(
            "scale must not be negative, and max_epochs must be at least 1"
        )
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLE_HASH_BITS
    )


def _repeat_count(quota: Column, sample_hash: Column, is_eligible: Column) -> Column:
    return when(
        is_eligible, quota["epochs"] + (sample_hash < quota["cutoff"]).cast("int")
    ).otherwise(0)


def _stage_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = F.size(extract_words(text_or_empty())).cast("long")
    columns = [
        _source_key().alias("origin"),
        size.alias("size"),
        _sample_hash(seed).alias("draw"),
    ]
    return materialize(docs.select("doc_id", *columns), "mix-sizes")


def _compute_quotas(
    doc_sizes: DataFrame, weights_fn: WeightsFn, scale: float, max_epochs: int
) -> Lookup:
    """Compute a `quota` per `origin`: whole `epochs`, plus one for sample hashes below `cutoff`."""
    totals = doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(pin(weights_fn(totals)), scale, max_epochs)
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    targets = targets.withColumns({"origin": _source_key(), "epochs": epochs})
    remainder = F.round(col("target") - col("epochs") * col("source_size")).cast("long")
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, targets.select("origin", remainder.alias("wanted"))
    )
    quota = struct(
        "source_size", "target", "epochs", zeroifnull("cutoff").alias("cutoff")
    )
    return Lookup.of(
        targets.join(cutoffs, "origin", "left").select("origin", quota.alias("quota"))
    )


def _find_sampling_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sample hash at which each source's cumulative word count is closest to `wanted`.

    The search uses successively finer histograms of the hash, so no task sorts an entire source.
    """
    size, remaining = col("size"), col("wanted")
    preceding_size = (
        F.sum(size).over(Window.partitionBy("origin").orderBy("cell")) - size
    )
    cutoff_bins = remainders.withColumn("cell", lit(0).cast("long"))
    prev_shift = _SAMPLE_HASH_BITS
    for shift in _HISTOGRAM_SHIFTS:
        candidates = Lookup.of(cutoff_bins.select("origin", "cell", "wanted")).join(
            doc_sizes.withColumn("cell", shiftright("draw", prev_shift)),
            ["origin", "cell"],
            spread="draw",
        )
        bins = candidates.groupBy(
            "origin", "wanted", shiftright("draw", shift).alias("cell")
        )
        histogram = bins.agg(F.sum(size).alias("size")).withColumn(
            "wanted", remaining - preceding_size
        )
        cutoff_bins = histogram.where((remaining > 0) & (remaining <= size))
        prev_shift = shift
    cutoff = col("cell") + (2 * remaining >= size).cast("long")
    return cutoff_bins.select("origin", cutoff.alias("cutoff"))
