"""Exact maximum inner product search, with both the queries and the corpus distributed.

Queries are hash-partitioned into blocks and the corpus into shards. Each task multiplies one block
by one shard, tile by tile, and keeps the top k per query. Tree aggregation merges those results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from voltloom.llm.batches import lengths_to_offsets
from voltloom.llm.stages import materialize_and_count

_MAX_SCORES_PER_TILE = 1 << 21
_FAN_IN = 16
_MAX_LONG = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 8192,
    shard_rows: int = 16384,
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Ties are broken by the smaller `vec_id`. If
    both have integer embeddings, scores are exact longs, clamped to the long range; otherwise they
    are doubles.

    Rows are dropped if their id or vector is null, or if the vector contains a null, NaN or
    infinity. Shorter vectors are zero-padded. Identical rows are deduplicated, while different
    vectors with the same id are treated as separate queries or candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in input_types) else "double"
    )
    blocks, n_blocks = _hash_partition(queries, dtype, block_rows, "block")
    shards, n_shards = _hash_partition(corpus, dtype, shard_rows, "shard")

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    left = blocks.withColumn("shard", explode_range(n_shards)).groupBy("block", "shard")
    right = shards.withColumn("block", explode_range(n_blocks)).groupBy(
        "block", "shard"
    )
    top_k_df = left.cogroup(right).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        f"query_id long, row_hash long, shard int, best array<struct<loss:{dtype},vec_id:long>>",
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        parent_shard = floor(col("shard") / _FAN_IN).alias("shard")
        top_k_df = top_k_df.groupBy("query_id", "row_hash", parent_shard).agg(
            merged_top_k
        )
        n_shards = -(-n_shards // _FAN_IN)
    hits = top_k_df.select(
        "query_id", posexplode(sort_array("best")).alias("place", "hit")
    )
    rank = col("place") + 1
    score = 0 - col("hit.loss")
    return hits.select(
        "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
    )


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value.cast("double")) < float("inf"), lit(False))


def _hash_partition(
    df: DataFrame, dtype: str, target_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Deduplicate the valid rows and hash them into partitions of about `target_rows` rows."""
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    hashed_df = valid_df.distinct().withColumn(
        "row_hash", xxhash64("vec_id", "embedding")
    )
    table, n_rows = materialize_and_count(
        hashed_df, f"vectors-by-{partition_col}", lit(True)
    )
    n_partitions = max(1, -(-n_rows // target_rows))
    return (
        table.withColumn(
            partition_col, pmod("row_hash", lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top `k` matches in one shard for each query in a block, with scores negated."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block)
    candidates = _to_matrix(shard)
    dtype = queries.dtype
    dim = min(queries.shape[1], candidates.shape[1])
    queries, candidates = _cast_for_matmul(queries[:, :dim], candidates[:, :dim])

    counts = [np.empty(0, int)]
    losses = [np.empty(0, dtype)]
    hit_ids = [candidate_ids[:0]]
    tile_rows = max(1, _MAX_SCORES_PER_TILE // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids), tile_rows):
        tile = slice(start, start + tile_rows)
        scores = queries[tile] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_MAX_LONG, _MAX_LONG)
        excluded = skip_own_id & (query_ids[tile, None] == candidate_ids)
        scores[excluded] = -np.inf
        selected = _top_k_mask(scores, k) & ~excluded
        counts.append(selected.sum(axis=1))
        losses.append(-scores[selected].astype(dtype))
        hit_ids.append(candidate_ids[np.nonzero(selected)[1]])

    hits = pa.StructArray.from_arrays(
        [*map(np.concatenate, (losses, hit_ids))], ["loss", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(lengths_to_offsets(np.concatenate(counts)), hits)
    keys = {
        "query_id": block["vec_id"],
        "row_hash": block["row_hash"],
        "shard": block["shard"],
    }
    return pa.table(keys | {"best": top_k})


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _cast_for_matmul(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Cast to float64 for speed, or to Python ints if integer sums could exceed its 53 bits."""
    doubles = [matrix.astype(np.float64) for matrix in (left, right)]
    max_abs_sum = left.shape[1] * np.prod(
        [np.abs(matrix).max(initial=0) for matrix in doubles]
    )
    if left.dtype.kind == "f" or max_abs_sum < 2.0**52:
        return doubles
    return [left.astype(object), right.astype(object)]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top `k` scores without sorting. Ties go to the lower index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
