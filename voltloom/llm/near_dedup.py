"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. The result is equivalent to verifying
every pair in every bucket on its full shingle sets, but those pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated, keeping the first.
2. Each bucket member is verified against the bucket's most representative member, its leader. This
   connects a cluster of duplicates of any size in linear time.
3. Buckets whose non-leader members still span several clusters are resolved exactly, in tiles of
   bounded size. Only the unmatched members, those outside their leader's cluster, are compared
   with the rest, and only if they share enough shingles with other clusters to possibly match.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from voltloom.functions.names import unique_column_name
from voltloom.llm.batches import apply_text_udf
from voltloom.llm.columns import document_key, text_or_empty
from voltloom.llm.components import (
    connected_components,
    compute_spanning_edges,
    replace_with_roots,
)
from voltloom.llm.shingles import (
    compute_band_keys,
    compute_similarity_sketches,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from voltloom.llm.stages import hint_shuffle_join, self_contained, materialize, summary

_SHINGLES_PER_BLOCK_DOC = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `percent`
    percent. With 32 bands of 5 bins, the false negative rate is about three in a million at 80%
    similarity, and negligible at 90%. `block_docs` is the side length of a tile in documents; a
    long document counts once per 1,000 shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 5
    block_docs: int = 512

    def links(self, intersection_size, size, other_size):
        """Check the Jaccard threshold exactly. Accepts integer columns or arrays."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            size + other_size
        )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words never match. Rows with a null `doc_id` are ignored. Rows that
    share a `doc_id` are treated as one document, represented by the text with the most shingles.
    """
    is_kept = col("doc_id") == col("component_id")
    return _classes(docs, likeness).drop("document").withColumn("kept", is_kept)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, plus all rows with a null id."""
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    representatives = _classes(docs, likeness).where(
        col("doc_id") == col("component_id")
    )
    keyed_docs = docs.where(col("doc_id").isNotNull()).withColumn(
        key_col, document_key()
    )
    with_tiebreaker = keyed_docs.withColumn(
        rank_col, to_json(struct("*").dropFields("text", key_col))
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    unique_docs = with_tiebreaker.withColumn(rank_col, row_number).where(
        col(rank_col) == 1
    )
    deduped = unique_docs.join(
        hint_shuffle_join(representatives.select(col("document").alias(key_col))),
        key_col,
        "left_semi",
    )
    return deduped.drop(key_col, rank_col).union(docs.where(col("doc_id").isNull()))


@self_contained
def _classes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    docs_with_id = docs.where(col("doc_id").isNotNull())
    texts = docs_with_id.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    signatures = materialize(_compute_signatures(texts, likeness), "signatures")
    non_empty = signatures.where(col("n_shingles") > 0)
    members = materialize(_find_bucket_members(non_empty), "bucket-members")
    shingle_sets = materialize(
        _compute_member_shingles(members, texts, likeness), "shingle-sets"
    )

    leader_components = connected_components(
        _link_to_leaders(members, shingle_sets, likeness)
    )
    clustered_members = replace_with_roots(
        members.withColumn("class", col("doc_id")), "class", leader_components
    )
    pools = materialize(
        _find_unresolved_members(clustered_members).join(shingle_sets, "doc_id"),
        "pools",
    )
    candidates = materialize(_filter_link_candidates(pools, likeness), "linkable")
    tile_components = connected_components(_tile_links(candidates, likeness))

    clusters = summary(non_empty, "digest", [F.min("doc_id").alias("class")])
    clusters = replace_with_roots(
        replace_with_roots(clusters, "class", leader_components),
        "class",
        tile_components,
    )
    return signatures.join(clusters, "digest", "left").select(
        "document",
        "doc_id",
        "n_shingles",
        coalesce("class", "doc_id").alias("component_id"),
    )


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute the `document` key, `n_shingles`, shingle set `digest` and `bands` per `doc_id`."""
    signature = apply_text_udf(
        partial(_compute_signature_batch, likeness=likeness),
        "n_shingles long, digest binary, bands array<long>",
    )
    signatures = texts.select("document", signature.alias("of_text")).select(
        "of_text.*", "document"
    )
    largest = F.max(struct(*signatures.columns)).alias("fullest")
    return signatures.groupBy(_doc_id()).agg(largest).select("doc_id", "fullest.*")


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `band`, `doc_id`, `document` and `leader` per distinct set in buckets of two or more.

    The leader is the member with the largest total bucket size, which is typically the original
    that the others were copied from.
    """
    distinct_sets = signatures.groupBy("digest").agg(
        F.min(struct("document", "bands")).alias("first")
    )
    band_keys = distinct_sets.select(
        "first.document", explode("first.bands").alias("band")
    )
    buckets = summary(band_keys, "band", [count("*").alias("size")]).where(
        col("size") > 1
    )
    by_document = band_keys.join(buckets, "band").groupBy("document")
    scored_docs = by_document.agg(
        F.sum("size").alias("company"), collect_list("band").alias("bands")
    )
    members = scored_docs.select(
        _doc_id(), "document", "company", explode("bands").alias("band")
    )
    leader = F.min(struct(-col("company"), "doc_id"))["doc_id"]
    return members.join(
        summary(members, "band", [leader.alias("leader")]), "band"
    ).drop("company")


def _compute_member_shingles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute the full `shingles` set of each document that shares a bucket."""
    member_texts = texts.join(
        hint_shuffle_join(members.select("document")), "document", "left_semi"
    )
    unique_texts = member_texts.groupBy(_doc_id()).agg(first("text").alias("text"))
    shingles = apply_text_udf(
        partial(_compute_shingle_batch, width=likeness.shingle_words), "array<long>"
    )
    return unique_texts.select("doc_id", shingles.alias("shingles"))


def _link_to_leaders(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.where(col("doc_id") != col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    joined = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("leader", "others"), "leader"
    )
    intersection = array_intersect("shingles", "others")
    sizes = [
        F.size(values).cast("long") for values in (intersection, "shingles", "others")
    ]
    return joined.where(likeness.links(*sizes)).select("doc_id", "leader")


def _find_unresolved_members(clustered_members: DataFrame) -> DataFrame:
    """Return followers that still span clusters within a bucket, pooled by leader cluster (`home`)."""
    is_follower = col("doc_id") != col("leader")
    follower_cluster = when(is_follower, col("class"))
    leader_cluster = when(~is_follower, col("class"))
    is_mixed = F.min(follower_cluster) != F.max(follower_cluster)
    buckets = summary(
        clustered_members,
        "band",
        [is_mixed.alias("mixed"), F.max(leader_cluster).alias("home")],
    )
    followers = clustered_members.where(is_follower).join(
        buckets.where("mixed"), "band"
    )
    return followers.select("home", "doc_id", "class").distinct()


def _filter_link_candidates(pools: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Keep members that could match another cluster, with only their cross-cluster `shingles`.

    Those shingles are an upper bound on any intersection, while `size` remains the full set size.
    The smaller document of a matching pair would also pass against its own size, which gives a
    lower bound on the size of any match. This prunes pools that formed around a shared passage,
    even one shared by two large clusters.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = pools.select(
        "home", "doc_id", "class", size, explode("shingles").alias("shingle")
    )
    postings = postings.withColumn("shingle", xxhash64("home", "shingle"))
    shingle_flags = summary(
        postings, "shingle", [(F.min("class") != F.max("class")).alias("crosses")]
    )
    cross_cluster = postings.join(
        shingle_flags.where("crosses"), "shingle", "left_semi"
    )
    members = cross_cluster.groupBy("home", "doc_id", "class", "size")
    members = materialize(
        members.agg(collect_list("shingle").alias("shingles")), "crossing-shingles"
    )

    max_overlap = F.size("shingles").cast("long")
    size = col("size")
    eligible = members.where(likeness.links(max_overlap, size, size))
    with_min_size = members.join(
        summary(eligible, "home", [F.min(size).alias("smallest")]), "home"
    )
    return with_min_size.where(
        likeness.links(max_overlap, size, greatest(max_overlap, "smallest"))
    )


def _tile_links(pools: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Link clusters by comparing each block of unmatched members with every block in its pool."""
    is_unmatched = col("class") != col("home")
    block_fraction = (
        greatest(col("size") / _SHINGLES_PER_BLOCK_DOC, lit(1.0)) / likeness.block_docs
    )

    def count_blocks(condition: Column) -> Column:
        return zeroifnull(ceil(F.sum(when(condition, block_fraction))))

    block_counts = [
        count_blocks(is_unmatched).alias("strays"),
        count_blocks(~is_unmatched).alias("others"),
    ]
    unmatched_blocks = col("strays")
    matched_blocks = col("others")
    doc_hash = xxhash64("doc_id")
    with_counts = pools.join(
        summary(pools, "home", block_counts).where(unmatched_blocks > 0), "home"
    )
    block = when(is_unmatched, pmod(doc_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(doc_hash, matched_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    block_cols = block.alias("block"), explode(partner_blocks).alias("partner")
    replicated = with_counts.select("home", "class", "size", "shingles", *block_cols)
    tiles = replicated.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )
    # Repartition explicitly, or Spark reuses the join's partitioning and runs a whole pool in one task.
    tile_keys = ["home", "left", "right"]
    grouped = tiles.repartition(*tile_keys).groupBy(*tile_keys)
    return grouped.applyInArrow(
        lambda tile: _find_links_in_tile(tile, likeness), "class long, other long"
    )


def _doc_id() -> Column:
    return col("document.doc_id").cast("long").alias("doc_id")


def _compute_signature_batch(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    band_keys = compute_band_keys(
        compute_similarity_sketches(shingle_sets, likeness.bands * likeness.band_bins),
        likeness.bands,
    )
    columns = {
        "n_shingles": pa.array(
            [len(shingles) for shingles in shingle_sets], pa.int64()
        ),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * likeness.bands, band_keys.ravel()
        ),
    }
    return pa.StructArray.from_arrays([*columns.values()], [*columns])


def _compute_shingle_batch(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [s.view(np.int64) for s in compute_shingle_sets(texts, width)],
        pa.list_(pa.int64()),
    )


def _find_links_in_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    )
    intersection_sizes = compute_intersection_sizes(
        *(side["shingles"].combine_chunks() for side in (left, right))
    )
    left_sizes = left["size"].to_numpy()
    right_sizes = right["size"].to_numpy()
    left_idx, right_idx = np.nonzero(
        likeness.links(intersection_sizes, left_sizes[:, None], right_sizes)
    )
    edges = compute_spanning_edges(
        left["class"].to_numpy()[left_idx], right["class"].to_numpy()[right_idx]
    )
    return pa.table(edges, names=["class", "other"])
