"""Queries that run each text operator with its production settings on a full corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from voltloom.llm.batches import resolve_tokenizer_path
from voltloom.llm.licenses import scan_licenses
from voltloom.llm.line_dedup import remove_duplicate_lines
from voltloom.llm.mixing import round_robin_weights, plan_mix
from voltloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from voltloom.llm.pieces import encode_pieces
from voltloom.llm.quality_model import score_quality, train_quality_model
from voltloom.llm.quality_rules import evaluate_quality
from voltloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from voltloom.llm.token_files import read_token_files, write_token_files
from voltloom.llm.top_k import is_finite, top_inner_products
from voltloom.operators.staging import new_scratch_path
from voltloom.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document as a comma-separated string."""
    licenses_df = scan_licenses(read_documents(spark, data_dir))
    return licenses_df.withColumns(
        {
            "licenses": array_join("licenses", ","),
            "n_licenses": size("licenses").cast("long"),
        }
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(read_documents(spark, data_dir), model_path)
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "piece_ids", "lossless")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth vector.

    Embeddings are quantized to integer units of 1/64, and a vector never matches its own id.
    """

    def quantize(value: Column) -> Column:
        return when(is_finite(value), floor(64 * value.cast("double")))

    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    corpus = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    queries = corpus.where(col("vec_id") % 20 == 0)
    return top_inner_products(queries, corpus, k=20, skip_own_id=True)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    deduped = remove_duplicate_lines(
        read_documents(spark, data_dir), report_as="removed"
    )
    return deduped.select(
        "doc_id", "text", size("removed").cast("long").alias("n_removed_lines")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, holding out 20% of the labels, and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    train_labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    scored_df = score_quality(docs, train_quality_model(docs, train_labels))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    out_dir = output or new_scratch_path(spark, "tokens")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), out_dir, tokenizer, end_id=1, by_word=True
    )
    return read_token_files(spark, out_dir)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return plan_mix(
        read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))
