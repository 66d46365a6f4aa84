"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns, including any extra ones, and all stages
accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from voltloom.llm.batches import resolve_tokenizer_path
from voltloom.llm.columns import has_words, text_or_empty
from voltloom.llm.line_dedup import remove_duplicate_lines
from voltloom.llm.mixing import round_robin_weights, mix_sources
from voltloom.llm.near_dedup import drop_near_duplicates
from voltloom.llm.pieces import encode_pieces
from voltloom.llm.quality_rules import filter_quality_documents
from voltloom.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_documents
from voltloom.llm.stages import self_contained, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_quality_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents with no words.

    `n_chars` is recomputed from the remaining text. Duplicate rows produce identical output.
    """
    deduped_df = remove_duplicate_lines(docs).where(has_words(text_or_empty()))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster sharing at least 80% of their five-word shingles.

    Duplicate rows collapse to one. Rows with no words or a null ID never match other rows.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each one at most three times.

    Copies keep their original ID. Null is a distinct source; rows with no words are never sampled.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs and check the round trip. Null text yields no IDs."""
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", "lang", "source", n_pieces, "piece_ids", "lossless"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each to Parquet."""
    return _training_mix(read_documents(spark, sf_dir), sf_dir)


@self_contained
def _training_mix(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)
