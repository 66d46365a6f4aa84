"""Quality scoring with gradient-boosted trees trained on document-level text features.

The features describe structure rather than vocabulary, so one model works for all languages.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, shiftrightunsigned, xxhash64

from voltloom.llm.batches import Words, apply_text_udf
from voltloom.llm.boosting import GradientBoostedTrees, fit_forest
from voltloom.llm.columns import document_key, text_or_empty
from voltloom.llm.stages import materialize_and_count
from voltloom.operators.lookups import Lookup
from voltloom.operators.staging import scratch_scope

# Each class defines one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "stops": b".,;:",
    "exclamations": b"!?",
    "punctuation": string.punctuation.encode(),
    "white_space": string.whitespace.encode(),
    "non_ascii": bytes(range(128, 256)),
}
_WORD_FEATURES = (
    "words",
    "mean_word_length",
    "word_length_spread",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_triples",
)
_LINE_FEATURES = ("lines", "mean_line_bytes", "distinct_lines", "finished_lines")
FEATURE_NAMES = (*_BYTE_CLASSES, *_WORD_FEATURES, *_LINE_FEATURES)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> GradientBoostedTrees:
    """Train a model to predict `labels.quality` (0 or 1, keyed by `doc_id`) from the text alone.

    The trees are fitted on a seeded sample of at most `max_examples` labelled documents, and only
    their features are collected to the driver. Null labels and ids are ignored, multiple labels
    for a document are averaged, and duplicate rows count once. With no training data, every score
    is 0.5.
    """
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2**53
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(col("quality").cast("double")).alias("label"))
    with scratch_scope(docs.sparkSession):
        matched_labels = doc_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        matched_labels, count = materialize_and_count(
            matched_labels, "labels", lit(True)
        )
        # Downsample first so that the top-k step gathers only slightly more rows than it keeps.
        downsampled = matched_labels.where(
            sample_key < (1.1 * max_examples + 100) / max(count, 1)
        )
        sampled_labels = Lookup.of(
            downsampled.orderBy(sample_key, "doc_id").limit(max_examples)
        )
    texts = sampled_labels.join(
        docs.select("doc_id", text_or_empty().alias("text")), ["doc_id"]
    )
    features = apply_text_udf(_extract_feature_batch, "array<float>").alias(
        "statistics"
    )
    examples = texts.select(
        document_key().alias("document"), "label", features
    ).distinct()
    sample = examples.orderBy("document").limit(max_examples).drop("document").toArrow()
    flat_features = sample["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        flat_features.reshape(-1, len(FEATURE_NAMES)), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: GradientBoostedTrees, output_col: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 as `output_col`, overwriting any column of that name.

    The score depends only on the text, so identical texts get the same score. Null texts are
    scored as empty strings.
    """
    return docs.withColumn(
        output_col, apply_text_udf(partial(_score_batch, model=model), "double")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty texts yield all zeros."""
    words = Words.split(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    class_masks = np.array(
        [
            np.isin(np.arange(256), [*class_bytes])
            for class_bytes in _BYTE_CLASSES.values()
        ],
        float,
    )
    features = np.zeros((len(texts), len(FEATURE_NAMES)), np.float32)
    encoded = texts.cast(pa.binary()).to_pylist()
    for row, text, codes in zip(features, encoded, words.by_text(words.codes)):
        counts = class_masks @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        fractions = counts / max(len(text), 1)
        row[:] = [
            *fractions,
            *_extract_word_features(codes, word_lengths[codes]),
            *_extract_line_features(text),
        ]
    return features


def _extract_word_features(codes: np.ndarray, lengths: np.ndarray) -> list[float]:
    if not len(codes):
        return [0.0] * len(_WORD_FEATURES)
    distinct, ranks, counts = np.unique(codes, return_inverse=True, return_counts=True)
    trigrams = np.sort(
        (ranks[:-2] * len(distinct) + ranks[1:-1]) * len(distinct) + ranks[2:]
    )
    return [
        len(codes),
        lengths.mean(),
        lengths.std(),
        len(distinct) / len(codes),
        counts.max() / len(codes),
        np.count_nonzero(codes[1:] == codes[:-1]) / len(codes),
        1 - np.count_nonzero(trigrams[1:] == trigrams[:-1]) / max(len(trigrams), 1),
    ]


def _extract_line_features(text: bytes) -> list[float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_terminated = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
    totals = (sum(map(len, lines)), len(set(lines)), n_terminated)
    return [len(lines), *(total / max(len(lines), 1) for total in totals)]


def _extract_feature_batch(texts: pa.Array) -> pa.Array:
    return pa.array([*extract_text_features(texts)], pa.list_(pa.float32()))


def _score_batch(texts: pa.Array, model: GradientBoostedTrees) -> pa.Array:
    return pa.array(model.probabilities(extract_text_features(texts)))
