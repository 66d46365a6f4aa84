import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from voltloom.llm import quality_model, queries
from voltloom.llm.boosting import fit_forest
from voltloom.llm.quality_model import (
    FEATURE_NAMES,
    score_quality,
    extract_text_features,
    train_quality_model,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_forest_learns_ring_boundary_and_matches_naive_traversal():
    rows = np.random.default_rng(13).normal(size=(6000, 3))
    labels = (np.abs(np.hypot(rows[:, 0], rows[:, 1]) - 1.2) < 0.45).astype(float)
    forest = fit_forest(rows[:5000], labels[:5000])
    scores = forest.probabilities(rows[5000:])
    assert np.mean((scores > 0.5) == labels[5000:]) > 0.94
    for row, score in zip(rows[5000:5020], scores):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_extracts_features_from_short_and_empty_text():
    short_features, empty_features = extract_text_features(
        pa.array(["Go go go go #1.\nend\nend\n", ""])
    )
    features_by_name = dict(zip(FEATURE_NAMES, short_features, strict=True))
    expected = {
        "capitals": 1 / 24,
        "symbols": 1 / 24,
        "words": 7,
        "commonest_word": 3 / 7,
    }
    expected |= {
        "doubled_words": 3 / 7,
        "distinct_lines": 2 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert not empty_features.any()


def test_trains_on_bounded_sample_and_scores_all_rows_including_edge_cases(
    spark, monkeypatch
):
    rng, sample_sizes = random.Random(14), []
    texts = [corpora.generate_prose(rng, 60) for _ in range(200)]
    rows = [(i, text if i % 2 else text.upper()) for i, text in enumerate(texts)]
    edge_cases = [
        (None, texts[1]),
        rows[1],
        (300, None),
        (301, ""),
        (302, corpora.generate_prose(rng, 300_000)),
    ]
    docs = corpora.with_clashing_columns(
        corpora.create_documents(spark, rows + edge_cases)
    )
    labels = [(i, i % 2) for i in range(1000) if i < 200 or i > 400] + [
        (None, 1),
        (1, None),
    ]

    def fit_forest_spy(examples, labels):
        sample_sizes.append(len(labels))
        return fit_forest(examples, labels)

    monkeypatch.setattr(quality_model, "fit_forest", fit_forest_spy)
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), 80
    )
    scored_rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert sample_sizes == [80] and len(scored_rows) == 205
    assert all((scores[i] > 0.5) == i % 2 for i in range(200))
    assert (
        scores[None] == scores[1]
        and 0 < scores[300] == scores[301] < 1
        and scores[302] > 0.5
    )
    corpora.assert_clashing_columns_preserved(scored_rows)


def test_score_is_one_half_without_training_labels(spark):
    empty_df = corpora.create_documents(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(corpora.create_documents(spark, [(1, "text")]), model)
        .first()
        .score
        == 0.5
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scored_rows = sorted(queries.quality_scores(spark, corpora.corpus_dir()).collect())
    labels = corpora.read_corpus_rows("labels")
    held_out_labels = [label for label in labels if is_held_out(label["doc_id"])]
    predicted = {row.doc_id: row.predicted for row in scored_rows}
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert (
        np.mean(
            [
                predicted[label["doc_id"]] == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.97
    )

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(corpora.read_corpus_rows()), tmp_path / "documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scored_rows
