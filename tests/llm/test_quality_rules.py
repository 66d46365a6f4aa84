import random
import re
from collections import Counter

import pytest

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.quality_rules import (
    evaluate_quality,
    filter_quality_documents,
    compute_text_metrics,
    sketch_signals,
    thresholds,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_numbered_words(count: int, start: int = 0) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_counts_match_reference_implementation_on_edge_cases(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a b 😀 é\n \n \nx\nx\nx\r",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        make_numbered_words(19),
        make_numbered_words(20),
        corpora.generate_prose(rng, 100_000) + f" {make_numbered_words(9)}" * 2,
    ]
    texts += [
        f"{make_numbered_words(15)} {make_numbered_words(n_unique, 100)} {make_numbered_words(15)}"
        for n_unique in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#<> "], [9, 3, 1], k=80)) for _ in range(40)
    ]
    docs = corpora.create_documents(spark, enumerate(texts))
    corpora.assert_no_python_udfs(compute_text_metrics(docs))
    actual = evaluate_quality(docs).orderBy("doc_id").select(*COUNT_COLUMNS).collect()
    assert [tuple(row) for row in actual] == [*map(counted, texts)]
    assert [row.base_failed for row in actual[6:11]] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_ngrams_differing_by_one_word_are_not_counted_as_repeats(spark):
    texts = [
        f"{make_numbered_words(8)} gap {make_numbered_words(8).replace(f'w{i}', 'other')}"
        for i in range(9)
    ]
    actual = (
        compute_text_metrics(corpora.create_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.counts.n_repeat_words for row in actual] == [0] * 8 + [16]


@pytest.fixture(scope="module")
def mixed_rows():
    """Return prose and pipe-delimited tables; tables are typical of only one source and one language."""
    rng = random.Random(3)

    def generate_table_text() -> str:
        return corpora.generate_prose(rng, 80).replace(" ", " | ")

    rows = [
        (doc_id, corpora.generate_prose(rng, 80), "en", "news") for doc_id in range(200)
    ]
    rows += [
        (doc_id, generate_table_text(), "en", "tables") for doc_id in range(200, 255)
    ]
    rows += [
        (doc_id, generate_table_text(), None, f"site{doc_id % 10}")
        for doc_id in range(300, 355)
    ]
    rows += [
        (doc_id, corpora.generate_prose(rng, 80), "de", None)
        for doc_id in range(400, 600)
    ]
    outlier_groups = [("en", "news"), ("en", "tiny"), ("de", None), ("rare", "tiny")]
    return rows + [
        (1000 + i, generate_table_text(), *group)
        for i, group in enumerate(outlier_groups)
    ]


def test_thresholds_fall_back_from_source_to_language_to_corpus(
    spark, mixed_rows, either_scale
):
    rejected = (
        evaluate_quality(corpora.create_documents(spark, mixed_rows))
        .where("not kept")
        .collect()
    )
    assert sorted(row.doc_id for row in rejected) == [1000, 1001, 1002, 1003]
    assert all(
        row.broken_rules == ["symbols"] and not row.base_failed for row in rejected
    )


def test_merged_sketches_give_thresholds_of_combined_data(spark):
    docs = corpora.create_documents(
        spark, [(n, " ".join(["x" * n] * 4)) for n in range(1, 101)]
    )
    sketches = [
        sketch_signals(compute_text_metrics(docs.where(predicate)))
        for predicate in ("doc_id < 30", "doc_id >= 30")
    ]
    bounds = thresholds(sketches[0].union(sketches[1]), reach=2).first().bounds
    assert tuple(bounds.word_length) == (25 - 2 * 50, 75 + 2 * 50)
    assert tuple(bounds.symbols) == (0, 2 * 0.025)


def test_sketching_splits_text_once_and_skips_documents_without_words(spark, tmp_path):
    rows = [(1, "two words", "en", "a"), (2, " ", "en", "a"), (3, None, "en", "b")]
    corpora.create_documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    sketches = sketch_signals(
        compute_text_metrics(spark.read.parquet(str(tmp_path / "docs")))
    )
    plan = sketches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert [(row.group.source, row.n_docs) for row in sketches.collect()] == [("a", 1)]


def test_filter_preserves_columns_and_rows_with_null_or_duplicate_ids(
    spark, mixed_rows
):
    valid_text = mixed_rows[0][1]
    edge_cases = [
        (None, valid_text),
        (None, "short"),
        (7000, valid_text),
        (7000, valid_text),
        (7000, None),
        (7001, ""),
    ]
    docs = corpora.with_clashing_columns(
        corpora.create_documents(spark, mixed_rows + edge_cases)
    )
    filtered_df = filter_quality_documents(docs)
    rows = filtered_df.collect()
    expected = [row[0] for row in mixed_rows if row[0] < 1000] + [None, 7000, 7000]
    assert filtered_df.columns == docs.columns and Counter(
        row.doc_id for row in rows
    ) == Counter(expected)
    corpora.assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_rejects_all_documents_when_corpus_has_no_words(spark, rows):
    results = evaluate_quality(corpora.create_documents(spark, rows)).collect()
    assert [row.kept for row in results] == [False] * len(rows)


def test_quality_results_agree_with_corpus_labels(spark):
    results_by_id = {
        r.doc_id: r
        for r in queries.quality_verdicts(spark, corpora.corpus_dir()).collect()
    }
    for row in corpora.read_corpus_rows():
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == counted(row["text"])
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]].kept)
        for label in corpora.read_corpus_rows("labels")
        if not results_by_id[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
