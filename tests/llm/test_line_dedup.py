import os
import random

import pytest

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.line_dedup import remove_duplicate_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits or max_edits == 0 or left == right:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in offsets
    )


def deduplicate_brute_force(texts: list[str], max_edits: int) -> list[str]:
    seen_by_length, deduped_texts = {}, []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                other for length in lengths for other in seen_by_length.get(length, ())
            )
            has_words = bool(corpora.split_words(line))
            if not (
                has_words
                and any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in candidates
                )
            ):
                kept_lines.append(line)
            if has_words:
                seen_by_length.setdefault(len(line), set()).add(line)
        deduped_texts.append("\n".join(kept_lines))
    return deduped_texts


def deduplicate_with_spark(spark, texts: list[str], max_edits: int = 1) -> list[str]:
    deduped_df = remove_duplicate_lines(
        corpora.create_documents(spark, enumerate(texts)), max_edits
    )
    return [row.text for row in sorted(deduped_df.collect())]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_keeps_first_occurrence_of_similar_lines(spark):
    texts = [
        "Accept cookies\n\nPage 1 of 9\nAccept cookies",
        "Accept cookie\n \nPage 2 of 9\nAccept all cookies\n",
        "Page 2 of 8\nPage 3 of 7",
        "accept cookies",
    ]
    expected = [
        "Accept cookies\n\nPage 1 of 9",
        " \nAccept all cookies\n",
        "Page 3 of 7",
        "",
    ]
    assert deduplicate_with_spark(spark, texts) == expected


@pytest.mark.parametrize(("edits", "longest"), [(0, 40), (1, 3000), (2, 30)])
def test_random_edits_match_brute_force(spark, edits, longest):
    rng = random.Random(edits)
    lengths = [1, 2, 3, 15, 16, 17, longest] + [
        rng.randint(1, min(longest, 200)) for _ in range(25)
    ]
    lines = ["".join(rng.choices("aab é", k=length)) for length in lengths]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(lines), rng.randint(0, edits + 2))
            for _ in range(8)
        )
        for _ in range(60)
    ]
    assert deduplicate_with_spark(spark, texts, edits) == deduplicate_brute_force(
        texts, edits
    )


def test_detects_single_edit_at_any_position_and_in_long_lines(spark):
    rng = random.Random(4)
    texts = []
    for pos in range(71):
        for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1)):
            line = "".join(rng.choices("abcdefgh", k=70))
            texts += [line, line[:pos] + inserted + line[pos + n_deleted :]]
    long_line = "".join(rng.choices("abcdé ", k=400_000))
    texts += [long_line, long_line[:123_456] + long_line[123_457:]]
    twice_edited = f"#{long_line}#"
    expected = [text if i % 2 == 0 else "" for i, text in enumerate(texts)]
    assert deduplicate_with_spark(spark, [*texts, twice_edited]) == [
        *expected,
        twice_edited,
    ]


def test_handles_nulls_and_duplicate_rows_and_preserves_columns(spark):
    rows = [
        (None, "one"),
        (1, "one\ntwo"),
        (1, "one\ntwo"),
        (2, None),
        (3, ""),
        (4, "x\ntwo!"),
    ]
    docs = corpora.with_clashing_columns(corpora.create_documents(spark, rows))
    deduped_df = remove_duplicate_lines(docs, report_as="gone")
    corpora.assert_no_python_udfs(deduped_df)
    actual = deduped_df.orderBy("doc_id").collect()
    assert deduped_df.columns == [*docs.columns, "gone"]
    assert [(row.text, row.gone) for row in actual] == [
        ("one", []),
        ("two", [0]),
        ("two", [0]),
        (None, []),
        ("", []),
        ("x", [1]),
    ]
    corpora.assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_with_spark(spark, []) == []


def test_corpus_matches_brute_force(spark):
    texts = [
        row["text"]
        for row in sorted(corpora.read_corpus_rows(), key=lambda row: row["doc_id"])
    ]
    actual = sorted(queries.deduplicated_lines(spark, corpora.corpus_dir()).collect())
    assert [row.text for row in actual] == deduplicate_brute_force(texts, 1)
