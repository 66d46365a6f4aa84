"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    randomness_p_value,
)
from voltloom.llm.secret_scan import find_rejection_level, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [("assign", ASSIGNMENT_PATTERN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
@pytest.mark.parametrize("length", [20, 64])
def test_random_keys_rarely_fail_randomness_tests(encoding, length):
    rng = random.Random(15)
    p_values = np.array(
        [randomness_p_value(key(rng, encoding, length), encoding) for _ in range(4000)]
    )
    assert np.mean(p_values < 0.05) < 0.06 and np.mean(p_values < 0.01) < 0.015


@pytest.mark.parametrize(
    ("token", "encoding", "test"),
    [
        ("00aa00a0aa0a00a0a0aa0a00aa0a0a", "hex", "uniformity"),
        ("Donaudampfschifffahrtsgesellschaft", "base62", "class_balance"),
        ("0a1b2c3d4e5f69780f1e2d3c4b5a6879", "hex", "runs"),
        (ENCODINGS["base64"], "base64", "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, encoding, test):
    assert infer_encoding(token) == encoding
    assert run_randomness_tests(token, encoding)[test] < 1e-4


def test_rejection_level_matches_benjamini_hochberg():
    rng = np.random.default_rng(16)
    for _ in range(200):
        levels = rng.integers(0, rng.integers(1, 60), rng.integers(1, 30))
        p_values = np.sort(2.0 ** (-levels / 4))
        significant = np.flatnonzero(
            p_values <= 0.05 * np.arange(1, len(levels) + 1) / len(levels)
        )
        cutoff = find_rejection_level(
            dict(zip(*np.unique(levels, return_counts=True))), 0.05
        )
        assert np.sum(levels >= cutoff) == (
            significant[-1] + 1 if len(significant) else 0
        )


def test_pattern_spans_match_reference_implementation_on_edge_cases(spark):
    texts = [
        None,
        "",
        'é😀 PassWord\' : "hunter22"',
        "token=token = abcdefgh",
        "toKen=abcdefgh",
    ]
    texts += [
        "AKIA" + "X" * 15,
        "AKIA" + "1" * 24,
        "f" * 23,
        f"api_key={'f' * 24} secret:12345",
    ]
    texts += ["word " * 1_000_000 + "apikey = at-the-end"]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[6])]
    results = scan_secrets(
        corpora.with_clashing_columns(corpora.create_documents(spark, rows))
    ).collect()
    spans = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind != "random"])
        for row in results
    ]
    assert (2, [("assign", 3, 24)]) in spans and (
        6,
        [("access", 0, 28), ("hex", 4, 28)],
    ) in spans
    assert sorted(spans, key=str) == sorted(
        ((doc_id, find_pattern_spans(text)) for doc_id, text in rows), key=str
    )


def test_detects_bare_random_keys_but_not_long_words(spark):
    rng = random.Random(17)
    keys = [
        key(rng, encoding, length)
        for encoding in ENCODINGS
        for length in sorted([24, 40, 90] * 8)
    ]
    words = [
        "internationalization",
        "AbstractSingletonProxyFactoryBean",
        "a-well-known-long-slug",
    ]
    words += ["usr/local/share/fonts/mono", "MAX_CONNECTIONS_PER_HOST", "-" * 40]
    words += ["12345678901234567890123"]
    rows = [
        (doc_id, f"é see {token}, twice") for doc_id, token in enumerate(keys + words)
    ]
    spans_by_id = dict(scan_secrets(corpora.create_documents(spark, rows)).collect())
    hits = [
        ("random", 6, 6 + len(token)) in spans_by_id[doc_id]
        for doc_id, token in enumerate(keys + words)
    ]
    assert np.mean(hits[: len(keys)]) >= 0.98 and not any(hits[len(keys) :])


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(corpora.create_documents(spark, [])).collect() == []


def test_corpus_scan_reports_all_pattern_spans_and_none_for_clean_documents(spark):
    results_by_id = {
        r.doc_id: r
        for r in queries.document_secrets(spark, corpora.corpus_dir()).collect()
    }
    for row in corpora.read_corpus_rows():
        spans, result = find_pattern_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert result.n_assign + result.n_access + result.n_hex == len(spans)
        assert set(serialized_spans) <= set(result.spans.split(",")) and bool(
            result.spans
        ) == bool(spans)
    assert any(result.n_random for result in results_by_id.values())
