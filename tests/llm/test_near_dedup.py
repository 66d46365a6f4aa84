import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpora
from voltloom.llm import near_dedup, queries
from voltloom.llm.components import connected_components
from voltloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from voltloom.llm.shingles import compute_band_keys, compute_similarity_sketches


def cluster_brute_force(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    cluster_ids = [*range(len(texts))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(cluster_ids)
    ]


def generate_similar_sets(
    n_shared: int, n_unique: int, n_pairs: int
) -> list[list[np.ndarray]]:
    elements = np.random.default_rng(7).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    return [[*elements[:, : n_shared + n_unique]], [*elements[:, n_unique:]]]


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (4000, 500)])
def test_sketches_estimate_jaccard_and_lsh_bands_recall_all_pairs(shared, own):
    left, right = (
        compute_similarity_sketches(sets, 160)
        for sets in generate_similar_sets(shared, own, 1000)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() <= 1.05 * np.sqrt(0.8 * 0.2 / 160)
    assert (
        (compute_band_keys(left, 32) == compute_band_keys(right, 32)).any(axis=1).all()
    )


def test_singleton_sketch_fills_all_bins_and_is_independent_of_batch():
    singleton = np.array([5], np.uint64)
    large_set = np.arange(900, dtype=np.uint64)
    sketch = compute_similarity_sketches([singleton], 64)[0]
    assert len(set(sketch)) == 64 and sketch.max() < 2**64 - 1
    assert (
        compute_similarity_sketches([large_set, large_set[:0], singleton], 64)[2]
        == sketch
    ).all()


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (7000, 7000)]
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert sorted(actual) == expected


def test_clusters_near_threshold_match_brute_force(spark):
    """Some near-duplicates match only transitively, so only tiled comparison can find them."""
    rng = random.Random(9)
    original = corpora.generate_prose(rng, 120)
    passage = corpora.generate_prose(rng, 60)
    texts = [
        corpora.replace_random_words(rng, original, rng.randint(0, 4))
        for _ in range(150)
    ]
    texts += [
        corpora.replace_random_words(rng, rng.choice(texts), 2) for _ in range(100)
    ]
    texts += [
        f"{passage} {corpora.generate_prose(rng, rng.randint(4, 30))}"
        for _ in range(60)
    ]
    sliding_window_words = corpora.split_words(corpora.generate_prose(rng, 400))
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 10)
    ]
    rng.shuffle(texts)
    docs = corpora.create_documents(spark, enumerate(texts))
    actual = find_near_duplicates(docs, SimilarityConfig(block_docs=16)).collect()
    assert sorted(actual) == cluster_brute_force(texts, 5)


def test_clusters_sharing_a_passage_skip_pairwise_comparison(spark, monkeypatch):
    rng, candidate_counts = random.Random(21), []
    passage = corpora.generate_prose(rng, 220)
    originals = [f"{passage} {corpora.generate_prose(rng, 80)}" for _ in range(2)]
    texts = [f"{originals[i % 2]} copy{i}" for i in range(200)]
    original_tile_links = near_dedup._tile_links

    def spy_tile_links(candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_tile_links(candidates_df, config)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    actual = find_near_duplicates(
        corpora.create_documents(spark, enumerate(texts))
    ).collect()
    assert candidate_counts == [0] and all(
        row.component_id == row.doc_id % 2 for row in actual
    )


def test_handles_edge_case_texts_and_exact_threshold(spark):
    long_text = corpora.generate_prose(random.Random(10), 200_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "Two words",
        "two\tWORDS ",
        "words two",
        "É a",
        "é a",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        long_text,
        f"x {long_text}",
    ]
    docs = corpora.create_documents(spark, enumerate(texts))
    actual = sorted(
        find_near_duplicates(docs, SimilarityConfig(shingle_words=4)).collect()
    )
    assert actual == cluster_brute_force(texts, 4)
    assert [row.doc_id for row in actual if not row.kept] == [5, 10, 14]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = (
        corpora.generate_prose(random.Random(seed), 80) for seed in (11, 12)
    )
    rows = [
        (None, text),
        (None, text),
        (1, text, "fr", None),
        (1, text, "de", None),
        (2, text),
    ]
    rows += [(3, other_text), (3, "a shorter text"), (4, None), (5, None)]
    docs = corpora.with_clashing_columns(corpora.create_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    actual = deduped_df.orderBy("doc_id").collect()
    assert deduped_df.columns == docs.columns and actual[2].lang == "de"
    assert [row[:2] for row in actual] == [
        *rows[:2],
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    corpora.assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpora.create_documents(spark, [])).collect() == []


def test_corpus_matches_reference_sql(spark):
    actual_df = queries.near_duplicate_classes(spark, corpora.corpus_dir())
    assert_same_rows(actual_df, corpora.run_corpus_sql("near_duplicate_classes"))
