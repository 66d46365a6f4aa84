import random
from collections import Counter

import pytest

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
)


def create_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    return corpora.create_documents(spark, rows)


def assert_targets_are_met(plan, max_epochs: int = 3) -> None:
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        repeats = [row.repeats for row in rows if row.size] or [0]
        assert rows[0].source_size == sum(row.size for row in rows)
        assert max(repeats) <= min(min(repeats) + 1, max_epochs)
        target_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert target_error <= max(row.size for row in rows) / 2 + 0.5


def test_redistributes_excess_until_no_source_exceeds_cap(spark, either_scale):
    """Sources get weights 5, 2, 1, 5, 2 in code point order.

    The second source exceeds its cap only after the first one's excess is redistributed.
    """
    sizes = {"Z": [10], "a": [25, 25], "é": [10] * 64, "￮": [0], None: [3] * 100}
    plan = plan_mix(
        create_sized_documents(spark, sizes), round_robin_weights([5, 2, 1])
    ).collect()
    expected = {"Z": 30, "a": 150, "é": 820 / 3, "￮": 0, None: 1640 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert_targets_are_met(plan)


def test_unreachable_target_is_capped_at_max_epochs(spark):
    docs = create_sized_documents(spark, {"books": [4, 6], None: [5], "spam": [100]})
    plan = plan_mix(
        docs, named_weights({"books": 1, None: 9}), scale=2, max_epochs=4
    ).collect()
    assert sorted((row.size, row.taken) for row in plan) == [
        (4, 16),
        (5, 20),
        (6, 24),
        (100, 0),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(5)
    sizes = {
        "a": rng.choices(range(1, 10), k=6000),
        "b": rng.choices(range(1, 10), k=900),
    }
    docs = create_sized_documents(spark, sizes)
    weights = named_weights({"a": 3}, others=1)
    plan = sorted(plan_mix(docs, weights).collect())
    assert_targets_are_met(plan)
    assert sorted(plan_mix(docs.repartition(7), weights).collect()) == plan
    assert sorted(plan_mix(docs, weights, seed=1).collect()) != plan


def test_edge_case_rows_are_repeated_as_planned(spark, either_scale):
    rows = [
        (None, "a b", None, None),
        (1, None),
        (2, ""),
        (3, "c " * 200_000),
        (4, "d e f"),
    ]
    rows += [(5, "g", "en", "rare")] * 2
    docs = corpora.with_clashing_columns(corpora.create_documents(spark, rows))
    mixed_df = mix_sources(docs, round_robin_weights([1]))
    actual = mixed_df.collect()
    counts_by_id = Counter(row.doc_id for row in actual)
    assert mixed_df.columns == docs.columns
    assert counts_by_id.pop(4, 0) <= 1 and counts_by_id == {None: 3, 3: 1, 5: 6}
    corpora.assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            corpora.create_documents(spark, []), round_robin_weights([1])
        ).collect()
        == []
    )


def test_corpus_word_budget_is_fully_allocated_by_weight(spark):
    plan = queries.source_mix(spark, corpora.corpus_dir()).collect()
    sizes = {
        row["doc_id"]: len(corpora.split_words(row["text"]))
        for row in corpora.read_corpus_rows()
    }
    targets = dict(sorted((row.source, row.target) for row in plan))
    weights = ([5, 2, 1] * len(targets))[: len(targets)]
    assert {row.doc_id: row.size for row in plan} == sizes
    words_per_weight = sum(sizes.values()) / sum(weights)
    assert [*targets.values()] == pytest.approx(
        [weight * words_per_weight for weight in weights]
    )
    assert_targets_are_met(plan)
