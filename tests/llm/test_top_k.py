import math
import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.top_k import top_inner_products


def create_vectors(spark, rows, element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return corpora.with_clashing_columns(spark.createDataFrame(table))


def test_tiled_search_with_ties_matches_brute_force(spark):
    rng = random.Random(6)
    rows = [(i - 50, [rng.randint(-2, 2) for _ in range(4)]) for i in range(400)]
    expected = []
    for query_id, query in rows[::9]:
        ranked = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:7], 1)
        ]
    result_df = top_inner_products(
        create_vectors(spark, rows[::9]),
        create_vectors(spark, rows),
        7,
        True,
        block_rows=16,
        shard_rows=12,
    )
    assert sorted(result_df.collect()) == expected


def test_drops_invalid_vectors_pads_short_ones_and_deduplicates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    corpus_df = create_vectors(spark, valid_rows + invalid_rows, pa.float32())
    query_df = create_vectors(spark, valid_rows[:1] + invalid_rows, pa.float32())
    result_df = top_inner_products(query_df, corpus_df, 10, shard_rows=1)
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 5),
        (1, 2, 2, 0.5),
        (1, 3, 3, 0),
        (1, 4, 4, -1),
    ]


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_on_overflow(
    spark,
):
    corpus_df = create_vectors(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**62)])]
    )
    result_df = top_inner_products(
        create_vectors(spark, [(0, [2**30, 1])]), corpus_df, 3
    )
    expected = [(3, 2**63 - 1), (2, 2**60 + 1), (1, 2**60)]
    assert [row[2:] for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize(("n_queries", "n_rows"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidate_pairs(spark, n_queries, n_rows):
    input_dfs = (
        create_vectors(spark, [(1, [1])] * count) for count in (n_queries, n_rows)
    )
    assert top_inner_products(*input_dfs, k=3, skip_own_id=True).collect() == []


def test_nearest_vectors_match_reference_sql(spark):
    result_df = queries.nearest_vectors(spark, corpora.corpus_dir())
    assert_same_rows(result_df, corpora.run_corpus_sql("nearest_vectors"))
