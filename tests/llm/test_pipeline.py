import random
from collections import Counter

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import corpora
from voltloom.llm.batches import resolve_tokenizer_path
from voltloom.llm.queries import PIECE_MODEL
from voltloom.llm.stages import materialize

FOOTER = "Subscribe to our letter for more of the same."


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(20)
    return {
        doc_id: corpora.generate_prose(rng, 300, line_words=100) for doc_id in range(60)
    }


@pytest.fixture(scope="module")
def docs(spark, clean):
    """Return clean documents with a shared footer, plus rows (IDs 100+) for the stages to drop."""
    rows = [
        (n, f"{text}\n{FOOTER}", "en", "big" if n < 54 else None)
        for n, text in clean.items()
    ]
    near_duplicate = "\n".join(f"{line} again" for line in clean[2].split("\n"))
    rows += [(100, None, None, None), (101, ""), (102, clean[1].replace(" ", "### "))]
    rows += [
        (103, rows[1][1]),
        (104, clean[3].replace(".", "!")),
        (105, near_duplicate),
        rows[4],
    ]
    return corpora.create_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, docs, clean):
    docs = corpora.with_clashing_columns(docs)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(docs.collect())
        corpora.assert_clashing_columns_preserved(stage_outputs[-1])
    extra_ids = [
        Counter(row.doc_id for row in rows) - Counter([*clean])
        for rows in stage_outputs
    ]
    assert [sorted(ids) for ids in extra_ids[:3]] == [[4, 103, 104, 105], [4, 105], []]
    assert len(stage_outputs[2]) == len(clean) and set(extra_ids[3]) == set(
        range(54, 60)
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert corpus_pipeline.tokenize(spark, docs, "").count() == len(stage_outputs[3])


def test_end_to_end_output_decodes_to_clean_texts(spark, docs, clean, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = clean | {0: f"{clean[0]}\n{FOOTER}"}
    for row in actual:
        assert row.lossless and tokenizer.decode(row.piece_ids) == expected[row.doc_id]
    assert Counter(row.source for row in actual) == {"big": 43, None: 17}


def test_empty_input_returns_no_rows(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
