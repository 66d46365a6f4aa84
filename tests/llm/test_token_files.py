import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.batches import resolve_tokenizer_path
from voltloom.llm.encoder import TextEncoder
from voltloom.llm.token_files import (
    open_shard,
    read_token_files,
    get_sequence,
    write_token_files,
)
from voltloom.session import temporarily

BY_WORD = resolve_tokenizer_path(queries.WORD_TOKENIZER)
BY_BYTE = resolve_tokenizer_path("byte_bpe_50k.json")
MULTI_SHARD_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


def compute_expected_documents(rows, tokenizer_path: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    expected = []
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = [*encoding.ids, end_id]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    return expected


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(
        Path(BY_WORD).read_bytes(), end_id=1, by_word=True
    ), Tokenizer.from_file(BY_WORD)


@settings(max_examples=1000, deadline=None)
@given(st.text(st.sampled_from("   .,'!ast") | st.characters(max_codepoint=0x3FF)))
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    word_encoder, reference_tokenizer = encoders
    ids, _ = word_encoder.encode(pa.array([text]))
    assert ids.tolist() == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


def test_all_latin_character_pairs_match_reference_tokenizer(encoders):
    word_encoder, reference_tokenizer = encoders
    characters = [*map(chr, range(0x20, 0x180))]
    text = " ".join(
        f"{first}{second}," for first in characters for second in characters
    )
    ids, _ = word_encoder.encode(pa.array([text]))
    assert (
        ids[:-1].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "file, end_id", [(BY_WORD, 1), (BY_BYTE, 70_000)], ids=["word", "byte"]
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, file, end_id
):
    rng = random.Random(19)
    texts = [
        None,
        "",
        ' "" \t',
        "It'S ΟΔΟΣ é ́x y\x1fz",
        "a<|endoftext|> <|ENDOFTEXT|>",
    ]
    texts += [
        corpora.generate_prose(rng, 100_000),
        *(corpora.generate_prose(rng, n) for n in range(40)),
    ]
    rows = [(-7, "twice"), (-7, "twice"), *enumerate(texts), (None, "no id")]
    docs = corpora.with_clashing_columns(
        corpora.create_documents(spark, rng.sample(rows, len(rows)))
    )
    output_dir = str(tmp_path / "token files")
    with temporarily(spark, MULTI_SHARD_CONF):
        manifest = write_token_files(
            docs, output_dir, file, end_id, 16, by_word=file == BY_WORD
        )
    actual = read_token_files(spark, output_dir, with_ids=True).collect()
    assert manifest.count() > 4
    assert sorted(actual, key=lambda row: row.start) == compute_expected_documents(
        rows, file, end_id
    )


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "7L AS doc_id", "'once more' AS text"
    )
    with temporarily(spark, MULTI_SHARD_CONF):
        manifest = write_token_files(duplicates_df, str(tmp_path), BY_WORD, 1, 16)
    actual = sorted(read_token_files(spark, str(tmp_path), with_ids=True).collect())
    assert manifest.count() > 4
    assert actual == compute_expected_documents([(7, "once more")] * 800, BY_WORD, 1)


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    rows = [(1, "one two three"), (2, "four five")]
    write_token_files(
        corpora.create_documents(spark, rows),
        str(tmp_path),
        BY_WORD,
        1,
        sequence_length=3,
    )
    expected_tokens = [
        token
        for *_, ids in compute_expected_documents(rows, BY_WORD, 1)
        for token in ids
    ]
    allocated_before = pa.total_allocated_bytes()
    shard = open_shard(str(tmp_path / "shard-00000.arrows"))
    (middle, _), (last, mask) = get_sequence(shard, 1), get_sequence(shard, 2)
    assert pa.total_allocated_bytes() <= allocated_before and not last.flags.owndata
    assert shard.schema.field("input_ids").type == pa.list_(pa.uint16(), 3)
    assert [*middle, *last] == [*expected_tokens[3:], 0, 0] and mask.to_pylist() == [
        True,
        False,
        False,
    ]
    assert shard["doc_ids"].to_pylist() == [[1], [2], []]
    assert shard["document_start"][1].as_py() == [False, True, False]


def test_empty_input_writes_no_shards_and_overwrite_fails(spark, tmp_path):
    empty_df = corpora.create_documents(spark, [])
    assert write_token_files(empty_df, str(tmp_path), BY_WORD, 1).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(empty_df, str(tmp_path), BY_WORD, 1)


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    with pytest.raises(Exception, match="cannot work by word"):
        write_token_files(
            corpora.create_documents(spark, [(1, "a")]),
            str(tmp_path),
            BY_BYTE,
            1,
            8,
            True,
        )


def test_stored_corpus_tokens_match_reference_tokenizer(spark):
    rows = sorted((row["doc_id"], row["text"]) for row in corpora.read_corpus_rows())
    actual = sorted(queries.stored_tokens(spark, corpora.corpus_dir()).collect())
    assert actual == [row[:4] for row in compute_expected_documents(rows, BY_WORD, 1)]
