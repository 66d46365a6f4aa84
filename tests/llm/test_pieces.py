import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.batches import WordCache, Words, resolve_tokenizer_path
from voltloom.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from voltloom.llm.viterbi import Segmenter

MODEL_FILE = resolve_tokenizer_path(queries.PIECE_MODEL)
UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(Path(MODEL_FILE).read_bytes())


def build_test_model(algorithm: int, scores: dict[str, float]) -> bytes:
    """Build a serialized SentencePiece model protobuf with a synthetic vocabulary."""

    def pack_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def pack_piece(text: str, score: float, piece_type: int) -> bytes:
        return pack_field(
            1,
            pack_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    pieces = [
        pack_piece("<unk>", 0, 2),
        *(pack_piece(text, score, 1) for text, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + pack_field(2, bytes([24, algorithm]))
        + pack_field(3, pack_field(1, b"identity"))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\r▁-=.aeinrsté梦😀") | st.characters(codec="utf-8"))
    )
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [*map(library.encode, texts)]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(10))
def test_random_vocabularies_with_tied_scores_match_sentencepiece(algorithm, seed):
    rng = random.Random(seed)
    subwords = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = [*"▁abc", *(rng.choice(["", "", "▁"]) + text for text in subwords)]
    model_proto = build_test_model(
        algorithm, {piece: -rng.randint(1, 12) for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbcc ?", k=rng.randint(0, 40))) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        SentencePieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_splits_words_at_boundaries_no_piece_or_unknown_run_spans(
    algorithm, monkeypatch
):
    original_segment = Segmenter.segment
    segmented_words = []

    def spy_segment(segmenter, words):
        segmented_words.extend(words)
        return original_segment(segmenter, words)

    monkeypatch.setattr(Segmenter, "segment", spy_segment)
    model_proto = build_test_model(
        algorithm, dict.fromkeys([*"▁aé.,", "▁a", "aé", ".."], -1)
    )
    texts = ["aé aé, aé.", "", "aé... a?梦?a"]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        SentencePieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected
    )
    assert segmented_words == [",", ".", "...", "?梦?", "a", "▁a", "▁aé"]


def test_rejects_model_with_multi_word_pieces():
    with pytest.raises(ValueError, match="several words"):
        SentencePieceModel(build_test_model(UNIGRAM, {"a": -1, "a▁a": -1}))


def test_segmenter_processes_common_prefix_once():
    checked_pieces = []
    segmenter = Segmenter(
        {}, -1, lambda previous, piece: not checked_pieces.append(piece)
    )
    assert [*segmenter.segment(["abc", "abcd", "abe"])] == [
        [*"abc"],
        [*"abcd"],
        [*"abe"],
    ]
    assert checked_pieces == [*"abcde"]


@pytest.mark.parametrize(("capacity", "encoded"), [(1000, "a bb c"), (0, "a bb c bb")])
def test_cache_reencodes_words_only_after_eviction(capacity, encoded):
    cache_misses = []

    def fake_encode(words):
        cache_misses.extend(words)
        return [[len(word)] * len(word) for word in words]

    cache = WordCache(fake_encode, capacity)
    batches = (["bb a", "", "a"], ["c a"], ["bb c"])
    actual = [
        cache.ids_of(Words.split(pa.array(texts))).to_pylist() for texts in batches
    ]
    assert (
        actual == [[[2, 2, 1], [], [1]], [[1, 1]], [[2, 2, 1]]]
        and cache_misses == encoded.split()
    )


def test_edge_case_rows_round_trip(spark, library):
    rng = random.Random(18)
    texts = [None, "", "  two  spaces ", "<s>\x00", "a▁b"]
    texts += ["ab" * 50_000, corpora.generate_prose(rng, 800_000)]
    rows = [*enumerate(texts), (None, "no id"), (2, texts[2])]
    docs = corpora.with_clashing_columns(corpora.create_documents(spark, rows))
    encoded_df = encode_pieces(docs, MODEL_FILE)
    actual = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), MODEL_FILE
    ).toArrow()
    assert len(actual) == len(rows)
    for row in actual.to_pylist():
        original = row["original"] or ""
        assert row["piece_ids"] == library.encode(original)
        assert row["text"] == original.replace("▁", " ")
        assert row["lossless"] == ("▁" not in original)
    corpora.assert_clashing_columns_preserved(
        actual.select(corpora.CLASHING_COLUMNS).to_pylist()
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library):
    # The 0xFF byte makes this string invalid UTF-8 on purpose.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    (ids,) = encode_pieces(invalid_df, MODEL_FILE).select("piece_ids").first()
    assert ids == library.encode("a\ufffdb")


def test_decodes_null_special_and_out_of_range_ids(spark, library):
    word_ids = library.encode("word")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *word_ids, 2], "word"),
        ([3 + 0xE2], "�"),
        ([3 + 32], " "),
    ]
    cases += [
        ([*word_ids, unknown_id], "word ⁇ ") for unknown_id in (None, -1, 0, 32_000)
    ]
    df = spark.createDataFrame(cases, "piece_ids array<int>, expected string")
    assert all(
        row.text == row.expected for row in decode_pieces(df, MODEL_FILE).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(corpora.create_documents(spark, []), MODEL_FILE).collect() == []
    )


def test_corpus_encoding_matches_sentencepiece(spark, library):
    actual_by_id = {
        r.doc_id: r
        for r in queries.document_pieces(spark, corpora.corpus_dir()).collect()
    }
    for row in corpora.read_corpus_rows():
        ids = library.encode(row["text"])
        assert actual_by_id[row["doc_id"]][1:] == (len(ids), ids, True)
