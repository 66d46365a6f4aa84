"""SentencePiece encoding and decoding for unigram and BPE models.

Pieces never span word boundaries, so each task segments only the distinct words in its texts,
using the shared-prefix Viterbi in `viterbi.py`, and concatenates their ids to encode each text.
Words are also split wherever no vocabulary piece could span the boundary, such as before most
punctuation, which greatly reduces the number of distinct words. The `sentencepiece` package
provides the vocabulary and text normalization.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from voltloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    Words,
    get_string_buffers,
    lengths_to_offsets,
    apply_text_udf,
)
from voltloom.llm.viterbi import Segmenter, build_bpe_segmenter

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Protobuf field numbers and enum values used in the model file.
_PIECE_FIELD, _TRAINER_FIELD, _TYPE_FIELD = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `piece_ids` and a `lossless` flag indicating whether they decode to the original text.

    The ids match those from `sentencepiece`, without BOS and EOS tokens. Ties between equally likely
    paths go to the one with the longer last piece. Encoding is lossy if normalization changes the
    text, the model lacks a character, or the text contains "▁", which decodes as a space.

    Null and empty texts produce no ids and are lossless. Each row is encoded independently,
    regardless of its id. Existing columns with the same names are overwritten.
    """
    model = WorkerSingleton(docs.sparkSession, model_path, SentencePieceModel)

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.get().encode(texts)
        is_lossless = pc.equal(model.get().decode(ids), texts)
        return pa.StructArray.from_arrays([ids, is_lossless], ["piece_ids", "lossless"])

    encoded = apply_text_udf(encode, "piece_ids array<int>, lossless boolean")
    return docs.withColumns({name: encoded[name] for name in ("piece_ids", "lossless")})


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into a `text` column, overwriting any existing one.

    Null or empty id arrays decode to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids are treated as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    model = WorkerSingleton(df.sparkSession, model_path, SentencePieceModel)

    def decode(ids: pa.Array) -> pa.Array:
        return model.get().decode(ids)

    return df.withColumn("text", arrow_udf(decode, "string")("piece_ids"))


class SentencePieceModel:
    """A per-worker model instance with a cache of segmented words."""

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        model_type, piece_types = _parse_model_types(content)
        pieces = processor.id_to_piece([*range(len(piece_types))])
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        if model_type not in (_UNIGRAM, _BPE) or {*piece_types} - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces can be used"
            )
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._ids):
            raise ValueError("the model has pieces that span several words")

        piece_bytes = [*map(_piece_to_bytes, pieces, piece_types)]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._byte_ids = {
            piece_bytes[piece_id][0]: piece_id
            for piece_id, kind in enumerate(piece_types)
            if kind == _BYTE
        }
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self._has_added_mark = np.array(
            [adds_dummy_prefix and piece[0] == _SPACE_MARKER for piece in pieces]
        )

        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        if model_type == _BPE:
            self._segmenter = build_bpe_segmenter(scores)
        else:
            self._segmenter = Segmenter(scores, min(scores.values()) - _UNKNOWN_PENALTY)
        self._borders = _borders(self._ids, spells_unknowns=bool(self._byte_ids))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = map(self._library.normalize, texts.cast(pa.binary()).to_pylist())
        return self._cache.ids_of(
            _split_at_markers(pa.array([*normalized], pa.binary()), self._borders)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._library.unk_id(),
        )
        data, piece_offsets = get_string_buffers(self._spellings.take(flat_ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        first_pieces = np.searchsorted(piece_offsets, text_offsets, side="right") - 1
        texts = []
        for (start, stop), first_piece in zip(
            pairwise(text_offsets.tolist()), first_pieces
        ):
            prefix_len = int(
                start < stop and self._has_added_mark[flat_ids[first_piece]]
            )
            texts.append(
                data[start + prefix_len : stop].tobytes().decode(errors="replace")
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: Sequence[str]) -> Iterator[list[int]]:
        for pieces in self._segmenter.segment(words):
            ids = [*map(self._ids.get, pieces)]
            yield self._with_fallbacks(pieces) if None in ids else ids

    def _with_fallbacks(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids, using byte fallback or one unknown id per run of unknown characters."""
        ids, unk_id = [], self._library.unk_id()
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids


def _borders(pieces: Iterable[str], spells_unknowns: bool) -> np.ndarray:
    """Build a lookup table of byte pairs that form a character boundary no token can span.

    Without byte fallback (`spells_unknowns`), adjacent unknown characters share a single id.
    """
    piece_bytes = [piece.encode() for piece in pieces]
    is_boundary = np.full((256, 256), spells_unknowns)
    known_bytes = [encoded[0] for encoded in piece_bytes if len(encoded) == 1]
    is_boundary[known_bytes, :] = is_boundary[:, known_bytes] = True
    is_boundary[:, _CONTINUATION_BYTES] = False
    for pair in {pair for encoded in piece_bytes for pair in pairwise(encoded)}:
        is_boundary[pair] = False
    return is_boundary


def _split_at_markers(normalized: pa.Array, boundaries: np.ndarray) -> Words:
    """Split normalized texts before each run of space markers and at the byte pair `boundaries`."""
    data, text_offsets = get_string_buffers(normalized)
    first, second, third = _SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = boundaries[data[:-1], data[1:]]
    is_start[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = is_start[
        text_offsets
    ] = True
    word_offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return Words.of(words, np.searchsorted(word_offsets, text_offsets))


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return (
        {_CONTROL: "", _UNKNOWN: _UNKNOWN_TEXT}
        .get(kind, piece.replace(_SPACE_MARKER, " "))
        .encode()
    )


def _parse_model_types(model: bytes) -> tuple[int, list[int]]:
    """Parse the model type and the type of each piece, which `sentencepiece` does not expose."""
    model_type, piece_types = _UNIGRAM, []
    for field_number, message in _iter_protobuf_fields(model):
        if field_number == _PIECE_FIELD:
            piece_types.append(
                dict(_iter_protobuf_fields(message)).get(_TYPE_FIELD, _NORMAL)
            )
        elif field_number == _TRAINER_FIELD:
            model_type = dict(_iter_protobuf_fields(message)).get(
                _TYPE_FIELD, model_type
            )
    return model_type, piece_types


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | ((byte & 127) << shift), shift + 7
            if byte < 128:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
