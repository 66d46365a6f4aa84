"""Utilities for running NumPy and Arrow kernels over text batches with bounded memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from voltloom.llm.columns import valid_utf8_text

ID_LIST_TYPE = pa.list_(pa.int32())

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_WORD_BATCH_SIZE = 8192
_MAX_FILE_BYTES = 64 << 20


def apply_text_udf(kernel: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `kernel` to the `text` column as an Arrow UDF. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in split_into_chunks(texts):
                yield kernel(texts[chunk].cast(pa.string()))

    return arrow_udf(apply, return_type)(valid_utf8_text())


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Return slices that divide `texts` into chunks of a few megabytes each.

    Individual texts are never split, so a long text produces a larger chunk.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and each string's offset into it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        return cls.of(
            parts.values.filter(is_word),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return [values[start:stop] for start, stop in pairwise(self.offsets.tolist())]


class WordCache:
    """Tokenizes texts word by word, caching token ids so that only cache misses are encoded.

    `encode` receives uncached words in sorted order. When the cache exceeds its capacity, it
    evicts everything except the words from the latest call.
    """

    def __init__(
        self,
        encode: Callable[[Sequence[str]], Iterable[list[int]]],
        capacity: int = _CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, words: Words) -> pa.ListArray:
        cache_indices = self._rows_of(words.vocabulary)
        ids_by_word = self._ids.take(cache_indices[words.codes])
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = words.vocabulary, self._ids.take(cache_indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _rows_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any that are missing."""
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(vocabulary.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE)
        encoded = [pa.array([*self._encode(batch)], ID_LIST_TYPE) for batch in batches]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return cache_indices


class WorkerSingleton:
    """Broadcasts a file from the driver and lazily builds an object from it once per Python worker."""

    def __init__(self, spark: SparkSession, file: str, factory: Callable[[bytes], Any]):
        content = Path(file).read_bytes()
        if len(content) > _MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to send to every worker")
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"content": content})

    def get(self) -> Any:
        # Workers cache broadcast values across tasks, so an object stored in this dict is reused.
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
