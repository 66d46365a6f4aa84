"""Text encoding with the `tokenizers` package, minimizing calls to it without changing the output."""

import re
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from voltloom.llm.batches import ID_LIST_TYPE, WordCache, Words

_WHITESPACE_PROBE = " It's  two\twords,\nor 12 . "
_LATIN_LETTERS = [*filter(str.isalpha, map(chr, range(0x180)))]
_WORD_SUFFIXES = ["", *".,;:!?"]


class TextEncoder:
    """Encodes texts as token ids, appending `end_id` to each.

    `by_word` enables per-word caching and requires a tokenizer that discards whitespace.
    """

    def __init__(self, content: bytes, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._end = np.array(end_id, np.uint16 if max_id < 2**16 else np.uint32)
        text_ids, *word_ids = map(
            self._ids_of, [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        if by_word and text_ids != [*chain(*word_ids)]:
            raise ValueError(
                "this tokenizer encodes white space, so it cannot work by word"
            )
        self._cache = WordCache(partial(map, self._word_encoder())) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and a mask marking the first token of each text."""
        if self._cache is None:
            id_lists = pa.array([*map(self._ids_of, texts.to_pylist())], ID_LIST_TYPE)
        else:
            id_lists = self._cache.ids_of(Words.split(texts.cast(pa.string())))
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype(self._end.dtype), offsets[1:], self._end
        )
        start_mask = np.zeros(len(ids), bool)
        start_mask[offsets[:-1] + np.arange(len(texts))] = True
        return ids, start_mask

    def _word_encoder(self) -> Callable[[str], list[int]]:
        """Build a word encoder with a fast path that calls the tokenizer's model directly.

        The fast path covers alphabetic words with at most one trailing punctuation mark.
        Normalization and pre-tokenization cost twice as much as the model, and on such words they
        only normalize each letter and split off the punctuation. The tokenizer is probed to find
        the letters and punctuation marks for which this holds.
        """
        preprocess = self._model_inputs
        tokenize = self._tokenizer.model.tokenize
        char_map = {
            ord(letter): "".join(preprocess(letter)) for letter in _LATIN_LETTERS
        }
        probes = (f"{letter}a{letter}{letter}" for letter in _LATIN_LETTERS)
        safe_letters = "".join(
            word[0] for word in probes if preprocess(word) == [word.translate(char_map)]
        )
        suffix_ids = {
            suffix: self._ids_of(suffix)
            for suffix in _WORD_SUFFIXES
            if preprocess(f"a{suffix}") == ["a", *suffix]
        }
        if not safe_letters or len(suffix_ids) < 2:
            return self._ids_of
        match_simple_word = re.compile(
            f"([{safe_letters}]*)([{''.join(suffix_ids)}]?)"
        ).fullmatch

        def encode_word(word: str) -> list[int]:
            if (match := match_simple_word(word)) is None:
                return self._ids_of(word)
            stem, suffix = match.groups()
            return [
                token.id for token in tokenize(stem.translate(char_map))
            ] + suffix_ids[suffix]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._ids_of
            if any(match_simple_word(token.content) for token in added_tokens)
            else encode_word
        )

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids_of(self, text: str) -> list[int]:
        # Encode one text at a time, because batch encoding would start a thread on every core.
        return self._tokenizer.encode(text, add_special_tokens=False).ids
