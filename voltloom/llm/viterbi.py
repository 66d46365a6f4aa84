"""Viterbi subword segmentation that reuses computation across words with a common prefix."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

_PAIR_CACHE_SIZE = 1 << 17


class Segmenter:
    """Segments a word into the pieces that maximize the sum of their scores in `gains`.

    An out-of-vocabulary character becomes its own piece and scores `unknown_gain`. The `may_follow`
    predicate restricts which pieces can be adjacent; at the start of a word, the previous piece is
    the empty string.
    """

    def __init__(
        self,
        gains: Mapping[str, float],
        unknown_gain: float,
        may_follow: Callable[[str, str], bool] = lambda prev_piece, piece: True,
    ):
        self._gains = gains
        self._unknown_gain = unknown_gain
        self._may_follow = may_follow
        self._prefixes = {
            piece[:end] for piece in gains for end in range(1, len(piece) + 1)
        }

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word.

        Sorted order is a depth-first traversal of the words' trie. The stack has one entry per
        character of the current word: the best score up to that position, the last piece on that
        path, and the earliest start of a piece that could still match. Each word backtracks only
        to its longest common prefix with the previous word.
        """
        get_gain = self._gains.get
        prefixes = self._prefixes
        may_follow = self._may_follow
        stack, prev_word = [(0.0, "", 0)], ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            min_start = stack[-1][2]
            for end in range(prefix_len + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                best_score, best_piece = -math.inf, ""
                for start in range(min_start, end):
                    piece = word[start:end]
                    gain = get_gain(
                        piece, self._unknown_gain if start == end - 1 else None
                    )
                    if gain is not None:
                        score, prev_piece, _ = stack[start]
                        if score + gain > best_score and may_follow(prev_piece, piece):
                            best_score, best_piece = score + gain, piece
                stack.append((best_score, best_piece, min_start))

            pieces, end = [], len(word)
            while end:
                pieces.append(stack[end][1])
                end -= len(pieces[-1])
            yield pieces[::-1]
            prev_word = word


def build_bpe_segmenter(priorities: Mapping[str, float]) -> Segmenter:
    """Build a segmenter for a BPE model, whose scores are merge priorities, not probabilities.

    BPE produces a sequence of pieces if and only if it also produces each adjacent pair from that
    pair's own characters. Every piece therefore scores zero and only such pairs are allowed, so
    the only valid path is the BPE segmentation.
    """

    @lru_cache(_PAIR_CACHE_SIZE)
    def trace_merges(piece: str) -> list[tuple[float, str, str]]:
        """Return the priority of each merge in a piece and the first and last symbols before it."""
        symbols, steps = [*piece], []
        while True:
            pair_priorities = [
                priorities.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            max_priority = max(pair_priorities, default=-math.inf)
            steps.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -math.inf:
                return steps
            i = pair_priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_pair(prev_piece: str, piece: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes precedence."""
        right_steps = trace_merges(piece)
        is_reachable = right_steps[-1][1] == piece
        if not (is_reachable and prev_piece):
            return is_reachable
        left_steps, i, j = trace_merges(prev_piece), 0, 0
        while True:
            (left_priority, _, tail), (right_priority, head, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_priority = priorities.get(tail + head, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    return Segmenter(dict.fromkeys(priorities, 0.0), 0.0, is_valid_pair)
