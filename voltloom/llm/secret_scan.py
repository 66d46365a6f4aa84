"""Secret detection using known patterns and randomness tests on long tokens.

Generated keys are random, while long words, paths and identifiers are not. Every long token is
tested and discarded if the null hypothesis of randomness is rejected. Rejections use a corpus-wide
Benjamini-Hochberg procedure, which bounds the expected fraction of real keys among the discarded
tokens. The procedure is stratified by encoding and length bucket, because the tests have less
power on short tokens. All remaining tokens are reported.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, map_from_arrays, struct, transform

from voltloom.llm.batches import apply_text_udf
from voltloom.llm.randomness import infer_encoding, randomness_p_value
from voltloom.llm.stages import materialize

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# The regex for each kind and the minimum length of its `secret` capture group.
_SECRET_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
    "random": (r"(?P<secret>[A-Za-z0-9+/_-]{20,})={0,2}", 20),
}
# P-values are rounded up to a fixed set of levels so that they can be aggregated into a histogram.
# Level n corresponds to a p-value of 2 ** (-n / 4).
_LEVELS_PER_HALVING = 4
_MAX_LEVEL = 200
_MATCHES_SCHEMA = "array<struct<start:long,kind:int,end:long,stratum:string,level:int>>"


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, each with `kind`, `start` and `end`.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    kind in `KINDS` order. Spans of the same kind never overlap, but one key can match several
    kinds. An `assign` span covers both the name and the value.

    Null or empty text has no spans. Rows are scanned independently, regardless of id, and every
    occurrence of a token counts toward the corpus-wide cutoffs. Identical tokens are always
    classified the same way.
    """
    matches_df = docs.select(
        "doc_id", apply_text_udf(_find_batch_matches, _MATCHES_SCHEMA).alias("matches")
    )
    matches_df = materialize(matches_df, "secret-matches")
    tested_df = matches_df.select(inline("matches")).where(col("stratum").isNotNull())
    counts = defaultdict(dict)
    # Safe to collect: at most one row per encoding, power-of-two length bucket and level.
    for stratum, level, count in (
        tested_df.groupBy("stratum", "level").count().collect()
    ):
        counts[stratum][level] = count
    cutoffs = [
        find_rejection_level(levels, false_discovery_rate) for levels in counts.values()
    ]
    cutoff_map = map_from_arrays(
        lit([*counts]).cast("array<string>"), lit(cutoffs).cast("array<int>")
    )

    def is_secret(match: Column) -> Column:
        return match["stratum"].isNull() | (
            match["level"] < cutoff_map[match["stratum"]]
        )

    def to_span(match: Column) -> Column:
        kind = lit([*KINDS])[match["kind"]].alias("kind")
        return struct(kind, match["start"].alias("start"), match["end"].alias("end"))

    return matches_df.select(
        "doc_id", transform(F.filter("matches", is_secret), to_span).alias("spans")
    )


def find_rejection_level(
    level_counts: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the lowest level rejected by the Benjamini-Hochberg procedure."""
    total = tail_count = sum(level_counts.values())
    for level in sorted(level_counts):
        if (
            2 ** (-level / _LEVELS_PER_HALVING)
            <= false_discovery_rate * tail_count / total
        ):
            return level
        tail_count -= level_counts[level]
    return _MAX_LEVEL + 1


def _find_batch_matches(texts: pa.Array) -> pa.Array:
    row_matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in _SECRET_PATTERNS.items():
        # Prefilter with Arrow, which is much faster than `re` but does not return match offsets.
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        for index, text in zip(indices.to_pylist(), texts.take(indices).to_pylist()):
            row_matches[index] += _iter_matches(kind, text)
    fields = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
    fields += [("stratum", pa.string()), ("level", pa.int32())]
    return pa.array(
        [sorted(matches) for matches in row_matches], pa.list_(pa.struct(fields))
    )


def _iter_matches(kind: str, text: str) -> Iterator[tuple]:
    pattern, min_length = _SECRET_PATTERNS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        if len(match["secret"]) >= min_length:
            test_result = (
                _score_token(match["secret"]) if kind == "random" else (None, None)
            )
            yield match.start(), KINDS.index(kind), match.end(), *test_result


def _score_token(token: str) -> tuple[str, int]:
    """Return the token's stratum and p-value level."""
    encoding = infer_encoding(token)
    p_value = randomness_p_value(token, encoding)
    level = -_LEVELS_PER_HALVING * math.log2(p_value) if p_value else math.inf
    return f"{encoding}/{len(token).bit_length()}", int(min(level, _MAX_LEVEL))
