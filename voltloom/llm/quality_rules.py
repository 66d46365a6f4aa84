"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Typical values vary: German words are long, and code is full of symbols. Each signal is therefore
summarized in a quantile sketch per language and source, and a document fails if it lies far outside
its group's quartiles. Unlike a fixed percentile cutoff, this rejects nothing from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from voltloom.functions.names import unique_column_name
from voltloom.llm.columns import has_words, let, text_or_empty, extract_words
from voltloom.llm.stages import materialize
from voltloom.operators.lookups import Lookup

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_NGRAM_SIZE = 8
# Identical n-grams match at these offsets, which are far enough apart to make chance matches rare.
_PREFILTER_OFFSETS = (0, 2, 5, 7)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
# Most text matches none of the three patterns above, so it is stripped once before counting them.
_PLAIN_TEXT_PATTERN = "[a-z ]+"
# Sketches are exact up to this many documents, with a rank error of about 0.1% beyond that.
_SKETCH_SIZE = 2048
_MERGE_TASKS = 64


@dataclass(frozen=True)
class QualityRule:
    """A rule that bounds the ratio of two counts.

    `least_spread` is a floor on the interquartile range (IQR). Without it, a source that rarely
    contains symbols would have every document with a symbol rejected.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def signal(self, counts: Column) -> Column:
        return try_divide(counts[self.count], counts[self.per])


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.025),
    QualityRule("capitals", "n_capitals", "word_chars", 0.05),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.075),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 4.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return `doc_id`, the text metrics, `base_failed`, `kept` and `broken_rules` for each row.

    The metrics are the counts from `compute_text_metrics`. A text fails the base check if it has
    fewer than 20 words (including null and empty texts), or if over 30% of its words are in
    repeated passages. It is kept if it passes that check and is within its group's inclusive
    bounds (see `thresholds`). A null `lang` or `source` is grouped like any other value. Duplicate
    rows are each counted and get the same result.
    """
    metrics = materialize(compute_text_metrics(docs), "quality-counts")
    counts = col("counts")
    bounds_lookup = Lookup.of(_fit_thresholds(metrics, rules, reach, min_docs))
    base_failed = _fails_base_check(counts)
    violations = _violated_rules(rules, counts, col("bounds"))
    return bounds_lookup.join(metrics, ["group"], "left", spread="doc_id").select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & (size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 4.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns.

    Texts are scanned twice, once to fit the thresholds and once to apply them, to avoid a shuffle.
    """
    group_col = unique_column_name(docs, "group")
    bounds_col = unique_column_name(docs, "bounds")
    metrics = compute_text_metrics(
        docs, any("n_repeat_words" in (rule.count, rule.per) for rule in rules)
    )
    bounds_lookup = Lookup.of(
        _fit_thresholds(metrics, rules, reach, min_docs).toDF(group_col, bounds_col)
    )

    def passes_checks(counts: Column) -> Column:
        return ~_fails_base_check(counts) & (
            size(_violated_rules(rules, counts, col(bounds_col))) == 0
        )

    joined = bounds_lookup.join(
        docs.withColumn(group_col, _group_key()), [group_col], "left", spread="doc_id"
    )
    return joined.where(let(_text_counts(with_repeats=True), passes_checks)).drop(
        group_col, bounds_col
    )


def compute_text_metrics(docs: DataFrame, with_repeats: bool = True) -> DataFrame:
    """Return each row's `doc_id`, `group` (language and source) and the `counts` the rules use.

    `n_lines` counts lines that contain a word, and `n_dup_lines` counts those that duplicate an
    earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs more than once in
    the text. It is the most expensive metric and can be skipped with `with_repeats=False`.
    """
    counts = _text_counts(with_repeats)
    return docs.select("doc_id", _group_key().alias("group"), counts.alias("counts"))


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute `n_docs` and a KLL sketch of each rule's signal per `group`, over texts with words.

    The result can be stored and unioned with sketches from later crawls before calling `thresholds`.
    """
    is_non_empty = col("counts.n_words") > 0

    def build_sketch(rule: QualityRule) -> Column:
        signal = when(is_non_empty, rule.signal(col("counts")))
        return kll_sketch_agg_double(signal, _SKETCH_SIZE).alias(rule.name)

    # A row filter would be pushed down below the projection, computing every text's counts twice.
    n_docs = count_if(is_non_empty).alias("n_docs")
    salt = (spark_partition_id() % _MERGE_TASKS).alias("salt")
    partial_sketches = metrics.groupBy("group", salt).agg(
        n_docs, *map(build_sketch, rules)
    )
    return _merge_sketches(partial_sketches.where(col("n_docs") > 0), rules, "group")


def thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 4.0,
    min_docs: int = 50,
) -> DataFrame:
    """Compute each rule's `bounds` per `group`, at `reach` times the IQR beyond the quartiles.

    Groups with fewer than `min_docs` documents fall back to the merged sketches for their
    language, or to those for the whole corpus if the language also has too few.
    """

    def tukey_fences(rule: QualityRule) -> Column:
        quartiles = kll_sketch_get_quantile_double(rule.name, lit([0.25, 0.75]))
        margin = reach * greatest(quartiles[1] - quartiles[0], lit(rule.least_spread))
        low = quartiles[0] - margin if rule.two_sided else lit(0.0)
        return struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            rule.name
        )

    def compute_bounds(min_count: int) -> Column:
        return when(col("n_docs") >= min_count, struct(*map(tukey_fences, rules)))

    language = struct("group.lang").alias("language")
    groups = _merge_sketches(sketches, rules, "group")
    groups = groups.select("group", language, compute_bounds(min_docs).alias("own"))
    languages = _merge_sketches(sketches, rules, language)
    languages = languages.select("language", compute_bounds(min_docs).alias("shared"))
    corpus_bounds = _merge_sketches(sketches, rules).select(compute_bounds(1)).scalar()
    effective_bounds = coalesce("own", "shared", corpus_bounds)
    return groups.join(languages, "language").select(
        "group", effective_bounds.alias("bounds")
    )


def _fit_thresholds(
    metrics: DataFrame, rules: Sequence[QualityRule], reach: float, min_docs: int
) -> DataFrame:
    sketches = materialize(sketch_signals(metrics, rules), "quality-sketches")
    return thresholds(sketches, rules, reach, min_docs)


def _fails_base_check(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _violated_rules(
    rules: Sequence[QualityRule], counts: Column, bounds: Column
) -> Column:
    def name_if_violated(rule: QualityRule) -> Column:
        rule_bounds = bounds[rule.name]
        return when(
            ~rule.signal(counts).between(rule_bounds["low"], rule_bounds["high"]),
            rule.name,
        )

    return array_compact(array(*map(name_if_violated, rules)))


def _group_key() -> Column:
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )


def _text_counts(with_repeats: bool) -> Column:
    text = text_or_empty()

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        special_chars = parts["rest"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(special_chars, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(special_chars, lit(_UPPERCASE_PATTERN)),
            "n_non_letters": regexp_count(special_chars, lit(_NON_LETTER_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        if with_repeats:
            counts["n_repeat_words"] = let(words, _count_repeated_words)
        return _counts_struct(**counts)

    parts = struct(
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), has_words).alias("lines"),
        regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("rest"),
    )
    return let(parts, compute_counts)


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _merge_sketches(
    sketches: DataFrame, rules: Sequence[QualityRule], *keys: Column | str
) -> DataFrame:
    merged = [
        kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name) for rule in rules
    ]
    return sketches.groupBy(*keys).agg(F.sum("n_docs").alias("n_docs"), *merged)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash prefilter skips the sort for most texts."""
    n_ngrams = size(words) - _NGRAM_SIZE + 1
    starts = sequence(lit(0), n_ngrams - 1)

    def ngram_words(
        start: Column, offsets: Sequence[int] = range(_NGRAM_SIZE)
    ) -> list[Column]:
        return [words[start + offset] for offset in offsets]

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_words(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def matches_neighbor(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, index + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, matches_neighbor)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + _NGRAM_SIZE
        return _counts_struct(
            total=acc["total"] + end - greatest(start, acc["end"]), end=end
        )

    hashes = transform(
        starts, lambda start: xxhash64(*ngram_words(start, _PREFILTER_OFFSETS))
    )
    duplicate_starts = let(
        sort_array(transform(starts, build_ngram)), find_duplicate_starts
    )
    n_covered = aggregate(
        duplicate_starts, _counts_struct(total=lit(0), end=lit(0)), accumulate_coverage
    )["total"]
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(n_covered)
    )
