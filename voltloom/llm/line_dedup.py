"""Removing lines that repeat an earlier line up to a few edits, in built-in functions only.

Two lines within k edits become equal once at most k characters are deleted from each. So every
line emits those variants as hashed keys, and equal keys are joined and verified. Three steps keep
that affordable without losing a match:

- Equal lines, whose variant has no deletion, are reduced to the earliest first.
- For one edit, whole blocks are deleted before single characters are. Two such lines are equal
  without the block that holds the edit, so variants are needed only inside blocks whose
  surroundings another line shares. Most lines have none.
- Lines that reach a variant by deleting at the same places are interchangeable as partners. Only
  the earliest of them is joined, so a group of similar lines never turns into all its pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    md5,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from voltloom.functions.names import unique_column_name
from voltloom.llm.columns import document_key, has_words, let, text_or_empty
from voltloom.llm.stages import hint_shuffle_join, self_contained, materialize, summary

# A half line is cut up to four times into up to 32 blocks, until they are this short.
_BLOCK_CHARS = 16
_MAX_BLOCKS = 32
_BLOCK_SPLIT_FACTOR = 4


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, report_as: str | None = None
) -> DataFrame:
    """The documents without the lines that are within `max_edits` edits of an earlier line.

    Lines end at a line feed and are ordered by `doc_id`, null first, then by position. An edit
    inserts, deletes or replaces one character. A removed line still counts as an earlier one, and
    lines without a word always stay. Above one edit, a line of n characters costs about
    n**max_edits keys, which suits short lines only. `report_as` names a column to add, with the
    positions of the removed lines from 0.

    Every row is returned: a null text stays null, and one that loses all lines becomes empty. Rows
    equal in `doc_id` and text are one document and come out alike. Different texts under one id
    are ordered by their hash.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    key = unique_column_name(docs, "document")
    gone = unique_column_name(docs, "removed")
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    removed = _repeated_lines(texts, max_edits).toDF(key, gone)

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), gone)
        return array_join(transform(kept, lambda position: lines[position]), "\n")

    shortened = when(
        col(gone).isNotNull(), let(split(text_or_empty(), "\n"), remaining)
    )
    changes = {"text": coalesce(shortened, "text")}
    if report_as is not None:
        changes[report_as] = coalesce(gone, array())
    joined = docs.withColumn(key, document_key()).join(
        hint_shuffle_join(removed), key, "left"
    )
    return joined.withColumns(changes).drop(*{key, gone} - {report_as})


@self_contained
def _repeated_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """The positions of the lines to remove, for each `document` that has any."""
    line = col("line")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    prints = lines.where(has_words(line)).select(
        _line_position(),
        unhex(md5(line)).alias("digest"),
        array(*(half["context"] for half in _half_blocks(line))).alias("halves"),
    )
    prints = materialize(prints, "line-prints")
    firsts = prints.groupBy("digest").agg(
        F.min("place").alias("place"),
        F.first("halves").alias("halves"),
        count("*").alias("uses"),
    )
    firsts = materialize(firsts, "first-lines")

    originals = firsts.where(col("uses") > 1).select(
        "digest", col("place").alias("first")
    )
    copies = prints.join(originals, "digest").where(col("place") > col("first"))
    repeats = copies.select("place")
    if max_edits == 1:
        repeats = repeats.union(
            _find_near_duplicate_spans(_find_candidate_blocks(texts, firsts), max_edits)
        )
    elif max_edits > 1:
        whole = lines.select(
            _line_position(), lit(0).alias("context"), line.alias("span")
        )
        distinct = whole.join(firsts, "place", "left_semi")
        repeats = repeats.union(_find_near_duplicate_spans(distinct, max_edits))
    positions = sort_array(collect_set("place.line_no"))
    return repeats.groupBy("place.document").agg(positions.alias("positions"))


def _find_near_duplicate_spans(spans: DataFrame, max_edits: int) -> DataFrame:
    """The `place` of each `span` within the bound of an earlier one of the same `context`."""
    variants = materialize(spans, "line-spans").withColumns(
        {"variant": col("span"), "gaps": array().cast("array<int>")}
    )
    for done in range(max_edits):
        variants = _expand_deletion_variants(variants, done)
    keyed = variants.select(
        "place", "span", "gaps", xxhash64("context", "variant").alias("key")
    )

    earliest = keyed.groupBy("key", "gaps").agg(
        F.min(struct("place", "span")).alias("other")
    )
    partners = earliest.select(col("key").alias("other_key"), "other")
    is_close = levenshtein("span", "other.span", max_edits) >= 0
    matches = (col("key") == col("other_key")) & (col("other.place") < col("place"))
    return keyed.join(partners, matches & is_close, "left_semi").select("place")


def _expand_deletion_variants(variants: DataFrame, done: int) -> DataFrame:
    """Keep every variant, and extend those with `done` deletions by one at or after their last."""
    variant = col("variant")
    gaps = col("gaps")
    at = col("at")
    first = zeroifnull(array_max(gaps))
    last = length(variant) - 1
    choices = when((size(gaps) == done) & (first <= last), sequence(first, last))
    or_none = array_append(coalesce(choices, array()), lit(-1))
    shorter = concat(substring(variant, lit(1), at), substr(variant, at + 2))
    return variants.withColumn("at", explode(or_none)).withColumns(
        {
            "variant": when(at < 0, variant).otherwise(shorter),
            "gaps": when(at < 0, gaps).otherwise(array_append(gaps, at)),
        }
    )


def _find_candidate_blocks(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """The short blocks of distinct lines outside which some other line is the same.

    Halves are compared by their hashes alone, and only the lines that pass are read again.
    """
    halves = firsts.select("place", posexplode("halves").alias("half", "context"))
    suspects = _filter_shared_contexts(
        halves.withColumn("extra", shiftright("half", 1))
    )
    wanted = suspects.groupBy("place.document").agg(
        collect_list(struct("place.line_no", "half")).alias("wanted")
    )

    def picked(lines: Column) -> Column:
        return transform(
            "wanted", lambda one: one.withField("line", lines[one["line_no"]])
        )

    found = texts.join(
        hint_shuffle_join(materialize(wanted, "suspect-lines")), "document"
    )
    lines = found.select("document", inline(let(split("text", "\n"), picked)))
    half = array(*_half_blocks(col("line")))[col("half")]
    blocks = lines.select(_line_position(), inline(array(half)))
    for _ in range(_BLOCK_SPLIT_FACTOR):
        blocks = _cut(blocks)
    return _filter_shared_contexts(materialize(blocks, "line-blocks"))


def _filter_shared_contexts(blocks: DataFrame) -> DataFrame:
    """The blocks whose context occurs twice, at least once in the shorter line of a pair."""
    uses = summary(
        blocks, "context", [count("*").alias("uses"), F.min("extra").alias("least")]
    )
    useful = uses.where((col("uses") > 1) & (col("least") == 0))
    return blocks.join(useful, "context", "left_semi")


def _half_blocks(line: Column) -> list[Column]:
    """Both halves of a line as the shorter one of a pair, then both with one `extra` character."""
    return [
        _block_struct(length(line) - extra, line, lit(extra), lit(half), lit(2))
        for extra in (0, 1)
        for half in (0, 1)
    ]


def _cut(blocks: DataFrame) -> DataFrame:
    span, extra = col("span"), col("extra")
    needed = ceil((length(span) - extra) / _BLOCK_CHARS).cast("int")
    counted = blocks.withColumn(
        "parts", least(greatest(needed, lit(1)), lit(_MAX_BLOCKS))
    )
    numbered = counted.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    block = _block_struct(col("context"), span, extra, col("part"), col("parts"))
    return numbered.select("place", inline(array(block)))


def _block_struct(
    context: Column, span: Column, extra: Column, part: Column, parts: Column
) -> Column:
    """One of a span's equal parts, and a hash of everything around it.

    A span with an `extra` character is cut like one without, and each block is that much longer.
    """
    width = (length(span) - extra).cast("long")
    start, stop = ((width * edge / parts).cast("int") for edge in (part, part + 1))
    before = substring(span, lit(1), start)
    after = substr(span, stop + extra + 1)
    return struct(
        xxhash64(context, part, before, after).alias("context"),
        substring(span, start + 1, stop - start + extra).alias("span"),
        extra.alias("extra"),
    )


def _line_position() -> Column:
    return struct("document", "line_no").alias("place")
