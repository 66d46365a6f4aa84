"""Licence detection by hashing normalized text, using only built-in Spark functions.

Documents and known licences are normalized the same way, so a hash join on the digest finds a
licence regardless of line wrapping, punctuation, spelling variants or copyright statements. Any
other change in wording prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from voltloom.llm import license_texts as wording
from voltloom.llm.columns import let, text_or_empty
from voltloom.operators.lookups import Lookup

# Matches a copyright statement after any comment markers, up to the end of the line or a notice on
# that line. A year, copyright symbol or placeholder is required, because a line of wrapped licence
# text can also start with the word "copyright".
_COPYRIGHT_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|(?:\(c\)|©) *\d{4})"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released) under|$)"
)
# Matches the number or letter of a list item. Bullets are removed along with other punctuation.
_LIST_MARKER_PATTERN = r"(?md)^[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\n]+"
_RIGHTS_RESERVED_LINE = "\nallrightsreserved\n"


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Detect the licences in each document, returning `doc_id`, `licenses` and `is_license_text`.

    The full text is looked up, as is each complete paragraph and line, to find embedded notices.
    `licenses` holds the sorted identifiers, and `is_license_text` is true if the full text matched.
    `known_licenses` has a `license` and a `digest` per reference text, and defaults to
    `load_common_licenses`.

    Null or empty texts match no licence. Rows with the same `doc_id`, including null, are
    aggregated into one row with the union of their licences. A reference text registered under
    several identifiers reports all of them.
    """
    known_licenses = (
        load_common_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    license_lookup = Lookup.of(
        known_licenses.select("license", "digest").dropna().distinct()
    )

    candidates = docs.select(
        "doc_id", inline_outer(let(_normalized_text(), _candidate_digests))
    )
    joined = license_lookup.join(candidates, ["digest"], "left", spread="doc_id")
    is_match = col("license").isNotNull()
    return (
        joined.where(is_match | col("is_whole"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            bool_or(is_match & col("is_whole")).alias("is_license_text"),
        )
    )


def compute_license_digests(license_texts: DataFrame) -> DataFrame:
    """Convert (`license`, `text`) rows to the (`license`, `digest`) rows used by `scan_licenses`."""
    return license_texts.select(
        "license", let(_normalized_text(), _digest).alias("digest")
    )


def load_common_licenses(spark: SparkSession) -> DataFrame:
    """Return digests for the full texts, file headers and one-line notices of common licences."""
    texts = [*wording.HEADERS.items()]
    for spdx_id, (title, body) in wording.FULL_TEXTS.items():
        texts += [
            (spdx_id, f"{heading}\n{body}")
            for heading in ("", title, f"The {title} ({spdx_id})")
        ]
    names = [
        (spdx_id, alias)
        for spdx_id, aliases in wording.LICENSE_NAMES.items()
        for alias in (spdx_id, *aliases)
    ]
    notices = (
        _create_license_texts_df(spark, names)
        .withColumn("opening", explode(lit(wording.NOTICE_PREFIXES)))
        .withColumn("ending", explode(lit(wording.NOTICE_SUFFIXES)))
        .select("license", concat_ws(" ", "opening", "text", "ending").alias("text"))
    )
    computed_digests = compute_license_digests(
        _create_license_texts_df(spark, texts).unionByName(notices)
    )
    return computed_digests.union(
        _create_license_texts_df(spark, [*wording.LONG_TEXT_DIGESTS.items()])
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Compute licence digests from a folder of `<identifier>.txt` files, as distributed by SPDX."""
    spdx_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    files = spark.read.text(folder, wholetext=True)
    return compute_license_digests(
        files.select(spdx_id.alias("license"), col("value").alias("text"))
    )


def _create_license_texts_df(
    spark: SparkSession, pairs: list[tuple[str, str]]
) -> DataFrame:
    spdx_ids, texts = (lit([*column]) for column in zip(*pairs))
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(arrays_zip(spdx_ids, texts)).alias("license", "text")
    )


def _normalized_text() -> Column:
    """Normalize `text` to lowercase letters, digits and line breaks, with canonical spellings."""
    text = regexp_replace(lower(text_or_empty()), _COPYRIGHT_PATTERN, "")
    text = regexp_replace(text, _LIST_MARKER_PATTERN, "")
    for variant, canonical in wording.EQUIVALENT_SPELLINGS:
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, _PUNCTUATION_PATTERN, "")


def _candidate_digests(lines: Column) -> Column:
    """Return the digests of the full text and of each of its paragraphs and lines."""

    def to_candidate(segment: Column) -> Column:
        return struct(
            _digest(segment).alias("digest"), (segment == lines).alias("is_whole")
        )

    segments = concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    return transform(array_distinct(segments), to_candidate)


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of normalized text, ignoring line breaks, or null if it is empty.

    An "All rights reserved" line is treated as part of the copyright statement and ignored, unless
    it is the only content.
    """
    padded = concat(lit("\n"), lines, lit("\n"))
    stripped = replace(
        replace(padded, lit(_RIGHTS_RESERVED_LINE), lit("\n")), lit("\n")
    )
    fallback = when(padded.contains(_RIGHTS_RESERVED_LINE), lit(_RIGHTS_RESERVED_LINE))
    return sha2(
        let(stripped, lambda text: when(text != "", text).otherwise(fallback)), 256
    )
