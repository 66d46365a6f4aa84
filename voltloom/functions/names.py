"""String helpers for catalog database lists, export names and export directory names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    length,
    lit,
    replace,
    sha2,
    split,
    substring,
    substring_index,
    translate,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from voltloom.functions.numbers import ColumnOrName, as_column

# File systems limit names to 255 bytes; leave room for prefixes and suffixes.
_MAX_FOLDER_NAME_LENGTH = 220
_DIGEST_SEPARATOR = "~~"
_DIGEST_LENGTH = 64


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def listed_databases(databases: ColumnOrName = "databases") -> Column:
    """Split a comma-terminated list into names, ignoring any text after the last comma."""
    tokens = split(databases, ",")
    return F.slice(tokens, 1, array_size(tokens) - 1)


def latest_database(databases: ColumnOrName = "databases") -> Column:
    """Return the last name in a comma-terminated list, or null if the list is empty."""
    return try_element_at(listed_databases(databases), lit(-1))


def cycler_name(databases: ColumnOrName = "databases") -> Column:
    """Extract the first database's cycler name: the text before any underscore or comma."""
    return substring_index(substring_index(databases, ",", 1), "_", 1)


def export_name(
    test_name: ColumnOrName = "test_name", channel_id: ColumnOrName = "channel_id"
) -> Column:
    """Build a unit's export name, using the lab's 1-based channel numbering."""
    return concat(test_name, lit("_CH"), (as_column(channel_id) + 1).cast("string"))


def to_folder(name: ColumnOrName) -> Column:
    """Encode arbitrary text as a directory name that is safe in file systems and glob patterns.

    Uses URL encoding with `~` in place of `%`, so ordinary names are unchanged. Names over the
    length limit are truncated and suffixed with a hash; `from_folder` cannot decode those.
    """
    name = as_column(name)
    encoded = translate(replace(url_encode(name), lit("*"), lit("%2A")), "%", "~")
    prefix = substring(
        encoded, 1, _MAX_FOLDER_NAME_LENGTH - len(_DIGEST_SEPARATOR) - _DIGEST_LENGTH
    )
    shortened = concat(prefix, lit(_DIGEST_SEPARATOR), sha2(name, 256))
    return when(length(encoded) <= _MAX_FOLDER_NAME_LENGTH, encoded).otherwise(
        shortened
    )


def is_shortened(folder: ColumnOrName) -> Column:
    return as_column(folder).contains(_DIGEST_SEPARATOR)


def from_folder(folder: ColumnOrName) -> Column:
    """Decode a name encoded by `to_folder`, or return null if it was truncated."""
    return when(~is_shortened(folder), url_decode(translate(folder, "~", "%")))
