"""Test corpora and helpers for the text operators. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from voltloom.statements import build_statement

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally and that input columns could collide with.
CLASHING_COLUMNS = (
    "_copy _document _draw _key _origin _quota _removed _salt class count digest document "
    "group kept line n_words repeats size spans target text_hash a.b"
).split()


def create_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each clashing column with its own name as the value, plus a non-comparable map column."""
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_no_python_udfs(*dfs: DataFrame) -> None:
    for df in dfs:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Arrow|Pandas", plan)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int, line_words: int = 25) -> str:
    syllables = "ka lo mi ne su ta ri vo pe du an el ix om ür".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def corpus_dir() -> str:
    """Return the path to the 1,000-document test corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_corpus_rows(table: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir()}/{table}.parquet").to_pylist()


def run_corpus_sql(name: str) -> pa.Table:
    """Run the named SQL statement on the test corpus with DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir()}/{table}.parquet").create_view(
                table
            )
        return connection.sql(build_statement(name)).to_arrow_table()
