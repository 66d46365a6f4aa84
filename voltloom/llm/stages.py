"""How operators of several steps keep their intermediate results and stay safe from hot keys."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from voltloom.operators.staging import new_scratch_path, scratch_scope
from voltloom.session import temporarily

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. The shuffle files behind it are freed at once."""
    with temporarily(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Keep the rows in the shared folder, where no lost executor takes them along."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_and_count(
    rows: DataFrame, label: str, where: Column
) -> tuple[DataFrame, int]:
    """`stage` the rows, and count in the same pass those that meet a condition."""
    observation = Observation()
    table = materialize(rows.observe(observation, count_if(where).alias("rows")), label)
    return table, observation.get["rows"]


def self_contained(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stage what a function of a DataFrame returns, and remove the tables it staged on the way."""

    @wraps(steps)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, steps.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return write_table(steps(rows, *args, **options), path)

    return run


def summary(rows: DataFrame, key: str, aggregates: Sequence[Column]) -> DataFrame:
    """One row per key, to be joined back to rows among which a key may be hot.

    Adaptive execution splits a hot key only where both sides of a join come straight from a
    shuffle. The redundant grouping column keeps the join from reusing this one's partitioning.
    """
    return rows.groupBy(key, F.hash(key).alias("_hash")).agg(*aggregates).drop("_hash")


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the corpus, so that it is shuffled at every size."""
    return rows.hint("merge")
