"""Look up counts of a whole corpus for every document without moving every token.

Most tokens of a text are among the most frequent ones. Of these a fixed number
is sent to all tasks, so most look-ups are made where the texts lie. The rest
travels to the counts, with the row it came from.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins for each doubling of a count.
_BINS = 16


def most_frequent(counts: DataFrame, most: int, column: str = "count") -> Column:
    """A condition that the largest counts meet, and at most ``most`` rows of ``counts``.

    The limit is found from a histogram of at most 1,024 rows, so rows of like counts stay together.
    """
    number = F.floor(F.log2(F.col(column).cast("double")) * _BINS)
    taken, limit = 0, None
    for row in sorted(counts.groupBy(number.alias("bin")).agg(F.count(F.lit(1)).alias("rows")).collect(), reverse=True):
        taken += row["rows"]
        if taken > most:
            break
        limit = row["bin"]
    return F.lit(False) if limit is None else number >= limit


def first_row_number() -> int:
    """The number of a task's first row, to count on from; rows of different tasks never share one."""
    return TaskContext.get().partitionId() << 40


def add_up_rest(scored: DataFrame, rest: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``scored`` with what the rows of ``rest`` with the same ``row`` add to its columns named in ``sums``."""
    added = rest.groupBy("row").agg(*(F.sum(value).alias(f"_{name}") for name, value in sums.items()))
    return scored.join(added, "row", "left").withColumns({name: F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in sums}).drop(*(f"_{name}" for name in sums))
