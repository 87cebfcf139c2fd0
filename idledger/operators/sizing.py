"""Size-checked broadcasting.

A side is broadcast only when a count proves it small; otherwise the
join is left to a shuffle (and to adaptive execution, which may still switch it
to a broadcast once real sizes are known).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.session import shared_dir

DEFAULT_MAX_ROWS = 100_000
# Rows that one task of a join or aggregation should sort, about 300 bytes each.
ROWS_PER_TASK = 250_000
TASKS = "spark.sql.shuffle.partitions"
# Shuffled, those rows take about this much; adaptive execution merges smaller partitions up to it.
TASK_BYTES = "16m"
MERGED_UP_TO = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles of what runs inside are dealt to more tasks the more ``rows`` there are, never to fewer than configured.

    With a fixed number of tasks, the memory that each sorts in grows with the tables.
    """
    configured = {name: spark.conf.get(name) for name in (TASKS, MERGED_UP_TO)}
    spark.conf.set(TASKS, str(max(int(configured[TASKS]), -(-rows // ROWS_PER_TASK))))
    spark.conf.set(MERGED_UP_TO, TASK_BYTES)
    try:
        yield
    finally:
        for name, value in configured.items():
            spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, saved: bool = False) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The side is saved first unless it is ``saved``, so it is computed once and counting moves no rows.
    A saved side is dealt anew by the join, which lets adaptive execution split
    a hot key of the other side.
    """
    shared_dir(df.sparkSession)
    side = df if saved else df.checkpoint()
    return F.broadcast(side) if side.count() <= max_rows else side
