"""As-of lookup: the latest fact of an event's key at the event's time.

Spark has no as-of join, and a join on the key alone with a condition on time pairs
every event of a hot key with all its facts.  Here events and facts are sorted
together per key and stretch of time, so the work grows with the rows and a key that
holds a third of them is still spread over many tasks.  What a stretch needs from
earlier ones is one row, carried over from the last stretch that had a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds
CARRIED, FIRST, SECOND = 0, 1, 2


def latest_before(events: DataFrame, facts: DataFrame, event_key: str, event_time: Column, fact_key: str,
                  fact_time: Column, value: Column, strict: bool = False, stretch: int = DAY) -> DataFrame:
    """``events`` with a column ``found``: ``value`` of the fact with the greatest (time, value).

    Times are in microseconds.  A fact at the event's own time counts unless ``strict``.  ``found`` is NULL
    without such a fact or when the event's key or time is NULL; every event gives one row.
    """
    f = facts.select(F.col(fact_key).alias("k"), fact_time.alias("t"), value.alias("v")).where("k IS NOT NULL AND t IS NOT NULL")
    f = f.groupBy("k", "t").agg(F.max("v").alias("v")).withColumn("part", F.floor(F.col("t") / stretch))
    e = events.select(F.col(event_key).alias("k"), event_time.alias("t"), F.struct(*events.columns).alias("e"))
    known = F.col("k").isNotNull() & F.col("t").isNotNull()
    timed = e.where(known).withColumn("part", F.floor(F.col("t") / stretch))

    ends = f.groupBy("k", "part").agg(F.max(F.struct("t", "v")).alias("end"))
    parts = (timed.select("k", "part").distinct().unionByName(ends, allowMissingColumns=True)
             .groupBy("k", "part").agg(F.max("end").alias("end")))
    before = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("end", F.last("end", ignorenulls=True).over(before)).where("end IS NOT NULL")

    fact_turn, event_turn = (SECOND, FIRST) if strict else (FIRST, SECOND)
    rows = (carried.select("k", "part", "end.t", "end.v", F.lit(CARRIED).alias("turn"))
            .unionByName(f.withColumn("turn", F.lit(fact_turn)))
            .unionByName(timed.withColumn("turn", F.lit(event_turn)), allowMissingColumns=True))
    so_far = Window.partitionBy("k", "part").orderBy("t", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("v", ignorenulls=True).over(so_far)).where("e IS NOT NULL").select("e.*", "found")
    return found.unionByName(e.where(~known).select("e.*"), allowMissingColumns=True)
