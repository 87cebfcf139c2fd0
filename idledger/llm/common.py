"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.session import new_run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def saved(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """The rows of ``df`` written once to the shared folder and read from there.

    A lost executor then costs a read, not the steps that made the rows.  ``batch_rows`` is how many rows Python gets at
    a time while they are made; large rows need few, since a batch is in memory twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    configured = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows or configured))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, configured)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: str = "text"):
    """A column's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))


def dealt_in_blocks(rows: DataFrame, most: int, weight: str | None = None) -> DataFrame:
    """``rows`` (``key``, ``value``) with ``block``: any two values of a key share a block.

    A block weighs about twice ``most`` at the utmost, by a column or else in rows.  Keys up to that size are
    a block of their own.  The values of larger ones are dealt into shares, and each pair of shares is a block.
    """
    weights = rows.groupBy("key").agg(F.sum(weight or F.lit(1)).alias("n")).where(F.col("n") > 2 * most)
    large = saved(weights.select("key", F.ceil(F.col("n") / most).alias("shares")), "large-keys")
    shares = F.coalesce("shares", F.lit(1))
    own = F.pmod(F.xxhash64("value", F.lit(1)), shares)
    others = F.filter(F.sequence(F.lit(0).cast("long"), shares - 1), lambda i: (i != own) | (shares == 1))
    dealt = rows.join(large, "key", "left").withColumn("own", own).withColumn("other", F.explode(others))
    return dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "value")
