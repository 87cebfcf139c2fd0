"""Rebuilding a lost ledger from what is left: the sources, the history and the rotation reports.

Only identifiers without a valid mapping end up pending, so a rebuilt ledger
doesn't send everything to the service again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.functions.keys import PENDING, request_key
from idledger.operators.ledger import KEY, small_side, with_key
from idledger.operators.sizing import enough_tasks
from idledger.plans.collect import DEFAULT_RUN_TS, SOURCE_UNION_SQL, candidates
from idledger.schemas import LEDGER_COLUMNS, PROV
from idledger.session import new_run_dir
from idledger.sources.store import Store
from idledger.sources.tables import read_table


def rebuilt(sightings: DataFrame, history: DataFrame, buckets: DataFrame, run_ts: int) -> DataFrame:
    """Ledger rows for distinct ``sightings``, each with its key's newest mapping in ``history``.

    A mapping whose bucket was reported as rotated later is kept but pending.  The newest mapping and report are
    maxima, aggregated before they are shuffled; a hot identifier is one row on that side of the join.
    """
    newest = F.max(F.struct("time", "advertising_id", "bucket_id")).alias("m")
    mapped = history.groupBy("src_typ", request_key("src_typ", "src_data").alias(KEY)).agg(newest)
    reports = small_side(buckets.where(F.col("bucket_id").isNotNull()).groupBy("bucket_id").agg(F.max("time").alias("_reported")))
    mapped = (mapped.select("src_typ", KEY, "m.*").join(reports, "bucket_id", "left")
              .select("src_typ", KEY, F.struct("time", "advertising_id", "bucket_id",
                                               (F.coalesce(F.col("_reported") > F.col("time"), F.lit(False))).alias("stale")).alias("m")))
    rows = with_key(sightings.select(*PROV).distinct()).join(mapped, ["src_typ", KEY], "left")
    valid = F.coalesce(~F.col("m.stale"), F.lit(False))
    return rows.select(
        F.when(valid, F.col("m.time")).otherwise(F.lit(run_ts)).cast("long").alias("time"), *PROV,
        F.when(F.col("m").isNull(), PENDING).otherwise(F.col("m.advertising_id")).alias("advertising_id"),
        F.when(F.col("m").isNull(), PENDING).otherwise(F.col("m.bucket_id")).alias("bucket_id"),
        valid.cast("int").alias("is_current")).select(*LEDGER_COLUMNS)


def ledger_rebuild(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Writes a new ledger from the configured sources, ``history`` and ``bucket_feed``; history stays as it is."""
    store = Store(spark, new_run_dir(spark, "rebuild"))
    sightings, history = candidates(spark, data_dir, run_ts), read_table(spark, data_dir, "history")
    with enough_tasks(spark, sightings.count() + history.count()):
        store.write_ledger(rebuilt(sightings, history, read_table(spark, data_dir, "bucket_feed"), run_ts), run_ts, "rebuild")
    return store.ledger()


# -- DuckDB statement of the same result ---------------------------------------

_KEY = "CASE WHEN src_typ = 'PHONE' AND NOT contains(src_data, '+') THEN '+' || src_data ELSE src_data END"

LEDGER_REBUILD_SQL = f"""
WITH s AS (SELECT DISTINCT src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data, {_KEY} AS k FROM ({SOURCE_UNION_SQL})),
h AS (SELECT * FROM (SELECT src_typ, {_KEY} AS k, time AS t, advertising_id AS a, bucket_id AS b FROM history)
      QUALIFY row_number() OVER (PARTITION BY src_typ, k ORDER BY t DESC, a DESC, b DESC) = 1),
j AS (SELECT s.*, h.t, h.a, h.b, h.t IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM bucket_feed f WHERE f.bucket_id = h.b AND f.time > h.t) AS valid
      FROM s LEFT JOIN h ON h.src_typ = s.src_typ AND h.k = s.k)
SELECT CASE WHEN valid THEN t ELSE {DEFAULT_RUN_TS} END AS time, src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data,
       coalesce(a, 'PENDING') AS advertising_id, coalesce(b, 'PENDING') AS bucket_id, CAST(valid AS INTEGER) AS is_current FROM j
"""
