"""Ledger reports and checks: coverage, backlog, conflicts, skew, placeholders.

All of them are aggregations over the ledger.  Per-group winners use ``max`` of
a struct, and distinct counts use Spark's expand-then-aggregate plan, so every
aggregation combines partially on the map side and a hot value (a placeholder
address on thousands of sightings) never gathers its rows in one task.  Top-k
reports keep k rows per task before the final merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idledger.functions.keys import EMAIL, PENDING, PHONE, is_e164, is_email, phone_key
from idledger.operators.clusters import clusters
from idledger.operators.ledger import each_part
from idledger.schemas import PROV
from idledger.session import new_run_dir
from idledger.sources.store import Store
from idledger.sources.tables import read_table

DEFAULT_RUN_TS = 1735689600
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def _ledger(spark, data_dir):
    return read_table(spark, data_dir, "id_ledger")


def utc_date(epoch_seconds: str) -> F.Column:
    """UTC calendar date of an epoch-seconds column, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds) / 86400).cast("int"))


def _is_current():
    return F.coalesce(F.col("is_current") == 1, F.lit(False))


def _is_zero():
    return F.coalesce(F.col("is_current") == 0, F.lit(False))


def coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and type: rows mapped, pending and stale."""
    agg = _ledger(spark, data_dir).groupBy("src_db", "src_tbl", "src_typ").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(_is_current(), 1)).alias("n_current"),
        F.count(F.when(_is_zero() & (F.col("advertising_id") == PENDING), 1)).alias("n_pending"),
        F.count(F.when(_is_zero() & ~F.coalesce(F.col("advertising_id") == PENDING, F.lit(False)), 1)).alias("n_stale"),
        F.count_distinct("src_data").alias("n_values"),
    )
    return agg.withColumn("share_current", F.col("n_current") / F.col("n_rows"))


def collection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run day and type: rows added and their state now."""
    return _ledger(spark, data_dir).withColumn("run_date", utc_date("time")).groupBy("run_date", "src_typ").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(_is_current(), 1)).alias("n_current"),
        F.count(F.when(_is_zero() & (F.col("advertising_id") == PENDING), 1)).alias("n_pending"),
        F.count_distinct("src_data").alias("n_values"),
    )


def current_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current advertising id per identifier: the latest of its current rows."""
    rows = _ledger(spark, data_dir).where(_is_current() & (F.col("advertising_id") != PENDING))
    agg = rows.groupBy("src_typ", "src_data").agg(
        F.max(F.struct("time", "advertising_id", "bucket_id")).alias("_w"),
        F.count_distinct("src_db", "src_tbl").alias("n_sources"),
    )
    return agg.select("src_typ", "src_data", F.col("_w.advertising_id").alias("advertising_id"),
                      F.col("_w.bucket_id").alias("bucket_id"), "n_sources")


class LedgerCheckFailed(RuntimeError):
    """A chosen ledger invariant is violated."""


INTEGRITY_CHECKS = ("duplicate_prov", "conflicting_current", "current_without_mapping", "stale_rows", "bad_state")


def integrity_counts(ledger: DataFrame) -> DataFrame:
    """``(check, n)`` for the five ledger invariants, zero counts included."""
    dup = ledger.groupBy(*PROV).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
    conflict = (ledger.where(_is_current()).groupBy("src_typ", "src_data")
                .agg(F.count_distinct("advertising_id").alias("k")).where(F.col("k") > 1)
                .agg(F.count(F.lit(1)).alias("n")))
    unmapped = (F.col("advertising_id").isNull() | (F.col("advertising_id") == PENDING)
                | F.col("bucket_id").isNull() | (F.col("bucket_id") == PENDING))
    stale = F.col("advertising_id").isNotNull() & (F.col("advertising_id") != PENDING)
    rows = ledger.agg(
        F.count(F.when(_is_current() & unmapped, 1)).alias("current_without_mapping"),
        F.count(F.when(_is_zero() & stale, 1)).alias("stale_rows"),
        F.count(F.when(F.col("is_current").isNull() | ~F.col("is_current").isin(0, 1), 1)).alias("bad_state"),
    )
    parts = [
        dup.select(F.lit("duplicate_prov").alias("check"), "n"),
        conflict.select(F.lit("conflicting_current").alias("check"), "n"),
        rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("n"))
                                       for c in ("current_without_mapping", "stale_rows", "bad_state")]))),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("check", F.col("n").cast("long").alias("n"))


def enforce(counts: DataFrame, fail_on: tuple[str, ...]) -> DataFrame:
    """Raises :class:`LedgerCheckFailed` when a check in ``fail_on`` is above zero."""
    if fail_on:
        bad = counts.where(F.col("check").isin(*fail_on) & (F.col("n") > 0)).collect()
        if bad:
            raise LedgerCheckFailed(", ".join(f"{r['check']}={r['n']}" for r in bad))
    return counts


def ledger_integrity_check(spark: SparkSession, data_dir: str, fail_on: tuple[str, ...] = ()) -> DataFrame:
    return enforce(integrity_counts(_ledger(spark, data_dir)), fail_on)


def repaired(ledger: DataFrame) -> DataFrame:
    """One row per sighting: the greatest (is_current, time, advertising_id, bucket_id).

    Grouping by the sighting includes the identifier, so a ledger part bucketed
    by identifier is compacted without a shuffle; parts are repaired one by one
    (:func:`idledger.operators.ledger.each_part`).
    """
    best = F.max(F.struct("is_current", "time", "advertising_id", "bucket_id")).alias("_w")
    return ledger.groupBy(*PROV).agg(best).select(
        F.col("_w.time").alias("time"), *PROV, F.col("_w.advertising_id").alias("advertising_id"),
        F.col("_w.bucket_id").alias("bucket_id"), F.col("_w.is_current").alias("is_current"))


def ledger_repair(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Compacts ``id_ledger`` and writes it as a new ledger version; returns it."""
    store = Store(spark, new_run_dir(spark, "repair"), seed_ledger=_ledger(spark, data_dir))
    run_id = f"repair-{uuid.uuid4().hex[:8]}"
    store.write_ledger(each_part(store.ledger_parts(), repaired), run_ts, run_id)
    return store.ledger()


def pending_age(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Waiting time of not-current rows by type and age band."""
    age = F.floor((F.lit(run_ts) - F.col("time")) / 86400)
    band = (F.when(age < 7, "0-6").when(age < 30, "7-29").when(age < 90, "30-89").otherwise("90+"))
    rows = _ledger(spark, data_dir).where(_is_zero()).withColumn("age_band", band)
    return rows.groupBy("src_typ", "age_band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("src_data").alias("n_values"))


def stale_backlog_by_bucket(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Stale rows (old mapping kept after a rotation) per salt bucket, with how
    long the oldest has waited for a new answer.

    A long wait on a bucket means its identifiers keep failing to map again, so
    consumers filtering on current rows lose them.  One aggregation by bucket,
    combined partially on the map side; the distinct value count splits a hot
    bucket by value first.
    """
    stale = _ledger(spark, data_dir).where(_is_zero() & (F.col("advertising_id") != PENDING))
    return stale.groupBy("bucket_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("src_data").alias("n_values"),
        F.min("time").alias("oldest_time"),
    ).withColumn("max_wait_days", F.floor((F.lit(run_ts) - F.col("oldest_time")) / 86400).cast("long"))


def email_domain(c: str) -> F.Column:
    """Text after the last '@', ASCII letters lower-cased; NULL without '@'."""
    return F.when(F.instr(F.col(c), "@") > 0, F.translate(F.substring_index(F.col(c), "@", -1), UPPER, LOWER))


def email_domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _ledger(spark, data_dir).where(_is_zero() & (F.col("src_typ") == EMAIL))
    return rows.withColumn("domain", email_domain("src_data")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("src_data").alias("n_values"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def placeholder_identifiers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Identifier values attached to the most profiles."""
    ledger = _ledger(spark, data_dir)
    pid = F.when((F.col("src_id_col") == "profile_id"), F.col("src_id"))
    agg = ledger.groupBy("src_typ", "src_data").agg(
        F.count_distinct(pid).alias("n_profiles"), F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_profiles").desc(), F.col("n_rows").desc(), F.col("src_data").asc(), F.col("src_typ").asc()]
    return _ranked(agg, order, k).select("rank", "src_typ", "src_data", "n_profiles", "n_rows")


def bucket_skew_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The buckets holding the most current identifiers."""
    rows = _ledger(spark, data_dir).where(
        _is_current() & F.col("bucket_id").isNotNull() & (F.col("bucket_id") != PENDING))
    agg = rows.groupBy("bucket_id").agg(F.count_distinct("src_data").alias("n_values"), F.count(F.lit(1)).alias("n_rows"))
    return _ranked(agg, [F.col("n_values").desc(), F.col("bucket_id").asc()], k).select(
        "rank", "bucket_id", "n_values", "n_rows")


def shared_advertising_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current advertising ids held by two or more profiles."""
    rows = _ledger(spark, data_dir).where(
        _is_current() & (F.col("src_id_col") == "profile_id") & F.col("src_id").isNotNull())
    agg = rows.groupBy("advertising_id").agg(
        F.count_distinct("src_id").alias("n_profiles"), F.count_distinct("src_data").alias("n_values"),
        F.count_distinct("src_db", "src_tbl").alias("n_sources"))
    return agg.where(F.col("n_profiles") >= 2)


def pending_reason() -> F.Column:
    typ = F.col("src_typ")
    return (F.when(typ == EMAIL, F.when(F.coalesce(is_email("src_data"), F.lit(False)), "unanswered").otherwise("bad_email"))
            .when(typ == PHONE, F.when(F.coalesce(is_e164(phone_key("src_data")), F.lit(False)), "unanswered")
                  .otherwise("bad_phone"))
            .otherwise("bad_type"))


def pending_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why not-current rows are still waiting: bad email, bad phone, or unanswered."""
    rows = _ledger(spark, data_dir).where(_is_zero()).withColumn("reason", pending_reason())
    return rows.groupBy("src_db", "src_tbl", "src_typ", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# -- DuckDB statements of the same results -------------------------------------

COVERAGE_BY_SOURCE_SQL = """
SELECT src_db, src_tbl, src_typ, count(*) AS n_rows,
       count(*) FILTER (WHERE is_current = 1) AS n_current,
       count(*) FILTER (WHERE is_current = 0 AND advertising_id = 'PENDING') AS n_pending,
       count(*) FILTER (WHERE is_current = 0 AND NOT coalesce(advertising_id = 'PENDING', false)) AS n_stale,
       count(DISTINCT src_data) AS n_values,
       (count(*) FILTER (WHERE is_current = 1)) / count(*) AS share_current
FROM id_ledger GROUP BY src_db, src_tbl, src_typ
"""

COLLECTION_TREND_SQL = """
SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS run_date, src_typ, count(*) AS n_rows,
       count(*) FILTER (WHERE is_current = 1) AS n_current,
       count(*) FILTER (WHERE is_current = 0 AND advertising_id = 'PENDING') AS n_pending,
       count(DISTINCT src_data) AS n_values
FROM id_ledger GROUP BY 1, 2
"""

CURRENT_MAPPINGS_SQL = """
SELECT src_typ, src_data,
       arg_max(advertising_id, (time, advertising_id, bucket_id)) AS advertising_id,
       arg_max(bucket_id, (time, advertising_id, bucket_id)) AS bucket_id,
       count(DISTINCT (src_db, src_tbl)) AS n_sources
FROM id_ledger WHERE is_current = 1 AND advertising_id <> 'PENDING'
GROUP BY src_typ, src_data
"""

LEDGER_INTEGRITY_CHECK_SQL = """
SELECT 'duplicate_prov' AS "check", (SELECT count(*) FROM (
   SELECT 1 FROM id_ledger GROUP BY src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data
   HAVING count(*) > 1)) AS n
UNION ALL SELECT 'conflicting_current', (SELECT count(*) FROM (
   SELECT 1 FROM id_ledger WHERE is_current = 1 GROUP BY src_typ, src_data HAVING count(DISTINCT advertising_id) > 1))
UNION ALL SELECT 'current_without_mapping', (SELECT count(*) FROM id_ledger WHERE is_current = 1 AND (
   advertising_id IS NULL OR advertising_id = 'PENDING' OR bucket_id IS NULL OR bucket_id = 'PENDING'))
UNION ALL SELECT 'stale_rows', (SELECT count(*) FROM id_ledger WHERE is_current = 0
   AND advertising_id IS NOT NULL AND advertising_id <> 'PENDING')
UNION ALL SELECT 'bad_state', (SELECT count(*) FROM id_ledger WHERE is_current IS NULL OR is_current NOT IN (0, 1))
"""

LEDGER_REPAIR_SQL = """
SELECT m.time, src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data,
       m.advertising_id, m.bucket_id, m.is_current
FROM (SELECT src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data,
             max({'is_current': is_current, 'time': time, 'advertising_id': advertising_id, 'bucket_id': bucket_id}) AS m
      FROM id_ledger GROUP BY ALL)
"""

PENDING_AGE_SQL = """
SELECT src_typ, CASE WHEN a < 7 THEN '0-6' WHEN a < 30 THEN '7-29' WHEN a < 90 THEN '30-89' ELSE '90+' END AS age_band,
       count(*) AS n_rows, count(DISTINCT src_data) AS n_values
FROM (SELECT *, floor((1735689600 - time) / 86400) AS a FROM id_ledger WHERE is_current = 0)
GROUP BY 1, 2
"""

STALE_BACKLOG_BY_BUCKET_SQL = """
SELECT bucket_id, count(*) AS n_rows, count(DISTINCT src_data) AS n_values, min(time) AS oldest_time,
       CAST(floor((1735689600 - min(time)) / 86400) AS BIGINT) AS max_wait_days
FROM id_ledger WHERE is_current = 0 AND advertising_id <> 'PENDING' GROUP BY bucket_id
"""

EMAIL_DOMAIN_MIX_SQL = """
SELECT CASE WHEN strpos(src_data, '@') > 0
            THEN translate(regexp_extract(src_data, '@([^@]*)$', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       END AS domain, count(*) AS n_rows, count(DISTINCT src_data) AS n_values
FROM id_ledger WHERE is_current = 0 AND src_typ = 'EMAIL' GROUP BY 1
"""

PLACEHOLDER_IDENTIFIERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_profiles DESC, n_rows DESC, src_data, src_typ) AS INTEGER) AS rank,
       src_typ, src_data, n_profiles, n_rows
FROM (SELECT src_typ, src_data, count(DISTINCT CASE WHEN src_id_col = 'profile_id' THEN src_id END) AS n_profiles,
             count(*) AS n_rows FROM id_ledger GROUP BY src_typ, src_data)
ORDER BY rank LIMIT 20
"""

BUCKET_SKEW_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_values DESC, bucket_id) AS INTEGER) AS rank, bucket_id, n_values, n_rows
FROM (SELECT bucket_id, count(DISTINCT src_data) AS n_values, count(*) AS n_rows FROM id_ledger
      WHERE is_current = 1 AND bucket_id IS NOT NULL AND bucket_id <> 'PENDING' GROUP BY bucket_id)
ORDER BY rank LIMIT 20
"""

SHARED_ADVERTISING_IDS_SQL = """
SELECT advertising_id, count(DISTINCT src_id) AS n_profiles, count(DISTINCT src_data) AS n_values,
       count(DISTINCT (src_db, src_tbl)) AS n_sources
FROM id_ledger WHERE is_current = 1 AND src_id_col = 'profile_id' AND src_id IS NOT NULL
GROUP BY advertising_id HAVING count(DISTINCT src_id) >= 2
"""

PENDING_AUDIT_SQL = """
SELECT src_db, src_tbl, src_typ,
       CASE WHEN src_typ = 'EMAIL' THEN
              CASE WHEN coalesce(regexp_full_match(src_data, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}'), false)
                   THEN 'unanswered' ELSE 'bad_email' END
            WHEN src_typ = 'PHONE' THEN
              CASE WHEN coalesce(regexp_full_match(CASE WHEN strpos(src_data, '+') > 0 THEN src_data ELSE '+' || src_data END,
                                                   '[+][1-9][0-9]{1,14}'), false)
                   THEN 'unanswered' ELSE 'bad_phone' END
            ELSE 'bad_type' END AS reason,
       count(*) AS n_rows
FROM id_ledger WHERE is_current = 0 GROUP BY 1, 2, 3, 4
"""


def ledger_history_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reconcile run: the different ledger rows it replaced, and the sightings that became current."""
    sighting = ["src_db", "src_tbl", "src_id_col", "src_id", "src_col", "src_typ", "src_data"]
    replaced = read_table(spark, data_dir, "history").groupBy("run_id", *sighting, "advertising_id", "bucket_id").agg(F.lit(1).alias("n"))
    current = replaced.groupBy("run_id", *sighting).agg(F.sum("n").alias("n"))
    return current.groupBy("run_id").agg(F.sum("n").alias("n_replaced"), F.count(F.lit(1)).alias("n_current"))


LEDGER_HISTORY_BY_RUN_SQL = """
WITH r AS (SELECT DISTINCT run_id, src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data, advertising_id, bucket_id FROM history),
c AS (SELECT DISTINCT run_id, src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data FROM history)
SELECT run_id, n_replaced, n_current
FROM (SELECT run_id, count(*) AS n_replaced FROM r GROUP BY 1)
JOIN (SELECT run_id AS id, count(*) AS n_current FROM c GROUP BY 1) ON run_id IS NOT DISTINCT FROM id
"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles grouped into clusters linked, transitively, by shared current ids."""
    rows = _ledger(spark, data_dir).where(
        _is_current() & (F.col("src_id_col") == "profile_id") & F.col("src_id").isNotNull()
        & (F.col("advertising_id") != PENDING))
    edges = rows.select(F.col("src_id").cast("long").alias("node"), F.col("advertising_id").alias("group"))
    out = clusters(edges)
    return out.select(F.col("node").alias("profile_id"), "cluster_id", F.col("cluster_size").cast("long"))
