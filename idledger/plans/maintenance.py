"""Maintenance and export jobs: full remap, source purge, audience attachment and export.

These are run by hand, never as part of a scheduled run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger import schemas
from idledger.functions.keys import PENDING
from idledger.operators.ledger import each_part
from idledger.operators.sizing import broadcast_if_small
from idledger.schemas import LEDGER_COLUMNS
from idledger.session import new_run_dir
from idledger.sources import config as cfg
from idledger.sources.store import Store
from idledger.sources.tables import read_table

DEFAULT_RUN_TS = 1735689600


def remapped(ledger: DataFrame) -> DataFrame:
    """Every row pending again; current rows keep their old mapping until answered."""
    return ledger.withColumn("is_current", F.lit(0).cast("int")).select(*LEDGER_COLUMNS)


def purged(ledger: DataFrame, retired: DataFrame) -> DataFrame:
    """Ledger rows whose (src_db, src_tbl) is not a retired source.

    The retired list is configuration; it is broadcast only after a bounded
    count shows it is small, so the ledger is never shuffled for the purge.
    """
    return ledger.join(broadcast_if_small(retired), ["src_db", "src_tbl"], "left_anti").select(*LEDGER_COLUMNS)


def _rewrite(spark: SparkSession, data_dir: str, label: str, run_ts: int, fn) -> DataFrame:
    store = Store(spark, new_run_dir(spark, label), seed_ledger=read_table(spark, data_dir, "id_ledger"))
    store.write_ledger(each_part(store.ledger_parts(), fn), run_ts, f"{label}-{uuid.uuid4().hex[:8]}")
    return store.ledger()


def full_remap(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Writes ``id_ledger`` with every row pending as a new ledger version."""
    return _rewrite(spark, data_dir, "remap", run_ts, remapped)


def source_purge(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Writes ``id_ledger`` without retired sources' rows; history is not touched."""
    retired = cfg.retired(read_table(spark, data_dir, "source_config"))
    return _rewrite(spark, data_dir, "purge", run_ts, lambda ledger: purged(ledger, retired))


def current_profile_ids(ledger: DataFrame, mapped_only: bool) -> DataFrame:
    """Distinct (src_id, advertising_id) of current rows keyed by profile id."""
    cond = (F.coalesce(F.col("is_current") == 1, F.lit(False)) & (F.col("src_id_col") == "profile_id")
            & F.col("src_id").isNotNull())
    if mapped_only:
        cond = cond & (F.col("advertising_id") != PENDING)
    return ledger.where(cond).select("src_id", "advertising_id").distinct()


def audience_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audience row with each current advertising id of its profile (or NULL)."""
    profiles = read_table(spark, data_dir, "audience_profiles")
    ids = current_profile_ids(read_table(spark, data_dir, "id_ledger"), mapped_only=False)
    joined = profiles.join(ids, F.col("profile_id").cast("string") == F.col("src_id"), "left")
    return joined.select("profile_id", "segment", "country", "updated_at", "advertising_id")


def segment_ids(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(segment, advertising_id, n_profiles)`` for profiles with a current id."""
    ids = current_profile_ids(ledger, mapped_only=True)
    members = profiles.select("profile_id", "segment").where(F.col("profile_id").isNotNull()).distinct()
    joined = members.join(ids, F.col("profile_id").cast("string") == F.col("src_id"))
    return joined.groupBy("segment", "advertising_id").agg(F.count_distinct("profile_id").alias("n_profiles"))


def audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment advertising-id lists, written one folder per segment; read back.

    The folder name is a copy of the segment; the segment itself stays a data
    column, so values a folder name cannot hold (an empty text) survive intact.
    Rows are range-partitioned by (segment, advertising_id) before the write:
    each task covers a contiguous slice and writes to the one or few segment
    folders it spans (instead of every task writing a file into every folder),
    and a segment holding a third of all rows is spread over many tasks.
    """
    out = segment_ids(read_table(spark, data_dir, "audience_profiles"), read_table(spark, data_dir, "id_ledger"))
    target = new_run_dir(spark, "audience-export")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = out.withColumn("segment_folder", F.col("segment")).repartitionByRange(n, "segment", "advertising_id")
    laid_out.write.mode("overwrite").partitionBy("segment_folder").parquet(target)
    back = spark.read.schema("segment string, advertising_id string, n_profiles bigint").parquet(target)
    return back.select("segment", "advertising_id", "n_profiles")


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per audience segment: profiles, profiles with a current advertising id, share.

    Shows how much of each segment an export can reach before it is sent.
    """
    members = read_table(spark, data_dir, "audience_profiles").where(F.col("profile_id").isNotNull()).select(
        "segment", "profile_id").distinct()
    mapped = current_profile_ids(read_table(spark, data_dir, "id_ledger"), mapped_only=True).select(
        F.col("src_id").alias("_pid")).distinct().withColumn("_hit", F.lit(True))
    joined = members.join(mapped, F.col("profile_id").cast("string") == F.col("_pid"), "left")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_profiles"), F.count("_hit").alias("n_mapped"))
    return agg.withColumn("share_mapped", F.col("n_mapped") / F.col("n_profiles"))


# -- DuckDB statements of the same results -------------------------------------

FULL_REMAP_SQL = """
SELECT time, src_db, src_tbl, src_id_col, src_id, src_col, src_typ, src_data, advertising_id, bucket_id,
       CAST(0 AS INTEGER) AS is_current FROM id_ledger
"""

SOURCE_PURGE_SQL = """
SELECT * FROM id_ledger l WHERE NOT EXISTS (
  SELECT 1 FROM source_config c WHERE (NOT c.enabled OR c.retired_at IS NOT NULL)
    AND c.src_db = l.src_db AND c.src_tbl = l.src_tbl)
"""

AUDIENCE_ATTACH_SQL = """
SELECT p.profile_id, p.segment, p.country, p.updated_at, m.advertising_id
FROM audience_profiles p LEFT JOIN (
  SELECT DISTINCT src_id, advertising_id FROM id_ledger
  WHERE is_current = 1 AND src_id_col = 'profile_id' AND src_id IS NOT NULL) m
ON m.src_id = CAST(p.profile_id AS VARCHAR)
"""

AUDIENCE_EXPORT_SQL = """
SELECT p.segment, m.advertising_id, count(DISTINCT p.profile_id) AS n_profiles
FROM audience_profiles p JOIN (
  SELECT DISTINCT src_id, advertising_id FROM id_ledger
  WHERE is_current = 1 AND src_id_col = 'profile_id' AND src_id IS NOT NULL AND advertising_id <> 'PENDING') m
ON m.src_id = CAST(p.profile_id AS VARCHAR)
GROUP BY p.segment, m.advertising_id
"""

SEGMENT_COVERAGE_SQL = """
SELECT segment, count(*) AS n_profiles, count(m.src_id) AS n_mapped, count(m.src_id) / count(*) AS share_mapped
FROM (SELECT DISTINCT segment, profile_id FROM audience_profiles WHERE profile_id IS NOT NULL) p
LEFT JOIN (SELECT DISTINCT src_id FROM id_ledger
           WHERE is_current = 1 AND src_id_col = 'profile_id' AND src_id IS NOT NULL AND advertising_id <> 'PENDING') m
  ON m.src_id = CAST(p.profile_id AS VARCHAR)
GROUP BY segment
"""


# The columns that readers of the working tables may rely on; tables can have more.
PUBLIC_COLUMNS = {
    "ledger": schemas.LEDGER_COLUMNS,
    "history": schemas.HISTORY.fieldNames(),
    "rotated_buckets": schemas.ROTATED_BUCKETS.fieldNames(),
    "requests": schemas.REQUESTS.fieldNames(),
    "responses": ["time", "identifier", "advertising_id", "bucket_id"],
    "requests_archive": schemas.REQUESTS_ARCHIVE.fieldNames(),
    "responses_archive": ["time", "identifier", "advertising_id", "bucket_id", "run_id"],
    "run_log": schemas.RUN_LOG.fieldNames(),
}


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Type of every public column of the working tables in ``database``, and each table's row count."""
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in PUBLIC_COLUMNS}
    columns = spark.createDataFrame(
        [(name, c, t.schema[c].dataType.simpleString()) for name, t in tables.items() for c in PUBLIC_COLUMNS[name]],
        "table_name string, column_name string, data_type string")
    rows = reduce(DataFrame.unionByName, (t.select(F.lit(name).alias("table_name")) for name, t in tables.items()))
    return columns.join(rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows")), "table_name", "left").fillna(0, ["n_rows"])


def table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working tables of a new database after the ledger was loaded and the set-up repeated."""
    store, database = Store(spark, new_run_dir(spark, "bootstrap")), f"idledger_{uuid.uuid4().hex[:12]}"
    store.register(database)
    store.append_ledger(read_table(spark, data_dir, "id_ledger"), "load")
    store.register(database)
    return describe_tables(spark, database)


TABLE_BOOTSTRAP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"'{'bigint' if c in ('time', 'rnk_num') else 'int' if c == 'is_current' else 'string'}' AS data_type, "
    f"{'(SELECT count(*) FROM id_ledger)' if t == 'ledger' else 'CAST(0 AS BIGINT)'} AS n_rows"
    for t, columns in PUBLIC_COLUMNS.items() for c in columns)
