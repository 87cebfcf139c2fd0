"""Checks on the source tables: repeats, phone shapes, overlap, cardinality, validation."""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.functions.keys import EMAIL, PHONE, is_e164, is_email, phone_key
from idledger.operators.collect import known_values
from idledger.session import new_run_dir
from idledger.sources import config as cfg
from idledger.sources.scan import SourceError, open_source, source_values
from idledger.sources.store import Store
from idledger.sources.tables import read_table

SOURCE_TABLES = ("email_send", "ecommerce_orders", "app_signups", "sms_contacts")


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, repeated groups and excess copies of one table."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.sum("count").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("count") > 1, 1)).alias("n_repeated_groups"),
    ).withColumn("n_excess", F.col("n_rows") - F.col("n_distinct"))


def duplicate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [repeat_counts(read_table(spark, data_dir, t), t) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_distinct",
                      "n_repeated_groups", F.coalesce("n_excess", F.lit(0)).alias("n_excess"))


def phone_shape(c: str) -> F.Column:
    v = F.col(c)
    return (F.when(v.isNull(), "null").when(v == "", "empty")
            .when(is_e164(phone_key(c)), "e164").otherwise("other"))


def phone_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw SMS phone numbers by the shape in which they would be sent."""
    rows = read_table(spark, data_dir, "sms_contacts").select(
        "phone_number", phone_shape("phone_number").alias("shape"),
        (F.col("phone_number").isNotNull() & (F.instr("phone_number", "+") == 0)).alias("no_plus"))
    return rows.groupBy("shape", "no_plus").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("phone_number").alias("n_values"))


def _source_values(spark: SparkSession, data_dir: str, sources: list[cfg.Source]) -> DataFrame:
    frames = [source_values(open_source(spark, data_dir, s), s).select(
        F.lit(s.src_db).alias("src_db"), F.lit(s.src_tbl).alias("src_tbl"), "value") for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_pairs(tables: F.Column) -> F.Column:
    """Every ``(a, b)`` with ``a`` before ``b`` in a sorted array of table names."""
    return F.flatten(F.transform(tables, lambda a, i: F.transform(
        F.slice(tables, i + 2, F.size(tables) - i - 1),
        lambda b: F.struct(a.alias("src_tbl_a"), b.alias("src_tbl_b")))))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values shared by each pair of enabled sources, zero pairs included.

    One shuffle by value: each value gets the sorted set of sources holding it,
    combined partially on the map side, so a value repeated a million times
    (the placeholder address) leaves each task as one row.  The set has at most
    one entry per configured source.  Values are then counted per set (a table
    with one row per combination of sources that occurs), and only those counts
    are expanded into source pairs; no per-value pairs and no self-join.
    """
    sources = cfg.load_sources(spark, data_dir)
    values = _source_values(spark, data_dir, sources)
    per_value = values.groupBy("value").agg(F.array_sort(F.collect_set("src_tbl")).alias("tables"))
    per_set = per_value.where(F.size("tables") > 1).groupBy("tables").agg(F.count(F.lit(1)).alias("n"))
    shared = (per_set.select(F.inline(source_pairs(F.col("tables"))), "n")
              .groupBy("src_tbl_a", "src_tbl_b").agg(F.sum("n").alias("shared_values")))
    names = sorted({s.src_tbl for s in sources})
    pairs = spark.createDataFrame(list(combinations(names, 2)), "src_tbl_a string, src_tbl_b string")
    return pairs.join(shared, ["src_tbl_a", "src_tbl_b"], "left").select(
        "src_tbl_a", "src_tbl_b", F.coalesce("shared_values", F.lit(0)).cast("long").alias("shared_values"))


def identifier_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per source, and how many are not in the ledger yet.

    Values are counted with HyperLogLog sketches (no distinct shuffle).  The
    sources are scanned once: a left join to the ledger's distinct values marks
    each row as known or new (the distinct side has one row per value, so no
    row is repeated), and both sketches are built in the same aggregation.
    """
    sources = cfg.load_sources(spark, data_dir)
    values = _source_values(spark, data_dir, sources)
    known = known_values(read_table(spark, data_dir, "id_ledger")).withColumnRenamed("src_data", "_known")
    marked = values.join(known, values["value"] == known["_known"], "left")
    fresh = F.when(F.col("_known").isNull(), F.col("value"))
    counts = marked.groupBy("src_db", "src_tbl").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_values"),
        F.approx_count_distinct(fresh, rsd).cast("double").alias("approx_new"))
    names = spark.createDataFrame(sorted({(s.src_db, s.src_tbl) for s in sources}), "src_db string, src_tbl string")
    return names.join(counts, ["src_db", "src_tbl"], "left").fillna(0.0)


def validation_reason(src_typ: str) -> F.Column:
    v = F.col("value")
    check = is_email("value") if src_typ == EMAIL else is_e164(phone_key("value"))
    bad = "bad_email" if src_typ == EMAIL else "bad_phone"
    return F.when(v.isNull(), "null").when(v == "", "empty").when(check, "ok").otherwise(bad)


QUARANTINE = "src_db string, src_tbl string, src_id string, value string, reason string, run_id string"


def validate_sources(spark: SparkSession, data_dir: str, sources: list[cfg.Source]) -> DataFrame:
    """``(src_db, src_tbl, src_id, value, reason)`` for every row of every source.

    Fails with :class:`SourceError` naming the first source whose table or
    columns are missing or whose type is not exactly EMAIL or PHONE.
    """
    frames = []
    for s in sources:
        if s.src_dii_typ not in (EMAIL, PHONE):
            raise SourceError(f"source {s.src_db}.{s.src_tbl}: type {s.src_dii_typ!r} is not EMAIL or PHONE")
        rows = source_values(open_source(spark, data_dir, s), s, keep_null=True)
        frames.append(rows.select(F.lit(s.src_db).alias("src_db"), F.lit(s.src_tbl).alias("src_tbl"),
                                  "src_id", "value", validation_reason(s.src_dii_typ).alias("reason")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of good and bad source rows by reason; bad rows go to a quarantine table."""
    rows = validate_sources(spark, data_dir, cfg.load_sources(spark, data_dir))
    run_id = f"validate-{uuid.uuid4().hex[:8]}"
    store = Store(spark, new_run_dir(spark, "validation"))
    quarantine = rows.where(F.col("reason") != "ok")
    store.put_run("quarantine", quarantine, spark.createDataFrame([], QUARANTINE).schema, run_id)
    return rows.groupBy("src_db", "src_tbl", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# -- DuckDB statements of the same results -------------------------------------

DUPLICATE_SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
        count(*) FILTER (WHERE c > 1) AS n_repeated_groups, CAST(sum(c) - count(*) AS BIGINT) AS n_excess
        FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL)""" for t in SOURCE_TABLES)

PHONE_FORMAT_MIX_SQL = """
SELECT CASE WHEN phone_number IS NULL THEN 'null' WHEN phone_number = '' THEN 'empty'
            WHEN regexp_full_match(CASE WHEN strpos(phone_number, '+') > 0 THEN phone_number ELSE '+' || phone_number END,
                                   '[+][1-9][0-9]{1,14}') THEN 'e164' ELSE 'other' END AS shape,
       phone_number IS NOT NULL AND strpos(phone_number, '+') = 0 AS no_plus,
       count(*) AS n_rows, count(DISTINCT phone_number) AS n_values
FROM sms_contacts GROUP BY 1, 2
"""

SOURCE_VALUES_SQL = """
SELECT 'email_send' AS src_tbl, email AS value FROM email_send WHERE email IS NOT NULL
UNION SELECT 'ecommerce_orders', primary_email FROM ecommerce_orders WHERE primary_email IS NOT NULL
UNION SELECT 'app_signups', email FROM app_signups WHERE email IS NOT NULL
UNION SELECT 'sms_contacts', phone_number FROM sms_contacts WHERE phone_number IS NOT NULL
"""

SOURCE_OVERLAP_SQL = f"""
WITH v AS ({SOURCE_VALUES_SQL}),
s AS (SELECT DISTINCT src_tbl FROM source_config WHERE enabled AND retired_at IS NULL),
p AS (SELECT a.src_tbl AS src_tbl_a, b.src_tbl AS src_tbl_b FROM s a JOIN s b ON a.src_tbl < b.src_tbl)
SELECT p.src_tbl_a, p.src_tbl_b,
       (SELECT count(*) FROM v x JOIN v y ON x.value = y.value
        WHERE x.src_tbl = p.src_tbl_a AND y.src_tbl = p.src_tbl_b) AS shared_values
FROM p
"""

SOURCE_VALIDATION_SQL = """
WITH r AS (
  SELECT 'retail_demo' AS src_db, 'email_send' AS src_tbl, email AS value, 'EMAIL' AS t FROM email_send
  UNION ALL SELECT 'retail_demo', 'ecommerce_orders', primary_email, 'EMAIL' FROM ecommerce_orders
  UNION ALL SELECT 'retail_demo', 'app_signups', email, 'EMAIL' FROM app_signups
  UNION ALL SELECT 'audience_db', 'sms_contacts', phone_number, 'PHONE' FROM sms_contacts)
SELECT c.src_db, r.src_tbl,
       CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty'
            WHEN t = 'EMAIL' THEN CASE WHEN regexp_full_match(value, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}')
                                       THEN 'ok' ELSE 'bad_email' END
            ELSE CASE WHEN regexp_full_match(CASE WHEN strpos(value, '+') > 0 THEN value ELSE '+' || value END,
                                             '[+][1-9][0-9]{1,14}') THEN 'ok' ELSE 'bad_phone' END END AS reason,
       count(*) AS n_rows
FROM r JOIN (SELECT DISTINCT src_db, src_tbl FROM source_config WHERE enabled AND retired_at IS NULL) c
  ON c.src_tbl = r.src_tbl
GROUP BY 1, 2, 3
"""
