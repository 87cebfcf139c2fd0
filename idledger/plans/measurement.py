"""Measuring campaigns through advertising ids: exposure, credit for orders, changes of audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.functions.keys import EMAIL, PENDING
from idledger.operators.asof import latest_before
from idledger.operators.sizing import broadcast_if_small
from idledger.schemas import PROV
from idledger.sources.tables import read_table

LAST_EXPORT = 1733011200


def exposure_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every email send with the advertising id its address had when it was sent."""
    sends = read_table(spark, data_dir, "email_send").select("send_id", "campaign_id", "sent_at", "email")
    mappings = read_table(spark, data_dir, "history").where(F.col("src_typ") == EMAIL)
    found = latest_before(sends, mappings, "email", F.unix_micros("sent_at"), "src_data", F.col("time") * 1_000_000,
                          F.struct("advertising_id", "bucket_id", F.col("time").alias("mapped_at")))
    return found.select("send_id", "campaign_id", "sent_at", "found.advertising_id", "found.mapped_at")


def campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per campaign and currency; each order counts for the buyer's last click before it."""
    ledger = read_table(spark, data_dir, "id_ledger").where(
        (F.col("src_typ") == EMAIL) & (F.col("is_current") == 1) & (F.col("advertising_id") != PENDING))
    ids = broadcast_if_small(ledger.groupBy(F.col("src_data").alias("address")).agg(
        F.max(F.struct("time", "advertising_id", "bucket_id"))["advertising_id"].alias("buyer")))
    sends = read_table(spark, data_dir, "email_send").where(F.col("delivery_status") == "clicked")
    clicks = sends.join(ids, sends["email"] == ids["address"])
    orders = read_table(spark, data_dir, "ecommerce_orders").dropDuplicates(["order_id"])
    orders = orders.join(ids, orders["primary_email"] == ids["address"], "left").select("buyer", "order_ts", "currency", "amount")
    credited = latest_before(orders, clicks, "buyer", F.unix_micros("order_ts"), "buyer", F.unix_micros("sent_at"),
                             F.struct("send_id", "campaign_id"), strict=True)
    return credited.groupBy(F.col("found.campaign_id").alias("campaign_id"), "currency").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue"))


def audience_delta(spark: SparkSession, data_dir: str, since_ts: int = LAST_EXPORT) -> DataFrame:
    """Advertising ids to add to and remove from each segment since the export at ``since_ts``."""
    def of_profiles(table):
        return read_table(spark, data_dir, table).where(
            (F.col("src_id_col") == "profile_id") & F.col("src_id").isNotNull() & (F.col("advertising_id") != PENDING))

    def pairs(profiles, ids):
        held = ids.select("src_id", "advertising_id").distinct()
        members = profiles.select(F.col("profile_id").cast("string").alias("src_id"), "segment").distinct()
        return members.join(held, "src_id").select("segment", "advertising_id")

    profiles = read_table(spark, data_dir, "audience_profiles")
    then = of_profiles("history").where(F.col("time") <= since_ts).groupBy(*PROV).agg(
        F.max(F.struct("time", "advertising_id", "bucket_id"))["advertising_id"].alias("advertising_id"))
    new = pairs(profiles, of_profiles("id_ledger").where(F.col("is_current") == 1))
    old = pairs(profiles.where(F.col("updated_at") <= F.timestamp_seconds(F.lit(since_ts))), then)
    both = new.withColumn("is_new", F.lit(True)).unionByName(old.withColumn("is_new", F.lit(False)))
    seen = both.groupBy("segment", "advertising_id").agg(F.min("is_new").alias("never_old"), F.max("is_new").alias("in_new"))
    return seen.where("never_old = in_new").select(
        "segment", "advertising_id", F.when(F.col("in_new"), "add").otherwise("remove").alias("action"))


# -- DuckDB statements of the same results -------------------------------------

EXPOSURE_IDS_SQL = """
SELECT s.send_id, s.campaign_id, s.sent_at, h.advertising_id, h.time AS mapped_at
FROM email_send s LEFT JOIN LATERAL (
  SELECT time, advertising_id FROM history h
  WHERE h.src_typ = 'EMAIL' AND h.src_data = s.email AND h.time * 1000000 <= epoch_us(s.sent_at)
  ORDER BY time DESC, advertising_id DESC, bucket_id DESC LIMIT 1) h ON true
"""

CAMPAIGN_CONVERSIONS_SQL = """
WITH ids AS (
  SELECT src_data, max(struct_pack(t := time, a := advertising_id, b := bucket_id)).a AS buyer FROM id_ledger
  WHERE src_typ = 'EMAIL' AND is_current = 1 AND advertising_id <> 'PENDING' GROUP BY 1),
clicks AS (SELECT buyer, sent_at, send_id, campaign_id FROM email_send JOIN ids ON src_data = email
           WHERE delivery_status = 'clicked'),
o AS (SELECT order_id, any_value(primary_email) AS email, any_value(order_ts) AS order_ts,
             any_value(currency) AS currency, any_value(amount) AS amount FROM ecommerce_orders GROUP BY 1),
credited AS (
  SELECT o.order_id, o.currency, coalesce(o.amount, 0) AS amount, c.campaign_id,
         row_number() OVER (PARTITION BY o.order_id ORDER BY c.sent_at DESC NULLS LAST, c.send_id DESC NULLS LAST) AS place
  FROM o LEFT JOIN ids ON src_data = o.email LEFT JOIN clicks c ON c.buyer = ids.buyer AND c.sent_at < o.order_ts)
SELECT campaign_id, currency, count(*) AS n_orders, CAST(sum(amount) AS DOUBLE) AS revenue FROM credited
WHERE place = 1 GROUP BY 1, 2
"""

AUDIENCE_DELTA_SQL = f"""
WITH new AS (
  SELECT DISTINCT segment, advertising_id FROM audience_profiles JOIN id_ledger ON src_id = CAST(profile_id AS VARCHAR)
  WHERE src_id_col = 'profile_id' AND advertising_id <> 'PENDING' AND is_current = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(PROV)} ORDER BY time DESC, advertising_id DESC, bucket_id DESC) AS place
  FROM history WHERE src_id_col = 'profile_id' AND src_id IS NOT NULL AND advertising_id <> 'PENDING' AND time <= {LAST_EXPORT}),
old AS (
  SELECT DISTINCT segment, advertising_id FROM audience_profiles JOIN ranked ON src_id = CAST(profile_id AS VARCHAR)
  WHERE place = 1 AND epoch_us(updated_at) <= {LAST_EXPORT * 1_000_000})
SELECT *, 'add' AS action FROM (FROM new EXCEPT FROM old) UNION ALL SELECT *, 'remove' FROM (FROM old EXCEPT FROM new)
"""
