"""Reconcile jobs: read service answers, key them, and fold them into the ledger.

Answers are the elements of ``body.mapped`` of status-200 replies.  Per
identifier the answer with the greatest (received_at, advertising_id,
bucket_id) wins, so retries and repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger import schemas
from idledger.functions import replies as rp
from idledger.functions.keys import PHONE, restore_phone
from idledger.operators import batching
from idledger.operators import ledger as led
from idledger.session import new_run_dir
from idledger.sources.store import Store
from idledger.sources.tables import read_table

DEFAULT_RUN_TS = 1735689600


def _replies(spark, data_dir):
    return read_table(spark, data_dir, "map_replies")


def response_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.latest_answers(_replies(spark, data_dir)).select("identifier", "advertising_id", "bucket_id")


def flatten_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response row per mapped element of every usable reply, repeats kept.

    Status-200 replies without a usable ``body.mapped`` are recorded as failed
    outcome rows in a fresh working store.
    """
    replies = _replies(spark, data_dir)
    store = Store(spark, new_run_dir(spark, "flatten"))
    store.put_run("outcomes", failed_batches(replies), schemas.OUTCOMES_RUN, "flatten")
    return rp.answers(replies, ["reply_id", "src_typ", "rnk_num"]).select(
        "reply_id", "src_typ", "rnk_num", "identifier", "advertising_id", "bucket_id")


def failed_batches(replies: DataFrame) -> DataFrame:
    """Outcome rows for status-200 replies with no usable ``body.mapped``."""
    parsed = rp.with_parsed(replies.where(F.col("http_status") == 200))
    return parsed.where(F.col("mapped").isNull()).select(
        "src_typ", "rnk_num", F.col("lane").cast("int").alias("lane"),
        F.col("attempt").cast("int").alias("attempts"), F.col("http_status").alias("status"),
        F.lit(None).cast("string").alias("body"),
        F.concat(F.lit("reply "), F.col("reply_id").cast("string"), F.lit(" has no mapped array")).alias("error"),
        F.unix_seconds("received_at").alias("answered_at"))


def phone_zero_restore(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    ids = rp.answers(_replies(spark, data_dir).where(F.col("src_typ") == PHONE), ["src_typ"])
    return (ids.select("identifier").where(F.col("identifier").isNotNull()).distinct()
            .select("identifier", restore_phone("identifier", width).alias("restored")))


def keyed_answers(answers: DataFrame, ledger: DataFrame, restore_phones: bool = False, width: int = 10) -> DataFrame:
    """Adds ``request_key``: the sent key an answer resolves, or NULL.

    An exact match wins; with ``restore_phones`` an answer whose leading zero
    was dropped may still resolve the sent phone.  Sent keys are distinct, so
    the joins never multiply answers.
    """
    sent = batching.pending_keys(ledger)
    exact = sent.select(F.col("request_key").alias("_exact")).distinct()
    out = answers.join(exact, answers["identifier"] == exact["_exact"], "left")
    if not restore_phones:
        return out.withColumn("request_key", F.col("_exact")).drop("_exact")
    phones = sent.where(F.col("src_typ") == PHONE).select(F.col("request_key").alias("_restored")).distinct()
    out = out.withColumn("_r", restore_phone("identifier", width))
    out = out.join(phones, out["_r"] == phones["_restored"], "left")
    return out.withColumn("request_key", F.coalesce("_exact", "_restored")).drop("_exact", "_restored", "_r")


def response_key(spark: SparkSession, data_dir: str, restore_phones: bool = False) -> DataFrame:
    answers = rp.answers(_replies(spark, data_dir), ["reply_id"])
    return keyed_answers(answers, read_table(spark, data_dir, "id_ledger"), restore_phones).select(
        "reply_id", "identifier", "advertising_id", "bucket_id", "request_key")


def response_join(spark: SparkSession, data_dir: str, run_ts: int = DEFAULT_RUN_TS, flag: int = 1) -> DataFrame:
    best = rp.latest_answers(_replies(spark, data_dir))
    return led.answer_join(read_table(spark, data_dir, "id_ledger"), best, run_ts, flag)


def pending_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    best = rp.latest_answers(_replies(spark, data_dir))
    return led.pending_delete(read_table(spark, data_dir, "id_ledger"), best)


def advertising_id_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers answered with more than one advertising id over time."""
    a = rp.answers(_replies(spark, data_dir), ["received_at"]).where(
        F.col("identifier").isNotNull() & F.col("advertising_id").isNotNull())
    agg = a.groupBy("identifier").agg(
        F.count_distinct("advertising_id").alias("n_ids"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max(F.struct("received_at", "advertising_id")).alias("_latest"),
    )
    return agg.where(F.col("n_ids") >= 2).select(
        "identifier", "n_ids", "first_at", "last_at", F.col("_latest.advertising_id").alias("latest_id"))


def _batch_keys(queue: DataFrame) -> DataFrame:
    keys = queue.select("src_typ", "rnk_num", F.explode(rp.payload_keys("payload", "src_typ")).alias("request_key"))
    return keys.where(F.col("request_key").isNotNull()).distinct()


def batch_answer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per staged batch and how many of them that batch's replies mapped."""
    queue = read_table(spark, data_dir, "request_queue")
    answered = (rp.answers(_replies(spark, data_dir), ["src_typ", "rnk_num"])
                .select("src_typ", "rnk_num", F.col("identifier").alias("request_key"))
                .where(F.col("request_key").isNotNull()).distinct()
                .withColumn("_hit", F.lit(1)))
    per_batch = (_batch_keys(queue).join(answered, ["src_typ", "rnk_num", "request_key"], "left")
                 .groupBy("src_typ", "rnk_num")
                 .agg(F.count(F.lit(1)).alias("n_keys"), F.count("_hit").alias("n_answered")))
    batches = queue.select("src_typ", "rnk_num").distinct()
    out = batches.join(per_batch, ["src_typ", "rnk_num"], "left").select(
        "src_typ", "rnk_num",
        F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
        F.coalesce("n_answered", F.lit(0)).cast("long").alias("n_answered"))
    return out.withColumn("answer_rate", F.when(F.col("n_keys") > 0, F.col("n_answered") / F.col("n_keys")))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged keys no successful reply mapped, with how often staged and why refused."""
    replies = _replies(spark, data_dir)
    staged = _batch_keys(read_table(spark, data_dir, "request_queue"))
    answered = rp.answers(replies, []).select(F.col("identifier").alias("request_key")).where(
        F.col("request_key").isNotNull()).distinct()
    open_keys = (staged.join(answered, "request_key", "left_anti")
                 .groupBy("src_typ", "request_key").agg(F.count_distinct("rnk_num").alias("n_batches")))
    refused = (rp.with_parsed(replies.where(F.col("http_status") == 200))
               .where(F.col("unmapped").isNotNull())
               .select("received_at", F.inline("unmapped"))
               .where(F.col("identifier").isNotNull())
               .groupBy("identifier")
               .agg(F.max(F.struct("received_at", "reason")).alias("_r"))
               .select(F.col("identifier").alias("request_key"), F.col("_r.reason").alias("reason")))
    return open_keys.join(refused, "request_key", "left").select("src_typ", "request_key", "n_batches", "reason")


def reply_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per sent batch, failures, and whether a usable answer came back."""
    parsed = rp.with_parsed(_replies(spark, data_dir))
    return parsed.groupBy("run_id", "src_typ", "rnk_num").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("n_failed"),
        F.max(F.col("mapped").isNotNull()).alias("usable"),
        F.max(F.struct("attempt", "received_at", "reply_id", "http_status")).alias("_last"),
    ).select("run_id", "src_typ", "rnk_num", "n_attempts", "n_failed", "usable",
             F.col("_last.http_status").alias("last_status"))


def unmapped_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused identifiers by type and reason."""
    parsed = rp.with_parsed(_replies(spark, data_dir).where(F.col("http_status") == 200))
    elems = parsed.where(F.col("unmapped").isNotNull()).select("src_typ", F.inline("unmapped"))
    return elems.groupBy("src_typ", "reason").agg(
        F.count(F.lit(1)).alias("n_elements"), F.count_distinct("identifier").alias("n_identifiers"))


def answer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged batch: when it was first staged, when its first usable reply
    arrived (at or after staging), the seconds between, and the failed or unusable
    replies before it.  NULL times mean no usable reply yet."""
    queue = read_table(spark, data_dir, "request_queue")
    staged = queue.groupBy("src_typ", "rnk_num").agg(F.min("time").alias("staged_at"))
    replies = rp.with_parsed(_replies(spark, data_dir)).select(
        "src_typ", "rnk_num", F.unix_seconds("received_at").alias("at"), F.col("mapped").isNotNull().alias("ok"))
    later = [staged[c] == replies[c] for c in ("src_typ", "rnk_num")] + [replies["at"] >= staged["staged_at"]]
    joined = staged.join(replies, later, "left").select(staged["*"], "at", "ok")
    first = joined.groupBy("src_typ", "rnk_num", "staged_at").agg(
        F.min(F.when(F.col("ok"), F.col("at"))).alias("answered_at"))
    tries = joined.join(first.select("src_typ", "rnk_num", "answered_at"), ["src_typ", "rnk_num"]).groupBy(
        "src_typ", "rnk_num").agg(F.count(F.when(~F.col("ok") & (F.col("answered_at").isNull()
                                                                 | (F.col("at") < F.col("answered_at"))), 1))
                                  .alias("failed_before"))
    return first.join(tries, ["src_typ", "rnk_num"], "left").select(
        "src_typ", "rnk_num", "staged_at", "answered_at",
        (F.col("answered_at") - F.col("staged_at")).alias("latency_seconds"),
        F.coalesce("failed_before", F.lit(0)).cast("long").alias("failed_before"))


# -- DuckDB statements of the same results -------------------------------------

PARSED_SQL = """
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS j FROM map_replies
"""

ANSWERS_SQL = f"""
SELECT reply_id, run_id, src_typ, rnk_num, lane, attempt, http_status, received_at,
       e ->> 'identifier' AS identifier, e ->> 'advertising_id' AS advertising_id, e ->> 'bucket_id' AS bucket_id
FROM (SELECT *, unnest(CAST(json_extract(j, '$.body.mapped') AS JSON[])) AS e
      FROM ({PARSED_SQL}) WHERE json_type(json_extract(j, '$.body.mapped')) = 'ARRAY')
"""

BEST_ANSWERS_SQL = f"""
SELECT identifier, advertising_id, bucket_id FROM (
  SELECT identifier, advertising_id, bucket_id,
         row_number() OVER (PARTITION BY identifier
                            ORDER BY received_at DESC, advertising_id DESC NULLS LAST, bucket_id DESC NULLS LAST) AS rn
  FROM ({ANSWERS_SQL}) WHERE identifier IS NOT NULL) WHERE rn = 1
"""

RESPONSE_DEDUP_SQL = BEST_ANSWERS_SQL

FLATTEN_MAPPED_SQL = f"SELECT reply_id, src_typ, rnk_num, identifier, advertising_id, bucket_id FROM ({ANSWERS_SQL})"

PHONE_ZERO_RESTORE_SQL = f"""
SELECT identifier,
       CASE WHEN regexp_full_match(d, '[0-9]+')
            THEN '+' || CASE WHEN length(d) < 10 THEN lpad(d, 10, '0') ELSE d END END AS restored
FROM (SELECT DISTINCT identifier,
             CASE WHEN starts_with(identifier, '+') THEN substr(identifier, 2) ELSE identifier END AS d
      FROM ({ANSWERS_SQL}) WHERE src_typ = 'PHONE' AND identifier IS NOT NULL)
"""

LEDGER_KEY_SQL = """CASE WHEN src_typ = 'PHONE'
  THEN CASE WHEN strpos(src_data, '+') > 0 THEN src_data ELSE '+' || src_data END ELSE src_data END"""

SENT_KEYS_SQL = """
SELECT DISTINCT src_data AS k, 'EMAIL' AS t FROM id_ledger
WHERE is_current = 0 AND src_typ = 'EMAIL' AND regexp_full_match(src_data, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}')
UNION
SELECT DISTINCT CASE WHEN strpos(src_data, '+') > 0 THEN src_data ELSE '+' || src_data END, 'PHONE' FROM id_ledger
WHERE is_current = 0 AND src_typ = 'PHONE' AND src_data IS NOT NULL
"""

RESPONSE_KEY_SQL = f"""
SELECT reply_id, identifier, advertising_id, bucket_id,
       CASE WHEN identifier IN (SELECT k FROM ({SENT_KEYS_SQL})) THEN identifier END AS request_key
FROM ({ANSWERS_SQL})
"""

RESPONSE_JOIN_SQL = f"""
SELECT DISTINCT CAST(1735689600 AS BIGINT) AS time, l.src_db, l.src_tbl, l.src_id_col, l.src_id, l.src_col,
       l.src_typ, l.src_data, a.advertising_id, a.bucket_id, CAST(1 AS INTEGER) AS is_current
FROM id_ledger l JOIN ({BEST_ANSWERS_SQL}) a ON a.identifier = {LEDGER_KEY_SQL}
"""

PENDING_DELETE_SQL = f"""
SELECT * FROM id_ledger l
WHERE NOT (coalesce(is_current = 0, false)
           AND EXISTS (SELECT 1 FROM ({ANSWERS_SQL}) a WHERE a.identifier = {LEDGER_KEY_SQL}))
"""

ADVERTISING_ID_CHURN_SQL = f"""
SELECT identifier, count(DISTINCT advertising_id) AS n_ids, min(received_at) AS first_at, max(received_at) AS last_at,
       arg_max(advertising_id, (received_at, advertising_id)) AS latest_id
FROM ({ANSWERS_SQL}) WHERE identifier IS NOT NULL AND advertising_id IS NOT NULL
GROUP BY identifier HAVING count(DISTINCT advertising_id) >= 2
"""

BATCH_KEYS_SQL = """
SELECT DISTINCT src_typ, rnk_num, request_key FROM (
  SELECT src_typ, rnk_num,
         unnest(CASE src_typ WHEN 'EMAIL' THEN CAST(json_extract(payload, '$.email') AS VARCHAR[])
                             WHEN 'PHONE' THEN CAST(json_extract(payload, '$.phone') AS VARCHAR[]) END) AS request_key
  FROM request_queue) WHERE request_key IS NOT NULL
"""

BATCH_ANSWER_RATE_SQL = f"""
WITH k AS ({BATCH_KEYS_SQL}),
a AS (SELECT DISTINCT src_typ, rnk_num, identifier FROM ({ANSWERS_SQL}) WHERE identifier IS NOT NULL),
c AS (SELECT k.src_typ, k.rnk_num, count(*) AS n_keys, count(a.identifier) AS n_answered
      FROM k LEFT JOIN a ON a.src_typ = k.src_typ AND a.rnk_num = k.rnk_num AND a.identifier = k.request_key
      GROUP BY k.src_typ, k.rnk_num)
SELECT b.src_typ, b.rnk_num, CAST(coalesce(n_keys, 0) AS BIGINT) AS n_keys,
       CAST(coalesce(n_answered, 0) AS BIGINT) AS n_answered,
       CASE WHEN coalesce(n_keys, 0) > 0 THEN n_answered / n_keys END AS answer_rate
FROM (SELECT DISTINCT src_typ, rnk_num FROM request_queue) b
LEFT JOIN c ON c.src_typ = b.src_typ AND c.rnk_num = b.rnk_num
"""

UNMAPPED_SQL = f"""
SELECT reply_id, src_typ, received_at, e ->> 'identifier' AS identifier, e ->> 'reason' AS reason
FROM (SELECT *, unnest(CAST(json_extract(j, '$.body.unmapped') AS JSON[])) AS e
      FROM ({PARSED_SQL}) WHERE json_type(json_extract(j, '$.body.unmapped')) = 'ARRAY')
"""

UNANSWERED_REQUESTS_SQL = f"""
WITH k AS ({BATCH_KEYS_SQL}),
open AS (SELECT src_typ, request_key, count(DISTINCT rnk_num) AS n_batches FROM k
         WHERE request_key NOT IN (SELECT identifier FROM ({ANSWERS_SQL}) WHERE identifier IS NOT NULL)
         GROUP BY src_typ, request_key),
r AS (SELECT identifier, reason FROM (
        SELECT identifier, reason, row_number() OVER (PARTITION BY identifier
                 ORDER BY received_at DESC, reason DESC NULLS LAST) AS rn
        FROM ({UNMAPPED_SQL}) WHERE identifier IS NOT NULL) WHERE rn = 1)
SELECT open.src_typ, open.request_key, open.n_batches, r.reason
FROM open LEFT JOIN r ON r.identifier = open.request_key
"""

REPLY_FAILURE_REPORT_SQL = """
SELECT run_id, src_typ, rnk_num, count(*) AS n_attempts, count(*) FILTER (WHERE http_status <> 200) AS n_failed,
       coalesce(bool_or(http_status = 200 AND json_valid(body)
                        AND json_type(json_extract(body, '$.body.mapped')) = 'ARRAY'), false) AS usable,
       arg_max(http_status, (attempt, received_at, reply_id)) AS last_status
FROM map_replies GROUP BY run_id, src_typ, rnk_num
"""

UNMAPPED_REASONS_SQL = f"""
SELECT src_typ, reason, count(*) AS n_elements, count(DISTINCT identifier) AS n_identifiers
FROM ({UNMAPPED_SQL}) GROUP BY src_typ, reason
"""

ANSWER_LATENCY_SQL = """
WITH s AS (SELECT src_typ, rnk_num, min(time) AS staged_at FROM request_queue GROUP BY 1, 2),
r AS (SELECT src_typ, rnk_num, epoch(received_at)::BIGINT AS at_s,
             coalesce(http_status = 200 AND json_valid(body)
                      AND json_type(json_extract(body, '$.body.mapped')) = 'ARRAY', false) AS ok
      FROM map_replies),
j AS (SELECT s.*, r.at_s, r.ok FROM s LEFT JOIN r
      ON r.src_typ = s.src_typ AND r.rnk_num = s.rnk_num AND r.at_s >= s.staged_at),
f AS (SELECT src_typ, rnk_num, staged_at, min(at_s) FILTER (WHERE ok) AS answered_at FROM j GROUP BY 1, 2, 3)
SELECT f.src_typ, f.rnk_num, f.staged_at, f.answered_at, f.answered_at - f.staged_at AS latency_seconds,
       (SELECT count(*) FROM j WHERE j.src_typ = f.src_typ AND j.rnk_num = f.rnk_num AND NOT j.ok
          AND (f.answered_at IS NULL OR j.at_s < f.answered_at)) AS failed_before
FROM f
"""
