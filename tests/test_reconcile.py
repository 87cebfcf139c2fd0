import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from idledger import schemas
from idledger.functions import replies as rp
from idledger.operators import ledger as led
from idledger.plans import reconcile as plans
from idledger.schemas import LEDGER

from conftest import assert_same, data_dir, duck

FOLDERS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (plans.response_dedup, plans.RESPONSE_DEDUP_SQL),
    (plans.flatten_mapped, plans.FLATTEN_MAPPED_SQL),
    (plans.phone_zero_restore, plans.PHONE_ZERO_RESTORE_SQL),
    (plans.response_key, plans.RESPONSE_KEY_SQL),
    (plans.response_join, plans.RESPONSE_JOIN_SQL),
    (plans.pending_delete, plans.PENDING_DELETE_SQL),
    (plans.advertising_id_churn, plans.ADVERTISING_ID_CHURN_SQL),
    (plans.batch_answer_rate, plans.BATCH_ANSWER_RATE_SQL),
    (plans.unanswered_requests, plans.UNANSWERED_REQUESTS_SQL),
    (plans.reply_failure_report, plans.REPLY_FAILURE_REPORT_SQL),
    (plans.unmapped_reasons, plans.UNMAPPED_REASONS_SQL),
    (plans.answer_latency, plans.ANSWER_LATENCY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def _replies(spark, rows):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [Row(reply_id=i, run_id="r", src_typ=t, rnk_num=1, lane=1, attempt=1, http_status=s,
             received_at=base + dt.timedelta(seconds=i), body=b) for i, (t, s, b) in enumerate(rows)],
        "reply_id bigint, run_id string, src_typ string, rnk_num bigint, lane int, attempt int, "
        "http_status int, received_at timestamp, body string")


def test_reply_shapes(spark):
    # Made-up replies: one good, one empty, one without mapped, one truncated, one failed.
    df = _replies(spark, [
        ("EMAIL", 200, '{"body":{"mapped":[{"identifier":"a@x.io","advertising_id":"A1","bucket_id":"b1"},'
                       '{"identifier":null,"advertising_id":"A2","bucket_id":"b2"}]},"status":"success"}'),
        ("EMAIL", 200, '{"body":{"mapped":[]},"status":"success"}'),
        ("EMAIL", 200, '{"body":{"unmapped":[{"identifier":"x","reason":"invalid"}]},"status":"success"}'),
        ("EMAIL", 200, '{"body":{"mapped":[{"identifier":"b@x.io"'),
        ("EMAIL", 500, None),
    ])
    got = sorted(((r.reply_id, r.identifier) for r in rp.answers(df, ["reply_id"]).collect()), key=str)
    assert got == [(0, "a@x.io"), (0, None)]
    failed = sorted(r.error for r in plans.failed_batches(df).collect())
    assert len(failed) == 2 and "reply 2" in failed[0] and "reply 3" in failed[1]


def test_conflicting_answers_resolve_to_latest(spark):
    df = _replies(spark, [
        ("EMAIL", 200, '{"body":{"mapped":[{"identifier":"a@x.io","advertising_id":"OLD","bucket_id":"b1"}]}}'),
        ("EMAIL", 200, '{"body":{"mapped":[{"identifier":"a@x.io","advertising_id":"NEW","bucket_id":"b1"}]}}'),
    ])
    best = rp.latest_answers(df).collect()
    assert [(r.identifier, r.advertising_id) for r in best] == [("a@x.io", "NEW")]


def test_reconcile_replaces_every_state_once(spark):
    rows = [
        (1, "d", "t", "pid", "1", "email", "EMAIL", "a@x.io", "PENDING", "PENDING", 0),
        (1, "d", "t", "pid", "1", "email", "EMAIL", "a@x.io", "OLD", "b0", 1),
        (1, "d", "t", "pid", "2", "phone", "PHONE", "15550001", "PENDING", "PENDING", 0),
        (1, "d", "t", "pid", "3", "phone", "PHONE", "+15550001", "PENDING", "PENDING", 0),
        (1, "d", "t", "pid", "4", "email", "EMAIL", "myname@mysite", "PENDING", "PENDING", 0),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    answers = spark.createDataFrame([("a@x.io", "A", "b1"), ("+15550001", "P", "b2"), (None, "N", "b3")],
                                    "identifier string, advertising_id string, bucket_id string")
    out = sorted((r.src_id, r.src_data, r.advertising_id, r.is_current, r.time)
                 for r in led.reconcile(ledger, answers, 9).collect())
    assert out == [("1", "a@x.io", "A", 1, 9), ("2", "15550001", "P", 1, 9), ("3", "+15550001", "P", 1, 9),
                   ("4", "myname@mysite", "PENDING", 0, 1)]


def test_replies_before_staging_leave_the_batch_unanswered(spark, tmp_path):
    spark.createDataFrame([(2_000_000_000, "EMAIL", 1, "{}"), (100, "EMAIL", 2, "{}")], schemas.REQUESTS).write.parquet(str(tmp_path / "request_queue.parquet"))
    good = '{"body":{"mapped":[{"identifier":"a","advertising_id":"x","bucket_id":"b"}]}}'
    rows = _replies(spark, [("EMAIL", 200, good)]).union(_replies(spark, [("EMAIL", 200, good)]).withColumn("rnk_num", F.lit(2).cast("long")))
    rows.write.parquet(str(tmp_path / "map_replies.parquet"))
    got = {r.rnk_num: (r.staged_at, r.answered_at, r.failed_before) for r in plans.answer_latency(spark, str(tmp_path)).collect()}
    assert got == {1: (2_000_000_000, None, 0), 2: (100, 1_704_067_200, 0)}


def test_only_whole_json_objects_are_replies(spark):
    # Made-up bodies: what follows or surrounds the object makes each one unusable.
    good = '{"body":{"mapped":[{"identifier":"a","advertising_id":"x","bucket_id":"b"}]}}'
    bad = [good + " x", good + good, good + "]", good.replace('"', "'"), "[" + good + "]", good[:-3], "{bad", "", None]
    df = rp.with_parsed(_replies(spark, [("EMAIL", 200, b) for b in [good, f" {good}\n", *bad]]))
    assert [r.parsed_ok for r in df.orderBy("reply_id").collect()] == [True, True] + [False] * len(bad)
    assert rp.answers(df.drop("mapped", "unmapped", "parsed_ok")).count() == 2
