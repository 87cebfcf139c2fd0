"""Edge cases of keys, batches and answers, on rows built here (made-up values)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from idledger import schemas
from idledger.operators import batching
from idledger.operators import ledger as led
from idledger.plans.reconcile import keyed_answers


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(1, "d", "t", "pid", str(i), "c", typ, data, "PENDING", "PENDING", 0) for i, (typ, data) in enumerate(rows)],
        schemas.LEDGER)


def test_fifty_thousand_keys_cut_into_batches(spark):
    keys = spark.range(50_000).selectExpr("'EMAIL' AS src_typ", "format_string('k%06d@x.io', id) AS request_key")
    out = batching.batch_assign(keys, {"EMAIL": 20_000, "PHONE": 25_000}, partitions=7)
    sizes = {r.rnk_num: r["count"] for r in out.groupBy("rnk_num").count().collect()}
    assert sizes == {1: 19_999, 2: 20_000, 3: 10_001}
    phones = keys.selectExpr("'PHONE' AS src_typ", "request_key")
    sizes = {r.rnk_num: r["count"] for r in batching.batch_assign(phones, partitions=5).groupBy("rnk_num").count().collect()}
    assert sizes == {1: 24_999, 2: 25_000, 3: 1}


def test_no_pending_keys_no_requests(spark):
    ledger = _ledger(spark, [("EMAIL", "myname@mysite")])
    assert batching.request_payloads(batching.batch_assign(batching.pending_keys(ledger)), 1).count() == 0


def test_dropped_leading_zero_resolves_only_with_restore(spark):
    ledger = _ledger(spark, [("PHONE", "0412345678"), ("PHONE", "15550000001")])
    answers = spark.createDataFrame([Row(reply_id=1, identifier="412345678", advertising_id="A", bucket_id="b"),
                                     Row(reply_id=2, identifier="+15550000001", advertising_id="B", bucket_id="b"),
                                     Row(reply_id=3, identifier=None, advertising_id="C", bucket_id="b")])
    plain = {r.reply_id: r.request_key for r in keyed_answers(answers, ledger).collect()}
    restored = {r.reply_id: r.request_key for r in keyed_answers(answers, ledger, restore_phones=True).collect()}
    assert plain == {1: None, 2: "+15550000001", 3: None}
    assert restored == {1: "+0412345678", 2: "+15550000001", 3: None}


def test_one_value_in_two_sources_is_sent_once(spark):
    rows = spark.createDataFrame(
        [(1, "d", "a", "pid", "1", "c", "EMAIL", "n@x.io", "PENDING", "PENDING", 0),
         (1, "d", "b", "pid", "2", "c", "EMAIL", "n@x.io", "PENDING", "PENDING", 0)], schemas.LEDGER)
    assert [r.request_key for r in batching.pending_keys(rows).collect()] == ["n@x.io"]


states = st.lists(st.tuples(st.sampled_from(["EMAIL", "PHONE"]), st.sampled_from(["a@x.io", "15550001", "+15550001", "1+5"]),
                            st.sampled_from(["1", "2", None]), st.sampled_from([0, 1]),
                            st.sampled_from(["b1", "b2", "PENDING"])), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None)
@given(rows=states, parts=st.integers(min_value=1, max_value=5))
def test_rewrites_keep_one_row_per_sighting_and_ignore_partitioning(spark, rows, parts):
    ledger = spark.createDataFrame(
        [(1, "d", "t", "pid", sid, "c", typ, data, "A" if cur else "PENDING", bucket if cur else "PENDING", cur)
         for typ, data, sid, cur, bucket in rows], schemas.LEDGER)
    answers = spark.createDataFrame([("a@x.io", "N1", "b2"), ("+15550001", "N2", "b1")],
                                    "identifier string, advertising_id string, bucket_id string")
    buckets = spark.createDataFrame([Row(bucket_id="b1")])

    def snapshot(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    for rewrite in (lambda l: led.reconcile(l, answers, 9), lambda l: led.rotate(l, buckets, 9)):
        a = rewrite(ledger)
        assert snapshot(a) == snapshot(rewrite(ledger.repartition(parts)))
        touched = a.where("time = 9")
        assert touched.count() == touched.dropDuplicates(schemas.PROV).count()
