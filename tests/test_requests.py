import json

import pytest
from pyspark.sql import Row

from idledger.operators import batching as ops

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def test_batches_of_small_size(spark):
    keys = spark.createDataFrame([Row(src_typ="EMAIL", request_key=f"k{i:05d}") for i in range(50)]
                                 + [Row(src_typ="PHONE", request_key=f"+1{i:05d}") for i in range(7)])
    out = ops.batch_assign(keys, {"EMAIL": 20, "PHONE": 25}, partitions=5).collect()
    sizes = {}
    for r in out:
        sizes[(r.src_typ, r.rnk_num)] = sizes.get((r.src_typ, r.rnk_num), 0) + 1
    assert sizes == {("EMAIL", 1): 19, ("EMAIL", 2): 20, ("EMAIL", 3): 11, ("PHONE", 1): 7}
    emails = sorted((r.rec_num, r.request_key) for r in out if r.src_typ == "EMAIL")
    assert emails == [(i + 1, f"k{i:05d}") for i in range(50)]


def test_numbering_ignores_input_partitioning(spark):
    rows = [Row(src_typ="EMAIL" if i % 3 else "PHONE", request_key=f"v{(i * 7919) % 1000:04d}") for i in range(1000)]
    base = spark.createDataFrame(rows).distinct()
    a = {(r.src_typ, r.request_key): r.rec_num for r in ops.number_keys(base.repartition(3), 4).collect()}
    b = {(r.src_typ, r.request_key): r.rec_num for r in ops.number_keys(base.repartition(11), 7).collect()}
    assert a == b
    for typ in ("EMAIL", "PHONE"):
        nums = sorted(v for (t, _), v in a.items() if t == typ)
        assert nums == list(range(1, len(nums) + 1))


def test_payload_escapes_quotes(spark):
    # Made-up phone values, one holding a double quote.
    keys = spark.createDataFrame([Row(src_typ="PHONE", request_key='+1"2'), Row(src_typ="PHONE", request_key="+3")])
    out = ops.request_payloads(ops.batch_assign(keys, partitions=2), 5).collect()
    assert json.loads(out[0].payload) == {"phone": ['+1"2', "+3"], "optout_check": 1}


def test_lanes_round_robin(spark):
    batches = spark.createDataFrame([Row(src_typ="EMAIL", rnk_num=i) for i in range(1, 13)])
    lanes = [r.lane for r in sorted(ops.lane_assign(batches).collect(), key=lambda r: r.rec_num)]
    assert lanes == [1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 1, 2]
