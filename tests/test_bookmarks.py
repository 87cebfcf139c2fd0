"""Collecting from bookmarks, and rebuilding a ledger."""

import datetime as dt
import os
import tempfile

import pytest

from idledger import schemas
from idledger.operators import sizing
from idledger.plans import rebuild
from idledger.sources.store import Store

from conftest import assert_same, data_dir, duck


def test_mappings_of_rotated_buckets_are_pending(spark):
    def row(time, value, aid, bucket, typ="EMAIL"):
        return time, "d", "t", "i", "1", "c", typ, value, aid, bucket, 1

    seen = spark.createDataFrame([row(1, v, None, None, t) for v, t in
                                  [("a", "EMAIL"), ("a", "EMAIL"), ("b", "EMAIL"), ("c", "EMAIL"), ("49", "PHONE")]], schemas.LEDGER)
    history = spark.createDataFrame([row(5, "a", "A1", "x"), row(6, "a", "A2", "y"), row(5, "b", "B", "x"),
                                     row(7, "+49", "P", "y", "PHONE")], schemas.LEDGER)
    reports = spark.createDataFrame([(6, "x", ""), (6, "y", "")], schemas.ROTATED_BUCKETS)
    got = {(r.src_data, r.advertising_id, r.bucket_id, r.is_current, r.time) for r in rebuild.rebuilt(seen, history, reports, 9).collect()}
    assert got == {("a", "A2", "y", 1, 6), ("b", "B", "x", 0, 9), ("c", "PENDING", "PENDING", 0, 9), ("49", "P", "y", 1, 7)}


def test_rebuild_is_dealt_to_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    used, write = [], Store.write_ledger

    def noted(store, *args):
        used.append((int(spark.conf.get(sizing.TASKS)), spark.conf.get(sizing.MERGED_UP_TO)))
        return write(store, *args)

    before = [spark.conf.get(name) for name in (sizing.TASKS, sizing.MERGED_UP_TO)]
    monkeypatch.setattr(Store, "write_ledger", noted)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    d = data_dir("sf0.001")
    assert_same(rebuild.ledger_rebuild(spark, d), duck(d), rebuild.LEDGER_REBUILD_SQL)
    assert used[0][0] > 8 and used[0][1] == sizing.TASK_BYTES
    assert [spark.conf.get(name) for name in (sizing.TASKS, sizing.MERGED_UP_TO)] == before
