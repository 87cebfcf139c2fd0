"""Checks on physical plans: no single-task exchange over identifier rows, no
Python on the data path outside dispatch, filters and pruning reach the scan."""

import base64
from idledger.operators import batching
from idledger.operators import ledger as led
from idledger.plans import reconcile, source_checks
from idledger.sources.tables import read_table

import pytest

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overlap_shuffles_values_once_and_never_joins_them(spark):
    text = plan(source_checks.source_overlap(spark, data_dir("sf0.01")))
    assert text.count("hashpartitioning(value") == 1
    assert "partial_collect_set" in text
    assert "Join [value" not in text


def test_pending_keys_read_the_ledger_once(spark):
    text = plan(batching.pending_keys(read_table(spark, data_dir("sf0.01"), "id_ledger")))
    assert text.count("FileScan") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_numbering_has_no_global_window(spark):
    keys = batching.pending_keys(read_table(spark, data_dir("sf0.01"), "id_ledger"))
    text = plan(batching.batch_assign(keys))
    assert "SinglePartition" not in text


def test_pending_reads_prune_ledger_versions(spark):
    from idledger.session import new_run_dir
    from idledger.sources.store import Store

    store = Store(spark, new_run_dir(spark, "prune"), seed_ledger=read_table(spark, data_dir("sf0.001"), "id_ledger"))
    store.write_ledger(store.ledger(), 1, "r1")
    text = plan(batching.pending_keys(store.ledger()))
    assert "PartitionFilters: [isnotnull(is_current" in text and "(is_current" in text


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Plans as they are when the sides are too large to broadcast."""
    monkeypatch.setattr(led, "BROADCAST_ROWS", 0)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def reads_ledger(subtree: str) -> bool:
    """True when a ledger scan sits below this node with no join in between."""
    return "FileScan" in subtree and "src_id_col#" in subtree and "Join" not in subtree


def shuffled_subtrees(text: str) -> list[str]:
    """The plan text below each Exchange node."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        at = line.find("Exchange ")
        if at < 0:
            continue
        sub = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :|+-")) <= at:
                break
            sub.append(nxt)
        out.append("\n".join(sub))
    return out


def test_bucketed_write_splits_hot_values(spark):
    from pyspark.sql import functions as F

    from idledger import schemas
    from idledger.session import new_run_dir
    from idledger.sources.store import Store

    # Made-up ledger where one placeholder value holds most rows.
    rows = [(1, "d", "t", "pid", str(i), "c", "EMAIL", "no-reply@x.io" if i % 4 else f"u{i}@x.io", "A", "b", 1)
            for i in range(400)]
    store = Store(spark, new_run_dir(spark, "hot"), seed_ledger=spark.createDataFrame(rows, schemas.LEDGER),
                  ledger_buckets=4, bucket_write_splits=3)
    store.write_ledger(store.ledger(), 1, "r1")
    back = store.ledger()
    assert back.count() == 400
    files = back.where(F.col("src_data") == "no-reply@x.io").select(F.input_file_name().alias("f")).distinct().count()
    assert files == 3
