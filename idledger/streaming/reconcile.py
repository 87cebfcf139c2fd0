"""Continuous reconcile: service replies applied to the ledger as they arrive.

Replies may arrive in any order, so every applied answer is logged per
micro-batch (``answer_log``, partitioned by batch).  A batch's answer for an
identifier takes effect only when it is greater, by (received_at,
advertising_id, bucket_id), than every answer applied before; the ledger and
history are then updated as in the batch reconcile.  The log lookup touches only
the identifiers of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from idledger import schemas
from idledger.functions.replies import latest_answers
from idledger.plans.reconcile_run import with_answers
from idledger.session import new_run_dir
from idledger.sources.store import Store
from idledger.sources.tables import read_table
from idledger.streaming.common import batch_seconds, run_available, stream_table

ANSWER_LOG = StructType([
    StructField("identifier", schemas.S, True),
    StructField("advertising_id", schemas.S, True),
    StructField("bucket_id", schemas.S, True),
    StructField("received_at", schemas.T, True),
    StructField("run_id", schemas.S, True),
])


def winning(best: DataFrame, applied: DataFrame) -> DataFrame:
    """Answers of ``best`` greater than every earlier applied answer of their identifier."""
    prior = (applied.join(best.select("identifier"), "identifier", "left_semi")
             .groupBy("identifier").agg(F.max(F.struct("received_at", "advertising_id", "bucket_id")).alias("_p")))
    mine = F.struct("received_at", "advertising_id", "bucket_id")
    return (best.join(prior, "identifier", "left")
            .where(F.col("_p").isNull() | (mine > F.col("_p")))
            .select("identifier", "advertising_id", "bucket_id"))


def reconcile_stream(spark: SparkSession, data_dir: str, store: Store, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        run_id = f"reconcile-stream-{batch_id:010d}"
        batch = batch.persist()
        try:
            best = latest_answers(batch)
            if not store.has_ledger_run(run_id):
                ts = batch_seconds()
                applied = store.read("answer_log", ANSWER_LOG).where(F.col("run_id") != run_id)
                effective = winning(best, applied)
                store.write_ledger(with_answers(store, store.ledger_parts(), effective, ts, run_id), ts, run_id)
            store.put_run("answer_log", best, ANSWER_LOG, run_id)
        finally:
            batch.unpersist()

    run_available(stream_table(spark, data_dir, "map_replies", max_files_per_trigger), process, checkpoint)


def streaming_reconcile(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger after every reply of ``map_replies`` is streamed through reconcile."""
    store = Store(spark, new_run_dir(spark, "stream-reconcile"), seed_ledger=read_table(spark, data_dir, "id_ledger"))
    reconcile_stream(spark, data_dir, store, store.path("checkpoints/reconcile"), max_files_per_trigger)
    return store.ledger()
