"""Continuous rotation: bucket reports applied to the ledger as they arrive.

Each micro-batch's distinct bucket ids are one rotation: rows of those buckets
become distinct pending copies with their old mapping, and a new ledger version
named after the batch is written.  A replayed batch whose version exists is
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idledger.operators.ledger import rotate, rotated_set
from idledger.session import new_run_dir
from idledger.sources.store import Store
from idledger.sources.tables import read_table
from idledger.streaming.common import batch_seconds, run_available, stream_table


def rotation_stream(spark: SparkSession, data_dir: str, store: Store, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        run_id = f"rotation-stream-{batch_id:010d}"
        if store.has_ledger_run(run_id):
            return
        ts = batch_seconds()
        store.write_ledger(rotate(store.ledger(), rotated_set(batch), ts), ts, run_id)

    run_available(stream_table(spark, data_dir, "bucket_feed", max_files_per_trigger), process, checkpoint)


def streaming_rotation(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger after the whole bucket feed is streamed through the rotation."""
    store = Store(spark, new_run_dir(spark, "stream-rotation"), seed_ledger=read_table(spark, data_dir, "id_ledger"))
    rotation_stream(spark, data_dir, store, store.path("checkpoints/rotation"), max_files_per_trigger)
    return store.ledger()
