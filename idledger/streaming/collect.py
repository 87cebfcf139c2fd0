"""Continuous collection from an append-only source read as a stream.

Each micro-batch adds, as pending ledger rows, the values it holds that are not
in the ledger yet.  The ledger itself is the seen-set: it never expires, so it
is kept as a table rather than in a streaming state store, and a value seen in
several micro-batches is added once, by the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idledger.operators.collect import collect_new_rows, provenance_project
from idledger.session import new_run_dir
from idledger.sources import config as cfg
from idledger.sources.scan import source_values
from idledger.sources.store import Store
from idledger.sources.tables import read_table
from idledger.streaming.common import batch_seconds, run_available, stream_table

RUN_PREFIX = "stream-"


def collect_stream(spark: SparkSession, data_dir: str, store: Store, source: cfg.Source, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Runs the collection stream over everything available, then stops."""

    def process(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{RUN_PREFIX}{batch_id:010d}"
        if store.has_delta(run_id):
            return
        rows = provenance_project(source_values(batch, source), source, batch_seconds())
        store.append_ledger(collect_new_rows(rows, store.ledger_parts(exclude_run=run_id),
                                        save_known=not store.ledger_buckets), run_id)

    run_available(stream_table(spark, data_dir, source.src_tbl, max_files_per_trigger), process, checkpoint)


def streaming_collect(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The pending rows the sign-up stream adds to a working ledger seeded with ``id_ledger``."""
    source = cfg.find(cfg.load_sources(spark, data_dir), "app_signups")
    store = Store(spark, new_run_dir(spark, "stream-collect"), seed_ledger=read_table(spark, data_dir, "id_ledger"))
    collect_stream(spark, data_dir, store, source, store.path("checkpoints/collect"), max_files_per_trigger)
    return store.read_deltas(RUN_PREFIX)
