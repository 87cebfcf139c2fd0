"""Shared pieces of the streaming jobs: stream sources and micro-batch runs.

Every stream writes through ``foreachBatch``.  Each micro-batch's writes are
keyed by its batch id and skipped when already complete, so a query restarted
from its checkpoint replays an unfinished batch without writing anything
twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from idledger import schemas
from idledger.sources import fs
from idledger.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as an append-only stream with its fixed schema.

    A folder is watched for new files; a single-file table is matched by a glob
    naming exactly that file (a file path itself is not a valid stream source).
    """
    path = table_path(data_dir, name)
    if not fs.is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_seconds() -> int:
    """Epoch second at which a micro-batch is applied."""
    return int(time.time())


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now, micro-batch by micro-batch, then stops."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
