import os
import tempfile

import pyarrow.parquet as pq
import pytest

from idledger import schemas
from idledger.sources.tables import read_table
from idledger.streaming import collect as scollect

from conftest import data_dir, duck, spark_rows

NO_TIME = [c for c in schemas.LEDGER_COLUMNS if c != "time"]


def split_copy(src_dir: str, name: str, parts: int, reverse: bool = False) -> str:
    """A scratch data folder linking every table of ``src_dir``, with ``name`` split
    into ``parts`` files of a folder (in reverse row order when asked)."""
    out = tempfile.mkdtemp(prefix="stream-input-")
    for f in os.listdir(src_dir):
        if f != f"{name}.parquet":
            os.symlink(os.path.join(src_dir, f), os.path.join(out, f))
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    folder = os.path.join(out, f"{name}.parquet")
    os.makedirs(folder)
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collect_stream_adds_each_new_value_once(spark, folder):
    d = split_copy(data_dir(folder), "app_signups", 3)
    got = scollect.streaming_collect(spark, d, max_files_per_trigger=1)
    want = duck(data_dir(folder)).execute("""
        SELECT DISTINCT 'retail_demo', 'app_signups', 'null', CAST(NULL AS VARCHAR), 'email', 'EMAIL', email,
               'PENDING', 'PENDING', 0
        FROM app_signups a WHERE email IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM id_ledger l WHERE l.src_data = a.email)""").fetchall()
    assert spark_rows(got.select(*NO_TIME)) == spark_rows(spark.createDataFrame(want, got.select(*NO_TIME).schema))
