import datetime as dt

import pytest
from pyspark.sql import Row

from idledger import schemas
from idledger.operators import ledger as led

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def test_repeated_rotation_keeps_one_pending_row(spark):
    ledger = spark.createDataFrame([
        (1, "d", "t", "pid", "1", "email", "EMAIL", "a@x.io", "A", "b1", 1),
        (1, "d", "t", "pid", "1", "email", "EMAIL", "a@x.io", "A", "b1", 0),
        (1, "d", "t", "pid", "2", "email", "EMAIL", "c@x.io", "PENDING", "PENDING", 0),
        (1, "d", "t", "pid", "3", "email", "EMAIL", "d@x.io", "D", "b2", 1),
    ], schemas.LEDGER)
    b = spark.createDataFrame([Row(bucket_id="b1")])
    once = led.rotate(ledger, b, 5)
    twice = led.rotate(once, b, 6)
    rows = sorted((r.src_data, r.is_current, r.time) for r in twice.collect())
    assert rows == [("a@x.io", 0, 6), ("c@x.io", 0, 1), ("d@x.io", 1, 1)]
