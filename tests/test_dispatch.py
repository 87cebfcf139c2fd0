import base64
import io
import json
import os
import sys
import tempfile
import urllib.error
import urllib.request
import uuid

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F

# The fake transports and sleep recorders below run in Python workers, which
# cannot import this test module, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A made-up client secret: 32 bytes 0..31, base64 encoded.
SECRET = base64.b64encode(bytes(range(32))).decode()


def test_gcm_matches_known_vector(spark):
    row = spark.range(1).select(F.hex(F.aes_encrypt(
        F.unhex(F.lit("00" * 16)), F.unhex(F.lit("00" * 32)), F.lit("GCM"), F.lit("DEFAULT"),
        F.unhex(F.lit("00" * 12)))).alias("h")).first()
    assert row.h == "00" * 12 + "CEA7403D4D606B6E074EC5D3BAF39D18" + "D0D1C8A799996BF0265B98B5D48AB919"


class FlakyTransport:
    """Fails batch 2 twice with 503, answers the rest at once (made-up answers)."""

    def __init__(self, answers):
        self.answers = answers
        self.calls = {}

    def __call__(self, request):
        k = (request["src_typ"], request["rnk_num"])
        if k == ("EMAIL", 2) and request["attempt"] < 3:
            return 503, "busy"
        return (200, self.answers[k]) if k in self.answers else (500, "unknown batch")


class WaitLog:
    """Records requested waits as files, readable after the tasks finish."""

    def __init__(self):
        self.folder = tempfile.mkdtemp(prefix="waits-")

    def __call__(self, seconds):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(str(seconds))

    def waits(self):
        return sorted(float(open(os.path.join(self.folder, n)).read()) for n in os.listdir(self.folder))


def _sealed(spark, n):
    rows = [Row(src_typ="EMAIL", rnk_num=i, rec_num=i, lane=i % 10, envelope=f"env{i}") for i in range(1, n + 1)]
    return spark.createDataFrame(rows)
