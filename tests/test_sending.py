"""Waves, envelope age, leftovers of several runs, and stopped runs, against made-up services."""

import base64
import json
import os
import sys
import tempfile
import uuid

import pytest
from pyspark import cloudpickle

from idledger import schemas
from idledger.operators import batching
from idledger.plans import sending
from idledger.session import new_run_dir
from idledger.sources.store import Store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECRET = base64.b64encode(bytes(range(32))).decode()  # made up for the test


class Clock:
    """Stands still but for the seconds that posts take."""

    def __init__(self):
        self.now = 1_000_000.0

    def __call__(self):
        return self.now


class SlowService:
    """Takes ``seconds`` for a post and notes, in a file each, the batch and how old its envelope was."""

    def __init__(self, clock, seconds, refused=()):
        self.clock, self.began, self.seconds, self.refused = clock, clock.now, seconds, refused
        self.folder = tempfile.mkdtemp(prefix="posts-")

    def __call__(self, request):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            json.dump([request["rnk_num"], request["attempt"], self.clock.now - self.began], f)
        self.clock.now += self.seconds
        return (503, "busy") if request["rnk_num"] in self.refused and request["attempt"] < 3 else (200, "answer")

    def posts(self):
        return sorted(json.load(open(os.path.join(self.folder, n))) for n in os.listdir(self.folder))


def staged(spark, runs):
    """A store where each run left its batches: ``runs`` lists (type, batch number, keys) per run."""
    store = Store(spark, new_run_dir(spark, "sending"))
    for time, batches in enumerate(runs):
        rows = [(time, t, n, json.dumps({"phone" if t == "PHONE" else "email": keys, "optout_check": 1})) for t, n, keys in batches]
        store.append("requests", spark.createDataFrame(rows, schemas.REQUESTS), schemas.REQUESTS)
    return store


def test_leftovers_are_cut_anew(spark):
    old = [("EMAIL", 1, ["a", "b"]), ("EMAIL", 2, ["c", "d", None]), ("PHONE", 1, ["+2", "+1"])]
    new = [("EMAIL", 1, ["b", "e"]), ("EMAIL", 2, ["f"]), ("EMAIL", 1, ["b", "e"])]
    store = staged(spark, [old, new])
    sizes = {"EMAIL": 3, "PHONE": 3}
    batches = sending.cut_batches(store, store.read("requests", schemas.REQUESTS), 1, "r", sizes=sizes)
    got = {(r.src_typ, r.rnk_num): (r.lane, json.loads(r.payload)) for r in batches.collect()}
    assert got == {("EMAIL", 1): (1, {"email": ["a", "b"], "optout_check": 1}),
                   ("EMAIL", 2): (2, {"email": ["c", "d", "e"], "optout_check": 1}),
                   ("EMAIL", 3): (3, {"email": ["f"], "optout_check": 1}),
                   ("PHONE", 1): (4, {"phone": ["+1", "+2"], "optout_check": 1})}
    assert not batching.has_copies(batches)
