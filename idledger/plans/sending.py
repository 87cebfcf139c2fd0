"""Sending staged requests: cut into batches once, then posted wave by wave.

A run cuts what is staged into batches and saves them.  A wave takes a few
batches of every lane, seals them just before they are posted, and saves what
came back before the next wave begins.  An envelope that would be posted too
late is sealed anew.  Batches that failed are posted again once all others had
their turn, after a wait that grows with each attempt.

Every wave is a folder of its own, so a run that stopped goes on with the first
wave that was not saved, with the same batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger import schemas
from idledger.operators import batching, envelopes
from idledger.operators.dispatch import ATTEMPTS, BASE_WAIT_SECONDS, LANES, Transport, dispatch
from idledger.sources import fs
from idledger.sources.store import Store

ARROW_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH = ["src_typ", "rnk_num"]
TOO_OLD = "attempts = 0"
FAILED = "attempts > 0 AND NOT status <=> 200"


class NothingPosted(RuntimeError):
    """A whole wave of envelopes was too old before its first post."""


@dataclass(frozen=True)
class Pace:
    """How batches are posted: lanes, attempts and waits of the service, waves and the age of envelopes."""

    lanes: int = LANES
    attempts: int = ATTEMPTS
    base_wait: float = BASE_WAIT_SECONDS
    sleep: Callable[[float], None] = time.sleep
    per_wave: int = 20  # batches of a lane in one wave
    max_age: float = 60.0  # seconds from sealing an envelope to posting it
    clock: Callable[[], float] = time.time


def post_round(store: Store, sealed: DataFrame, transport: Transport, run_id: str, lanes: int, attempts: int,
               base_wait: float, sleep: Callable[[float], None], tried_before: int = 0, table: str = "outcomes",
               good_until: float | None = None, clock: Callable[[], float] = time.time) -> DataFrame:
    """Posts one round and returns its outcomes as written.

    The round is posted by this one write; reading the outcomes back never posts
    again.  A task retried after a lost executor may repost its lane (at least
    once), which the answer de-duplication absorbs.
    """
    spark = store.spark
    previous = spark.conf.get(ARROW_BATCH, None)
    spark.conf.set(ARROW_BATCH, "16")  # payloads run to hundreds of kilobytes each
    try:
        outcomes = dispatch(sealed, transport, lanes, attempts, base_wait, sleep, tried_before, good_until, clock)
        store.put_run(table, outcomes, schemas.OUTCOMES_RUN, run_id)
    finally:
        if previous is None:
            spark.conf.unset(ARROW_BATCH)
        else:
            spark.conf.set(ARROW_BATCH, previous)
    return store.read_run(table, schemas.OUTCOMES_RUN, run_id)


def cut_batches(store: Store, staged: DataFrame, run_ts: int, run_id: str, pace: Pace = Pace(),
                sizes: dict[str, int] | None = None) -> DataFrame:
    """The run's batches with lane and wave, saved at the first call and the same ever after.

    Requests of a single run are sent as they were staged.  Where several runs left some, the distinct
    keys of all are cut anew: each key is sent once, and no batch exceeds its size.
    """
    path = f"{store.path('sending')}/{run_id}/batches"
    if not fs.exists(store.spark, f"{path}/_SUCCESS"):
        ready = batching.recut(staged, run_ts, sizes) if batching.has_copies(staged) else staged
        laned = ready.join(batching.lane_assign(ready, pace.lanes), BATCH)
        wave = F.floor((F.col("rec_num") - 1) / (pace.lanes * pace.per_wave)).cast("int")
        tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        (laned.select(*BATCH, "payload", "rec_num", "lane", wave.alias("wave")).repartitionByRange(tasks, "rec_num")
         .write.mode("overwrite").partitionBy("wave").parquet(path))
    return store.spark.read.schema(
        "src_typ string, rnk_num bigint, payload string, rec_num bigint, lane int, wave int").parquet(path)


def _post_wave(store: Store, batches: DataFrame, transport: Transport, key: DataFrame, table: str, name: str,
               attempt: int, pace: Pace) -> tuple[int, bool]:
    """One post of each batch; returns how many failed, and whether anything was posted now."""
    failed, posted, late = 0, False, batches
    for turn in count():
        part = f"{name}-{turn}"
        if not store.has_run(table, part):
            now = pace.clock()
            post_round(store, envelopes.seal(late, key, int(now * 1000)), transport, part, pace.lanes, 1, 0.0, pace.sleep,
                       attempt - 1, table, now + pace.max_age, pace.clock)
            posted = True
        done = store.read_run(table, schemas.OUTCOMES_RUN, part)
        n = done.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.expr(TOO_OLD)).alias("old"), F.count_if(F.expr(FAILED)).alias("failed")).first()
        failed += n["failed"]
        if not n["old"]:
            return failed, posted
        if n["old"] == n["all"]:
            raise NothingPosted(f"no envelope was posted within {pace.max_age} s")
        late = batches.join(done.where(TOO_OLD).select(*BATCH), BATCH, "left_semi")


def send_in_waves(store: Store, batches: DataFrame, transport: Transport, key: DataFrame, run_id: str,
                  pace: Pace = Pace()) -> DataFrame:
    """Posts the run's saved batches; returns one outcome row per post, with its number as ``attempt``."""
    table = f"sending/{run_id}/outcomes"
    folders = fs.list_dirs(store.spark, f"{store.path('sending')}/{run_id}/batches")
    left = sorted(int(f.removeprefix("wave=")) for f in folders if f.startswith("wave="))
    for attempt in range(1, pace.attempts + 1):
        failed, any_posted = [], False
        for wave in left:
            part = batches.where(F.col("wave") == wave)
            if attempt > 1:
                before = F.col("run_id").startswith(f"try{attempt - 1}-wave{wave}-")
                part = part.join(store.read(table, schemas.OUTCOMES_RUN).where(before).where(FAILED).select(*BATCH), BATCH, "left_semi")
            n, posted = _post_wave(store, part, transport, key, table, f"try{attempt}-wave{wave}", attempt, pace)
            any_posted |= posted
            if n:
                failed.append(wave)
        left = failed
        if not left:
            break
        if any_posted and attempt < pace.attempts:
            pace.sleep(pace.base_wait * attempt)
    number = F.regexp_extract("run_id", "^try([0-9]+)-", 1).cast("int")
    return store.read(table, schemas.OUTCOMES_RUN).where("attempts > 0").withColumn("attempt", number).drop("run_id")
