"""Ledger rewrites: merge a change set by key, reconcile answers, mark rotations.

Parquet has no row-level update, so every rewrite is a plan that reads the old
ledger and produces the new one:

    unchanged rows  = ledger  LEFT ANTI JOIN  change keys
    replaced rows   = (ledger JOIN change keys) -> new values -> DISTINCT

The change set of a run (a rotation poll, one run's answers) is usually far
smaller than the ledger.  It is broadcast when a bounded count shows at most
``BROADCAST_ROWS`` rows, so neither branch shuffles the ledger; beyond that
bound both sides are shuffled by key (sort-merge), and a hot key on the ledger
side (a placeholder address on many sightings) is split by adaptive skew-join
handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idledger.functions.keys import PENDING, PHONE, request_key
from idledger.operators.sizing import broadcast_if_small
from idledger.schemas import LEDGER_COLUMNS, PROV

KEY = "_key"
# Change sets up to this many rows (about 100 bytes each) are broadcast.
BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, saved: bool = False) -> DataFrame:
    return broadcast_if_small(df, BROADCAST_ROWS, saved)


def with_key(ledger: DataFrame) -> DataFrame:
    """Adds the request key a row is matched on (email as is, phone as sent)."""
    return ledger.withColumn(KEY, request_key("src_typ", "src_data"))


def is_pending(c: str = "is_current") -> Column:
    """``is_current = 0``, with NULL treated as not pending."""
    return F.coalesce(F.col(c) == 0, F.lit(False))


def upsert(ledger: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Every ledger row sharing ``key`` with a change is replaced by the changes."""
    keys = small_side(changes.select(key).where(F.col(key).isNotNull()).distinct())
    kept = ledger.join(keys, key, "left_anti")
    return kept.select(*LEDGER_COLUMNS).unionByName(changes.select(*LEDGER_COLUMNS))


def answer_side(answers: DataFrame, saved: bool = False) -> DataFrame:
    """Answers restated in ``src_data`` terms, so the ledger is joined on its raw value.

    A ledger row's key is its ``src_data``, except for a phone without '+', whose
    key is '+' followed by it.  So an answer ``i`` can match the raw value ``i``
    (``_plus`` false) and, when ``i`` starts with '+', the raw value ``i[1:]`` of
    such a phone (``_plus`` true).  Joining on the raw value lets a ledger that
    is stored bucketed by ``src_data`` be read without a shuffle.  ``saved`` answers,
    read back from a table, aren't saved again.
    """
    a = answers.select("identifier", F.col("advertising_id").alias("_aid"), F.col("bucket_id").alias("_bid")).where(
        F.col("identifier").isNotNull())
    forms = F.when(F.startswith("identifier", F.lit("+")), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    raw = F.when(F.col("_plus"), F.substring("identifier", 2, 1 << 30)).otherwise(F.col("identifier"))
    both = a.withColumn("_plus", F.explode(forms)).select(raw.alias("_sd"), "_plus", "_aid", "_bid")
    return small_side(both, saved)


def _answer_match(ledger: DataFrame, a: DataFrame):
    phone = F.coalesce(ledger["src_typ"] == PHONE, F.lit(False))
    plus = F.instr(ledger["src_data"], "+") > 0
    same_form = F.when(a["_plus"], phone & ~plus).otherwise(~phone | plus)
    return (ledger["src_data"] == a["_sd"]) & same_form


def answered(ledger: DataFrame, a: DataFrame, run_ts: int, flag: int) -> DataFrame:
    """Ledger rows that match an answer of :func:`answer_side`, with its mapping, one per distinct provenance."""
    return ledger.join(a, _answer_match(ledger, a)).select(
        F.lit(run_ts).cast("long").alias("time"), *[ledger[c] for c in PROV],
        F.col("_aid").alias("advertising_id"), F.col("_bid").alias("bucket_id"),
        F.lit(flag).cast("int").alias("is_current"),
    ).repartition(*PROV).dropDuplicates(PROV)  # dealt anew, so the join may be split at a hot value


def answer_join(ledger: DataFrame, answers: DataFrame, run_ts: int, flag: int) -> DataFrame:
    """Ledger rows whose request key was answered, one per distinct provenance.

    ``answers`` holds one row per identifier (identifier, advertising_id,
    bucket_id).  Any state and either type may join.
    """
    return answered(ledger, answer_side(answers), run_ts, flag)


def unanswered(ledger: DataFrame, a: DataFrame) -> DataFrame:
    """Ledger rows that match no answer of :func:`answer_side`, unchanged."""
    return ledger.join(a, _answer_match(ledger, a), "left_anti").select(*LEDGER_COLUMNS)


def reconcile(ledger: DataFrame, answers: DataFrame, run_ts: int) -> DataFrame:
    """The ledger after answers are applied: answered keys become current."""
    a = answer_side(answers)
    return unanswered(ledger, a).unionByName(answered(ledger, a, run_ts, 1))


def each_part(parts: list[DataFrame], fn) -> DataFrame:
    """``fn`` applied to every ledger part, results combined.

    Exact for the reconcile rewrites: a delta holds only values that were in
    neither the base nor an earlier delta when it was collected, so no sighting
    is in two parts and de-duplicating per part equals de-duplicating the
    whole ledger.  Kept apart, a bucketed base joins the answers on its
    identifier without being shuffled, also when the answers are too many to
    broadcast.
    """
    out = fn(parts[0])
    for part in parts[1:]:
        out = out.unionByName(fn(part))
    return out


def pending_delete(ledger: DataFrame, answers: DataFrame) -> DataFrame:
    """Drops pending rows that were answered; only pending rows are shuffled."""
    a = small_side(answers.select(F.col("identifier").alias(KEY)).where(F.col(KEY).isNotNull()).distinct())
    pend = with_key(ledger.where(is_pending())).join(a, KEY, "left_anti").select(*LEDGER_COLUMNS)
    return ledger.where(~is_pending()).select(*LEDGER_COLUMNS).unionByName(pend)


def rotated_set(feed: DataFrame) -> DataFrame:
    """Distinct non-NULL bucket ids of a rotation poll."""
    return feed.select("bucket_id").where(F.col("bucket_id").isNotNull()).distinct()


def _bucket_side(buckets: DataFrame) -> DataFrame:
    # 'PENDING' is the bucket of every unmapped row: the hottest key of the
    # ledger, and never a rotated bucket, so it is kept out of the joins.
    return small_side(buckets.where(F.col("bucket_id") != PENDING))


def _rows_in(ledger: DataFrame, b: DataFrame) -> DataFrame:
    return ledger.where(F.col("bucket_id") != PENDING).join(b, "bucket_id", "left_semi")


def _rows_not_in(ledger: DataFrame, b: DataFrame) -> DataFrame:
    other = ledger.where(F.col("bucket_id").isNull() | (F.col("bucket_id") == PENDING))
    rest = ledger.where(F.col("bucket_id") != PENDING).join(b, "bucket_id", "left_anti")
    return other.select(*LEDGER_COLUMNS).unionByName(rest.select(*LEDGER_COLUMNS))


def _stale_copies(ledger: DataFrame, b: DataFrame, run_ts: int) -> DataFrame:
    return _rows_in(ledger, b).select(
        F.lit(run_ts).cast("long").alias("time"), *PROV, "advertising_id", "bucket_id",
        F.lit(0).cast("int").alias("is_current"),
    ).distinct()


def stale_mark(ledger: DataFrame, buckets: DataFrame, run_ts: int) -> DataFrame:
    """Pending copies (old mapping kept) of every row in a rotated bucket, distinct."""
    return _stale_copies(ledger, _bucket_side(buckets), run_ts)


def stale_delete(ledger: DataFrame, buckets: DataFrame) -> DataFrame:
    """Drops current rows in rotated buckets; every other row stays."""
    current = F.coalesce(F.col("is_current") == 1, F.lit(False))
    kept_current = _rows_not_in(ledger.where(current), _bucket_side(buckets))
    return ledger.where(~current).select(*LEDGER_COLUMNS).unionByName(kept_current)


def rotate(ledger: DataFrame, buckets: DataFrame, run_ts: int) -> DataFrame:
    """The ledger after a rotation: rows of rotated buckets become distinct pending copies."""
    b = _bucket_side(buckets)
    return _rows_not_in(ledger, b).unionByName(_stale_copies(ledger, b, run_ts))
