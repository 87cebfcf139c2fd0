"""Build requests: pending keys, global numbering, fixed-size batches, JSON payloads.

Keys are numbered per type in ascending code-point order of the key (Spark
compares strings by UTF-8 bytes, which is code-point order), and the numbering
is cut into batches with ``rnk_num = floor(rec_num / size) + 1``, so batch 1
holds ``size - 1`` keys.

A global ``row_number()`` over the whole key set would move every key into one
task.  :func:`number_rows` instead range-partitions the rows, counts each
partition, and adds a per-partition offset taken from a running sum over the
(tiny) table of partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idledger.functions.keys import EMAIL, PHONE, is_email, phone_key
from idledger.functions.replies import build_payload, payload_keys
from idledger.session import shared_dir

# Identifiers per request: 20,000 emails or 25,000 phones (the service's size limits).
EMAIL_BATCH = 20_000
PHONE_BATCH = 25_000
SIZES = {EMAIL: EMAIL_BATCH, PHONE: PHONE_BATCH}
# Concurrent callers the service accepts.
LANES = 10


def pending(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("is_current") == 0)


def pending_emails(ledger: DataFrame) -> DataFrame:
    """Distinct pending emails with the sendable shape, exactly as stored."""
    return (
        pending(ledger)
        .where((F.col("src_typ") == EMAIL) & is_email("src_data"))
        .select(F.lit(EMAIL).alias("src_typ"), F.col("src_data").alias("request_key"))
        .distinct()
    )


def pending_phones(ledger: DataFrame) -> DataFrame:
    """Distinct pending phones in sent form ('+' prefixed unless one is present)."""
    return (
        pending(ledger)
        .where(F.col("src_typ") == PHONE)
        .select(F.lit(PHONE).alias("src_typ"), phone_key("src_data").alias("request_key"))
        .where(F.col("request_key").isNotNull())
        .distinct()
    )


def sent_key(src_typ: str = "src_typ", src_data: str = "src_data"):
    """The key a pending row is sent under: a well-formed email as stored, a
    phone in its '+' form; NULL for anything else (never sent)."""
    typ = F.col(src_typ)
    return (F.when((typ == EMAIL) & is_email(src_data), F.col(src_data))
            .when(typ == PHONE, phone_key(src_data)))


def pending_keys(ledger: DataFrame) -> DataFrame:
    """All keys the next run sends: ``(src_typ, request_key)``, distinct.

    The same keys as :func:`pending_emails` plus :func:`pending_phones`, from one
    read of the pending rows and one de-duplication.
    """
    return (
        pending(ledger)
        .where(F.col("src_typ").isin(EMAIL, PHONE))
        .select("src_typ", sent_key().alias("request_key"))
        .where(F.col("request_key").isNotNull())
        .distinct()
    )


def number_rows(df: DataFrame, order: list[str], groups: list[str] | None = None,
                partitions: int | None = None, name: str = "rec_num") -> DataFrame:
    """Adds ``name`` = 1, 2, ... per ``groups`` in ascending ``order`` (rows distinct on both).

    Range partitioning sorts the rows across ``partitions`` tasks; each row's
    position inside its sorted partition comes from the partition-local part of
    ``monotonically_increasing_id``.  The result is checkpointed so that the
    sampled range bounds, and so the positions, are fixed before the
    per-partition counts are taken.  The counts table has at most one row per
    partition and group value, a bound set by ``partitions``, so broadcasting it
    is safe; no task ever sees more than its own range of rows.
    """
    groups = list(groups or [])
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets), [*groups, "_pid"])
        .withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_pos", "_n", "_first", "_before")
    )


def number_keys(keys: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds ``rec_num`` = 1, 2, ... per ``src_typ`` in ascending ``request_key`` order."""
    return number_rows(keys, ["request_key"], ["src_typ"], partitions)


def batch_size(src_typ, sizes: dict[str, int]):
    expr = None
    for typ, size in sizes.items():
        expr = (F.when(F.col(src_typ) == typ, F.lit(size)) if expr is None
                else expr.when(F.col(src_typ) == typ, F.lit(size)))
    return expr


def batch_assign(keys: DataFrame, sizes: dict[str, int] | None = None, partitions: int | None = None) -> DataFrame:
    """``(src_typ, request_key, rec_num, rnk_num)`` for distinct keys."""
    sizes = sizes or SIZES
    numbered = number_keys(keys, partitions)
    return numbered.withColumn(
        "rnk_num", (F.floor(F.col("rec_num") / batch_size("src_typ", sizes)) + 1).cast("long")
    ).select("src_typ", "request_key", "rec_num", "rnk_num")


def request_payloads(batched: DataFrame, run_ts: int) -> DataFrame:
    """One JSON payload per ``(src_typ, rnk_num)``; keys ascending, escaped by ``to_json``.

    A batch holds at most one batch size of keys, so collecting it into one
    row is bounded by the size parameter.
    """
    return (
        batched.groupBy("src_typ", "rnk_num")
        .agg(F.sort_array(F.collect_list("request_key")).alias("_keys"))
        .select(
            F.lit(run_ts).cast("long").alias("time"),
            "src_typ",
            "rnk_num",
            build_payload("src_typ", F.col("_keys")).alias("payload"),
        )
    )


def lane_assign(batches: DataFrame, lanes: int = LANES, partitions: int | None = None) -> DataFrame:
    """Round-robin lanes for the distinct ``(src_typ, rnk_num)`` batches.

    ``rec_num`` counts batches by type then batch number; ``lane = rec_num % lanes``
    so the first batch goes to lane 1.  Numbered like the keys, so no task holds
    every batch.
    """
    distinct = batches.select("src_typ", "rnk_num").distinct()
    return (number_rows(distinct, ["src_typ", "rnk_num"], partitions=partitions)
            .withColumn("lane", F.pmod(F.col("rec_num"), F.lit(lanes)).cast("int"))
            .select("src_typ", "rnk_num", "rec_num", "lane"))


def merge_staged(queue: DataFrame) -> DataFrame:
    """One canonical payload per staged batch, merging copies staged more than once.

    ``(src_typ, rnk_num, payload, n_keys)``; keys are the distinct elements of the
    type's member over all copies, ascending.  A batch is bounded by the batch
    size, so gathering its keys in one row is bounded too.
    """
    keys = queue.select("src_typ", "rnk_num", F.explode(payload_keys("payload", "src_typ")).alias("k"))
    per_batch = keys.where(F.col("k").isNotNull()).groupBy("src_typ", "rnk_num").agg(
        F.sort_array(F.collect_set("k")).alias("_k"))
    return per_batch.select("src_typ", "rnk_num", build_payload("src_typ", F.col("_k")).alias("payload"),
                            F.size("_k").cast("long").alias("n_keys"))


def has_copies(queue: DataFrame) -> bool:
    """Whether some batch number of a type is staged more than once.

    Every run numbers its batches from 1, so this tells whether requests of several runs wait together.
    """
    return bool(queue.groupBy("src_typ", "rnk_num").count().where(F.col("count") > 1).take(1))


def recut(queue: DataFrame, run_ts: int, sizes: dict[str, int] | None = None) -> DataFrame:
    """The distinct keys of everything staged, cut into new batches.

    No batch exceeds its type's size and no key is in two batches, however many runs left requests behind.
    """
    keys = queue.select("src_typ", F.explode(payload_keys("payload", "src_typ")).alias("request_key"))
    return request_payloads(batch_assign(keys.where(F.col("request_key").isNotNull()).distinct(), sizes), run_ts)
