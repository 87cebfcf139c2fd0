"""Documents in blocks that have a dictionary each, and how blocks look up what the whole corpus says of their entries.

A statistic such as "in how many documents does this occur" needs a shuffle, and then its way back to every text.
Here a task turns some megabytes of texts into one row, a *block*: what occurs in them, listed once in ``keys``, and
the texts as positions in that list.  Only the lists are counted and joined, so what is shuffled grows with the
distinct entries of the blocks, not with their words.  A block is small whatever its keys are, so no task holds
more than one block's share of a frequent key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb

BLOCK_BYTES = 1 << 21
SLICE_ROWS = 256


def gathered(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Table, tb.Chunk]]:
    """The rows of a task in blocks of about ``size`` bytes of ``text``; a longer text is a block of its own.

    Yields the block's number, which no other task gives, its rows, and its texts as bytes.
    """
    number, held, weight = TaskContext.get().partitionId() << 32, [], 0

    def blocks():
        nonlocal number
        table = pa.Table.from_batches(held)
        for chunk in tb.chunks(table.column("text"), size):
            yield number, table.slice(chunk.first, chunk.last - chunk.first), chunk
            number += 1

    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            held.append(batch.slice(at, SLICE_ROWS))
            weight += held[-1].nbytes
            if weight >= size:
                yield from blocks()
                held, weight = [], 0
    if weight:
        yield from blocks()


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = 1 << 19) -> np.ndarray:
    """A 64-bit hash of each span, worked out some spans at a time to save memory."""
    out, at = [np.zeros(0, dtype=np.uint64)], 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + size, "right")))
        own = slice(at, upto)
        out.append(tb.span_hashes(tb.byte_sums(data[low : ends[upto - 1]]), starts[own] - low, ends[own] - low))
        at = upto
    return np.concatenate(out)


def counted(blocks: DataFrame) -> DataFrame:
    """``key`` and ``n``, the sum of the blocks' ``counts`` for it."""
    pairs = blocks.select(F.inline(F.arrays_zip("keys", "counts")))
    return pairs.groupBy(F.col("keys").alias("key")).agg(F.sum("counts").alias("n"))


def looked_up(blocks: DataFrame, table: DataFrame, use: Callable[[dict, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``use(block, found)`` for each block; ``found`` has the block's rows of ``table``, with ``at``, their place in ``keys``.

    ``table`` has one row for each ``key``; keys that it lacks are missing from ``found`` too.
    """
    own = blocks.select(F.col("block").alias("in_block"), F.posexplode("keys").alias("at", "key"))
    found = own.join(table, "key").drop("key")

    def run(block: pa.Table, rows: pa.Table) -> pa.Table:
        return use({c: block.column(c)[0] for c in block.column_names}, rows)

    return blocks.groupBy("block").cogroup(found.groupBy("in_block")).applyInArrow(run, schema)


def packed(values: np.ndarray) -> bytes:
    """Compressed contents of a column that only Python reads, since a block is stored once and shuffled once."""
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def numbers(cell: pa.BinaryScalar, dtype=np.int32) -> np.ndarray:
    with pa.input_stream(cell.as_buffer(), compression="zstd") as stream:
        return np.frombuffer(stream.read(), dtype=dtype)


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the spans ``starts`` to ``ends``, one span after another."""
    n = ends - starts
    upto = np.cumsum(n)
    return np.arange(int(upto[-1]) if len(upto) else 0) + np.repeat(starts - upto + n, n)


def span_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sums of the values between each two borders, exact for integers."""
    running = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])
    return running[borders[1:]] - running[borders[:-1]]
