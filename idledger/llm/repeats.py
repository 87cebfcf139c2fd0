"""Find every window of a corpus that also occurs elsewhere, without comparing all texts.

A window is a fixed number of consecutive units, bytes or words, of one text.  Among
the short grams inside a window the one with the least hash is its *anchor*; windows
with equal content have it at the same place.  Neighbouring windows share an anchor, and
together they are one *cut* of the text.  Cuts meet under a key: the hash of what all their
possible windows have in common around the anchor.  A key that occurs once holds no repeat,
so most of the corpus needs no more than one small row per cut.

The text of the other cuts, each different one once, goes to an index that a caller
supplies; it gets many cuts at a time and marks the windows that occur again.  Keys with more
different cuts than a block holds, such as a licence line in all sorts of texts, are
taken apart into single windows instead, which Spark counts.  So no group has to fit into a task.

Equal texts are looked at once and weigh as many as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb
from idledger.llm.common import saved, utf8
from idledger.session import new_run_dir

BLOCK = 1 << 20  # units indexed together, and at most as many more to complete the last key
PLACE_BITS = 28


@dataclass(frozen=True)
class Units:
    """What windows are made of: ``window`` units, with anchors of ``gram`` units."""

    window: int
    gram: int
    words: bool

    def read(self, chunk: tb.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A value for each unit of a chunk, where each text's begin, and running sums to hash spans with."""
        if not self.words:
            return chunk.data, chunk.offsets, tb.byte_sums(chunk.data)
        words = tb.split(chunk.data, chunk.offsets, tb.NOT_SPACE)
        ids = tb.span_hashes(tb.byte_sums(chunk.data), words.starts, words.ends)
        return ids, words.of, tb.sums(ids)


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    return np.minimum(keys[: len(keys) - (width - step)], keys[width - step :]) if step < width else keys


def cut(running: np.ndarray, of: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Text, key, content hash, first window and window after the last, for each cut of a chunk."""
    window, places = units.window, units.window - units.gram + 1
    n = len(running) - 1
    if n < window:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    low = np.uint64((1 << PLACE_BITS) - 1)
    keys = (tb.rolling(running, units.gram) & ~low) | np.arange(n - units.gram + 1, dtype=np.uint64)
    anchor = (_least(keys, places) & low).view(np.int64)
    start = np.arange(len(anchor))
    late = anchor - start >= places // 2  # the anchor is in the later half of the window
    fits = np.zeros(len(anchor), dtype=bool)
    for a, b in zip(of[:-1], of[1:], strict=True):
        fits[a : max(a, b - window + 1)] = True
    code = anchor * 2 + late
    new = fits.copy()
    new[1:] &= (code[1:] != code[:-1]) | ~fits[:-1]
    first = np.flatnonzero(new)
    borders = np.flatnonzero(new | ~fits)
    last = np.append(borders, len(anchor))[np.searchsorted(borders, first, "right")]
    anchor, late = anchor[first], late[first]
    # units that every window with its anchor in this half has
    begin = anchor - np.where(late, places // 2, 0)
    end = anchor + window - np.where(late, places - 1, places // 2 - 1)
    key = tb.span_hashes(running, begin, end) ^ late.astype(np.uint64)
    text = np.searchsorted(of, first, "right") - 1
    return text, key.view(np.int64), tb.span_hashes(running, first, last - 1 + window).view(np.int64), first - of[text], last - of[text]


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``key``, ``tag``, ``text`` (bytes) and ``copies`` of each different text, stored bucketed by the first two.

    Joins on ``key`` and ``tag`` then move the other side only, however often the texts are needed.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(*text_key(), utf8().alias("text"))
    texts = keyed.groupBy("key", "tag").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    name = f"texts_{uuid.uuid4().hex}"
    texts.write.option("path", new_run_dir(spark, "texts")).option("compression", "zstd").bucketBy(n, "key", "tag").sortBy("key", "tag").saveAsTable(name)
    return spark.table(name)


def text_key(text: str = "text"):
    """Two columns that tell texts apart; null is like empty."""
    return F.xxhash64(utf8(text)).alias("key"), F.crc32(utf8(text)).alias("tag")


def find_cuts(texts: DataFrame, units: Units) -> DataFrame:
    def run(batches):
        for batch in batches:
            key, tag, text, copies = (batch.column(i) for i in range(4))
            for chunk in tb.chunks(text, 1 << 17):
                _, of, running = units.read(chunk)
                at, *columns = cut(running, of, units)
                rows = pa.array(at + chunk.first)
                yield pa.RecordBatch.from_arrays([key.take(rows), tag.take(rows), copies.take(rows), *map(pa.array, columns)], names=["key", "tag", "copies", "shared", "content", "first", "last"])

    return texts.select("key", "tag", "text", "copies").mapInArrow(run, "key long, tag long, copies long, shared long, content long, first long, last long")


def _pieces(wanted: DataFrame, texts: DataFrame, units: Units, single: bool) -> DataFrame:
    """The units of wanted cuts, or a row for each of their windows.  ``wanted`` has one text for each."""
    lists = wanted.groupBy("home.key", "home.tag").agg(F.collect_list(F.struct("shared", "content", "n", "home.first", "home.last")).alias("cuts"))
    rows = texts.join(lists, ["key", "tag"]).select("text", "cuts")

    def run(batches):
        for batch in batches:
            cuts = batch.column(1)
            for chunk in tb.chunks(batch.column(0), 1 << 17):
                values, of, running = units.read(chunk)
                out = []
                for i in range(chunk.first, chunk.last):
                    base = int(of[i - chunk.first])
                    for c in cuts[i].as_py():
                        a, b = base + c["first"], base + c["last"]
                        if single:
                            starts = np.arange(a, b)
                            hashes = tb.span_hashes(running, starts, starts + units.window).view(np.int64)
                            out.extend((c["shared"], c["content"], c["n"], at, h) for at, h in enumerate(hashes.tolist()))
                        else:
                            out.append((c["shared"], c["content"], c["n"], values[a : b - 1 + units.window].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=names)

    names = ["shared", "content", "n", "at", "hash"] if single else ["shared", "content", "n", "units"]
    return rows.mapInArrow(run, "shared long, content long, n long, at long, hash long" if single else "shared long, content long, n long, units binary")


Index = Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]]


def _indexed(pieces: DataFrame, units: Units, index: Index) -> DataFrame:
    """Runs of repeated windows, ``start`` to ``stop`` within each piece."""
    kind = np.uint64 if units.words else np.uint8

    def blocks(batches) -> Iterator[tuple[list, list, list, list]]:
        held, size, last = ([], [], [], []), 0, None
        for batch in batches:
            for shared, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK and shared != last:
                    yield held
                    held, size = ([], [], [], []), 0
                last = shared
                for to, x in zip(held, (shared, *row), strict=True):
                    to.append(x)
                size += len(row[-1]) // np.dtype(kind).itemsize
        if held[0]:
            yield held

    def run(batches):
        for shared, content, n, data in blocks(batches):
            marks = index([np.frombuffer(d, kind) for d in data], np.array(n))
            out = []
            for s, c, mark in zip(shared, content, marks, strict=True):
                edge = np.flatnonzero(np.diff(np.concatenate(([0], mark.view(np.int8), [0]))))
                out.extend((s, c, a, b) for a, b in edge.reshape(-1, 2).tolist())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["shared", "content", "start", "stop"])

    return pieces.repartition("shared").sortWithinPartitions("shared").mapInArrow(run, "shared long, content long, start long, stop long")


def repeated_spans(texts: DataFrame, units: Units, index: Index, most_pieces: int | None = None) -> DataFrame:
    """``key``, ``tag`` and ``spans``: units covered by a window that occurs elsewhere too, in order.

    ``most_pieces`` is how many different cuts of one key the index gets.
    """
    most_pieces = most_pieces or BLOCK // (2 * units.window)  # a cut has fewer than two windows' units
    cuts = saved(find_cuts(texts, units), "cuts")
    shared = saved(cuts.groupBy("shared").agg(F.sum("copies").alias("n")).where("n > 1").select("shared"), "shared")
    cuts = saved(cuts.join(shared, "shared"), "shared-cuts")
    home = F.min(F.struct("key", "tag", "first", "last")).alias("home")
    pieces = saved(cuts.groupBy("shared", "content").agg(F.sum("copies").alias("n"), home), "pieces")
    crowded = saved(pieces.groupBy("shared").agg(F.count(F.lit(1)).alias("pieces")).where(F.col("pieces") > most_pieces).select("shared"), "crowded")
    found = _indexed(_pieces(pieces.join(crowded, "shared", "left_anti"), texts, units, False), units, index)
    windows = saved(_pieces(pieces.join(crowded, "shared", "left_semi"), texts, units, True), "windows")
    again = saved(windows.groupBy("hash").agg(F.sum("n").alias("total")).where("total > 1").select("hash"), "again")
    single = windows.join(again, "hash").select("shared", "content", F.col("at").alias("start"), (F.col("at") + 1).alias("stop"))
    runs = saved(found.unionByName(single), "runs")
    spans = cuts.join(runs, ["shared", "content"]).select(
        "key", "tag", F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop") - 1 + units.window).alias("stop")).alias("span"))
    return spans.groupBy("key", "tag").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap made one."""
    out: list[list[int]] = []
    for s in spans or []:
        if out and s["start"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s["stop"])
        else:
            out.append([s["start"], s["stop"]])
    return [tuple(x) for x in out]


def apply_to_texts(texts: DataFrame, spans: DataFrame, act: Callable[[bytes, list[tuple[int, int]]], tuple], schema: str) -> DataFrame:
    """``act`` on each different text and the spans to remove from it; ``schema`` names what it returns."""
    rows = texts.join(spans, ["key", "tag"], "left").select("key", "tag", "text", "spans")
    names = ["key", "tag", *(c.split()[0] for c in schema.split(", "))]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                out = [act(t, joined(s)) for t, s in zip(piece.column(2).to_pylist(), piece.column(3).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), *(pa.array(x) for x in zip(*out, strict=True))], names=names)

    return saved(rows.mapInArrow(run, "key long, tag long, " + schema), "texts-cleaned")


def per_document(docs: DataFrame, results: DataFrame) -> DataFrame:
    """The result of each document's text beside its ``doc_id``."""
    return docs.select("doc_id", *text_key()).join(results, ["key", "tag"]).drop("key", "tag")
