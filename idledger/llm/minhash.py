"""MinHash fingerprints of documents, and near-duplicates found with them.

A fingerprint has a byte for each of ``PERMUTATIONS`` universal hash functions:
eight bits of the least value that the function takes over the text's shingles of
five words.  Two texts agree in a byte about as often as their shingles overlap
(Jaccard), or else one time in 256, which ``likeness`` takes out again.

An empty text, or one without words, has one empty shingle; a text of fewer than
five words has one shingle of all its words.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb
from idledger.llm.common import dealt_in_blocks, saved
from idledger.operators.clusters import connected_components

PERMUTATIONS = 128
SHINGLE = 5
BLOCK = 1 << 22  # shingles
_draw = np.random.default_rng(2024)
FACTORS = _draw.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def shingles(chunk: tb.Chunk, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles, and where each text's begin; every text has one at least."""
    words = tb.split(chunk.data, chunk.offsets, tb.NOT_SPACE)
    running = tb.sums(tb.span_hashes(tb.byte_sums(chunk.data), words.starts, words.ends))
    n_words = np.diff(words.of)
    n = np.maximum(n_words - length + 1, 1)
    begin = np.concatenate(([0], np.cumsum(n)))
    starts = np.arange(begin[-1]) + np.repeat(words.of[:-1] - begin[:-1], n)
    return tb.span_hashes(running, starts, starts + np.repeat(np.minimum(n_words, length), n)), begin


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``PERMUTATIONS`` bytes for each text."""
    rows = [np.zeros((0, PERMUTATIONS), dtype=np.uint8)]
    for chunk in tb.chunks(texts, 1 << 17):
        values, begin = shingles(chunk)
        out = np.empty((PERMUTATIONS, len(begin) - 1), dtype=np.uint8)
        for k in range(PERMUTATIONS):
            out[k] = np.minimum.reduceat(values * FACTORS[k] + SHIFTS[k], begin[:-1]) >> np.uint64(24)
        rows.append(out.T)
    return np.concatenate(rows)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two arrays of signatures, row by row."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0.0, 1.0)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column as a binary column."""
    out = docs.withColumn(name, F.lit(b""))
    names = out.columns

    def add(batches):
        for batch in batches:
            columns = list(batch.columns)
            rows = signatures(batch.column(names.index(text)))
            columns[names.index(name)] = pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return out.mapInArrow(add, out.schema)


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def joining_pairs(ids: list[int], sets: list[np.ndarray], threshold: float) -> list[tuple[int, int, float]]:
    """Pairs of ids, with their Jaccard similarity, that join all sets which ``threshold`` links lead together.

    A set is compared with the members of each group found so far until one is similar, so alike sets cost a
    comparison each.
    """
    groups: list[list[int]] = []
    pairs = []
    for i, own in enumerate(sets):
        joined, apart = [i], []
        for group in groups:
            for j in group:
                short, long = sorted((len(own), len(sets[j])))
                if short >= threshold * long and (found := _jaccard(own, sets[j])) >= threshold:
                    pairs.append((min(ids[i], ids[j]), max(ids[i], ids[j]), found))
                    joined = group + joined
                    break
            else:
                apart.append(group)
        groups = [*apart, joined]
    return pairs


def band_rows(threshold: float, missed: float = 1e-6) -> int:
    """Bytes of the longest bands of which two texts of similarity ``threshold`` share none with a chance of ``missed`` at most."""
    lengths = [n for n in (16, 8, 4, 2) if (1 - threshold**n) ** (PERMUTATIONS // n) <= missed]
    return max(lengths, default=1)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, rows: int | None = None, block: int = BLOCK) -> DataFrame:
    """Pairs ``a``, ``b`` of text hashes with their exact ``jaccard``, all of ``threshold`` or more.

    Signatures are cut into bands of ``rows`` bytes, by default as ``band_rows`` has it for the threshold; texts that
    share a band are candidates, and their shingles decide.  The pairs join all similar texts into groups, but leave out those that others join already: large
    groups of near-copies have about as many pairs as members for each band.  Equal texts count as one, null texts as empty.
    """
    rows = rows or band_rows(threshold)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy(F.xxhash64("text").alias("id")).agg(F.first("text").alias("text"))
    marked = with_fingerprint(texts, name="signature").withColumn("shingles", F.array().cast("array<long>"))
    names = marked.columns

    def add(batches):
        for batch in batches:
            sets = []
            for chunk in tb.chunks(batch.column(names.index("text"))):
                values, begin = shingles(chunk)
                sets.extend(np.unique(values[a:b]).view(np.int64) for a, b in zip(begin[:-1], begin[1:], strict=True))
            columns = list(batch.columns)
            columns[names.index("shingles")] = pa.array(sets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    known = saved(marked.mapInArrow(add, marked.schema).drop("text"), "minhash")
    bits = F.transform(F.sequence(F.lit(1), F.lit(PERMUTATIONS), F.lit(rows)), lambda i: F.substring("signature", i, F.lit(rows)))
    bands = known.select(F.col("id").alias("value"), F.size("shingles").alias("size"), F.posexplode(bits).alias("band", "bits"))
    bands = saved(bands.select(F.xxhash64("band", "bits").alias("key"), "value", "size"), "minhash-bands")
    shared = saved(bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "minhash-shared")
    members = dealt_in_blocks(bands.join(shared, "key"), block, "size").withColumnRenamed("value", "id")

    def verify(batches):
        ids, sets, last = [], [], None
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()
            values = batch.column(2).values.to_numpy()
            for key, own, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends[:-1], ends[1:], strict=True):
                if key != last:
                    yield from found(ids, sets)
                    ids, sets, last = [], [], key
                ids.append(own)
                sets.append(values[a:b])
        yield from found(ids, sets)

    def found(ids, sets):
        if pairs := joining_pairs(ids, sets, threshold):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pairs, strict=True)], names=["a", "b", "jaccard"])

    candidates = members.join(known.select("id", "shingles"), "id").select("block", "id", "shingles")
    return candidates.repartition("block").sortWithinPartitions("block", "id").mapInArrow(verify, "a long, b long, jaccard double").distinct()


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each row's ``doc_id`` and ``group``, the least text hash that links of ``threshold`` or more lead to."""
    labels = saved(connected_components(near_duplicates(docs, threshold)), "minhash-groups")
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    return rows.join(labels, "node", "left").select("doc_id", F.coalesce("label", "node").alias("group"))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edit_likeness(docs: DataFrame, parts: int) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy, and to the next document's.

    The next document is the one before it in ``doc_id``; after the least comes the greatest.  Rows of
    one id stand in order of their text's hash, null ids last, null texts count as empty.

    Texts are dealt once into ``parts`` ranges of ids.  The first document of each range is also handed to
    the range before it, so every task can pair neighbours as they stream by in order.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    place = F.struct(F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("tie"))
    cuts = sorted(set(docs.select(F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)).alias("id")).agg(
        F.percentile_approx("id", [i / parts for i in range(1, parts)], 10_000)).first()[0] or [])) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: F.col("place.id") > c)) if cuts else F.lit(0)
    rows = docs.withColumn("place", place).withColumn("part", part).withColumn("guest", F.lit(False))
    heads = saved(rows.groupBy("part").agg(F.min("place").alias("place")), "range-heads").collect()  # a row per range
    heads = sorted((r["part"], r["place"]["id"], r["place"]["tie"]) for r in heads)
    before = {p: heads[i - 1][0] for i, (p, *_) in enumerate(heads)}
    if heads:
        guests = spark.createDataFrame([(a, b, before[p]) for p, a, b in heads], "id long, tie long, to int")
        first = rows.join(F.broadcast(guests), (F.col("place.id") == F.col("id")) & (F.col("place.tie") == F.col("tie")))
        first = first.dropDuplicates(["id", "tie"]).select("doc_id", "text", "place", F.col("to").alias("part"), F.lit(True).alias("guest"))
        rows = rows.unionByName(first)
    ordered = rows.repartition(max(1, len(heads)), "part").sortWithinPartitions("part", "guest", "place").select("doc_id", "text", "part", "guest")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches):
        from hashlib import sha256

        kept = None  # the last row so far: its follower may come with the next batch
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                rows = list(zip(*(c.to_pylist() for c in piece.columns), strict=True))
                prints = signatures(piece.column(1))
                if kept:
                    rows, prints = [kept[0], *rows], np.concatenate([kept[1], prints])
                kept = rows[-1], prints[-1:]
                use = [i for i in range(len(rows) - 1) if not rows[i][3]]
                if not use:
                    continue
                texts = [edited(rows[i][1], rows[i + 1][1]) for i in use]
                other = signatures(pa.array(texts, pa.string()))
                own, after = prints[use], prints[[i + 1 for i in use]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows[i][0] for i in use], pa.int64()),
                    pa.array([len(rows[i][1]) for i in use], pa.int64()),
                    pa.array([sha256(t.encode()).hexdigest() for t in texts]),
                    pa.array([r.tobytes().hex() for r in own]),
                    pa.array([r.tobytes().hex() for r in other]),
                    pa.array(likeness(own, other)),
                    pa.array(likeness(own, after)),
                ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return ordered.mapInArrow(compare, schema)
