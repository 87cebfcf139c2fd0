"""SimHash near-duplicates: 64-bit fingerprints joined by walking a binary trie against itself.

Fingerprints within ``distance`` bits of each other agree in at least one of
``distance + 1`` slices of their bits.  For each slice, Spark groups the distinct
fingerprints by that slice, so a group's trie starts below a shared prefix.  The
walk compares pairs of trie nodes from the top: it adds up the bits in which the two
prefixes differ and drops a pair of nodes once they exceed the budget.  What reaches
the leaves is a link.  A group reports only a spanning forest of its links, so groups
of copies cost no more than their members, and connected components join the groups.
Slices that very many fingerprints share are walked in blocks, each pair of blocks by one task.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger.llm.common import dealt_in_blocks, saved
from idledger.operators.clusters import connected_components

DISTANCE = 4
SHINGLE = 4
SEED = 42
BITS = 64
FRONTIER = 1 << 20  # node pairs walked together
BLOCK = 1 << 19  # fingerprints

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, length: int = SHINGLE) -> int:
    """A bit is 1 if it is set in over half the shingles' hashes; a text without words gives 0.

    Shingles are ``length`` lower-case words joined by blanks, repeats included; fewer words make one.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    length = min(length, len(words))
    n = len(words) - length + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    total = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 14):  # memory stays small for very long texts
        rows = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", length: int = SHINGLE, keep_text: bool = True) -> DataFrame:
    """``docs`` with the fingerprint of a text column as a signed 64-bit number; null counts as empty.

    Without ``keep_text`` the texts only go to Python, not back.
    """
    out = docs.withColumn(name, F.lit(0).cast("long"))
    names = out.columns
    kept = [c for c in names if keep_text or c != text]

    def add(batches):
        for batch in batches:
            columns = list(batch.columns)
            texts = columns[names.index(text)].cast(pa.large_binary())
            values = np.fromiter((fingerprint(t.as_py() or b"", length) for t in texts), np.uint64, len(texts))
            columns[names.index(name)] = pa.array(values.view(np.int64))
            yield pa.RecordBatch.from_arrays([columns[names.index(c)] for c in kept], names=kept)

    return out.mapInArrow(add, out.select(kept).schema)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each of ``n`` nodes' component under the links ``a - b``."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            return root
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root = up


def trie_links(values: np.ndarray, group: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all links between ``values`` of one group that differ in ``distance`` bits or fewer.

    ``values`` are distinct within a group and sorted by group, then value: a trie node is a range of them.
    Pairs of nodes whose members all hang together already are dropped on the way.
    """
    n = len(values)
    root, mixed = np.arange(n), np.arange(n)  # a range hangs together if ``mixed`` is the same at both ends
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    big = ends - starts > 1
    # a pair of nodes: both ranges, the next bit to look at, and the bits in which they differ so far
    stack = [(np.stack([starts[big], ends[big], starts[big], ends[big]]), BITS - 1, np.zeros(big.sum(), np.int64))]
    while stack:
        nodes, bit, errors = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(nodes[:, half:], bit, errors[half:]), (nodes[:, :half], bit, errors[:half])]
            continue
        a0, a1, b0, b1 = nodes
        # members of a node share all higher bits and are sorted, so those with this bit set are its last
        ones = np.concatenate(([0], np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children, costs = [], []
        for x, y, cost in (((a0, am), (b0, bm), 0), ((am, a1), (bm, b1), 0), ((a0, am), (bm, b1), 1), ((am, a1), (b0, bm), 1)):
            keep = (x[0] < x[1]) & (y[0] < y[1]) & (errors + cost <= distance)
            if cost and x[0] is am:
                keep &= ~same  # a node against itself: the mirror image of the pair before
            children.append(np.stack([*x, *y])[:, keep])
            costs.append(errors[keep] + cost)
        nodes, errors = np.concatenate(children, axis=1), np.concatenate(costs)
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1) | (bit == 0)
        a, _, b, _ = nodes[:, single]  # one value on either side: all their bits are compared at once
        near = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
        if near.any():
            root = _roots(n, np.concatenate([root, a[near]]), np.concatenate([np.arange(n), b[near]]))
            mixed = np.cumsum(np.diff(root, prepend=root[:1]) != 0)
        nodes, errors = nodes[:, ~single], errors[~single]
        a, a_end, b, b_end = nodes
        joined = (root[a] == root[b]) & (mixed[a] == mixed[a_end - 1]) & (mixed[b] == mixed[b_end - 1])
        if not joined.all():
            stack.append((nodes[:, ~joined], bit - 1, errors[~joined]))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """``a`` and ``b``: links that join all fingerprints (``fingerprint``, distinct) within ``distance`` bits.

    Chains of links are kept whole; of the links inside a group only a spanning forest is returned.
    """
    slices = distance + 1
    edges = [round(i * BITS / slices) for i in range(slices + 1)]
    value = F.col("fingerprint")
    parts = F.array(*(F.struct(F.lit(i).alias("slice"), value.bitwiseAND(F.lit(_signed(((1 << (b - a)) - 1) << a))).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))))
    keyed = prints.select("fingerprint", F.explode(parts).alias("key")).select(F.xxhash64("key.slice", "key.bits").alias("key"), F.col("fingerprint").alias("value"))

    def links(key, values):
        values = values.view(np.uint64)
        order = np.lexsort((values, key))
        values = values[order]
        a, b = trie_links(values, key[order], distance)
        return pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], names=["a", "b"])

    def walk(batches):
        rest = np.zeros((2, 0), dtype=np.int64)  # the group that the next batch may go on with
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            rest = rows[:, whole:]
            if whole:
                yield links(*rows[:, :whole])
        if rest.shape[1]:
            yield links(*rest)

    blocks = dealt_in_blocks(keyed, block)
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(walk, "a long, b long").distinct()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _grouped(docs: DataFrame, distance: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id``, text hash and fingerprint; and each fingerprint's group with its least id and first row."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    prints = saved(with_fingerprint(rows, length=length, keep_text=False), "simhash")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "tie")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.min(place).alias("place")), "simhash-nodes")
    links = saved(fingerprint_links(nodes.select("fingerprint"), distance), "simhash-links")
    labels = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    members = nodes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    members = saved(members, "simhash-members")
    # saved before the join, which can then split a label that many fingerprints have
    firsts = saved(members.groupBy("label").agg(F.min("least").alias("component_id"), F.min("place").alias("first")), "simhash-firsts")
    return prints, saved(members.select("label", "fingerprint").join(firsts, "label"), "simhash-classes")


def near_duplicate_groups(docs: DataFrame, distance: int = DISTANCE, length: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the least id that links lead to.

    Documents with equal fingerprints are one node, so large groups of copies cost nothing more.  Texts
    without words share fingerprint zero and are linked like any others.  Null ids never name a group; one
    that has no other is named null.
    """
    prints, classes = _grouped(docs, distance, length)
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, distance: int = DISTANCE, length: int = SHINGLE) -> DataFrame:
    """The row with the least id of each group of near-duplicates, all columns kept; null ids only if there is no other.

    Of several texts with that id the one with the least hash stays, and of rows alike in both, any one.
    """
    firsts = _grouped(docs, distance, length)[1].select("first.doc_id", "first.tie").distinct()
    key = F.xxhash64("text")
    rows = docs.join(firsts, docs["doc_id"].eqNullSafe(firsts["doc_id"]) & (key == firsts["tie"]), "left_semi")
    return rows.withColumn("_text_hash", key).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
