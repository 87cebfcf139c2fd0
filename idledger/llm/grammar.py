"""Token-id files compressed with Re-Pair grammars.

A *shard* holds the ids of consecutive documents.  Re-Pair replaces frequent pairs of
neighbouring ids by new ids, nonterminals, again and again; each has a rule (left,
right) and the number of ids it expands to.  Those lengths find any position
of a shard without expanding what lies before it.

A file is Parquet, a row per shard, so Spark's writers and readers handle it on any
store.  Columns:

``part, start``      the range of documents that a task wrote, and the ids of that range before the shard
``doc_ids, counts``  the documents, and the ids of each
``n_ids``            ids of the whole shard
``base``             the least nonterminal; rule ``i`` makes ``base + i``
``rules``            little-endian 32-bit pairs
``lengths``          little-endian 32-bit expansion lengths of the rules
``sequence``         the compressed ids, little-endian 16 bits if ``wide`` is false, else 32
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb

SHARD_IDS = 1 << 20
RULE_BYTES = 12  # with its length
LEAST_COUNT = 8  # a use saves two bytes, so fewer hardly pay for a rule
MOST_WORDS = 3 << 19  # kept tokenized by a worker
TOGETHER = 256  # new words in one call of the library

SCHEMA = ("part int, start long, doc_ids array<long>, counts array<long>, n_ids long, base int, "
          "rules binary, lengths binary, wide boolean, sequence binary")


def _sorted_pairs(left: np.ndarray, right: np.ndarray, at: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair, in order, and the place that each has in ``at``; without those at ``skip``."""
    bits, low = int(max(left.max(), right.max())).bit_length(), int(at[-1]).bit_length()
    pairs = left << bits | right
    pairs[skip] = -1
    if 2 * bits + low < 64:  # one number for pair and place sorts faster than places by their pair
        both = np.sort(pairs << low | at)[len(skip) :]
        return both >> low, both & ((1 << low) - 1)
    order = np.argsort(pairs, kind="stable")[len(skip) :]
    return pairs[order], at[order]


def compress(ids: np.ndarray, least: int = LEAST_COUNT) -> tuple[int, np.ndarray, np.ndarray]:
    """``base``, rules and sequence of a Re-Pair grammar for non-negative ids.

    A round counts pairs and takes those that occur ``least`` times, the most frequent first, unless they
    compete for an id (none is the left part of one and the right part of another).  It replaces each from left
    to right.  Rounds go on until no pair is left that pays for its rule.  A pair that is too rare once stays so,
    since only pairs with a new id are added; later rounds pass over it.  If the new ids no longer fit 16 bits,
    a grammar of more frequent pairs is tried too, and the smaller one kept.
    """
    seq = ids.astype(np.int64)
    base = int(seq.max()) + 1 if len(seq) else 0
    rules = np.zeros((0, 2), dtype=np.int64)
    at = np.arange(len(seq) - 1)  # where pairs begin that may be frequent
    while len(at):
        left, right = seq[at], seq[at + 1]
        alike = np.flatnonzero(left == right)
        head = np.diff(at[alike], prepend=-2) > 1
        n = np.arange(len(alike))
        # in a run of one id, every other pair overlaps the one before
        second = alike.compress((n - np.maximum.accumulate(np.where(head, n, 0))) % 2 == 1)
        pairs, place = _sorted_pairs(left, right, at, second)
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        count = np.diff(first, append=len(pairs))
        often = count >= least
        first, count = first.compress(often), count.compress(often)
        if not len(first):
            break
        a, b = seq[place[first]], seq[place[first] + 1]
        sides: dict[int, int] = defaultdict(int)  # 1 for ids that are a left part, 2 for right parts, 3 for both
        chosen = []
        best = np.argsort(-count, kind="stable")
        for i, x, y in zip(best.tolist(), a[best].tolist(), b[best].tolist(), strict=True):
            if not (sides[x] if x == y else sides[x] & 2 or sides[y] & 1):
                sides[x] |= 1
                sides[y] |= 2
                chosen.append(i)
        made = np.sort(np.array(chosen))
        live = np.zeros(len(seq), dtype=bool)
        live[_ranges(place, first, count)] = True
        live[at[second]] = live[at[second - 1]]
        begin = _ranges(place, first[made], count[made])  # no two of these pairs overlap
        seq[begin] = np.repeat(base + len(rules) + np.arange(len(made)), count[made])
        live[begin] = True
        live[begin - 1] = True
        keep = np.ones(len(seq), dtype=bool)
        keep[begin + 1] = False
        kept = np.flatnonzero(keep)
        seq, at = seq[kept], np.flatnonzero(live[kept[:-1]])
        rules = np.concatenate([rules, np.stack([a[made], b[made]], axis=1)])
    found = base, rules, seq
    if base <= 1 << 16 < base + len(rules):
        return min(found, compress(ids, 2 * least), key=lambda g: _bytes(*g))
    return found


def _ranges(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` values from each ``first`` on."""
    upto = np.cumsum(count)
    return values[np.arange(upto[-1] if len(upto) else 0) + np.repeat(first - upto + count, count)]


def _bytes(base: int, rules: np.ndarray, seq: np.ndarray) -> int:
    return RULE_BYTES * len(rules) + (4 if base + len(rules) > 1 << 16 else 2) * len(seq)


def rule_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """Ids that each rule expands to; a rule only uses earlier ones."""
    lengths = np.ones(base + len(rules), dtype=np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[base + i] = lengths[a] + lengths[b]
    return lengths[base:]


def expand(seq: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids behind a compressed sequence; a rule is expanded once, however often it is used."""
    seq = seq.astype(np.int64)
    inner = np.flatnonzero(seq >= base)
    if not len(inner):
        return seq
    used = np.zeros(len(rules), dtype=bool)
    used[seq[inner] - base] = True
    number = np.cumsum(used) - 1
    ids = np.flatnonzero(used) + base
    of = np.arange(len(ids))
    while (deep := ids >= base).any():
        n = 1 + deep
        at = np.cumsum(n) - n
        out, pair = np.repeat(ids, n), rules[ids[deep] - base]
        out[at[deep]], out[at[deep] + 1] = pair[:, 0], pair[:, 1]
        ids, of = out, np.repeat(of, n)
    begin = np.searchsorted(of, np.arange(number[-1] + 2))
    own = number[seq[inner] - base]
    source, n = len(ids) + np.arange(len(seq)), np.ones(len(seq), dtype=np.int64)
    source[inner], n[inner] = begin[own], begin[own + 1] - begin[own]
    upto = np.cumsum(n)
    return np.concatenate([ids, seq])[np.arange(upto[-1]) + np.repeat(source - upto + n, n)]


class Shard:
    """One row of a file, decoded as far as asked."""

    def __init__(self, row: dict):
        self.base, self.n_ids = row["base"], row["n_ids"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
        self.sequence = np.frombuffer(row["sequence"], "<u4" if row["wide"] else "<u2").astype(np.int64)
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard; only symbols that reach into the range are expanded."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, dtype=np.int64)
        size = np.ones(len(self.sequence), dtype=np.int64)
        inner = self.sequence >= self.base
        size[inner] = self.lengths[self.sequence[inner] - self.base]
        ends = np.cumsum(size)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop)
        skip = start - int(ends[first] - size[first])
        return expand(self.sequence[first : last + 1], self.base, self.rules)[skip : skip + stop - start]


def encode_shard(part: int, start: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    base, rules, seq = compress(np.concatenate(ids) if ids else np.zeros(0, np.int64))
    wide = base + len(rules) > 1 << 16
    return {
        "part": part, "start": start, "doc_ids": doc_ids, "counts": [len(x) for x in ids], "n_ids": sum(map(len, ids)), "base": base,
        "rules": rules.astype("<u4").tobytes(), "lengths": rule_lengths(base, rules).astype("<u4").tobytes(),
        "wide": wide, "sequence": seq.astype("<u4" if wide else "<u2").tobytes(),
    }


#: Lead byte of the letters from U+00C0 to U+00FF, and the second bytes of the two signs among them.
LATIN, SIGNS = 0xC3, (0x97, 0xB7)
BYTES = np.arange(256)
IS_LETTER = ((BYTES | 0x20) >= ord("a")) & ((BYTES | 0x20) <= ord("z"))
#: White space is 0, letters are 1, others 2.  Within words that hold other characters, an apostrophe say, nothing is split.
KIND = np.where(IS_LETTER | (BYTES >= 0x80), 1, 2 * tb.NOT_SPACE).astype(np.uint8).tobytes()
MAYBE_ODD = (((BYTES >= 0x80) & (BYTES != LATIN)) | (BYTES == ord("'"))).tobytes()
#: Bytes of letters up to U+00FF; those of later characters begin with another one.
PLAIN = IS_LETTER | ((BYTES >= 0x80) & (BYTES < 0xC0) & ~np.isin(BYTES, SIGNS)) | (BYTES == LATIN)
#: Letters that form one character with a mark in lower case only, so their pieces depend on the case.
COMPOSED_LOWER = r"[HJTWY]\p{M}"


def units(data: np.ndarray, offsets: np.ndarray) -> tb.Words:
    """Pieces of lower-case texts that the vocabulary encodes on their own: runs of letters, runs of others, or odd words."""
    if not len(data):
        return tb.split(data, offsets, tb.NOT_SPACE)
    raw = data.tobytes()
    kind = np.frombuffer(raw.translate(KIND), np.uint8)
    change = np.ones(len(data), dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change[offsets[offsets < len(data)]] = True
    border = np.flatnonzero(change)
    held = kind[border] > 0
    starts, ends = border.compress(held), np.append(border[1:], len(data)).compress(held)
    odd = np.flatnonzero(np.frombuffer(raw.translate(MAYBE_ODD), bool))
    odd = odd.compress((data[odd - 1] != LATIN) | np.isin(data[odd], SIGNS))
    if len(odd):
        new = np.append(True, starts[1:] != ends[:-1])
        of = np.searchsorted(starts, offsets)
        new[of[of < len(starts)]] = True
        word = np.cumsum(new) - 1
        strange = np.zeros(word[-1] + 1, dtype=bool)
        strange[word[np.searchsorted(starts, odd, "right") - 1]] = True
        first = np.flatnonzero(new | ~strange[word])
        starts, ends = starts[first], ends[np.append(first[1:], len(starts)) - 1]
    return tb.Words(starts, ends, np.searchsorted(starts, offsets))


class WordTokenizer:
    """Encodes texts with a vocabulary that joins no ids across white space or the ends of letter runs.

    Each worker keeps the ids of the pieces that it has seen, found by their 64-bit hash, so the library
    encodes a piece once.  Texts with a token that was added to the vocabulary, such as ``<|endoftext|>``,
    go to the library whole, since such a token may stand anywhere in a word or across several.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.whole = "|".join([*added, COMPOSED_LOWER])
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that only the last part of a word has
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._clear()

    def _clear(self, room: int = MOST_WORDS) -> None:
        slots = 1 << (2 * max(room, MOST_WORDS)).bit_length()
        self.keys, self.entry = np.zeros(slots, dtype=np.uint64), np.zeros(slots, dtype=np.int32)
        self.begin, self.ids, self.n = np.zeros(slots // 2, dtype=np.int64), np.zeros(slots, dtype=np.uint32), 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        last = len(self.keys) - 1
        slot = (hashes & np.uint64(last)).view(np.int64)
        key = self.keys[slot]
        hit = key == hashes
        out = np.where(hit, self.entry[slot], -1)
        rest = np.flatnonzero(~hit & (key != 0))
        slot = slot[rest]
        while len(rest):
            slot = (slot + 1) & last
            key = self.keys[slot]
            hit = key == hashes[rest]
            out[rest[hit]] = self.entry[slot[hit]]
            on = ~hit & (key != 0)
            rest, slot = rest[on], slot[on]
        return out

    def _library_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the pieces, how many ids each has in it, and the ids.

        Plain words go to the library many at a time, and its marks for a word's end part them.
        """
        n = ends - starts + 1
        upto = np.cumsum(n)
        text = data[np.minimum(np.arange(upto[-1]) + np.repeat(starts - upto + n, n), len(data) - 1)]
        text[upto - 1] = ord("a")
        plain = np.logical_and.reduceat(PLAIN[text], upto - n) & self.ends.any()
        text[upto - 1] = ord(" ")
        own, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
        raw, border = text.compress(np.repeat(plain, n)).tobytes(), np.append(0, np.cumsum(n[own]))
        groups = [own[low : low + TOGETHER] for low in range(0, len(own), TOGETHER)]
        joined = [raw[border[low] : border[min(low + TOGETHER, len(own))] - 1].decode() for low in range(0, len(own), TOGETHER)]
        order, counts, ids = [], [], []
        for group, found in zip(groups, self.library.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            got = np.array(found.ids, dtype=np.uint32)
            stop = np.flatnonzero(self.ends[got]) + 1
            if len(stop) == len(group) and stop[-1] == len(got):
                order.append(group)
                counts.append(np.diff(stop, prepend=0))
                ids.append(got)
            else:
                rest = np.append(rest, group)
        pieces = [data[a:b].tobytes().decode() for a, b in zip(starts[rest].tolist(), ends[rest].tolist(), strict=True)]
        alone = [found.ids for found in self.library.encode_batch_fast(pieces, add_special_tokens=False)]
        counts.append(np.array([len(x) for x in alone], dtype=np.int64))
        ids.append(np.fromiter(chain.from_iterable(alone), np.uint32))
        return np.concatenate([*order, rest]), np.concatenate(counts), np.concatenate(ids)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Keeps the ids of pieces of ``data``; their ``hashes`` differ and are new."""
        order, counts, ids = self._library_ids(data, starts, ends)
        hashes = hashes[order]
        upto = int(self.begin[self.n]) + np.cumsum(counts)
        if upto[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(upto[-1]), dtype=np.uint32)])
        self.ids[self.begin[self.n] : upto[-1]] = ids
        self.begin[self.n + 1 : self.n + 1 + len(counts)] = upto
        rest, slot = np.arange(len(hashes)), (hashes & np.uint64(len(self.keys) - 1)).view(np.int64)
        while len(rest):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[rest[free]]  # of several, one gets the slot
            got = self.keys[slot] == hashes[rest]
            self.entry[slot[got]] = self.n + rest[got]
            rest, slot = rest[~got], (slot[~got] + 1) & (len(self.keys) - 1)
        self.n += len(counts)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        whole = pc.match_substring_regex(texts, self.whole)
        if not pc.any(whole).as_py():
            return self._encode_pieces(texts)
        out = self._encode_pieces(pc.if_else(whole, "", texts))
        found = self.library.encode_batch_fast(texts.filter(whole).to_pylist(), add_special_tokens=False)
        for i, own in zip(pc.indices_nonzero(whole).to_pylist(), found, strict=True):
            out[i] = np.array(own.ids, dtype=np.uint32)
        return out

    def _encode_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        out = []
        for chunk in tb.chunks(texts):
            data = np.frombuffer(chunk.data.tobytes().lower(), np.uint8)
            words = units(data, chunk.offsets)
            hashes = np.maximum(tb.span_hashes(tb.byte_sums(data), words.starts, words.ends), 1)
            entry = self._find(hashes)
            missing = np.flatnonzero(entry < 0)
            if len(missing):
                new, first = np.unique(hashes[missing], return_index=True)
                first = missing[first]
                if self.n + len(new) > MOST_WORDS:
                    new, first = np.unique(hashes, return_index=True)
                    self._clear(len(new))  # one very long text may need more room
                    missing = np.arange(len(hashes))
                self._learn(new, chunk.data, words.starts[first], words.ends[first])
                entry[missing] = self._find(hashes[missing])
            begin = self.begin[entry]
            n = self.begin[entry + 1] - begin
            upto = np.concatenate(([0], np.cumsum(n)))
            ids = self.ids[np.arange(upto[-1]) + np.repeat(begin - upto[:-1], n)]
            borders = upto[words.of]
            out.extend(ids[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True))
        return out


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, parts: int, shard_ids: int = SHARD_IDS) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write their ids to ``path`` in order of ``doc_id``.

    Null texts are empty, null ids come first, rows of one id stand in order of their text's hash.
    ``end_id`` follows every document.  ``tokenizer_path`` must exist on every machine.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text", F.spark_partition_id().alias("part"))

    def encode(batches):
        words, end = tokenizer(tokenizer_path), np.array([end_id], dtype="<u4")
        part, start, held, doc_ids, ids = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                piece = batch.slice(at, 128)
                part = piece.column(2)[0].as_py()
                for doc_id, own in zip(piece.column(0).to_pylist(), words.encode(piece.column(1)), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate([own, end]))
                    held += len(own) + 1
                    if held >= shard_ids:
                        yield _row(encode_shard(part, start, doc_ids, ids))
                        start, held, doc_ids, ids = start + held, 0, [], []
        if doc_ids:
            yield _row(encode_shard(part, start, doc_ids, ids))

    rows.mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(path)


ARROW = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                   ("base", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("wide", pa.bool_()), ("sequence", pa.binary())])


def _row(shard: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([shard], schema=ARROW)


def read_ids(spark, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32 bits)."""
    files = spark.read.schema(SCHEMA).parquet(path)
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each task that wrote
    offsets = totals.select("part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")

    def decode(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = Shard(row).ids().astype("<u4")
                ends = np.cumsum(row["counts"])
                for lo in range(0, len(ends), 512):
                    hi = min(len(ends), lo + 512)
                    begin = ends[lo:hi] - row["counts"][lo:hi]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][lo:hi], pa.int64()), pa.array(begin + row["start"], pa.int64()), pa.array(row["counts"][lo:hi], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begin, ends[lo:hi], strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
