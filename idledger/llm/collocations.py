"""Phrases whose words keep company, per language, from stripes of the words that follow each phrase.

A *stripe* is a phrase with a counter of the words after it.  Each task builds the stripes of its texts, and Spark merges
them entry by entry, so the stripe of a very common word is never in one task.  Merged stripes say all that is needed:
an entry is how often the longer phrase occurs, and the largest entry whether one extension takes the phrase over.
The empty phrase has a stripe for each language, which counts its words.

A phrase can only be frequent if the phrases inside it are.  So stripes grow by a word at a time, and only around
phrases that were frequent before.  Tasks know those by a bitmap of fixed size: a hash that it has by chance costs some
counting, never a result, since what is kept is decided by the merged counts.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb
from idledger.llm.blocks import gathered, hashes, numbers, packed
from idledger.llm.common import saved

LONGEST = 4
LEAST = 30  # occurrences of a phrase
TAKEN_OVER = 80  # percent of a phrase's occurrences that lie in one longer phrase
SCALE = 2_000_000
UNKNOWN = "und"
BITS = 1 << 26
BLOCK_BYTES = 1 << 23
SLICE = 1 << 17  # words of a block that are hashed together
ROWS = 1 << 14  # counted phrases handed to Spark together

INSIDE = np.ones(256, dtype=bool)
INSIDE[[0x20, 0x09]] = False
BORDER = np.zeros(256, dtype=bool)  # what ends a piece of text
BORDER[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
INSIDE &= ~BORDER

BLOCKS = "tokens binary, pieces binary, keys binary, texts binary, of binary, langs array<string>, salts array<long>"
ARROW = pa.schema([*((name, pa.binary()) for name in ("tokens", "pieces", "keys", "texts", "of")), ("langs", pa.list_(pa.string())), ("salts", pa.list_(pa.int64()))])
#: The five constants of the 64-bit xxHash.
PRIMES = [np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)]


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64(a, b)`` gives for 64-bit integers."""
    def turned(x, by):
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    p1, p2, p3, p4, p5 = PRIMES
    out = np.full(len(a), 42, dtype=np.uint64)
    for x in (a.view(np.uint64), b.view(np.uint64)):
        out = (out + p5 + np.uint64(8)) ^ (turned(x * p2, 31) * p1)
        out = turned(out, 27) * p1 + p4
        out = (out ^ (out >> np.uint64(33))) * p2
        out = (out ^ (out >> np.uint64(29))) * p3
        out = out ^ (out >> np.uint64(32))
    return out.view(np.int64)


def _block(rows: pa.Table, whole: tb.Chunk) -> dict:
    lang, names = pd.factorize(rows.column("lang").to_pandas())
    name_bytes = [n.encode() for n in names]
    ends = np.cumsum([len(n) for n in name_bytes])
    salt = tb.mix(hashes(np.frombuffer(b"".join(name_bytes), dtype=np.uint8), ends - [len(n) for n in name_bytes], ends))  # so "de" in en isn't "en" in de
    held = [(np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int32),) * 3, np.zeros(0, dtype=bool))]
    for chunk in tb.chunks(rows.column("text")):  # few texts at a time, since finding words takes many times their memory
        data = tb.LOWER[chunk.data]
        words = tb.split(data, chunk.offsets, INSIDE)
        doc = chunk.first + np.repeat(np.arange(chunk.last - chunk.first), np.diff(words.of))
        own = tb.mix(hashes(data, words.starts, words.ends) + salt[lang[doc]])
        passed = np.searchsorted(np.flatnonzero(BORDER[data]), words.starts) + doc  # grows at each border and text
        base = whole.offsets[chunk.first]
        held.append((own, *(x.astype(np.int32) for x in (words.starts + base, words.ends + base, lang[doc])), np.diff(passed, prepend=-1) > 0))
    own, starts, ends, of, begins = (np.concatenate(x) for x in zip(*held, strict=True))
    del held
    tokens, keys = pd.factorize(own)
    first = _first(tokens, len(keys))
    texts = b"\n".join([whole.data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
    return {"tokens": packed(tokens.astype(np.int32)), "pieces": packed(begins), "keys": packed(keys.view(np.int64)), "texts": packed(tb.LOWER[np.frombuffer(texts, dtype=np.uint8)]),
            "of": packed(of[first]), "langs": list(names), "salts": salt.view(np.int64)}


def _first(entry: np.ndarray, n: int) -> np.ndarray:
    """Where each of the numbers below ``n`` stands first."""
    first = np.zeros(n, dtype=np.int32)
    first[entry[::-1]] = np.arange(len(entry), dtype=np.int32)[::-1]
    return first


def phrases_of(cells: dict, k: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different phrases of ``k`` words in a block: keys without the last word and without the first, and their number.

    One piece of text has all the words, and ``bits`` both keys.  Places are looked at a slice at a time, so memory goes
    to the phrases that are counted and not to every step of their hashes.
    """
    words, tokens, begins = numbers(cells["keys"], np.int64), numbers(cells["tokens"]), numbers(cells["pieces"], bool)
    held = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32))]
    for low in range(0, len(tokens) - k + 1, SLICE):
        keys = words[tokens[low : low + SLICE + k - 1]]
        for _ in range(k - 2):
            keys = pair_hash(keys[:-1], keys[1:])
        usual = known(bits, keys)
        fits = usual[:-1] & usual[1:]
        for i in range(1, k):
            fits &= ~begins[low + i : low + i + len(fits)]
        held.append((pair_hash(keys[:-1][fits], keys[1:][fits]), (low + np.flatnonzero(fits)).astype(np.int32)))
    key, at = (np.concatenate(x) for x in zip(*held, strict=True))
    del held
    entry, found = pd.factorize(key)
    at = at[_first(entry, len(found))]
    parts = [words[tokens[at + i]] for i in range(k)]
    while len(parts) > 2:
        parts = [pair_hash(a, b) for a, b in pairwise(parts)]
    return *parts, np.bincount(entry, minlength=len(found))


def bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for the hash of each ``key``; BITS in all, whatever their number."""
    place = F.col("key").bitwiseAND(BITS - 1)
    bits = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(BITS >> 6, dtype=np.int64)
    out[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return out


def known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[(keys & (BITS - 1)) >> 6] >> (keys & 63)) & 1 > 0


def stripes(blocks: DataFrame, k: int, shorter: np.ndarray | None = None) -> DataFrame:
    """Frequent phrases of ``k`` words: ``key``, how often they occur (``n``), and the phrases without their last word
    (``prefix``) and without their first (``rest``).  Both must be in ``shorter``.  A single word's prefix is its language.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(shorter)

    def build(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {c: batch.column(c)[row] for c in batch.schema.names}
                if k == 1:
                    rest = numbers(cells["keys"], np.int64)
                    prefix = cells["salts"].values.to_numpy()[numbers(cells["of"])] if len(rest) else rest
                    columns = prefix, rest, np.bincount(numbers(cells["tokens"]), minlength=len(rest))
                else:
                    columns = phrases_of(cells, k, shared.value)
                for at in range(0, len(columns[0]), ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(v[at : at + ROWS]) for v in columns], names=["prefix", "rest", "n"])

    entries = blocks.drop("texts", "langs").mapInArrow(build, "prefix long, rest long, n long")
    # tasks have counted their blocks, so little would be merged before the shuffle, and that in a large table
    merged = entries.repartition("prefix", "rest").groupBy("prefix", "rest").agg(F.sum("n").alias("n"))
    return merged.withColumn("key", F.col("rest") if k == 1 else F.xxhash64("prefix", "rest"))


def longer_phrases(entries: DataFrame, shorter: DataFrame) -> DataFrame:
    """``entries`` with their language, words, and how often the phrases occur that they begin with (``heads``) and end with (``tails``)."""
    begin = shorter.select(F.col("key").alias("prefix"), "lang", "words", "heads")
    end = shorter.select(F.col("key").alias("rest"), F.element_at("words", -1).alias("last"), "tails")
    return entries.join(begin, "prefix").join(end, "rest").select(
        "key", "prefix", "rest", "n", "lang", F.array_append("words", F.col("last")).alias("words"),
        F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails"))


def word_texts(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``text`` of single words; some more than those ``wanted`` are given."""
    shared = blocks.sparkSession.sparkContext.broadcast(bitmap(wanted))

    def name(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                keys = numbers(batch.column("keys")[row], np.int64)
                texts = numbers(batch.column("texts")[row], np.uint8).tobytes().decode().split("\n")
                at = np.flatnonzero(known(shared.value, keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array([texts[i] for i in at.tolist()], pa.string())], names=["key", "text"])

    return blocks.select("keys", "texts").mapInArrow(name, "key long, text string").dropDuplicates(["key"])


def collocations(docs: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words hold together best.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored, null texts are empty, repeated rows count
    each.  A-Z count as a-z.  Phrases have 2 to 4 words that blanks or tabs separate, without punctuation or line ends
    between them, and occur 30 times.  ``a`` is their number; the weakest cut leaves parts that occur ``l`` and ``r`` times,
    and ``score`` is 2,000,000 ``a`` / (``l`` + ``r``), rounded down.  A phrase is left out if one longer phrase has
    80 % of its occurrences.  ``n`` is the number of words in the language; ties rank by ``a``, then by the phrase.
    """
    def encode(batches):
        for _, rows, chunk in gathered(batches, BLOCK_BYTES):
            block = _block(rows, chunk)
            yield pa.RecordBatch.from_pydict({f.name: pa.array([block[f.name]], f.type) for f in ARROW}, schema=ARROW)

    rows = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    blocks = saved(rows.mapInArrow(encode, BLOCKS), "phrase-blocks", 500)
    words = saved(stripes(blocks, 1), "stripes-1", 1)
    sizes = words.groupBy(F.col("prefix").alias("lang")).agg(F.sum("n").alias("words"))
    usual = words.where(F.col("n") >= LEAST)
    level = usual.select("key", "n", F.col("prefix").alias("lang"), F.array("key").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    found = None
    for k in range(2, LONGEST + 1):
        entries = stripes(blocks, k, bitmap(level)).where(F.col("n") >= LEAST)
        level = saved(longer_phrases(entries, level), f"stripes-{k}", 1)
        found = found.unionByName(level) if found else level

    cut = F.sequence(F.lit(1), F.size("words") - 1)
    parts = F.transform(cut, lambda i: F.struct(i.alias("cut"), F.element_at("heads", i).alias("l"), F.element_at("tails", F.size("words") - i).alias("r")))
    score = f"cast(n as decimal(20, 0)) * {SCALE} div (cast(p.l as decimal(20, 0)) + p.r)"
    weakest = F.expr(f"array_min(transform(parts, p -> struct({score} as score, p.cut, p.l, p.r)))")

    inner = F.explode(F.array("prefix", "rest"))  # both phrases that are a word shorter
    over = found.select(inner.alias("key"), "n").groupBy("key").agg(F.max("n").alias("over"))
    taken = F.expr(f"cast(over as decimal(20, 0)) * 100 >= cast(n as decimal(20, 0)) * {TAKEN_OVER}")
    kept = found.join(over, "key", "left").where(~F.coalesce(taken, F.lit(False))).withColumn("parts", parts).withColumn("weakest", weakest)

    order = [F.desc("weakest.score"), F.desc("n")]
    by_lang = Window.partitionBy("lang")
    best = saved(kept.withColumn("rank", F.rank().over(by_lang.orderBy(*order))).where(F.col("rank") <= most), "best")  # with all ties
    parts = best.select("key", F.posexplode("words").alias("at", "word"))
    texts = saved(word_texts(blocks, parts.select(F.col("word").alias("key"))), "words", 1).withColumnRenamed("key", "word")
    spelt = parts.join(texts, "word").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("spelt"))
    named = best.join(spelt, "key").withColumn("phrase", F.array_join(F.col("spelt.text"), " "))
    ranked = named.withColumn("rank", F.row_number().over(by_lang.orderBy(*order, "phrase"))).where(F.col("rank") <= most)
    names = blocks.select(F.inline(F.arrays_zip("salts", "langs"))).distinct().select(F.col("salts").alias("lang"), F.col("langs").alias("name"))
    return ranked.join(sizes.withColumnRenamed("words", "total"), "lang").join(names, "lang").select(
        F.col("name").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
