"""Benchmark decontamination with a distributed positional inverted index.

The training documents are the shards of the index: each task keeps, for the
texts it reads, the postings (word, position) of every word that a test item
uses, sorted by word and position.  A phrase is looked up from its rarest word in
that shard: the word's positions, moved back by its place in the phrase, are the
candidate starts, and each further word, rarest first, removes those that have
no posting where it should be.  With a ``slop`` a word may stand so many places
off, which gives proximity matches.  No training text leaves its task.

Test items travel to the shards in blocks of bounded size.  Each block has a pass
of its own, whose matches are saved before the next block is made.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from idledger.llm import textbytes as tb
from idledger.llm.common import saved

WINDOW = 13
BLOCK_BYTES = 2 << 20  # their windows take about 20 times as much
MOST_CANDIDATES = 1 << 21  # looked at together

#: Words are runs of letters and digits once A-Z are lower case; all bytes above ASCII count as letters.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0") : ord("9") + 1] = IN_WORD[ord("a") : ord("z") + 1] = IN_WORD[0x80:] = True

MATCHES = ArrayType(StructType([StructField("item", StringType()), StructField("start", LongType()), StructField("stop", LongType())]))


def _words(chunk: tb.Chunk) -> tuple[tb.Words, np.ndarray]:
    data = tb.LOWER[chunk.data]
    words = tb.split(data, chunk.offsets, IN_WORD)
    return words, tb.span_hashes(tb.byte_sums(data), words.starts, words.ends)


class Phrases:
    """Every window of some test items: ``terms`` has a row of word numbers for each, -1 beyond a short item's end."""

    def __init__(self, items: list[str], texts: list[str | None], window: int = WINDOW):
        found, owners = [], []
        for chunk in tb.chunks(pa.array(texts, pa.string())):
            words, hashes = _words(chunk)
            for i in range(chunk.last - chunk.first):
                own = hashes[words.of[i] : words.of[i + 1]]
                for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                    found.append(own[at : at + window])
                    owners.append(chunk.first + i)
        self.items, self.owner = items, np.array(owners, dtype=np.int64)
        self.length = np.array([len(x) for x in found], dtype=np.int64)
        self.vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        self.terms = np.full((len(found), window), -1, dtype=np.int64)
        for row, x in zip(self.terms, found, strict=True):
            row[: len(x)] = np.searchsorted(self.vocabulary, x)

    def find(self, hashes: np.ndarray, of: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Window and start of every match in a shard of texts; ``of`` has each text's first word."""
        none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if not len(hashes) or not len(self.vocabulary):
            return none
        term = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[term] == hashes)
        # the inverted index: postings sorted by word, then position, with room for the slop between words
        room = len(hashes) + 2 * slop + 2
        postings = np.sort(term[at] * room + at + slop)
        first = np.searchsorted(postings, np.arange(len(self.vocabulary) + 1) * room)
        often = np.append(np.diff(first), room)  # the last stands for no word
        counts = often[self.terms]
        rarest = np.argsort(counts, axis=1, kind="stable")
        fewest = counts[np.arange(len(counts)), rarest[:, 0]] if len(counts) else np.zeros(0, np.int64)
        live = np.flatnonzero(fewest)
        matches = [none]
        groups = np.cumsum(fewest[live]) // MOST_CANDIDATES
        for rows in np.split(live, np.flatnonzero(np.diff(groups)) + 1) if len(live) else []:
            n = fewest[rows]
            window = np.repeat(rows, n)
            place = rarest[window, 0]
            begin = first[self.terms[window, place]]
            nth = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
            start = postings[begin + nth] % room - slop - place
            keep = (start >= 0) & (start + self.length[window] <= len(hashes))
            for step in range(1, self.terms.shape[1]):
                window, start = window[keep], start[keep]
                if not len(window):
                    break
                place = rarest[window, step]
                word = self.terms[window, place]
                wanted = word * room + start + place
                near = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)]
                keep = (word < 0) | ((near >= wanted) & (near <= wanted + 2 * slop))
            else:
                window, start = window[keep], start[keep]
            text = np.searchsorted(of, start, "right") - 1
            same = start + self.length[window] <= of[text + 1]
            matches.append((window[same], start[same]))
        return tuple(np.concatenate(x) for x in zip(*matches, strict=True))


def _runs(item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping matches of one item joined into runs."""
    order = np.lexsort((start, item))
    item, start, stop = item[order], start[order], stop[order]
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (start[1:] > stop[:-1])
    head = np.flatnonzero(new)
    return item[head], start[head], np.maximum.reduceat(stop, head) if len(head) else stop


def _search(docs: DataFrame, phrases: Phrases, text: str, slop: int) -> DataFrame:
    """``docs`` with ``n_words`` and the ``matches`` of some phrases."""
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)})
    names = out.columns

    def search(batches):
        for batch in batches:
            counts, matches = [], []
            for chunk in tb.chunks(batch.column(names.index(text))):
                words, hashes = _words(chunk)
                counts.append(np.diff(words.of))
                found, start = phrases.find(hashes, words.of, slop)
                matches.extend([] for _ in range(chunk.last - chunk.first))
                doc = np.searchsorted(words.of, start, "right") - 1
                key, start, stop = _runs(doc * len(phrases.items) + phrases.owner[found], start, start + phrases.length[found])
                for k, a, b in zip(key.tolist(), start.tolist(), stop.tolist(), strict=True):
                    d, item = divmod(k, len(phrases.items))
                    base = int(words.of[d])
                    matches[chunk.first + d].append({"item": phrases.items[item], "start": a - base, "stop": b - base})
            columns = list(batch.columns)
            columns[names.index("n_words")] = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            if any(matches):
                columns[names.index("matches")] = pa.array(matches, batch.column(names.index("matches")).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return out.mapInArrow(search, out.schema)


def phrase_matches(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, slop: int = 0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: item, first word and word after the last of every match.

    ``items`` has ``item_id`` and ``text``.  Every run of ``window`` consecutive words of an item is a
    phrase; an item of fewer words is one phrase.  Null and empty texts have no words and no matches, an
    item without an id counts under an empty one, repeated items are found like one.  Columns that
    ``docs`` has already under these two names are replaced.
    """
    wanted = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null").distinct()
    n_blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes

    def phrases(block):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        return Phrases([r["item"] for r in rows], [r["text"] for r in rows], window)

    if n_blocks == 1:
        return _search(docs, phrases(0), text, slop)
    key, parts = F.xxhash64(text).alias("_key"), []
    for block in range(n_blocks):
        found = _search(docs.select(text), phrases(block), text, slop).where(F.size("matches") > 0)
        parts.append(saved(found.select(key, "matches").dropDuplicates(["_key"]), "phrase-matches"))
    found = reduce(DataFrame.unionByName, parts).groupBy("_key").agg(F.array_sort(F.flatten(F.collect_list("matches"))).alias("_found"))
    out = _search(docs, Phrases([], []), text, slop).withColumn("_key", key)
    return out.join(found, "_key", "left").withColumn("matches", F.coalesce("_found", "matches")).drop("_key", "_found")


def hit_words(matches: str = "matches"):
    """Words inside any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"))))
    zero = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda acc, m: F.struct(
        F.greatest(acc["upto"], m["stop"]).alias("upto"),
        (acc["n"] + F.greatest(F.lit(0).cast("long"), m["stop"] - F.greatest(acc["upto"], m["start"]))).alias("n")), lambda acc: acc["n"])


def is_contaminated(n_hit, n_words):
    """A document is contaminated if a twentieth of its words or more lie in matches."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
