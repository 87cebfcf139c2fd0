"""Scores texts with a class-based bigram model that is trained on the corpus itself.

Every frequent word belongs to a class.  A text's probability is that of its classes, each given the one before,
times that of each word in its class.  Exchange clustering finds the classes: at first the most frequent words are
one each; then every word moves, round by round, to the class that makes its neighbours likeliest, for as long as the
whole corpus becomes likelier.  A round needs one table, how often each word stands before and after each class.  Tasks
count their own part of it and add up in two steps, so no task holds more than a share of the words.

A word is frequent if it makes up a millionth of the tokens and occurs ten times, at every size of corpus, so there
are a million of them at most.  The others form one class.  Counts of single words are kept for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb
from idledger.llm.blocks import counted, gathered, hashes, looked_up, numbers, packed, span_sums
from idledger.llm.common import saved

CLASSES = 32
FREQUENT = 1 << 20  # a frequent word is at least one in so many tokens
LEAST = 10  # occurrences; the neighbours of rarer words say too little
ROUNDS = 6
ADDED = 0.5  # to the count of each word, and of the one that stands for all unknown
PRIOR = 64.0  # tokens' worth of belief that a class doesn't depend on the one before
BLOCK_BYTES = 1 << 23
SHARES, SLOTS = 64, 1024
END = 0  # key of the token that ends each text

BLOCKS = "block long, doc_ids array<long>, of binary, learn binary, tokens binary, keys array<long>, counts array<long>"
ARROW = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("of", pa.binary()), ("learn", pa.binary()),
                   ("tokens", pa.binary()), ("keys", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
TABLE = pa.schema([("share", pa.int32()), ("slot", pa.int32()), ("kind", pa.string()), ("table", pa.binary())])
FOUND = "share int, found binary"
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _block(number: int, rows: pa.Table, chunk: tb.Chunk) -> dict:
    data = tb.LOWER[chunk.data]
    words = tb.split(data, chunk.offsets, tb.NOT_SPACE)
    keys = np.insert(np.maximum(hashes(data, words.starts, words.ends), 1).view(np.int64), words.of[1:], END)
    of = words.of + np.arange(len(words.of))
    tokens, keys = pd.factorize(keys)
    learn = rows.column("learn").to_numpy()
    counts = np.bincount(tokens[np.repeat(learn, np.diff(of))], minlength=len(keys))
    return {"block": number, "doc_ids": rows.column("doc_id").to_pylist(), "of": packed(of), "learn": packed(learn),
            "tokens": packed(tokens.astype(np.int32)), "keys": keys, "counts": counts}


def in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``learn``) as blocks of token numbers; a null text is empty."""
    def encode(batches):
        for number, rows, chunk in gathered(batches, BLOCK_BYTES):
            block = _block(number, rows, chunk)
            yield pa.RecordBatch.from_pydict({f.name: pa.array([block[f.name]], f.type) for f in ARROW}, schema=ARROW)

    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    return saved(rows.mapInArrow(encode, BLOCKS), "word-blocks")


@dataclass
class Model:
    """``keys`` (ascending) and ``classes`` of the frequent words; the last class has all others.

    ``pairs`` counts the tokens of each class after each; ``words`` and ``tokens`` are the distinct and all tokens of each class.
    """

    keys: np.ndarray
    classes: np.ndarray
    pairs: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place among the frequent words, or their number."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def log_transitions(self) -> np.ndarray:
        """log10 of each class's probability after each."""
        alone = self.tokens + ADDED * self.words
        return np.log10((self.pairs + PRIOR * alone / alone.sum()) / (self.pairs.sum(axis=1, keepdims=True) + PRIOR))


def before_each(words: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The word before each; a text begins as if after the end of another."""
    before = np.roll(words, 1)
    before[of[:-1]] = words[of[1:] - 1]
    return before


def neighbours(blocks: DataFrame, keys: np.ndarray, classes: np.ndarray) -> DataFrame:
    """How often each frequent word, and all others together, stand after and before each class.

    Word ``w`` is row ``w // SHARES`` in the ``table`` of ``share`` ``w % SHARES``; its columns are the classes after it,
    then those before it.
    """
    width, rows = 2 * (CLASSES + 1), -(-(len(keys) + 1) // SHARES)
    nothing = np.zeros(0, dtype=np.int64)
    model = blocks.sparkSession.sparkContext.broadcast(Model(keys, np.append(classes, CLASSES), nothing, nothing, nothing))

    def row(share, slot, table):
        kind = np.min_scalar_type(int(table.max()))  # most counts of a task are small
        return pa.RecordBatch.from_pydict({"share": [share], "slot": [slot], "kind": [kind.str], "table": [packed(table.astype(kind))]}, schema=TABLE)

    def count(batches):
        own, table = model.value, np.zeros(rows * SHARES * width, dtype=np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                of, learn, tokens = (numbers(batch.column(c)[i], kind) for c, kind in (("of", np.int64), ("learn", bool), ("tokens", np.int32)))
                words = own.find(batch.column("keys")[i].values.to_numpy())[tokens]
                before, kept = before_each(words, of), np.repeat(learn, np.diff(of))
                words, before = words[kept], before[kept]
                np.add.at(table, before * width + own.classes[words], 1)
                np.add.at(table, words * width + CLASSES + 1 + own.classes[before], 1)
        table = table.reshape(-1, width)
        for share in range(SHARES):
            yield row(share, TaskContext.get().partitionId() % SLOTS, table[share::SHARES])

    def add(tables: pa.Table) -> pa.Table:
        total = sum(numbers(cell, kind.as_py()).astype(np.int64) for kind, cell in zip(tables.column("kind"), tables.column("table"), strict=True))
        return pa.Table.from_batches([row(tables.column("share")[0].as_py(), tables.column("slot")[0].as_py(), total)])

    columns = "share int, slot int, kind string, table binary"
    parts = blocks.select("of", "learn", "tokens", "keys").mapInArrow(count, columns)
    return parts.groupBy("share", "slot").applyInArrow(add, columns).groupBy("share").applyInArrow(add, columns)


def shares(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for share, kind, cell in zip(*(batch.column(c) for c in ("share", "kind", "table")), strict=True):
        yield share.as_py(), numbers(cell, kind.as_py()).reshape(-1, 2 * (CLASSES + 1)).astype(np.int64)


def likelihood(pairs: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the corpus."""
    def part(n):
        return float((n * np.log(np.maximum(n, 1))).sum())
    return part(pairs) - part(pairs.sum(axis=0)) - part(pairs.sum(axis=1))


def likeliest(table: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each word's row of neighbours the class that makes them likeliest."""
    after = np.log((pairs + ADDED) / (pairs.sum(axis=1, keepdims=True) + ADDED * len(pairs)))
    before = np.log((pairs + ADDED) / (pairs.sum(axis=0, keepdims=True) + ADDED * len(pairs)))
    gain = table[:, : CLASSES + 1] @ after.T + table[:, CLASSES + 1 :] @ before
    return gain[:, :CLASSES].argmax(axis=1)


def exchange(blocks: DataFrame, keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each frequent word (``keys`` ascending, with counts ``n``), and how often classes follow each other."""
    classes = np.full(len(keys), CLASSES)
    top = np.argsort(-n, kind="stable")[:CLASSES]
    classes[top] = np.arange(len(top))
    best = None
    for turn in range(ROUNDS + 1):
        tables = saved(neighbours(blocks, keys, classes), "neighbours")
        own = np.append(classes, CLASSES)

        def sums(batches, own=own):
            for batch in batches:
                for share, table in shares(batch):
                    pairs = np.zeros((CLASSES + 1, CLASSES + 1), dtype=np.int64)
                    of = own[share::SHARES]
                    np.add.at(pairs, of, table[: len(of), : CLASSES + 1])
                    yield pa.RecordBatch.from_pydict({"share": pa.array([share], pa.int32()), "found": [pairs.tobytes()]})

        pairs = sum((np.frombuffer(r["found"], dtype=np.int64) for r in tables.mapInArrow(sums, FOUND).collect()),
                    np.zeros((CLASSES + 1) ** 2, dtype=np.int64)).reshape(CLASSES + 1, -1)
        if best and likelihood(pairs) <= best[0]:
            break
        best = likelihood(pairs), classes, pairs
        if turn == ROUNDS:
            break

        def moves(batches, pairs=pairs):
            for batch in batches:
                for share, table in shares(batch):
                    found = likeliest(table, pairs)
                    yield pa.RecordBatch.from_pydict({"share": pa.array([share], pa.int32()), "found": [found.astype(np.int64).tobytes()]})

        moved = np.zeros(len(keys) + 1, dtype=np.int64)
        for r in tables.mapInArrow(moves, FOUND).collect():
            place = moved[r["share"] :: SHARES]
            place[:] = np.frombuffer(r["found"], dtype=np.int64)[: len(place)]
        classes = moved[:-1]
    return best[1:]


def train(blocks: DataFrame, words: DataFrame) -> Model:
    """A model of the ``words`` (``key``, ``n``) and texts to learn from of ``blocks``."""
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.where((F.col("n") * FREQUENT >= tokens) & (F.col("n") >= LEAST)).toPandas().sort_values("key")  # FREQUENT rows at most
    keys, n = frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    classes, pairs = exchange(blocks, keys, n)
    of_words, of_tokens = (np.bincount(classes, weights, minlength=CLASSES + 1).astype(np.int64) for weights in (None, n))
    of_words[CLASSES] += distinct - len(keys) + 1  # one word stands for all unknown
    of_tokens[CLASSES] += tokens - n.sum()
    return Model(keys, classes, pairs, of_words, of_tokens)


def scored(docs: DataFrame) -> DataFrame:
    """log10 probabilities of texts by a model of those to ``learn`` from.

    ``docs`` has ``doc_id``, ``text`` and ``learn`` (null: false); other columns are ignored.  A-Z count as a-z; white space
    separates words, and each text ends with a token of its own, the only one of null and empty texts.  Returns per row
    ``n_tokens``, ``n_known`` (tokens that the texts to learn from have), ``train_tokens`` (all of those texts),
    ``base_score`` (each token on its own) and ``score`` (the class model).  Without anything to learn from,
    both scores are zero: the one unknown word is certain.  Repeated rows count each.
    """
    blocks = in_blocks(docs)
    words = saved(counted(blocks).where("n > 0"), "words")
    model = train(blocks, words)
    tokens, distinct = int(model.tokens.sum()), int(model.words.sum())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: dict, found: pa.Table) -> pa.Table:
        own, of, at = shared.value, numbers(block["of"], np.int64), numbers(block["tokens"])
        keys = block["keys"].values.to_numpy()
        n = np.zeros(len(keys), dtype=np.int64)
        n[found.column("at").to_numpy()] = found.column("n").to_numpy()
        classes = np.append(own.classes, CLASSES)[own.find(keys)]
        alone = np.log10((n + ADDED) / (tokens + ADDED * distinct))
        inside = np.log10((n + ADDED) / (own.tokens + ADDED * own.words)[classes])
        steps = own.log_transitions()[before_each(classes[at], of), classes[at]]
        columns = [np.diff(of), span_sums((n > 0)[at].astype(np.int64), of), np.add.reduceat(alone[at], of[:-1]), np.add.reduceat(inside[at] + steps, of[:-1])]
        return pa.Table.from_arrays([block["doc_ids"].values, *map(pa.array, columns)], names=[c.split()[0] for c in SCORED.split(", ")])

    return looked_up(blocks, words, score, SCORED).select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
