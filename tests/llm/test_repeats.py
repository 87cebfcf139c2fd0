"""Removal of repeated bytes and words against a count of every window."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from idledger.llm import repeats, runindex, suffixtree

SCHEMA = "doc_id long, text string, lang string"


def covered(sequences, window):
    """For each sequence, which of its places lie in a window that occurs more than once."""
    n = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        hit = [False] * len(s)
        for i in range(len(s) - window + 1):
            if n[tuple(s[i : i + window])] > 1:
                hit[i : i + window] = [True] * window
        out.append(hit)
    return out


def corpus(seed):
    """Made-up texts: copies, edited copies, shared passages, periodic and odd ones."""
    draw = random.Random(seed)
    syllables = ["ba", "é", "tor", "ni", "中", "sel"]

    def prose(n):
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n))

    passage, texts = prose(60), [prose(draw.randint(1, 200)) for _ in range(20)]
    texts += [prose(30) + " " + passage + "\n" + prose(20) for _ in range(8)]
    texts += [texts[0]] * 3 + [texts[1][: len(texts[1]) // 2] + "X" + texts[1][len(texts[1]) // 2 :]]
    texts += [passage[:150] + prose(3) for _ in range(5)]
    return [*texts, "ab " * 200, "a" * 300, "abc" * 100, "", None, " \t\n", prose(3000)]


def check_bytes(rows, window, got):
    texts = [(t or "").encode() for _, t, _ in rows]
    want = Counter()
    for (doc_id, *_), text, hit in zip(rows, texts, covered(texts, window), strict=True):
        kept = bytes(b for b, h in zip(text, hit, strict=True) if not h)
        spans = sum(h and not before for h, before in zip(hit, [False, *hit], strict=False))
        want[doc_id, len(text), sum(hit), spans, sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r) for r in got.collect()) == want


def check_words(rows, window, got):
    texts = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for _, t, _ in rows]
    want = Counter()
    for (doc_id, *_), words, hit in zip(rows, texts, covered(texts, window), strict=True):
        kept = b" ".join(w for w, h in zip(words, hit, strict=True) if not h)
        want[doc_id, len(words), sum(hit), sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_counting_every_window(spark, seed):
    rows = [(i if i % 9 else None, t, None) for i, t in enumerate(corpus(seed))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    check_bytes(rows, 40, runindex.removed_bytes(docs, 40))
    check_words(rows, 8, suffixtree.removed_words(docs, 8))


def test_production_windows(spark):
    rows = [(i, t, "x") for i, t in enumerate(corpus(3))]
    docs = spark.createDataFrame(rows, SCHEMA)
    check_bytes(rows, 400, runindex.removed_bytes(docs))
    check_words(rows, 35, suffixtree.removed_words(docs))


def test_crowded_keys_are_counted_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 100)  # two different cuts of a key are a crowd
    rows = [(i, t, "x") for i, t in enumerate(corpus(4))]
    docs = spark.createDataFrame(rows, SCHEMA)
    check_bytes(rows, 40, runindex.removed_bytes(docs, 40))
    check_words(rows, 8, suffixtree.removed_words(docs, 8))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert runindex.removed_bytes(docs).count() == suffixtree.removed_words(docs).count() == 0


def test_index_is_the_transform_of_sorted_suffixes():
    texts = [b"banana bandana", b"bandana", b"nab", b"bandana"]
    index = runindex.RunIndex([np.frombuffer(t, np.uint8) for t in texts])
    joined = [(i, t, a) for i, t in enumerate(texts) for a in range(len(t) + 1)]
    order = sorted(range(len(joined)), key=lambda k: (*[1 + c for c in joined[k][1][joined[k][2] :]], 0, joined[k][0]))
    letters = sorted(set(b"".join(texts)))
    want = [0 if joined[k][2] == 0 else 1 + letters.index(joined[k][1][joined[k][2] - 1]) for k in order]
    assert np.repeat(index.heads, index.lengths).tolist() == want
    assert len(index.heads) < len(want)


def test_matching_statistics():
    texts = [b"xxabcdefyy", b"abcdefzz", b"q"]
    found = runindex.RunIndex([np.frombuffer(t, np.uint8) for t in texts]).matching_statistics()
    assert found[2:8].tolist() == [6, 5, 4, 3, 2, 1]
    assert found[0] == 1 and found[-2] == 0
