"""SimHash groups and MinHash fingerprints against direct computation."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from idledger.llm import minhash, simhash
from idledger.operators.clusters import connected_components

SCHEMA = "doc_id long, text string, fingerprint string"


def words(n, draw, vocabulary=400):
    return " ".join(f"w{draw.randint(0, vocabulary)}" for _ in range(n))


def slow_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    grams = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_groups(ids, prints, distance):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for d, h in zip(ids, group, strict=True) if h == g and d is not None), default=None) for g in set(group)}
    return [least[g] for g in group]


def test_groups_match_all_pairs(spark):
    draw = random.Random(5)
    texts = [words(draw.randint(1, 300), draw) for _ in range(40)]
    for t in texts[:15]:
        w = t.split()
        w[len(w) // 2] = "Other"
        texts += [" ".join(w), t.upper()]
    texts += ["", None, " \n", "é", "one two", texts[0], texts[0], words(30_000, draw)]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    prints = [slow_fingerprint(t) for t in texts]
    want = slow_groups([r[0] for r in rows], prints, 4)
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter(zip([r[0] for r in rows], prints, want, strict=True))


@pytest.mark.parametrize("text", ["", "\t\n", "One", "a\x0bB\x0cc\rd  e", "a\x1cb \x85c\u00a0d \0 e É É É É"])
def test_only_ascii_blanks_part_words(text):
    assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_texts_are_not_sent_back_from_python(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", None), (None, None, "y")], SCHEMA).withColumnRenamed("fingerprint", "tie")
    got = simhash.with_fingerprint(docs, keep_text=False)
    assert got.columns == ["doc_id", "tie", "fingerprint"]
    want = [(1, "x", slow_fingerprint("a b")), (1, None, slow_fingerprint("a b")), (None, "y", 0)]
    assert Counter((r.doc_id, r.tie, r.fingerprint % 2**64) for r in got.collect()) == Counter(want)


def test_single_fingerprints_are_compared_at_once(monkeypatch):
    # two fingerprints that part at the first bit and then agree: no further bit is walked
    levels, cumsum = [], np.cumsum
    monkeypatch.setattr(simhash.np, "cumsum", lambda x, **how: levels.append(1) or cumsum(x, **how))
    a, b = simhash.trie_links(np.array([5, 5 + 2**63], np.uint64), np.zeros(2, np.int64))
    assert (a.tolist(), b.tolist()) == ([1], [0]) and len(levels) == 2  # one level, and one new link


@pytest.mark.parametrize("frontier", [64, 1 << 20])
def test_trie_walk_joins_what_all_pairs_join(monkeypatch, frontier):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    draw = random.Random(6)
    base = [draw.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << draw.randint(0, 63) for _ in range(draw.randint(0, 4))) for b in base for _ in range(6)}
    values = sorted(v % 2**64 for v in values | {0, 2**64 - 1, 1, 3, 7})
    a, b = simhash.trie_links(np.array(values, np.uint64), np.zeros(len(values), np.int64))
    root = simhash._roots(len(values), a, b)
    want = slow_groups(range(len(values)), values, 4)
    assert root.tolist() == want
    assert len(a) == len(values) - len(set(want))  # a forest, not all pairs


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert minhash.edit_likeness(spark.createDataFrame([], SCHEMA), 4).count() == 0


def jaccard(a, b):
    def grams(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    return len(grams(a) & grams(b)) / len(grams(a) | grams(b))


def test_likeness_is_close_to_jaccard():
    draw = random.Random(7)
    base = words(400, draw)
    for cut in (0, 20, 100, 250, 400):
        other = " ".join(base.split()[: 400 - cut]) + " " + words(cut, draw)
        a, b = minhash.signatures(pa.array([base, other]))
        assert abs(minhash.likeness(a[None], b[None])[0] - jaccard(base, other)) < 0.15


def test_each_document_is_compared_with_the_next(spark):
    draw = random.Random(8)
    texts = [words(draw.randint(0, 60), draw) for _ in range(30)] + ["", None, "ñandú \U0001f600 x", "solo"]
    rows = [(7 * i - 50, t, "clash") for i, t in enumerate(texts)]
    ordered = sorted(((d, t or "") for d, t, _ in rows), reverse=True)
    for parts in (1, 5):
        got = {r.doc_id: r for r in minhash.edit_likeness(spark.createDataFrame(rows, SCHEMA).repartition(3), parts).collect()}
        assert len(got) == len(rows)
        for i, (doc_id, text) in enumerate(ordered):
            after = ordered[(i + 1) % len(ordered)][1]
            half = len(text) // 2
            r = got[doc_id]
            assert r.n_chars == len(text)
            assert r.edited_sha256 == sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
            assert 0 <= r.near_edited <= 1 and (text != after or r.near_next == 1)


def test_one_document_and_repeated_ids(spark):
    one = minhash.edit_likeness(spark.createDataFrame([(1, "a b c d", "")], SCHEMA), 4).collect()
    assert len(one) == 1 and one[0].near_next == 1
    rows = [(1, "a", ""), (1, "a", ""), (1, "b c", ""), (None, "d", ""), (None, None, "")]
    assert minhash.edit_likeness(spark.createDataFrame(rows, SCHEMA), 4).count() == 5


def test_near_duplicates_have_verified_jaccard(spark):
    draw = random.Random(9)
    texts = [words(200, draw, 5000) for _ in range(20)]
    for t in texts[:8]:
        w = t.split()
        w[5] = "changed"
        texts.append(" ".join(w))
    texts += [texts[0], None, ""]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    keys = dict(docs.selectExpr("xxhash64(coalesce(text, ''))", "coalesce(text, '')").collect())
    got = {frozenset((keys[r.a], keys[r.b])): r.jaccard for r in minhash.near_duplicates(docs).collect()}
    want = {frozenset((a, b)): jaccard(a, b) for a in keys.values() for b in keys.values() if a < b and a and jaccard(a, b) >= 0.8}
    assert got == pytest.approx(want)


def test_pairs_just_above_the_threshold_are_found(spark):
    draw = random.Random(12)
    texts = []
    for i in range(200):
        w = words(185, draw, 50_000).split()
        other = [f"new{i}" if j in (20, 60, 100, 140) else x for j, x in enumerate(w)]
        texts += [" ".join(w), " ".join(other)]
    assert all(0.8 <= jaccard(a, b) < 0.81 for a, b in zip(texts[::2], texts[1::2], strict=True))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    assert minhash.near_duplicates(docs).count() == 200


@pytest.mark.parametrize("block", [300, minhash.BLOCK])
def test_many_near_copies_are_one_group_with_few_pairs(spark, block):
    draw = random.Random(10)
    base = words(300, draw, 5000).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(40)] + [words(300, draw, 5000) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[0], None, ""])], SCHEMA)
    pairs = minhash.near_duplicates(docs, block=block)
    assert pairs.where("jaccard < 0.8 or a >= b").isEmpty()
    if block == minhash.BLOCK:
        assert pairs.count() < 40 * 39 / 4
        sizes = Counter(r.group for r in minhash.near_duplicate_groups(docs).collect())
        assert sorted(sizes.values()) == [1] * 5 + [2, 41]
    else:
        labels = connected_components(pairs).groupBy("label").count().collect()
        assert [r["count"] for r in labels] == [40]


def test_large_slices_are_walked_in_blocks(spark):
    draw = random.Random(11)
    base = draw.getrandbits(64)
    values = {base ^ sum(1 << b for b in draw.sample(range(20), 6)) for _ in range(150)} | {draw.getrandbits(64) for _ in range(50)}
    values = sorted(values)
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    at = {v: i for i, v in enumerate(values)}
    for block in (16, simhash.BLOCK):
        links = np.array([(at[r.a % 2**64], at[r.b % 2**64]) for r in simhash.fingerprint_links(prints, block=block).collect()])
        assert simhash._roots(len(values), *links.T).tolist() == slow_groups(range(len(values)), values, 4)
