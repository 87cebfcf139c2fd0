"""Benchmark phrases, personal data, language, mixing, archives and token files on small made-up rows."""

import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir

from idledger.llm import grammar, language, mixing, phrases, pii, queries, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text, items, window=13):
    w, hit, found = split(text), set(), set()
    for item, t in items:
        v = split(t)
        for i in range(max(1, len(v) - window + 1) if v else 0):
            phrase = v[i : i + window]
            for at in range(len(w) - len(phrase) + 1):
                if w[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item) if item is not None else "")
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_phrases_match_a_search_of_every_place(spark, block_bytes):
    draw = random.Random(1)

    def prose(n, k=60):
        return " ".join(f"{draw.choice('abcé')}{draw.randint(0, k)}" for _ in range(n))

    items = [(i, prose(draw.randint(14, 40))) for i in range(12)] + [(20, "Two words"), (21, ""), (22, None), (23, "a1"), (None, prose(15)), (0, "again, Again")]
    docs = [prose(draw.randint(0, 80)) for _ in range(30)]
    docs += [prose(10) + " " + t.upper().replace(" ", "--") + " " + prose(5) for _, t in items if t]
    docs += [items[0][1] + " " + items[0][1], "", None, "two", "words two words", "again again again"]
    rows = [(i, t, 3, "x") for i, t in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words int, matches string")
    found = phrases.phrase_matches(table, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1  # however many blocks there are
    got = {r.doc_id: (r.n_words, r.hit, sorted({m.item for m in r.matches})) for r in found.withColumn("hit", phrases.hit_words()).collect()}
    assert got == {i: slow_hits(t, items) for i, t, *_ in rows}


def test_slop_finds_words_that_moved(spark):
    docs = spark.createDataFrame([(1, "the red quick fox ran"), (2, "the quick fox ran off"), (3, "fox quick")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the quick fox ran")], "item_id long, text string")
    near = {r.doc_id for r in phrases.phrase_matches(docs, items, slop=1).collect() if r.matches}
    exact = {r.doc_id for r in phrases.phrase_matches(docs, items).collect() if r.matches}
    assert (near, exact) == ({1, 2}, {2})


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and pii.luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_base_kinds_are_the_leftmost_matches_that_pass():
    # invented addresses and numbers
    draw = random.Random(2)
    parts = ["a@b.co", "x.y@c", "@", "@d.e.f", "1.2.3.4", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+12", "0", " ", "é", ".", "-", "12", "a", "00000000000.1.1.1", "999999999999999999999"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 7)))
        got = {(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in BASE}
        want = {(k, m.start(), m.end()) for k, (p, ok) in BASE.items() for m in re.finditer(p, text) if ok(m[0])}
        assert got == want, text


def test_checksums_and_context():
    # the account number is a published example
    spans = pii.find_spans("account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; ssn 123-45-6789 and later " + "-" * 60 + " 123-45-6789")
    assert [s.kind for s in spans] == ["iban", "ssn"]
    assert pii.find_spans("card 4111111111111111")[0].score > pii.find_spans("4111111111111111")[0].score


def test_long_runs_take_no_time():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "+" * 100_000, "+1" + " " * 100_000, "a@" * 50_000):
        pii.find_spans(text)


def test_language_on_held_out_documents(spark):
    rows = queries.document_languages(spark, data_dir("sf0.01")).where("held_out").collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_without_labels_or_letters(spark):
    schema = "text string, lang string, score string"
    model = language.train(spark.createDataFrame([("abc", None, ""), (None, "en", "")], schema))
    assert language.predict(spark.createDataFrame([("abc", "en", "")], schema), model).first().lang_pred == "und"
    model = language.train(spark.createDataFrame([("the cat", "en", ""), ("der hund", "de", ""), ("the dog", "en", "")], schema))
    got = language.predict(spark.createDataFrame([(None, "", ""), ("", "", ""), ("12 !", "", ""), ("the", "", ""), ("ж" * 500_000, "", "")], schema), model).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False]


def slow_targets(size, weights=(5, 2, 1)):
    names = sorted((s for s in size if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in size)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * size[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("fan_in", [16, 2048])
def test_mix_meets_its_targets(spark, fan_in):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "b", "B", "é", "tiny", None]) if i % 3 else "hot", min(20_000, int(draw.paretovariate(0.9) * 20))) for i in range(3000)]
    rows += [(None, "hot", 5)] * 40 + [(1, "empty", 0), (9999, "tiny", 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (mixing.take_copies(d, mixing.source_targets(d), fan_in).collect() for d in (docs, docs.repartition(5)))
    assert Counter(first) == Counter(again) and len(first) == len(rows)
    size, taken = defaultdict(int), defaultdict(int)
    for r in first:
        size[r.source] += r.size
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 3
    target = slow_targets(size)
    assert {r.source: pytest.approx(r.target) for r in first} == target
    longest = {s: max(r.size for r in first if r.source == s) for s in size}
    for s in size:  # small groups can't make up for a document that is much longer than the rest
        assert abs(taken[s] - target[s]) <= (max(0.02 * target[s], 30) if fan_in > 1000 else longest[s])


@pytest.mark.parametrize("giant", [30_000, 60_000, 10**7])
@pytest.mark.parametrize("rate", [0.2, 0.5, 0.8])
def test_a_group_keeps_its_words_beside_a_giant(giant, rate):
    size = np.append(np.random.default_rng(6).integers(1, 100, 1000), giant).astype(float)
    p = np.full(len(size), rate)
    for seed in range(20):
        rounded = mixing.round_group(size, p, seed)
        assert (size * rounded).sum() == pytest.approx((size * p).sum(), abs=1e-3)
        assert ((rounded > 0) & (rounded < 1)).sum() <= 1
        # the side that the last one is rounded to in the end is no farther than it was
        assert abs((size * (rounded >= 0.5)).sum() - (size * p).sum()) <= giant * min(rate, 1 - rate) + 1e-3


def test_no_documents_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.take_copies(docs, mixing.source_targets(docs)).count() == 0


def pages(spark):
    body = "<p>" + "é" * 800
    rows = [(1, "u1", body), (2, "u2", body), (3, None, body), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u\r\nX: y", ""), (None, "u", body), (8, "u", "\x1f\x8b\x08" * 3000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archive_round_trip(spark, tmp_path):
    warc.write_archive(warc.page_records(pages(spark).repartition(3), 1000), str(tmp_path / "a"))
    warc.write_archive(warc.page_records(pages(spark).where("page_id = 4").selectExpr("page_id + 100 as page_id", "url", "html"), 1000), str(tmp_path / "a"))
    got = {r.record_id.split(":")[-1]: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    html = {str(r.page_id or ""): (r.html or "").encode() for r in pages(spark).collect()}
    assert set(got) == set(html) | {"104"}
    assert {k for k, r in got.items() if r.record_type == "revisit"} == {"1", "2", ""}
    assert all(r.refers_to == "urn:page:3" and r.payload is None and r.payload_length == 1603 for r in got.values() if r.record_type == "revisit")
    assert all(bytes(r.payload) == html[k] for k, r in got.items() if r.record_type == "response" and k != "104")


def test_archive_splits_and_filters(spark, tmp_path):
    path = str(tmp_path / "b")
    warc.write_archive(warc.page_records(pages(spark).coalesce(1), 1000), path)
    warc.read_archive(spark, path)
    small = spark.read.format("warc").option("split_bytes", 64).load(path)
    assert small.rdd.getNumPartitions() > 5 and small.count() == 9
    heads = warc.read_archive(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert heads.count() == 3
    assert "Filter (" not in (plan := heads._jdf.queryExecution().executedPlan().toString()) and "Filter is" not in plan


def test_records_at_any_place_of_a_read(monkeypatch):
    draw = random.Random(4)
    rows = [{"record_type": "response", "record_id": str(i), "payload": draw.randbytes(draw.randint(0, 900))} for i in range(200)]
    data = b"".join(map(warc.encode_record, rows))
    for size in (97, 1000, 4099):
        monkeypatch.setattr(warc, "READ", size)
        for cut in (len(data), len(data) // 3, 5000):
            found = [r for at in range(0, len(data), cut) for r in warc.decode_records(io.BytesIO(data), at, at + cut)]
            assert [(r["record_id"], r["payload"]) for r in found] == [(r["record_id"], r["payload"]) for r in rows]


def test_records_that_begin_at_the_end_of_a_read_and_a_split(monkeypatch):
    draw = random.Random(5)
    rows = [{"record_type": "response", "record_id": str(i), "payload": draw.randbytes(90)} for i in range(6)]
    data = b"".join(map(warc.encode_record, rows))
    for cut in range(1, len(data) + 1):
        monkeypatch.setattr(warc, "READ", cut)
        found = [r["record_id"] for at in range(0, len(data), cut) for r in warc.decode_records(io.BytesIO(data), at, at + cut)]
        assert found == [r["record_id"] for r in rows], cut


def test_grammar_round_trip_and_random_access():
    draw = np.random.default_rng(4)
    phrase = draw.integers(0, 500, 40)
    cases = [np.concatenate([phrase if draw.random() < 0.5 else draw.integers(0, 500, 10) for _ in range(3000)]), np.zeros(5000, np.int64), np.array([7]), np.array([], np.int64), np.tile([1, 2], 4000), draw.integers(0, 70_000, 9000)]
    for ids in cases:
        row = grammar.encode_shard(0, 0, [1], [ids])
        shard = grammar.Shard(row)
        assert (shard.ids() == ids).all() and row["n_ids"] == len(ids)
        for _ in range(20):
            a, b = sorted(draw.integers(0, len(ids) + 1, 2).tolist())
            assert (shard.ids(a, b) == ids[a:b]).all()
    assert len(grammar.Shard(grammar.encode_shard(0, 0, [1], [cases[0]])).sequence) < len(cases[0]) / 3


def test_grammar_finds_all_pairs_that_pay():
    draw = np.random.default_rng(7)
    passage = draw.integers(0, 5000, 600)
    copies = np.concatenate([x for _ in range(20) for x in (passage, draw.integers(0, 5000, 50))])
    for ids, most in ((copies, 1100), (np.zeros(5000, np.int64), 16), (draw.integers(0, 150, 400_000) + 65_000, 400_000)):
        base, rules, seq = grammar.compress(ids)
        assert (grammar.expand(seq, base, rules) == ids).all()
        assert len(seq) <= most


def test_grammar_passes_over_pairs_that_are_too_rare(monkeypatch):
    draw = np.random.default_rng(9)
    passage = draw.integers(0, 900, 300)
    ids = np.concatenate([x for _ in range(20) for x in (passage, draw.integers(1000, 60_000, 5000))])
    sort, ordered = np.sort, []
    monkeypatch.setattr(np, "sort", lambda x, *args, **options: ordered.append(len(x)) or sort(x, *args, **options))
    base, rules, seq = grammar.compress(ids)
    monkeypatch.undo()
    assert (grammar.expand(seq, base, rules) == ids).all()
    assert len(rules) > 250 and len(seq) < 20 * 5010
    assert sum(ordered) < 2 * len(ids)


def test_grammar_of_very_large_ids():
    ids = np.tile(np.random.default_rng(3).integers(0, 1 << 31, 40), 30)
    base, rules, seq = grammar.compress(ids)
    assert (grammar.expand(seq, base, rules) == ids).all() and len(seq) <= 60


def test_token_files_hold_the_library_s_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["", None, " ", "\r\n a b \x85c", "it's THE 'end'", "<|endoftext|> x", "one <|endoftext|> two", "it's<|startoftext|>'s", "'<|ENDOFTEXT|> x", "T\u0308a t\u0308a", "Éa ́b", "ΑΣ ΟΔΟΣ", "İI ß Ÿ ÿ×÷", "a1b2 ,.!?x", "word " * 30_000, "中文 \U0001f600"]
    texts = odd + [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    rows = [(i * 3 - 9 if i != 5 else None, t, "x") for i, t in enumerate(texts)]
    grammar.write_ids(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3), str(tmp_path / "t"), path, 2, 4, shard_ids=5000)
    got = sorted(grammar.read_ids(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert len(got) == len(rows)
    at = 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_new_words_go_to_the_library_together():
    words = grammar.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library, asked = words.library, []

    class Counting:
        def encode(self, text, **options):
            asked.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    words.library = Counting()
    draw = random.Random(8)
    text = " ".join("".join(draw.choices("abcdeéßÖSTR", k=draw.randint(1, 12))) for _ in range(3000)) + " it's 12 ,. 中文 µ"
    got = words.encode(pa.array([text, "", text.upper()]))
    assert [x.tolist() for x in got] == [library.encode(t, add_special_tokens=False).ids for t in (text, "", text.upper())]
    assert len(asked) < 60
