"""Which tokens of two tokenizers stand for the same text, and how often two ids meet.

Both tokenizers cut a text into tokens without gaps.  Tokens that overlap belong together, and so do those that they
overlap in turn; such a *group* ends where tokens of both end.  Each token points to the token of the other side that
reaches farthest right among those that overlap it.  Following two pointers at once, again and again, brings every
token to the last one of its group in a number of steps that grows with the logarithm of the longest group.

Neither tokenizer joins anything across a blank that follows a visible character: the byte-level one splits there
before it merges, and the other has no piece with a blank after something else (checked when it is loaded).  So a
text is cut there into units, and each unit that a block of texts has is encoded and aligned once.

Texts that are null or empty, or that a tokenizer can't give back byte for byte, have no tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idledger.llm import textbytes as tb
from idledger.llm.blocks import counted, gathered, hashes, looked_up, numbers, packed, span_sums, spread
from idledger.llm.common import saved

BLANK = "▁"  # how pieces write a blank
#: Last bytes of the white space beyond ASCII, U+0085 to U+3000.  A letter may end in one of them too.
SPACE_ENDS = [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[*range(0x21), 0x7F, *SPACE_ENDS]] = False
SLICE = 4096  # units encoded at a time; the libraries return large objects
NONE = np.zeros(0, dtype=np.int64)
LATIN = 0xC3  # lead byte of U+00C0 to U+00FF, none of them white space

#: ``of``: where each text's ``units`` begin; ``links``: places in ``keys`` of all units' links; ``steps``: what begins with each.
BLOCKS = "block long, doc_ids array<long>, of binary, units binary, links binary, steps binary, keys array<long>, counts array<long>"
ARROW = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((name, pa.binary()) for name in ("of", "units", "links", "steps")),
                   ("keys", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
TOKEN_A, TOKEN_B, GROUP, UNIT = 1, 2, 4, 8
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_letters() -> dict[str, int]:
    """Characters that byte-level vocabularies write for bytes: visible ones stand for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        with open(bytes_path, encoding="utf-8") as file:
            for entry, i in json.load(file)["model"]["vocab"].items():
                self.a_bytes[i] = bytes(letters[c] for c in entry)
        self.b = SentencePieceProcessor(model_file=pieces_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.cut = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.blank = self.b.piece_to_id(BLANK)
        self.sizes = [np.array([len(b) for b in side], dtype=np.int64) for side in (self.a_bytes, self.b_bytes)]

    def encode(self, units: list[bytes], joined: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """For units, each standing for a blank and itself: whether both tokenizers keep its bytes; then, for those
        that do, how many ids each of the two gives, and all ids in a row.

        The first ``joined`` units end visibly, so they are encoded many at a time, as one text.
        """
        fits, counts, ids = [], ([NONE], [NONE]), ([NONE], [NONE])
        rest = [units[at : min(at + SLICE, joined)] for at in range(0, joined, SLICE)] + [[u] for u in units[joined:]]
        rest.reverse()
        while rest:
            some = rest.pop()
            raw = b" ".join([b"", *some])
            text = raw.decode()
            found = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:]) or [self.blank]
            if all(b"".join([side[i] for i in own]) == raw for side, own in zip((self.a_bytes, self.b_bytes), found, strict=True)):
                ends = np.cumsum([1 + len(u) for u in some])
                for side, own in enumerate(found):
                    ids[side].append(np.array(own, dtype=np.int64))
                    last = np.searchsorted(np.cumsum(self.sizes[side][ids[side][-1]]), ends)
                    counts[side].append(np.diff(last, prepend=-1))
                fits.append(np.ones(len(some), dtype=bool))
            elif len(some) == 1:
                fits.append(np.zeros(1, dtype=bool))
            else:  # one of them has something that a tokenizer changes
                half = len(some) // 2
                rest += [some[half:], some[:half]]
        return np.concatenate(fits or [NONE.astype(bool)]), [np.concatenate(c) for c in counts], [np.concatenate(i) for i in ids]


@lru_cache(maxsize=2)
def tokenizers(bytes_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(bytes_path, pieces_path)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side the last token of side A in its group.

    ``a_ends`` and ``b_ends`` are the ends of tokens that cover the same bytes without gaps.
    """
    n = len(a_ends)
    ends = np.concatenate([a_ends, b_ends])
    right = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    last = np.flatnonzero(ends[right[:n]] == a_ends)  # nothing reaches farther
    right[last] = last
    while len(moved := np.flatnonzero(right[right] != right)):
        right[moved] = right[right[moved]]
    return right[:n], right[n:]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping pairs, in order: between two neighbouring ends of either side lies exactly one pair."""
    ends = np.sort(np.concatenate([a_ends, b_ends]))
    ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def align(counts: list[np.ndarray], ids: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All links of units in order, as ``a << 32 | b``, and what begins with each: tokens, a group, a unit.

    Each side has ``counts`` of ids for every unit, the ``ids`` in a row, and the ``sizes`` of its vocabulary's tokens in
    bytes.  Both sides of a unit must cover the same bytes.
    """
    a_ends, b_ends = (np.cumsum(size[own]) for size, own in zip(sizes, ids, strict=True))
    a_at, b_at = overlaps(a_ends, b_ends)
    group, unit = group_ends(a_ends, b_ends)[0][a_at], np.repeat(np.arange(len(counts[0])), counts[0])[a_at]
    steps = sum(np.diff(at, prepend=-1).astype(bool) * what for at, what in ((a_at, TOKEN_A), (b_at, TOKEN_B), (group, GROUP), (unit, UNIT)))
    return ids[0][a_at] << 32 | ids[1][b_at], steps.astype(np.uint8)


def group_texts(links: np.ndarray, steps: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Each unit's groups as text, and its ids of A, ids of B and groups (a column each)."""
    begins = [(steps & what) > 0 for what in (TOKEN_A, TOKEN_B, GROUP, UNIT)]
    borders = np.append(np.flatnonzero(begins[3]), len(links))
    sizes = np.stack([span_sums(b.astype(np.int64), borders) for b in begins[:3]], axis=1)
    at = np.concatenate([np.flatnonzero(b) for b in begins[:2]])
    side = np.repeat([0, 1], sizes[:, :2].sum(axis=0))
    ids = np.where(side == 0, links[at] >> 32, links[at] & 0xFFFFFFFF)
    group, unit = np.cumsum(begins[2])[at], np.cumsum(begins[3])[at]
    order = np.argsort(2 * group + side, kind="stable")
    ids, side, group, unit = ids[order], side[order], group[order], unit[order]
    after = np.zeros(len(ids), dtype=np.int64)  # what follows an id: another of its side, the other side, a group, a unit
    after[:-1] = np.where(group[1:] != group[:-1], 2 + (unit[1:] != unit[:-1]), side[1:] != side[:-1])
    text = "".join([f"{i}{',|;\n'[s]}" for i, s in zip(ids.tolist(), after.tolist(), strict=True)])
    return text[:-1].split("\n"), sizes


def is_visible(data: np.ndarray) -> np.ndarray:
    """Bytes that surely don't end white space or a control character."""
    visible = VISIBLE[data]
    visible[1:] |= (data[:-1] == LATIN) & (data[1:] >= 0x80)
    return visible


def unit_spans(data: np.ndarray, offsets: np.ndarray, visible: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the texts' units without the blank before them, and where each text's units begin.

    A text is cut at blanks after a ``visible`` byte.
    """
    blank = np.zeros(len(data), dtype=bool)
    blank[1:] = (data[1:] == 0x20) & visible[:-1]
    blank[offsets[(offsets > 0) & (offsets < len(data))]] = False
    at = np.flatnonzero(blank)
    of = np.searchsorted(at, offsets) + np.arange(len(offsets))  # each text has a unit more than cuts
    starts, ends = np.zeros(of[-1], dtype=np.int64), np.zeros(of[-1], dtype=np.int64)
    inner = np.ones(of[-1], dtype=bool)
    inner[of[:-1]] = False
    starts[inner], starts[of[:-1]] = at + 1, offsets[:-1]
    inner[:] = True
    inner[of[1:] - 1] = False
    ends[inner], ends[of[1:] - 1] = at, offsets[1:]
    return starts, ends, of


def _block(number: int, doc_ids: pa.Array, chunk: tb.Chunk, both: Tokenizers) -> dict:
    """A block: its texts as units, the units' groups and links, and in how many texts each link is."""
    visible = is_visible(chunk.data) & both.cut
    starts, ends, of = unit_spans(chunk.data, chunk.offsets, visible)
    units, found = pd.factorize(hashes(chunk.data, starts, ends))
    first = np.zeros(len(found), dtype=np.int64)
    first[units[::-1]] = np.arange(len(units))[::-1]
    joined = (ends[first] > starts[first]) & np.append(visible, False)[ends[first] - 1]
    order = np.argsort(~joined, kind="stable")
    units, first = np.argsort(order)[units], first[order]
    contents = [chunk.data[s:e].tobytes() for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    fits, *encoded = both.encode(contents, int(joined.sum()))
    whole = (span_sums((~fits[units]).astype(np.int64), of) == 0) & (np.diff(chunk.offsets) > 0)
    units = (np.cumsum(fits) - 1)[units[np.repeat(whole, np.diff(of))]]
    of = np.append(0, np.cumsum(np.where(whole, np.diff(of), 0)))
    links, steps = align(*encoded, both.sizes)
    borders = np.append(np.flatnonzero(steps & UNIT), len(links))
    link, keys = pd.factorize(links)

    doc = np.repeat(np.arange(len(whole)), np.diff(of))
    kept = len(borders)
    once = pd.unique(doc * kept + units)  # a text's distinct units, then its distinct links
    unit = once % kept
    begin, end = borders[unit], borders[unit + 1]
    held = pd.unique(np.repeat(once // kept, end - begin) * len(keys) + link[spread(begin, end)])
    counts = np.bincount(held % max(1, len(keys)), minlength=len(keys)) if len(keys) else held
    return {"block": number, "doc_ids": doc_ids.to_pylist(), "of": packed(of), "units": packed(units.astype(np.int32)),
            "links": packed(link.astype(np.int32)), "steps": packed(steps), "keys": keys, "counts": counts}


def _aligned(block: dict, found: pa.Table) -> pa.Table:
    """Every text of a block with its groups and what the corpus says of its links."""
    of, units, links = numbers(block["of"], np.int64), numbers(block["units"]), numbers(block["links"])
    groups, sizes = group_texts(block["keys"].values.to_numpy()[links], numbers(block["steps"], np.uint8))
    n_links = sizes[:, 0] + sizes[:, 1] - sizes[:, 2]
    borders = np.append(0, np.cumsum(n_links))
    at = found.column("at").to_numpy()
    n, best = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
    n[at], best[at] = found.column("n").to_numpy(), found.column("best").to_numpy()
    columns = [*sizes.T, n_links, span_sums(best[links], borders), span_sums(n[links], borders)]
    texts = [";".join([groups[u] for u in units[a:b].tolist()]) for a, b in zip(of[:-1].tolist(), of[1:].tolist(), strict=True)]
    return pa.Table.from_arrays([block["doc_ids"].values, *(pa.array(span_sums(c[units], of)) for c in columns), pa.array(texts, pa.string())],
                                names=[c.split()[0] for c in ALIGNED.split(", ")])


def aligned(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Each row's tokens (``doc_id``, ``text``) of both tokenizers in groups, and counts of its links.

    ``bytes_path`` is a byte-level BPE file of the tokenizers library (side A, which gets a blank before the text),
    ``pieces_path`` a sentencepiece model (side B, which adds one itself); both must exist on every machine.
    ``groups`` lists each group's ids of A and B like ``a1,a2|b1;a3|b2``.  A *link* is a pair of overlapping tokens; its
    count is the number of rows that have such a pair of ids.  ``count_sum`` adds the counts of a row's links, and ``n_best``
    says how many of them have the highest count that their id of A has anywhere.

    Texts that are null, empty, or changed by a tokenizer have zeros and no groups, and count for nothing.  Repeated rows
    count each; other columns are ignored.
    """

    def encode(batches):
        for number, rows, chunk in gathered(batches):
            block = _block(number, rows.column("doc_id"), chunk, tokenizers(bytes_path, pieces_path))
            yield pa.RecordBatch.from_pydict({f.name: pa.array([block[f.name]], f.type) for f in ARROW}, schema=ARROW)

    blocks = saved(docs.select("doc_id", "text").mapInArrow(encode, BLOCKS), "aligned-blocks")
    links = counted(blocks).withColumn("a", F.shiftright("key", 32))
    # a window holds one id's partners, so no more rows than side B has ids
    best = (F.col("n") == F.max("n").over(Window.partitionBy("a"))).cast("long")
    return looked_up(blocks, saved(links.select("key", "n", best.alias("best")), "links"), _aligned, ALIGNED)
