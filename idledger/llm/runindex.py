"""Exact removal of long repeated byte strings with a run-length index.

The index of a block of texts is its Burrows-Wheeler transform, kept as runs of equal
bytes.  Inside a run, suffixes that are neighbours in sorted order stay neighbours
one byte further left and match one byte more.  So how far a suffix matches a
neighbour is stored at the ends of runs only.  Streaming through the text from left
to right gives the rest: from a sampled place on, the match gets one byte shorter
with each step until the next sample.  These are the matching statistics of the
texts against all others in the block, and a window occurs elsewhere exactly if one of
its two neighbours matches to its end.  The more repetitive the texts, the fewer runs.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from idledger.llm.repeats import Units, apply_to_texts, distinct_texts, per_document, repeated_spans

WINDOW = 400
GRAM = 32


def suffix_array(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of all suffixes of texts that each end in a 0; ``left`` counts a suffix's codes before that 0.

    Equal suffixes of different texts stand in text order.  Places double the compared length per round,
    and only those that still tie take part.
    """
    n = len(codes)
    place = max(1, n.bit_length())
    bits = max(1, int(codes.max()).bit_length())
    h = max(1, min((63 - place) // bits, 16))
    key = np.zeros(n, dtype=np.int64)
    for i in range(h):
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: n - i] = codes[i:]
        key = (key << bits) | np.where(left > i, ahead, 0)
    if 3 * place > 63:
        raise ValueError("a block has at most 2,097,151 codes")
    packed = np.sort((key << place) | np.arange(n))
    mask = (1 << place) - 1
    order = packed & mask
    key = packed >> place
    head = np.ones(n, dtype=bool)
    head[1:] = (key[1:] != key[:-1]) | (left[order[1:]] < h)
    count = np.arange(n)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, count, 0))
    open_ = order[~(head & np.append(head[1:], True))]
    while len(open_):
        old = rank[open_]
        packed = np.sort((old << 2 * place) | (rank[open_ + h] << place) | count[: len(open_)])
        open_ = open_[packed & mask]
        pair, old = packed >> place, packed >> 2 * place
        head, group = np.ones(len(open_), dtype=bool), np.ones(len(open_), dtype=bool)
        head[1:], group[1:] = pair[1:] != pair[:-1], old[1:] != old[:-1]
        here = count[: len(open_)]
        begin = old - np.maximum.accumulate(np.where(group, here, 0))
        order[begin + here] = open_
        rank[open_] = begin + np.maximum.accumulate(np.where(head, here, 0))
        open_ = open_[~(head & np.append(head[1:], True))]
        h *= 2
    return order


def common_prefix(data: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` have in common before either text ends."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    most = np.minimum(left[a], left[b])
    length = np.zeros(len(a), dtype=np.int64)
    live = np.flatnonzero(most)
    while len(live):
        differ = eight[a[live] + length[live]] ^ eight[b[live] + length[live]]
        low = differ & (~differ + np.uint64(1))  # lowest bit that differs
        step = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        length[live] += step
        live = live[(step == 8) & (length[live] < most[live])]
    return np.minimum(length, most)


class RunIndex:
    """Run-length Burrows-Wheeler transform of some texts, with match lengths sampled at the ends of runs."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes + 1)
        self.starts, n = ends - sizes - 1, int(ends[-1])
        data, self.left = np.zeros(n, dtype=np.uint8), np.repeat(ends - 1, sizes + 1) - np.arange(n)
        inside = self.left > 0
        data[inside] = np.concatenate(texts)
        used = np.zeros(256, dtype=bool)
        used[data[inside]] = True
        codes = np.where(inside, np.cumsum(used)[data], 0)
        order = suffix_array(codes, self.left)
        before = np.where(self.left[order - 1] > 0, codes[order - 1], 0)  # the transform; 0: a text starts here
        border = np.ones(n + 1, dtype=bool)
        border[1:n] = (before[1:] != before[:-1]) | (before[1:] == 0)
        self.heads = before[border[:n]]
        self.lengths = np.diff(np.flatnonzero(border))
        # the suffix at each run's start against the one before it, and at each run's end against the one after
        at = np.flatnonzero(border[1:n]) + 1
        match = common_prefix(data, self.left, order[at - 1], order[at])
        edge = np.zeros(1, dtype=np.int64)
        self.samples = (
            (np.concatenate([order[:1], order[at]]), np.concatenate([edge, match])),
            (np.concatenate([order[at - 1], order[-1:]]), np.concatenate([match, edge])),
        )

    def matching_statistics(self) -> np.ndarray:
        """For each place of the texts, how many bytes from there on also occur elsewhere."""
        here = np.arange(len(self.left))
        longest = np.zeros(len(here), dtype=np.int64)
        for places, match in self.samples:
            reach = np.zeros(len(here), dtype=np.int64)
            sampled = np.zeros(len(here), dtype=np.int64)
            reach[places], sampled[places] = places + match, places
            longest = np.maximum(longest, reach[np.maximum.accumulate(sampled)] - here)
        return longest


def mark_repeats(texts: list[np.ndarray], copies: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each text, which of its windows occur elsewhere; a text of several copies does as a whole."""
    index = RunIndex(texts)
    repeated = index.matching_statistics() >= window
    return [repeated[a : a + len(t) - window + 1] | (n > 1) for a, t, n in zip(index.starts, texts, copies, strict=True)]


def _remove(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    digest, at = sha256(), 0
    for a, b in spans:
        digest.update(text[at:a])
        at = b
    digest.update(text[at:])
    return len(text), sum(b - a for a, b in spans), len(spans), digest.hexdigest()


def removed_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What stays of each document once every byte in a string of ``window`` bytes that occurs elsewhere is gone.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.  Null texts count as empty, and shorter texts
    than a window stay whole.  Repeated rows are repeats of each other.
    """
    texts = distinct_texts(docs)
    units = Units(window, min(GRAM, window // 2), words=False)
    spans = repeated_spans(texts, units, lambda pieces, n: mark_repeats(pieces, n, window))
    return per_document(docs, apply_to_texts(texts, spans, _remove, "n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
