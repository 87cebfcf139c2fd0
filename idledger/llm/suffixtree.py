"""Exact removal of long repeated word sequences with prefix-partitioned suffix trees.

The suffixes of a block are split by their first words into groups, and each group again by
the words that follow: the groups are the nodes of a suffix tree, and all nodes of one depth
are made together.  A prefix that one suffix has alone is a leaf and grows no further, so prefixes
have the length they need.  What is left at the depth of a window are the deep inner nodes, the
repeats.  Blocks hold the texts around word sequences they share, and fit into memory.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from idledger.llm.repeats import Units, apply_to_texts, distinct_texts, per_document, repeated_spans
from idledger.llm.simhash import WORD

WINDOW = 35
GRAM = 6


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes below inner nodes of ``depth`` words or more, and the number of each one's node.

    ``words`` are small numbers; every suffix must have ``depth`` words.
    """
    bits, node = int(words.max(initial=0)).bit_length(), np.zeros(len(suffixes), dtype=np.int64)
    for at in range(depth):
        if not len(suffixes):
            break
        place = len(suffixes).bit_length()
        if bits + 2 * place > 63:
            raise ValueError("a block has too many words")
        packed = np.sort(((node << bits | words[suffixes + at]) << place) | np.arange(len(suffixes)))
        suffixes, prefix = suffixes[packed & ((1 << place) - 1)], packed >> place
        new = np.ones(len(prefix) + 1, dtype=bool)
        new[1:-1] = prefix[1:] != prefix[:-1]
        inner = ~(new[:-1] & new[1:])  # others are leaves: nothing else starts like them
        suffixes, node = suffixes[inner], np.cumsum(new[:-1])[inner]
        node = np.cumsum(np.diff(node, prepend=-1) != 0) - 1
    return suffixes, node


def mark_repeats(texts: list[np.ndarray], copies: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each text, which of its windows occur elsewhere; a text of several copies does as a whole."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    words = np.unique(np.concatenate(texts), return_inverse=True)[1]
    n = np.maximum(sizes - window + 1, 0)
    suffixes = np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)
    repeated = np.zeros(len(words), dtype=bool)
    repeated[deep_nodes(words, suffixes, window)[0]] = True
    return [repeated[a : a + k] | (c > 1) for a, k, c in zip(starts, n, copies, strict=True)]


def _remove(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    words, kept, at = WORD.findall(text), [], 0
    for a, b in spans:
        kept += words[at:a]
        at = b
    kept += words[at:]
    return len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest()


def removed_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What stays of each document once every word in a sequence of ``window`` words that occurs elsewhere is gone.

    Returns ``doc_id, n_words, n_removed, kept_sha256``, the hash over the kept words joined by blanks.  Null texts
    have no words, and texts with fewer words than a window stay whole.  Repeated rows are repeats of each other.
    """
    texts = distinct_texts(docs)
    units = Units(window, min(GRAM, window // 2), words=True)
    spans = repeated_spans(texts, units, lambda pieces, n: mark_repeats(pieces, n, window))
    return per_document(docs, apply_to_texts(texts, spans, _remove, "n_words long, n_removed long, kept_sha256 string"))
