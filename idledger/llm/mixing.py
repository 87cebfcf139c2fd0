"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies: the source's
target over its size.  The whole part is taken as it is.  The fractions are
rounded in dependence on each other: two documents exchange words until one of
them has no fraction left, in a direction drawn so that neither's expectation
changes.  The words taken from a group of documents therefore stay what they
should be, up to one document that still has a fraction.  Those leftovers meet in
the next level of a reduction tree until one is left of each source.

Groups are cut by a hash of the document, so a source of any size is rounded by
many tasks and a repeated run draws the same copies.  Only ids and sizes move.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idledger.llm.common import saved

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
FAN_IN = 2048


def word_count(text: str = "text"):
    """Words of a text: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target``, the words to take from each source.

    ``sizes`` has ``source`` and ``size`` a document.  The weights go round the sources in code point
    order, null last.  A source gives ``most`` times its size at most; what it can't give is shared
    among the others by weight.  The sources that reach their limit are those with the least size for
    their weight, so one ordered pass finds them.  This table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    shares = (
        totals.withColumn("weight", weight)
        .withColumn("limit_per_weight", most * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0)))
        .withColumn("per_weight", F.col("left") / F.sum("weight").over(after))
    )
    level = F.min(F.when(F.col("per_weight") <= F.col("limit_per_weight"), F.struct("limit_per_weight", "per_weight"))).over(everything)
    return shares.withColumn("level", level["per_weight"]).select(
        "source", "source_size", "n_docs",
        F.least(most * F.col("source_size"), F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def _transfer(size, p, a, b, up):
    """Move words between units ``a`` and ``b`` until one has no fraction; ``up``: uniform draws."""
    to_a = np.minimum(size[a] * (1 - p[a]), size[b] * p[b])
    to_b = np.minimum(size[a] * p[a], size[b] * (1 - p[b]))
    words = np.where(up * (to_a + to_b) < to_b, to_a, -to_b)
    for i, q in ((a, p[a] + words / size[a]), (b, p[b] - words / size[b])):
        p[i] = np.where(q < 1e-9, 0.0, np.where(q > 1 - 1e-9, 1.0, q))


def round_group(size: np.ndarray, p: np.ndarray, seed: int) -> np.ndarray:
    """Fractions ``p`` made 0 or 1, all but one at most; the sum of ``size * p`` stays.

    Pairs of similar sizes go first.  If the last fraction is on a long document, shorter ones that are
    already rounded take over its words, so what is left open is small.  If they have too few words for the
    side drawn, the long document moves towards its nearer side by what they have, and stays open if that is too little.
    """
    p, rng = p.copy(), np.random.default_rng(seed)
    order = np.argsort(-size, kind="stable")
    while len(open_ := order[(p[order] > 0) & (p[order] < 1)]) > 1:
        pairs = open_[: len(open_) // 2 * 2].reshape(-1, 2)
        _transfer(size, p, pairs[:, 0], pairs[:, 1], rng.random(len(pairs)))
    if len(open_):
        last = open_[0]
        shorter = (size < size[last]) & (size > 0)
        to_go = {True: size[last] * (1 - p[last]), False: size[last] * p[last]}
        rise = bool(rng.random() < p[last])
        if size[shorter & (p == float(rise))].sum() < to_go[rise]:
            rise = bool(p[last] >= 0.5)
        need = to_go[rise]
        for i in order[shorter[order] & (p[order] == float(rise))]:
            if size[i] <= need:
                p[i], need = float(not rise), need - size[i]
            else:
                spare = i
        if need < 1e-6:
            p[last] = float(rise)
        elif "spare" in locals():
            p[last] = float(rise)
            p[spare] += -need / size[spare] if rise else need / size[spare]
        else:
            p[last] = 1 - need / size[last] if rise else need / size[last]
    return p


def _rounder(final: bool):
    """Rounds a group's fractions; ``final``: also the one that is left, to the nearer side."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "size"], kind="stable")
        p = round_group(group["size"].to_numpy(float), group["part"].to_numpy(float), int(group["place"].iloc[0]) + len(group))
        group["part"] = np.where(p >= 0.5, 1.0, 0.0) if final else p
        return group

    return run


def take_copies(docs: DataFrame, targets: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``, any key columns) with ``copies``, and the source's figures.

    Empty documents get no copy.  Rows that are alike are rounded like any others.
    """
    keys = docs.columns
    known = targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        docs.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .join(known, "source_key")
        .withColumn("whole", F.floor(rate))
        .withColumn("part", rate - F.floor(rate))
        .withColumn("place", F.pmod(F.xxhash64(*keys, F.lit(7)), F.lit(1 << 40)))
    )
    columns = [*keys, "source_key", "source_size", "target", "n_docs", "whole", "part", "place"]
    rows = saved(rows.select(columns), "mix-rows")
    deepest = targets.agg(F.max("n_docs")).first()[0] or 0
    done = []
    groups = F.ceil(F.col("n_docs") * 2 / fan_in)
    while True:
        final = deepest <= fan_in // 2
        level = rows.withColumn("cut", F.pmod("place", F.lit(1) if final else groups)).groupBy("source_key", "cut").applyInPandas(
            _rounder(final), rows.withColumn("cut", F.lit(0).cast("long")).schema)
        level = saved(level.drop("cut"), "mix-level")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(level.where(~is_open))
        if final:
            break
        rows = level.where(is_open).withColumn("n_docs", F.ceil(F.col("n_docs") * 2 / fan_in))
        deepest = -(-deepest * 2 // fan_in)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*keys, "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies"))
