import pytest

from idledger.operators.clusters import clusters, connected_components
from idledger.plans import audits

from conftest import data_dir, duck


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in edges:
        find(node)
        if group in by_group:
            a, b = find(node), find(by_group[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_group[group] = node
    comp = {n: find(n) for n in parent}
    least = {}
    for n, r in comp.items():
        least[r] = min(least.get(r, n), n)
    size = {}
    for r in comp.values():
        size[r] = size.get(r, 0) + 1
    return {n: (least[r], size[r]) for n, r in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_matches_union_find(spark, folder):
    d = data_dir(folder)
    edges = duck(d).execute("""
        SELECT DISTINCT TRY_CAST(src_id AS BIGINT), advertising_id FROM id_ledger
        WHERE is_current = 1 AND src_id_col = 'profile_id' AND src_id IS NOT NULL AND advertising_id <> 'PENDING'
          AND TRY_CAST(src_id AS BIGINT) IS NOT NULL""").fetchall()
    want = union_find(edges)
    got = {r.profile_id: (r.cluster_id, r.cluster_size) for r in audits.identity_clusters(spark, d).collect()}
    assert got == want


def test_long_chain_settles(spark):
    # A path 0-1-2-...-59 through distinct groups needs many label rounds.
    rows = [(i, f"g{i}") for i in range(60)] + [(i + 1, f"g{i}") for i in range(59)]
    got = {r.node: (r.cluster_id, r.cluster_size) for r in clusters(spark.createDataFrame(rows, "node bigint, group string")).collect()}
    assert got == {i: (0, 60) for i in range(60)}


def test_settles_in_few_rounds_whatever_the_order_of_ids(spark):
    # The chain 0, 999, 998, ..., 1: following the least neighbour moves a label one step a round.
    chain = [0, *range(999, 0, -1)]
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a bigint, b bigint")
    before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    got = {(r.node, r.label) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(1000)}
    assert spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - before < 300  # some ten jobs a round


def test_lone_and_null_links(spark):
    links = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (None, 4), (5, None)], "a bigint, b bigint")
    assert {(r.node, r.label) for r in connected_components(links).collect()} == {(1, 1), (2, 2), (3, 2)}


def test_few_links_are_joined_in_few_jobs(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 999) if i % 100 != 99], "a bigint, b bigint")
    before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    got = {(r.node, r.label) for r in connected_components(links).collect()}
    assert got == {(i, i // 100 * 100) for i in range(1000)}
    assert spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - before < 30  # whatever the length of the chains


@pytest.mark.parametrize("few_links", [0, 40])
def test_rounds_and_the_rest_agree(spark, few_links):
    # Names, so that nodes needn't be numbers; the chain is longer than one task may join.
    chain = [f"n{i * 37 % 101:03d}" for i in range(101)]
    links = spark.createDataFrame([*zip(chain, chain[1:]), ("x", "y"), ("z", "z")], "a string, b string")
    got = {(r.node, r.label) for r in connected_components(links, few_links=few_links).collect()}
    assert got == {*((n, "n000") for n in chain), ("x", "x"), ("y", "x"), ("z", "z")}
