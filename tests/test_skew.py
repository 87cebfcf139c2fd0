"""Hot keys: one value, one bucket and one advertising id each carry a third of
the rows.  On the shuffle paths (every broadcast turned off, adaptive skew
splitting allowed at any size) the jobs must give the same rows as a plain
Python computation.  All values are made up."""

from collections import Counter

import pytest

from idledger import schemas
from idledger.operators import batching, clusters
from idledger.operators import ledger as led

N = 1_200
HOT_VALUE = "no-reply@example.test"
HOT_BUCKET = "hot-bucket"
HOT_AID = "aid-shared"


@pytest.fixture()
def shuffled(spark, monkeypatch):
    """No broadcasts anywhere; adaptive execution may split any partition."""
    monkeypatch.setattr(led, "BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def ledger_rows():
    """A third of the rows on the hot value, a third of the current rows in the
    hot bucket, a third of the current profiles on the shared advertising id."""
    rows = []
    for i in range(N):
        value = HOT_VALUE if i % 3 == 0 else f"user{i}@example.test"
        current = i % 2
        bucket = (HOT_BUCKET if i % 3 == 1 else f"b{i % 17}") if current else "PENDING"
        aid = (HOT_AID if i % 3 == 2 else f"aid{i}") if current else "PENDING"
        rows.append((100, "db", "src", "profile_id", str(i), "email", "EMAIL", value, aid, bucket, current))
    rows += rows[:40]  # repeated sightings
    return rows


def counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_reconcile_replaces_every_sighting_of_a_hot_value(shuffled):
    spark = shuffled
    rows = ledger_rows()
    answers = {HOT_VALUE: ("aid-new", "bnew"), "user5@example.test": ("aid-5", "b5")}
    a = spark.createDataFrame([(k, *v) for k, v in answers.items()],
                              "identifier string, advertising_id string, bucket_id string")
    got = counter(led.reconcile(spark.createDataFrame(rows, schemas.LEDGER), a, 9))
    kept = Counter(r for r in rows if r[7] not in answers)
    replaced = Counter({(9, *r[1:8], *answers[r[7]], 1) for r in rows if r[7] in answers})
    assert got == kept + replaced


def test_rotation_requeues_a_hot_bucket(shuffled):
    spark = shuffled
    rows = ledger_rows()
    buckets = spark.createDataFrame([(HOT_BUCKET,), ("b3",), ("b3",), (None,)], "bucket_id string")
    got = counter(led.rotate(spark.createDataFrame(rows, schemas.LEDGER), buckets, 9))
    rotated = {HOT_BUCKET, "b3"}
    kept = Counter(r for r in rows if r[9] not in rotated)
    stale = Counter({(9, *r[1:10], 0) for r in rows if r[9] in rotated})
    assert got == kept + stale


def test_clusters_with_one_id_on_a_third_of_profiles(shuffled):
    spark = shuffled
    edges = [(i, HOT_AID if i % 3 == 0 else f"aid{i // 2}") for i in range(N)]
    got = {r.node: (r.cluster_id, r.cluster_size)
           for r in clusters.clusters(spark.createDataFrame(edges, "node long, group string")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for node, group in edges:
        if group in by_group:
            a, b = find(node), find(by_group[group])
            parent[max(a, b)] = min(a, b)
        else:
            find(node)
            by_group[group] = node
    sizes = Counter(find(n) for n, _ in edges)
    assert got == {n: (find(n), sizes[find(n)]) for n, _ in edges}


def test_numbering_is_dense_when_one_type_holds_most_keys(shuffled):
    spark = shuffled
    keys = [("EMAIL", f"k{i:05d}@example.test") for i in range(3 * N)] + [("PHONE", f"+1555{i:07d}") for i in range(7)]
    out = batching.number_keys(spark.createDataFrame(keys, "src_typ string, request_key string"), partitions=6)
    got = sorted((r.src_typ, r.request_key, r.rec_num) for r in out.collect())
    want = []
    for typ in ("EMAIL", "PHONE"):
        want += [(typ, k, n) for n, k in enumerate(sorted(k for t, k in keys if t == typ), start=1)]
    assert got == sorted(want)
