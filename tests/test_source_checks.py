import pytest
from pyspark.sql import functions as F

from idledger.plans import source_checks

from conftest import data_dir, duck

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cardinality_within_tolerance(spark, folder):
    d = data_dir(folder)
    got = {r.src_tbl: r for r in source_checks.identifier_cardinality(spark, d).collect()}
    con = duck(d)
    exact = dict(con.execute(f"SELECT src_tbl, count(*) FROM ({source_checks.SOURCE_VALUES_SQL}) GROUP BY 1").fetchall())
    new = dict(con.execute(f"""SELECT src_tbl, count(*) FROM ({source_checks.SOURCE_VALUES_SQL}) v
                               WHERE NOT EXISTS (SELECT 1 FROM id_ledger l WHERE l.src_data = v.value) GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t].approx_values - n) <= max(0.05 * n, 100)
        assert abs(got[t].approx_new - new.get(t, 0)) <= max(0.05 * new.get(t, 0), 100)


def test_source_pairs_of_small_and_empty_sets(spark):
    rows = [([],), (["a"],), (["a", "b"],), (["a", "b", "c", "d"],)]
    df = spark.createDataFrame(rows, "tables array<string>")
    got = [sorted((p.src_tbl_a, p.src_tbl_b) for p in r.pairs)
           for r in df.select(source_checks.source_pairs(F.col("tables")).alias("pairs")).collect()]
    want = [sorted((a, b) for i, a in enumerate(t) for b in t[i + 1:]) for (t,) in rows]
    assert got == want


def test_a_source_without_identifiers_has_a_row(spark, monkeypatch):
    monkeypatch.setattr(source_checks, "_source_values", lambda spark, d, sources: spark.createDataFrame([], "src_db string, src_tbl string, value string"))
    got = source_checks.identifier_cardinality(spark, data_dir("sf0.001")).collect()
    assert got and all((r.approx_values, r.approx_new) == (0, 0) for r in got)
