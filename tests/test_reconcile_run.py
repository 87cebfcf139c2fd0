import pytest
from idledger.session import new_run_dir

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def test_saved_answers_are_read_once(spark):
    from idledger.operators import ledger as led

    # Made-up identifiers: a phone matches with and without its plus, all others as they are.
    answers = [("+1555", "a", "b"), ("1555", "c", "d"), ("x@example.test", None, None), ("+", "e", "f"), ("", "g", "h"), (None, "i", "j")]
    path = new_run_dir(spark, "answers")
    spark.createDataFrame(answers, "identifier string, advertising_id string, bucket_id string").write.parquet(path)
    side = led.answer_side(spark.read.parquet(path), saved=True)
    assert sorted(map(tuple, side.collect()), key=str) == sorted([
        ("+1555", False, "a", "b"), ("1555", True, "a", "b"), ("1555", False, "c", "d"), ("x@example.test", False, None, None),
        ("+", False, "e", "f"), ("", True, "e", "f"), ("", False, "g", "h")], key=str)
    assert side._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
