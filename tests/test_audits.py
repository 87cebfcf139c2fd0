import pytest

from idledger.plans import audits, maintenance

from conftest import assert_same, data_dir, duck

FOLDERS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (audits.coverage_by_source, audits.COVERAGE_BY_SOURCE_SQL),
    (audits.collection_trend, audits.COLLECTION_TREND_SQL),
    (audits.current_mappings, audits.CURRENT_MAPPINGS_SQL),
    (audits.ledger_integrity_check, audits.LEDGER_INTEGRITY_CHECK_SQL),
    (audits.ledger_repair, audits.LEDGER_REPAIR_SQL),
    (audits.pending_age, audits.PENDING_AGE_SQL),
    (audits.stale_backlog_by_bucket, audits.STALE_BACKLOG_BY_BUCKET_SQL),
    (audits.email_domain_mix, audits.EMAIL_DOMAIN_MIX_SQL),
    (audits.placeholder_identifiers, audits.PLACEHOLDER_IDENTIFIERS_SQL),
    (audits.bucket_skew_report, audits.BUCKET_SKEW_REPORT_SQL),
    (audits.shared_advertising_ids, audits.SHARED_ADVERTISING_IDS_SQL),
    (audits.pending_audit, audits.PENDING_AUDIT_SQL),
    (audits.ledger_history_by_run, audits.LEDGER_HISTORY_BY_RUN_SQL),
    (maintenance.full_remap, maintenance.FULL_REMAP_SQL),
    (maintenance.source_purge, maintenance.SOURCE_PURGE_SQL),
    (maintenance.audience_attach, maintenance.AUDIENCE_ATTACH_SQL),
    (maintenance.audience_export, maintenance.AUDIENCE_EXPORT_SQL),
    (maintenance.segment_coverage, maintenance.SEGMENT_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_integrity_check_can_fail_the_run(spark):
    d = data_dir("odd")
    counts = {r["check"]: r["n"] for r in audits.ledger_integrity_check(spark, d).collect()}
    assert set(counts) == set(audits.INTEGRITY_CHECKS)
    failing = [c for c, n in counts.items() if n > 0]
    if failing:
        with pytest.raises(audits.LedgerCheckFailed):
            audits.ledger_integrity_check(spark, d, fail_on=tuple(failing[:1]))


def test_export_writes_each_segment_from_few_tasks(spark):
    from pyspark.sql import functions as F

    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = maintenance.audience_export(spark, data_dir("sf0.01"))
        files = out.select(F.input_file_name().alias("f")).distinct().count()
        segments = out.select("segment").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert segments > 1
    assert files <= tasks + segments
