import pytest

from gatehouse.operators import registry_sql, trips_sql
from gatehouse.plans import registry_jobs, table_jobs
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (table_jobs.fare_by_zip, trips_sql.FARE_BY_ZIP_SQL, False),
    (table_jobs.fare_by_zip_daily, trips_sql.FARE_BY_ZIP_DAILY_SQL, False),
    (table_jobs.zip_fare_stats, trips_sql.ZIP_FARE_STATS_SQL, False),
    (table_jobs.trips_quality_audit, trips_sql.TRIPS_QUALITY_AUDIT_SQL, False),
    (table_jobs.trips_dedup, trips_sql.TRIPS_DEDUP_SQL, False),
    (table_jobs.released_trip_slice, trips_sql.RELEASED_TRIP_SLICE_SQL, False),
    (table_jobs.table_preview, trips_sql.TABLE_PREVIEW_SQL, True),
    (table_jobs.row_count, trips_sql.ROW_COUNT_SQL, False),
    (registry_jobs.registry_check, registry_sql.REGISTRY_CHECK_SQL, False),
    (registry_jobs.registry_merge, registry_sql.REGISTRY_MERGE_SQL, False),
    (registry_jobs.manifest_validation, registry_sql.MANIFEST_VALIDATION_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_job_matches_reference_sql(spark, folder, job, sql, ordered):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data), sql, ordered)


def test_registry_reports_unusable_ids(spark):
    rows = registry_jobs.registry_check(spark, sf_dir("sf0.01")).collect()
    statuses = {r["status"] for r in rows}
    assert "ok" in statuses and "missing" in statuses
