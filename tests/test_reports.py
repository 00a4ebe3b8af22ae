"""Reports that accompany the jobs, against reference SQL, a replay of the imports and the stored table."""

from collections import Counter

import pytest

from gaugeflow.plans import jobs
from gaugeflow.plans import review_sql as S
from gaugeflow.sources.store import read_store, write_store
from gaugeflow.sources.tables import readings
from tests.compare import assert_same, duck

CASES = {
    "cleaning_removals_per_file": S.CLEANING_REMOVALS_PER_FILE,
    "iqr_removed_per_file": S.IQR_REMOVED_PER_FILE,
    "import_file_totals": S.IMPORT_FILE_TOTALS,
    "legacy_selection_summary": S.LEGACY_SELECTION_SUMMARY,
    "development_chart_summary": S.DEVELOPMENT_CHART_SUMMARY,
}


@pytest.mark.parametrize("job", sorted(CASES))
def test_report_matches_sql(spark, data_dir, job):
    root = f"{data_dir}/odd"
    assert_same(getattr(jobs, job)(spark, root), duck(root, CASES[job]))


def test_preview_shows_stored_rows(spark, sf001):
    text = lambda df: Counter(str(tuple(r[c] for c in ("timestamp_ms", "level", "source_file", "station"))) for r in df.collect())
    shown = text(jobs.reading_preview(spark, sf001))
    assert sum(shown.values()) == 3 and shown <= text(readings(spark, sf001))


def test_only_wanted_months_are_read(spark, sf001, tmp_path):
    write_store(readings(spark, sf001), f"{tmp_path}/store")
    lo, hi = 1_672_999_200_000, 1_678_000_000_000  # 2023-01-06 to 2023-03-05
    some = read_store(spark, f"{tmp_path}/store", since_ms=lo, until_ms=hi)
    assert some.count() == readings(spark, sf001).where(f"timestamp_ms between {lo} and {hi}").count() > 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "month" in filters and "2023-01" in filters and "2023-03" in filters
