"""Reviews of the store and of incoming files against reference SQL and plain models."""

from collections import defaultdict

import pytest
from gaugeflow.operators.selection import valid_readings
from gaugeflow.plans import jobs
from gaugeflow.plans import review_sql as S
from gaugeflow.sources.tables import log_lines
from tests import models
from tests.compare import assert_same, duck

CASES = {
    "high_low_waters": S.HIGH_LOW_WATERS,
    "incoming_file_comparison": S.INCOMING_FILE_COMPARISON,
    "repaired_store": S.REPAIRED_STORE,
    "repaired_files": S.REPAIRED_FILES,
    "monthly_coverage": S.MONTHLY_COVERAGE,
    "import_log_reconciliation": S.IMPORT_LOG_RECONCILIATION,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, job):
    root = f"{data_dir}/{folder}"
    assert_same(getattr(jobs, job)(spark, root), duck(root, CASES[job]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_lines(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    files, want = defaultdict(list), {}
    for r in log_lines(spark, root).collect():
        files[r["path"]].append((r["line_no"], r["line"]))
    for path, lines in files.items():
        failed, rows, _ = models.strict_file(lines)
        loaded = {r[0] for r in rows}
        for no, line in lines:
            if no in loaded:
                continue
            text = line.removeprefix(models.BOM) if no == 1 else line
            parts, bare = text.split(" "), text.lstrip(" \t")
            if len(parts) == 3 and parts[0] and models.level_of(parts[2]) is not None:
                t = models.time_of(parts[0], parts[1], False)
                reason = "time" if t is None else "early" if t <= models.FLOOR_MS else "file"
            else:
                reason = "comment" if not bare or bare[0] == "#" else "fields" if len(parts) != 3 or not parts[0] else "level"
            want[path, no] = line, reason, models.lenient_line(no, line, False) is not None
    got = {(r["path"], r["line_no"]): (r["line"], r["reason"], r["recoverable"]) for r in jobs.rejected_log_lines(spark, root).collect()}
    assert got == want
