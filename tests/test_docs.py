"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from stowage.jobs.registry import JOBS
from tests.support import assert_rows_equal

REPO_ROOT = Path(__file__).parents[1]


def test_readme_quick_start_runs(spark, data_root, tmp_path):
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "root": str(tmp_path), "data": data_root / "sf0.001"}
    exec(example, namespace)
    assert (
        sum(row.trips for row in namespace["busiest"].collect())
        == namespace["january"].count()
        > 0
    )
    assert not namespace["changed"].isEmpty()
    assert_rows_equal(namespace["before"], namespace["trips"])
    assert_rows_equal(namespace["warehouse"].read("trips"), namespace["trips"])


def test_every_job_is_documented():
    jobs_doc = (REPO_ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []
