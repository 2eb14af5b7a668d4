"""Check that every job handles empty input tables and matches its entry in docs/jobs.md."""

from pathlib import Path

import pytest

from shelfwise.jobs import discover_jobs, get_job_summary

JOBS = discover_jobs()
JOBS_DOC_LINES = (
    (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8").splitlines()
)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_input_and_matches_docs(
    runs_over, empty_dir, selected_names, name
):
    result = runs_over(empty_dir).including(selected_names)[name]
    if name == "snapshot_replace":
        assert [row.n_rows for row in result.collect()] == [0, 0, 0]
    else:
        assert result.collect() == []

    (doc_line,) = [line for line in JOBS_DOC_LINES if line.startswith(f"| `{name}` |")]
    assert get_job_summary(JOBS[name]).replace("``", "`") in doc_line
    assert doc_line.endswith(f"| {', '.join(result.columns)} |")
