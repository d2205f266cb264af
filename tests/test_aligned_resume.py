"""Tests for resuming by organisation when the directory changes between runs."""

import pytest

from bidloom.plans import runs
from bidloom.plans.job import RunOptions
from tests.support.build import tender_id
from tests.support.compare import collect_sorted_values


def get_status_initials(job):
    """Map each run ID to a string of its status initials, in directory order."""
    initials_by_run = {}
    for row in job.visit_report().orderBy("org_pos").collect():
        initials_by_run[row.run_id] = (
            initials_by_run.get(row.run_id, "") + row.status[0]
        )
    return initials_by_run


def test_resume_after_crash_handles_added_removed_moved_and_same_name_orgs(
    spark, site, tmp_path
):
    site.saved("1")
    for run_id, org_names in enumerate(["ABCDE", "NEDCAA", "BADAE", "AB", "BCA"], 1):
        site.directory(*org_names, run_id=run_id)
    site.listing("N", ["FIRST"], run_id=2)
    site.detail("FIRST", run_id=2)
    folders = (site.write(tmp_path / "input"), tmp_path / "output")
    options = RunOptions(aligned=True, reach=0.5)
    with pytest.raises(runs.SimulatedCrash):
        runs.run(spark, *folders, options, after_append=runs.crash_after(2))
    job = runs.run(spark, *folders, options)

    # B stays marked as visited although run 2 does not list it. Run 4 has no pending orgs, so it starts a new cycle.
    assert get_status_initials(job) == {
        1: "sppll",
        2: "pplssl",
        3: "sspls",
        4: "pl",
        5: "pps",
    }
    assert collect_sorted_values(
        job.visit_report().filter("n_written > 0"), "run_id", "org_name"
    ) == [(2, "N")]


def test_later_job_processes_only_new_runs_and_finds_orgs_missed_by_positional_resume(
    spark, site, tmp_path
):
    site.crawl({"Roads": ["A"], "Water": []}, run_id=1)
    runs.run(spark, site.write(tmp_path), tmp_path, RunOptions(aligned=True))
    site.crawl({"Airports": ["NEW"], "Roads": ["A"], "Water": []}, run_id=2)
    site.write(tmp_path)

    job = runs.run(spark, tmp_path, tmp_path / "copy", RunOptions(aligned=True))
    assert get_status_initials(job) == {2: "pss"} and collect_sorted_values(
        job.records(), "tender_id"
    ) == [tender_id("NEW")]
    assert (
        get_status_initials(
            runs.run(spark, tmp_path, tmp_path / "copy", RunOptions(aligned=True))
        )
        == {}
    )
    assert runs.new_tenders(spark, tmp_path).isEmpty()


@pytest.mark.parametrize(
    "options",
    [{"reach": 0.5}, {"aligned": True, "reach": 0}, {"aligned": True, "strict": True}],
)
def test_rejects_invalid_option_combinations(options):
    with pytest.raises(ValueError):
        RunOptions(**options)
