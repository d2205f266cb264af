"""Tests for concurrent writers on one store: commit conflicts, mid-commit crashes and race conditions."""

from pathlib import Path

import pytest

from bidloom.operators import records
from bidloom.plans import runs
from bidloom.plans.job import RunOptions, Workspace
from bidloom.session import run_concurrently
from bidloom.sources.commits import SharedTable
from bidloom.sources.folders import Folder
from bidloom.sources.store import StoreBusyError, TenderStore
from tests.support.build import create_numbered_records, tender_id
from tests.support.compare import collect_sorted_values


@pytest.fixture
def store(spark, tmp_path):
    return TenderStore(Folder(spark, tmp_path))


def test_conflicting_commit_drops_only_keys_written_concurrently(
    spark, store, tmp_path
):
    slow_batch = store.prepare(
        create_numbered_records(spark, 0, 6, "slow"), ("id",), "slow"
    )
    assert store.read().isEmpty()
    store.add_unseen(create_numbered_records(spark, 1, 3, "fast"), ("id",), "fast")
    store.rewrite(records.compact)
    store.add_unseen(create_numbered_records(spark, 5, 7, "fast"), ("id",), "fast")
    assert store.commit(slow_batch) == 3

    stored = [
        (row.tender_id, row.title) for row in store.read().orderBy("row_id").collect()
    ]
    assert stored == [
        *((key, "fast") for key in "1256"),
        *((key, "slow") for key in "034"),
    ]
    assert collect_sorted_values(store.given_up("slow"), "tender_id") == ["1", "2", "5"]
    assert not any((tmp_path / "tenders" / "_staging").iterdir())


def test_correction_replaces_row_despite_concurrent_commits(spark, store):
    store.add_unseen(create_numbered_records(spark, 0, 2, "first"), ("id",), "live")
    correction = store.prepare(
        create_numbered_records(spark, 1, 3, "corrected"),
        ("id",),
        "live",
        withdrawn=store.read(),
    )
    store.rewrite(records.compact)
    store.add_unseen(create_numbered_records(spark, 2, 3, "other"), ("id",), "other")
    store.commit(correction)
    assert collect_sorted_values(store.read(), "tender_id", "title") == [
        ("1", "corrected"),
        ("2", "other"),
    ]


def test_concurrent_writers_store_each_key_exactly_once(spark, store, tmp_path):
    def make_writer(index):
        writer_store = TenderStore(Folder(spark, tmp_path))
        return lambda: writer_store.add_unseen(
            create_numbered_records(spark, 10 * index, 10 * index + 25),
            ("id",),
            "same-name",
        )

    assert sum(run_concurrently(spark, *map(make_writer, range(4)))) == 55
    assert sorted(map(int, collect_sorted_values(store.read(), "tender_id"))) == list(
        range(55)
    )
    assert len(set(collect_sorted_values(store.read(), "row_id"))) == 55
    assert set(
        collect_sorted_values(
            store.known_ids(records.known_ids(store.read())), "n_rows"
        )
    ) == {1}


def test_only_one_concurrent_commit_succeeds_per_version(spark, tmp_path):
    table = SharedTable(Folder(spark, tmp_path), "id bigint")
    for version in range(25):
        staging_dirs = [
            table.folder / "_staging" / f"{version}x{index}-job" for index in range(8)
        ]
        for folder in staging_dirs:
            (folder / folder.name).create()
        committed = run_concurrently(
            spark,
            *(
                lambda folder=folder: table.commit(folder, version)
                for folder in staging_dirs
            ),
        )
        assert sum(committed) == 1 and table.batches()[-1].folder.names() == [
            staging_dirs[committed.index(True)].name
        ]


def test_crashed_writer_exposes_no_partial_data_and_does_not_block_others(
    spark, store, monkeypatch
):
    store.prepare(
        create_numbered_records(spark, 0, 3, "killed before its claim"),
        ("id",),
        "first",
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SharedTable, "_publish")
        store.add_unseen(
            create_numbered_records(spark, 1, 3, "killed after its claim"),
            ("id",),
            "second",
        )
    assert store.read().isEmpty()

    store.add_unseen(create_numbered_records(spark, 0, 2, "survivor"), ("id",), "third")
    expected = [
        ("0", "survivor"),
        ("1", "killed after its claim"),
        ("2", "killed after its claim"),
    ]
    assert collect_sorted_values(store.read(), "tender_id", "title") == expected


def test_rewrite_preserves_concurrent_appends(spark, store):
    new_ids = iter(range(4))

    def compact_with_concurrent_append(df, always_append):
        if always_append or df.isEmpty():
            new_id = next(new_ids)
            store.add_unseen(
                create_numbered_records(spark, new_id, new_id + 1), ("id",), "other"
            )
        return records.compact(df)

    store.rewrite(lambda df: compact_with_concurrent_append(df, always_append=False))
    assert collect_sorted_values(store.read(), "tender_id", "n_copies") == [("0", 1)]
    with pytest.raises(StoreBusyError):
        store.rewrite(lambda df: compact_with_concurrent_append(df, always_append=True))
    assert collect_sorted_values(store.read(), "tender_id") == list("0123")


def test_legacy_store_without_commit_log_accepts_appends(spark, store, tmp_path):
    for batch_no in (1, 2):
        batch_df = create_numbered_records(
            spark, batch_no, batch_no + 1
        ).withColumnRenamed("id", "row_id")
        records.conform_to_schema(batch_df, ["row_id"]).write.parquet(
            f"{tmp_path}/tenders/batch={batch_no:010d}-run-1"
        )
    Path(f"{tmp_path}/tenders/batch=0000000002-run-1/_SUCCESS").unlink()
    assert store.add_unseen(create_numbered_records(spark, 1, 4), ("id",), "run-2") == 2
    assert [row.tender_id for row in store.read().orderBy("row_id").collect()] == [
        "1",
        "2",
        "3",
    ]


def test_concurrent_jobs_preserve_progress_and_report_contention(spark, site, tmp_path):
    site.portal("Q")
    site.crawl({"Roads": ["A", "B"]})
    site.crawl({"Roads": ["A"], "Water": ["C"]}, source="Q")
    folders = site.write(tmp_path / "input"), tmp_path / "output"
    partial_crawl_df = spark.read.parquet(f"{folders[0]}/captures.parquet").filter(
        "source = 'P' AND url NOT LIKE '%=B'"
    )

    def run_competing_job():
        runs.run(spark, *folders, RunOptions(writer="early"), captures=partial_crawl_df)

    late_job = runs.run(
        spark, *folders, RunOptions(writer="late"), before_append=run_competing_job
    )
    assert sorted(late_job.contention().collect()) == [
        ("late", "P", 2, 1, 1),
        ("late", "Q", 2, 2, 0),
    ]
    workspace = Workspace(spark, folders[1])
    expected = [(source, tender_id(name)) for source, name in ("PA", "PB", "QA", "QC")]
    assert (
        collect_sorted_values(workspace.store.read(), "source_website", "tender_id")
        == expected
    )
    assert collect_sorted_values(
        workspace.progress.positions(), "source", "next_org_index"
    ) == [("P", 1), ("Q", 2)]
