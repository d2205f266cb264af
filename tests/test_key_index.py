"""Tests for the store's bucketed key index: lookup correctness and bucket pruning."""

import math

import pytest

from bidloom.operators import records
from bidloom.plans import runs
from bidloom.sources.folders import Folder
from bidloom.sources.key_index import KEYS_PER_BUCKET_SETTING
from bidloom.sources.store import TenderStore
from tests.support.build import create_numbered_records, tender_id, write_table
from tests.support.compare import collect_sorted_values


@pytest.fixture
def session(spark):
    """Return a session with a small bucket size, so a few thousand keys span many buckets."""
    session = spark.newSession()
    session.conf.set(KEYS_PER_BUCKET_SETTING, "20")
    return session


def keys(spark, ids):
    return spark.createDataFrame(
        [("P", str(id_value)) for id_value in ids], "source string, tender_id string"
    )


def test_small_run_reads_only_matching_buckets(session, site, tmp_path):
    store = TenderStore(Folder(session, site.write(tmp_path)))
    history_df = create_numbered_records(session, 0, 1200).selectExpr(
        "id", "source_website", "'2026_' || id || '_1_1' tender_id"
    )
    store.add_unseen(history_df, ("id",), "history")
    store.add_unseen(create_numbered_records(session, 0, 1), ("id",), "latest")
    scanned_files = store.known_ids(
        keys(session, map(tender_id, ["NEW", "77", "HIDDEN"]))
    ).inputFiles()
    parquet_files = [
        *(tmp_path / "key_index").rglob("*.parquet"),
        *tmp_path.glob("tenders/*-history/*.parquet"),
    ]
    assert len(scanned_files) <= 4 < 64 < len(parquet_files)
    for file in parquet_files:
        if not any(
            name.endswith(f"{file.parent.name}/{file.name}") for name in scanned_files
        ):
            file.write_text("made-up bytes that would fail any run that read them")

    site.crawl({"Roads": ["NEW", "77", "HIDDEN"]})
    write_table(tmp_path / "captures.parquet", "captures", site.tables["captures"])
    job = runs.run(session, tmp_path, tmp_path)
    assert (
        collect_sorted_values(job.records(), "tender_id") == [tender_id("NEW")]
        and job.rejects().isEmpty()
    )


def test_index_matches_store_versions_across_appends_deletes_and_rewrites(
    session, tmp_path
):
    store = TenderStore(Folder(session, tmp_path))
    for i in range(9):
        store.add_unseen(
            create_numbered_records(session, 30 * i, 30 * i + 40), ("id",), "job"
        )
        assert len(store.key_index(i + 1).segments(i + 1)) <= 1 + math.log2(i + 1)
    deletes_df = store.read().filter("tender_id IN ('3', '4', '250')")
    store.commit(
        store.prepare(
            create_numbered_records(session, 4, 6, "corrected"),
            ("id",),
            "job",
            deletes_df,
        )
    )
    assert collect_sorted_values(
        store.read().filter("tender_id IN ('3', '4', '5')"), "title"
    ) == ["", "corrected"]
    store.rewrite(lambda df: df.filter("tender_id != '7'"))
    store.add_unseen(create_numbered_records(session, 3, 5), ("id",), "job")

    all_keys_df = keys(session, range(300))
    for version in (0, 1, 5, 9, 10, 11, 12):
        expected = collect_sorted_values(
            records.known_ids(store.read(version)), "tender_id", "n_rows"
        )
        assert (
            collect_sorted_values(
                store.known_ids(all_keys_df, version), "tender_id", "n_rows"
            )
            == expected
        )


def test_lookup_ignores_stale_and_incomplete_index_segments(session, site, tmp_path):
    site.stored("first")
    store = TenderStore(
        Folder(session, tmp_path / "copy"),
        Folder(session, site.write(tmp_path / "base")),
    )
    store.add_unseen(create_numbered_records(session, 0, 1), ("id",), "job")
    lookup_keys_df = keys(session, ["first", "another one", 0, 1])

    site.tables["tenders"][0]["tender_id"] = "another one"
    site.write(tmp_path / "base")
    assert collect_sorted_values(store.known_ids(lookup_keys_df), "tender_id") == [
        "0",
        "another one",
    ]

    store.add_unseen(create_numbered_records(session, 1, 2), ("id",), "job")
    for file in [
        *(tmp_path / "copy" / "key_index").rglob("_SUCCESS"),
        *tmp_path.glob("copy/key_index/**/*.parquet"),
    ]:
        file.unlink()
    assert collect_sorted_values(store.known_ids(lookup_keys_df), "tender_id") == [
        "0",
        "1",
        "another one",
    ]
