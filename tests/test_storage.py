"""Tests for batch tables, store maintenance and file formats."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidloom.plans import landing, tracking, upkeep
from bidloom.plans.crawl import Crawl
from bidloom.plans.job import Workspace
from bidloom.schema import FIELDS, HEADERS
from bidloom.sources import scratch, spreadsheets
from bidloom.sources.batches import KeyedTable
from bidloom.sources.folders import Folder
from bidloom.sources.tables import DEFAULT_MAX_SETTINGS_ROWS, Tables
from tests.support.build import tender_id
from tests.support.compare import assert_same_rows, collect_sorted_values


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    def create_df(*pairs):
        return spark.sql(f"VALUES {', '.join(map(str, pairs))}").toDF("key", "value")

    table = KeyedTable(
        Folder(spark, tmp_path / "table"), "key int, value string", ["key"]
    )
    assert table.read().isEmpty()
    table.append(create_df((1, "a"), (2, "b")), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            table.read().withColumn("value", F.raise_error("value").cast("string"))
        )
    table.append(create_df((2, "c")), "second")
    assert collect_sorted_values(table.read(), "key", "value") == [(1, "a"), (2, "c")]

    table.compact()
    assert [batch.tag for batch in table.live_batches()] == ["snapshot"]
    assert collect_sorted_values(table.read(), "key", "value") == [(1, "a"), (2, "c")]


def test_incremental_compaction_limits_full_rewrites(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path / "table"), "key int, value int", ["key"])
    expected = {}
    for batch_index in range(14):
        upserts = {batch_index: batch_index, -1 - batch_index % 3: batch_index}
        table.append(
            spark.sql(f"VALUES {', '.join(map(str, upserts.items()))}").toDF(
                "key", "value"
            ),
            f"n{batch_index}",
        )
        table.compact_if_scattered(3)
        expected |= upserts
        assert len(table.live_batches()) <= 3
        assert collect_sorted_values(table.read(), "key", "value") == sorted(
            expected.items(), key=repr
        )
    compacted_batches = [
        batch for batch in table.batches() if batch.first_number < batch.number
    ]
    assert (
        len(compacted_batches) > 4
        and sum(batch.first_number == 1 for batch in compacted_batches) == 2
    )
    assert collect_sorted_values(table.tagged("n5"), "key") == [-3, 5]


def test_rejects_oversized_settings_table(spark, site, tmp_path):
    for index in range(DEFAULT_MAX_SETTINGS_ROWS):
        site.portal(f"Portal {index}")
    with pytest.raises(ValueError, match="at most"):
        Tables(spark, site.write(tmp_path)).enabled_portals()


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = scratch.materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file for file in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = Path(scratch.create_scratch_folder(spark, "outer"))
    with pytest.raises(OSError, match="failed"), scratch.scratch_scope():
        inner_dir = Path(scratch.create_scratch_folder(spark, "inner"))
        raise OSError("failed")
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        scratch.create_scratch_folder(spark, "numbers")


def test_landing_is_idempotent_and_reload_supersedes_earlier_capture(
    spark, site, tmp_path
):
    site.tables["captures"].append(site.detail("A"))
    site.capture("listing", "", " ")
    output = Folder(spark, tmp_path / "output")

    def land_and_list_files(input_name):
        landing.land_captures(spark, site.write(tmp_path / input_name), output.path)
        return sorted((tmp_path / "output").rglob("*"))

    files = land_and_list_files("first")
    assert land_and_list_files("again") == files
    assert any(file.match("source=P/page_kind=detail/*.parquet") for file in files)

    site.detail("A")
    land_and_list_files("reloaded")
    assert collect_sorted_values(landing.page_table(output).read(), "capture_id") == [3]
    assert collect_sorted_values(
        landing.capture_quarantine_table(output).read(), "capture_id", "outcome"
    ) == [
        (1, "superseded"),
        (2, "empty"),
    ]


def test_repeated_merge_and_compaction_preserve_field_values(spark, site, tmp_path):
    site.stored(f" {tender_id('A')}", title="Old", location="Town")
    site.stored(tender_id("A"), title="Copy")
    site.stored(" ", title="Keyless")
    site.detail("A", ("Title", "New"), ("Location", ""))
    site.detail("B")
    tables = Tables(spark, site.write(tmp_path / "input"))
    workspace = Workspace(spark, tmp_path / "output", tables)

    upkeep.merge_details(workspace, Crawl.standard(tables))
    merged_df = workspace.store.read()
    assert collect_sorted_values(merged_df, "action", "title", "location") == [
        ("inserted", "", ""),
        ("updated", "New", "Town"),
    ]
    upkeep.merge_details(workspace, Crawl.standard(tables))
    assert collect_sorted_values(workspace.store.read(), "action") == ["unchanged"] * 2
    upkeep.compact_store(workspace)
    assert collect_sorted_values(
        workspace.store.read(), "row_id", *FIELDS
    ) == collect_sorted_values(merged_df, "row_id", *FIELDS)
    assert collect_sorted_values(upkeep.keyless_records(workspace).read(), "title") == [
        "Keyless"
    ]


def test_sheet_import_is_idempotent(spark, site, tmp_path):
    for row_no, cells in enumerate(
        [["Title", " tender id "], ["Road", "X"], ["No ID"]], 1
    ):
        site.tables["sheet_rows"].append(
            {"sheet_id": 1, "row_no": row_no, "source": "P", "cells": cells}
        )
    sheet_rows_df = Tables(spark, site.write(tmp_path / "input")).read("sheet_rows")
    workspace = Workspace(spark, tmp_path / "output")
    assert collect_sorted_values(
        upkeep.import_sheets(workspace, sheet_rows_df, HEADERS),
        "source_website",
        "tender_id",
    ) == [("P", "X")]
    assert upkeep.import_sheets(workspace, sheet_rows_df, HEADERS).isEmpty()
    assert collect_sorted_values(
        upkeep.keyless_sheet_rows(workspace).read(), "cells"
    ) == [["No ID"]]


def test_incremental_history_matches_model_after_replayed_runs(
    spark, data_dir, model, tmp_path
):
    details_df = Crawl.standard(Tables(spark, data_dir)).details(
        strict=True, fields=tracking.HISTORY_FIELDS
    )
    details_df = scratch.materialise(details_df, "details")
    history = tracking.history_table(Folder(spark, tmp_path))
    run_ids = sorted(set(collect_sorted_values(details_df, "run_id")))
    for run_id in [*run_ids, run_ids[-1], run_ids[0]]:
        tracking.extend_history(history, details_df.filter(F.col("run_id") == run_id))
    assert_same_rows(history.read().drop("last_seen_run"), model.tender_history)


def test_csv_export_writes_headers_and_read_rejects_header_mismatch(
    spark, site, tmp_path
):
    site.stored("X")
    workspace = Workspace(
        spark, tmp_path / "output", Tables(spark, site.write(tmp_path / "input"))
    )
    upkeep.export_sheets(workspace, str(tmp_path / "csv"), HEADERS)
    [exported_file] = (tmp_path / "csv").glob("*.csv")
    assert exported_file.read_text().splitlines()[0] == ",".join(
        f'"{header}"' for header in HEADERS.values()
    )

    (tmp_path / "csv" / "edited.csv").write_text(
        exported_file.read_text().replace("Location", "Place")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        spreadsheets.read_csv(spark, str(tmp_path / "csv"), HEADERS).collect()


def test_repair_splits_concatenated_values_and_is_idempotent(spark, site, tmp_path):
    site.stored(
        "A",
        bid_validity_days="90\xa0PERIOD OF WORK(days): 30 Published Date x",
        published_date="then Period of Work(Days) 45",
        bid_opening_date="Bid Submission End Date: other",
        bid_submission_end_date=" kept ",
        tender_fee_rs=" .1180.50 ",
        emd_amount_rs=".5.",
    )
    tables = Tables(spark, site.write(tmp_path))
    workspace = Workspace(spark, tmp_path, tables)
    expected = {
        "tender_fee_rs": "1180.50",
        "bid_validity_days": "90",
        "period_of_work_days": "30",
    }
    expected |= {"published_date": "then", "bid_opening_date": ""}
    for repaired_fields in (",".join(expected), ""):
        upkeep.repair_store(workspace, tables.headers())
        actual = workspace.store.read().first().asDict()
        assert actual == actual | expected | {"repaired": repaired_fields}
        assert (actual["emd_amount_rs"], actual["bid_submission_end_date"]) == (
            ".5.",
            " kept ",
        )


def test_folder_lists_names_with_commas_and_spaces(spark, tmp_path):
    names = ["a, b", "c,file", "{d}"]
    for name in (*names, "_hidden"):
        (tmp_path / "x,y" / name).mkdir(parents=True)
    assert Folder(spark, tmp_path / "x,y").names() == names
