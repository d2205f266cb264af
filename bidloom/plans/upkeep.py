"""Store maintenance: compaction, amendment upserts, worksheet import and export, and the typed table.

Each job takes a ``Workspace``. The named query that follows it runs the job against the input tables
in a scratch folder and returns its output.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import records, repairs, sheets
from bidloom.operators.validation import validate_store
from bidloom.plans.crawl import Crawl
from bidloom.plans.job import Workspace
from bidloom.schema import FIELDS, TABLE_SCHEMAS
from bidloom.sources import spreadsheets
from bidloom.sources.batches import BatchTable
from bidloom.sources.scratch import materialise
from bidloom.sources.store import saved_positions, stored_ids, stored_rows
from bidloom.sources.tables import Tables


def known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tender IDs per portal, trimmed, each with its row count."""
    return stored_ids(Tables(spark, data_dir))


def key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bucketed key lookup index for the current store and read it back. The result equals ``known_ids``."""
    store = Workspace.preview(Tables(spark, data_dir)).store
    store.update_index()
    return store.key_index(store.version()).read(store.version())


def source_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogued portal's saved resume position, defaulting to the start if it is missing or invalid."""
    tables = Tables(spark, data_dir)
    return (
        tables.read("sources")
        .select("source")
        .join(saved_positions(tables), "source", "left")
        .fillna(0)
        .fillna("")
    )


def store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation failure in the store: an invalid key, an unparseable value or impossible dates."""
    tables = Tables(spark, data_dir)
    return validate_store(stored_rows(tables), tables.portals)


def keyless_records(workspace: Workspace) -> BatchTable:
    """Return the quarantine table for rows that a store rewrite removed because they lack a portal or an ID."""
    return workspace.table("keyless_records", TABLE_SCHEMAS["tenders"])


def compact_store(workspace: Workspace) -> None:
    """Rewrite the store with the first record per key. Readers see the old store until the new one is complete."""
    _rewrite_store(workspace, records.compact)


def store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store deduplicated by portal and ID, with the number of rows each record replaces."""
    workspace = Workspace.preview(Tables(spark, data_dir))
    compact_store(workspace)
    return workspace.store.read().select("row_id", *FIELDS, "n_copies")


def repair_store(workspace: Workspace, headers: Mapping[str, str]) -> None:
    """Compact the store and repair concatenated dates and day counts and amounts with stray dots. Needs no captures."""
    _rewrite_store(
        workspace,
        lambda rows: repairs.repair_records(records.deduplicate_store(rows), headers),
    )


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired store, one record per portal and ID. ``repaired`` lists the fields that changed."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.preview(tables)
    repair_store(workspace, tables.headers())
    return workspace.store.read().select("row_id", *FIELDS, "repaired")


def merge_details(workspace: Workspace, crawl: Crawl) -> None:
    """Compact the store and upsert each tender's latest detail page, extracted in strict mode."""
    _rewrite_store(
        workspace,
        lambda rows: records.merge_updates(
            records.deduplicate_store(rows), crawl.details(strict=True)
        ),
    )


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after upserting the captured detail pages. ``action`` holds each record's merge outcome."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.preview(tables)
    merge_details(workspace, Crawl.standard(tables))
    return workspace.store.read().select("action", *FIELDS)


def sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each worksheet's header with the expected headers and report mismatches without modifying any sheet."""
    tables = Tables(spark, data_dir)
    return sheets.check_headers(tables.read("sheet_rows"), tables.headers())


def keyless_sheet_rows(workspace: Workspace) -> BatchTable:
    """Return the quarantine table for raw worksheet rows that were not imported because they lack a portal or an ID."""
    return workspace.table("keyless_sheet_rows", TABLE_SCHEMAS["sheet_rows"])


def import_sheets(
    workspace: Workspace, sheet_rows: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Append the worksheets' new tenders to the store and return them. The import is idempotent."""
    job_name = workspace.next_job_name("import")
    rows = materialise(
        sheets.extract_sheet_records(sheet_rows, headers), "sheet-records"
    )
    keyless_rows = rows.filter(~records.has_key()).select(
        *sheets.SHEET_ORDER, "source", "cells"
    )
    keyless_sheet_rows(workspace).append_missing(
        keyless_rows, sheets.SHEET_ORDER, job_name
    )
    workspace.store.add_unseen(
        rows.filter(records.has_key()), sheets.SHEET_ORDER, job_name
    )
    workspace.mark_finished(job_name)
    return workspace.store.added(job_name).select(*sheets.SHEET_ORDER, *FIELDS)


def sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added to the store by importing all worksheets, each with its source sheet and row."""
    tables = Tables(spark, data_dir)
    return import_sheets(
        Workspace.preview(tables), tables.read("sheet_rows"), tables.headers()
    )


def export_sheets(
    workspace: Workspace, csv_dir: str, headers: Mapping[str, str]
) -> DataFrame:
    """Export the deduplicated store as CSV files to the new folder ``csv_dir``, and read them back."""
    spreadsheets.write_csv(
        records.deduplicate_store(workspace.store.read()), csv_dir, headers
    )
    return spreadsheets.read_csv(workspace.spark, csv_dir, headers)


def sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store as spreadsheet users receive it, after a CSV round trip with the display headers."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.preview(tables)
    return export_sheets(workspace, (workspace.folder / "csv").path, tables.headers())


def publish_typed(workspace: Workspace) -> DataFrame:
    """Deduplicate the store, cast amounts, counts and timestamps, then overwrite and return ``typed_tenders``."""
    typed_records = records.cast_fields(
        records.deduplicate_store(workspace.store.read())
    )
    table = workspace.table("typed_tenders", typed_records.schema.toDDL())
    table.replace(typed_records)
    return table.read()


def typed_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store with typed columns for analysis. Values that cannot be cast become null."""
    return publish_typed(Workspace.preview(Tables(spark, data_dir)))


def _rewrite_store(
    workspace: Workspace, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the store with ``transform`` applied to its rows, quarantining keyless rows first to avoid data loss."""

    def quarantine_and_transform(rows: DataFrame) -> DataFrame:
        keyless_rows = rows.filter(~records.has_key()).select("row_id", *FIELDS)
        keyless_records(workspace).append_missing(keyless_rows, ["row_id"], "rewrite")
        return transform(rows)

    workspace.store.rewrite(quarantine_and_transform)
