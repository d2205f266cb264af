"""Maintain a table of tenders from captured procurement pages."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from bidloom.catalog import STANDARD_TEMPLATE_NAME
from bidloom.plans import (
    extraction,
    insights,
    landing,
    models,
    reports,
    runs,
    steps,
    tracking,
    upkeep,
)
from bidloom.plans.crawl import Crawl
from bidloom.plans.job import RunOptions, Workspace
from bidloom.schema import TABLE_SCHEMAS
from bidloom.session import build_session
from bidloom.sources.capture_files import SavedPageImport
from bidloom.sources.folders import Folder
from bidloom.sources.tables import Tables
from bidloom.standard import build_settings_rows
from bidloom.streaming.live import LiveCrawlStream
from bidloom.streaming.tables import TenderStream


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``bidloom.plans`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            runs,
            landing,
            extraction,
            steps,
            upkeep,
            reports,
            tracking,
            insights,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard settings and the portal catalogue. Existing tables are not overwritten."""
    portals = [
        {
            "source": name,
            "base_url": url,
            "template": STANDARD_TEMPLATE_NAME,
            "enabled": True,
        }
        for name, url in args.portal
    ]
    for name, rows in {"sources": portals, **build_settings_rows()}.items():
        path = (Folder(spark, args.tables) / f"{name}.parquet").path
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            path, mode="ignore"
        )


def frontier(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show the pages to fetch next, or write them as Parquet."""
    frontier_df = reports.crawl_frontier(spark, args.tables, args.open_run)
    return frontier_df.write.parquet(args.to) if args.to else frontier_df


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new tenders from all enabled portals, or resume an interrupted run."""
    captures_df = (
        landing.read_landed_captures(Folder(spark, args.state)) if args.landed else None
    )
    job = runs.run(
        spark,
        args.tables,
        args.state,
        _build_run_options(args),
        templates=args.template,
        captures=captures_df,
    )
    return job.write_report()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the captured runs sequentially."""
    runs.backfill(spark, args.tables, args.state, _build_run_options(args))


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job on each crawl that arrives in the inbox directory."""
    crawl = Crawl.of_layouts(Tables(spark, args.tables))
    stream = TenderStream(
        _create_workspace(spark, args),
        args.inbox,
        crawl.portals,
        crawl.templates,
        _build_run_options(args),
    )
    stream.start(**_build_trigger(args)).awaitTermination()


def live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store each organisation's tenders as soon as its pages have arrived in the inbox directory, in any order."""
    crawl = Crawl.of_layouts(Tables(spark, args.tables))
    stream = LiveCrawlStream(
        _create_workspace(spark, args), args.inbox, crawl.portals, crawl.templates
    )
    stream.start(**_build_trigger(args)).awaitTermination()
    if args.close:
        stream.close()
    return stream.crawls().orderBy("source", "run_id")


def import_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a directory of saved HTML files into the captures, and show any missing or corrupt files."""
    page_import = SavedPageImport(spark, args.state)
    page_import.run(spark.read.parquet(args.manifest), args.folder)
    return page_import.failed_files.read()


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search the stored tenders by keyword and show the most relevant results."""
    return insights.tender_search(
        spark, args.tables, args.searches, args.limit
    ).orderBy("search_text", "rank_no")


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the captures into accepted and quarantined pages."""
    return landing.land_captures(spark, args.tables, args.state)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the store, deduplicated by portal and tender ID."""
    upkeep.compact_store(_create_workspace(spark, args))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new and amended tenders from the captured detail pages."""
    upkeep.merge_details(
        _create_workspace(spark, args), Crawl.of_layouts(Tables(spark, args.tables))
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the store, fixing concatenated dates and day counts, and amounts with stray dots."""
    upkeep.repair_store(
        _create_workspace(spark, args), Tables(spark, args.tables).headers()
    )


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the key index of a pre-existing or rewritten store so that the next run avoids a full scan."""
    _create_workspace(spark, args).store.update_index()


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the versioned tender history with captured runs it does not yet include."""
    details_df = Crawl.of_layouts(Tables(spark, args.tables)).details(
        strict=True, fields=tracking.HISTORY_FIELDS
    )
    tracking.extend_history(
        tracking.history_table(Folder(spark, args.state)), details_df
    )


def import_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import new tenders from the worksheets into the store."""
    tables = Tables(spark, args.tables)
    upkeep.import_sheets(
        _create_workspace(spark, args), tables.read("sheet_rows"), tables.headers()
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the store as CSV files for spreadsheet users."""
    upkeep.export_sheets(
        _create_workspace(spark, args),
        args.csv_dir,
        Tables(spark, args.tables).headers(),
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the typed table for analysts and the ID filter for crawlers."""
    workspace = _create_workspace(spark, args)
    upkeep.publish_typed(workspace)
    insights.publish_id_filter(workspace)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show the result of a named query, or write it in full as Parquet."""
    result_df = discover_queries()[args.name](spark, args.tables)
    return result_df.write.parquet(args.to) if args.to else result_df


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.state = getattr(args, "state", None) or args.tables
    result_df = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None:
        result_df.show(args.rows, truncate=60)


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(
        **{
            option.name: getattr(args, option.name, option.default)
            for option in fields(RunOptions)
        }
    )


def _build_trigger(args: argparse.Namespace) -> dict[str, str | bool]:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


def _create_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace(spark, args.state, Tables(spark, args.tables))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bidloom", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    maintenance_commands = (
        compact,
        merge,
        repair,
        index,
        history,
        import_sheets,
        export,
        publish,
    )
    for command in (
        init,
        frontier,
        run,
        backfill,
        follow,
        live,
        import_pages,
        land,
        *maintenance_commands,
        search,
        query,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)
        parsers[command].add_argument("tables", help="the folder of input tables")
        if command not in (init, frontier, search, query):
            parsers[command].add_argument(
                "--state", help="the folder to write to (default: that of the tables)"
            )
    for command in (run, backfill, follow):
        parsers[command].add_argument(
            "--max-orgs", type=int, help="only the first organisations of each portal"
        )
        parsers[command].add_argument(
            "--max-per-org",
            type=int,
            help="only the first records of each organisation",
        )
        parsers[command].add_argument(
            "--strict",
            action="store_true",
            help="sweep whole listings with corrected extraction",
        )
        parsers[command].add_argument(
            "--commits", type=int, default=1, help="commit in this many stretches"
        )
        parsers[command].add_argument(
            "--hourly",
            action="store_true",
            help="commit each hour of a crawl by itself",
        )
        parsers[command].add_argument(
            "--aligned",
            action="store_true",
            help="resume by organisation, not by position",
        )
    parsers[run].add_argument(
        "--writer",
        help="a name for this job, if others of its kind run at the same time",
    )
    parsers[init].add_argument(
        "--portal",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "BASE_URL"),
    )
    parsers[run].add_argument(
        "--template", action="append", help="only the portals of this template"
    )
    parsers[run].add_argument(
        "--landed", action="store_true", help="read the pages that 'land' accepted"
    )
    for command in (follow, live):
        parsers[command].add_argument(
            "inbox", help="the folder in which Parquet files of captures arrive"
        )
        parsers[command].add_argument(
            "--every", help="keep running and look this often, e.g. '5 minutes'"
        )
    parsers[live].add_argument(
        "--close",
        action="store_true",
        help="then let incomplete organisations store what they have",
    )
    parsers[import_pages].add_argument(
        "manifest", help="Parquet with the captures' columns, and file_name for html"
    )
    parsers[import_pages].add_argument("folder", help="the folder of saved pages")
    parsers[search].add_argument(
        "searches", nargs="+", help="one or more searches, each of one or more words"
    )
    parsers[search].add_argument(
        "--limit", type=int, default=10, help="how many tenders to find per search"
    )
    parsers[export].add_argument("csv_dir", help="a folder that does not exist yet")
    parsers[query].add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    parsers[frontier].add_argument(
        "--open-run", type=int, metavar="RUN_ID", help="also start this run"
    )
    for command in (frontier, query):
        parsers[command].add_argument("--to", help="a folder that does not exist yet")
    return parser
