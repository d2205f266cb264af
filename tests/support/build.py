"""Builders for small input tables. All portals, pages and records are synthetic test data."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bidloom.schema import FIELDS, TABLE_SCHEMAS
from bidloom.standard import build_settings_rows

BASE_URL = "https://portal.example/buy/app"
FIRST_RUN_AT = datetime(2026, 6, 5, 10, 11, 59)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path, name, rows):
    """Write dicts to a single Parquet file using the table's declared schema. Missing keys become nulls."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(row) for row in rows], schema), path)


def tender_id(name):
    return f"2026_{name}_1_1"


def create_numbered_records(spark, start, end, title=""):
    """Create records for portal ``P`` with sequential ``id`` and ``tender_id`` values in ``[start, end)``."""
    columns = (
        "id",
        "'P' AS source_website",
        "string(id) AS tender_id",
        f"'{title}' AS title",
    )
    return spark.range(start, end).selectExpr(*columns)


def html_row(*cells, marker=None):
    opening_tag = f'<tr id="{marker}">' if marker else "<tr>"
    return opening_tag + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def table(*rows, classes="list"):
    return f'<table class="{classes}">{"".join(rows)}</table>'


def caption_value_cells(caption, value):
    return f'<td class="td_caption">{caption}</td><td class="td_field">{value}</td>'


def caption_table(*pairs):
    return table(
        *(f"<tr>{caption_value_cells(*pair)}</tr>" for pair in pairs), classes="tablebg"
    )


def listing_row(name, href=None, published="05-Jun-2026 03:30 PM"):
    href = f"?service=direct&amp;sp={name}" if href is None else href
    title = f'<a href="{href}">[Work {name}]</a> [{tender_id(name)}]'
    return html_row("1", published, "", "", title, "", marker="informal")


class SiteBuilder:
    """Builder for input tables, initialised with the standard settings and one enabled portal named ``P``."""

    def __init__(self):
        self.tables = {name: [] for name in TABLE_SCHEMAS} | build_settings_rows()
        self._ids = count(1)
        self.portal("P")

    def portal(self, source, template="standard", enabled=True):
        self.tables["sources"].append(
            {
                "source": source,
                "base_url": BASE_URL,
                "template": template,
                "enabled": enabled,
            }
        )

    def capture(
        self, page_kind, link, html, source="P", run_id=1, page_no=1, seconds=None
    ):
        capture_id = next(self._ids)
        run_ts = FIRST_RUN_AT + timedelta(weeks=run_id - 1)
        fetched_at = run_ts + timedelta(
            seconds=capture_id if seconds is None else seconds
        )
        page = {
            "source": source,
            "run_id": run_id,
            "page_kind": page_kind,
            "url": BASE_URL + link,
            "page_no": page_no,
        }
        capture = page | {
            "capture_id": capture_id,
            "run_ts": run_ts,
            "fetched_at": fetched_at,
            "html": html,
        }
        self.tables["captures"].append(capture)
        return capture

    def directory(self, *organisations, **page):
        rows = (
            html_row("1", name, f'<a href="?org={name}">2</a>', marker="informal")
            for name in organisations
        )
        return self.capture("directory", "", table(*rows), **page)

    def listing(self, organisation, tenders, more=False, **page):
        """Add a listing page. ``tenders`` contains tender names or prebuilt HTML rows."""
        rows = (
            tender if tender.startswith("<") else listing_row(tender)
            for tender in tenders
        )
        next_link = "<a>Next</a>" if more else '<a class="disabled">Next</a>'
        return self.capture(
            "listing", f"?org={organisation}", table(*rows) + next_link, **page
        )

    def detail(self, name, *pairs, shown_id=None, **page):
        html = caption_table(
            ("Tender ID", tender_id(name) if shown_id is None else shown_id), *pairs
        )
        return self.capture("detail", f"?service=direct&sp={name}", html, **page)

    def crawl(self, listings, **page):
        """Add a directory page, plus one listing page and its detail pages for each organisation in ``listings``."""
        self.directory(*listings, **page)
        for organisation, tenders in listings.items():
            self.listing(organisation, tenders, **page)
            for name in tenders:
                self.detail(name, **page)

    def stored(self, stored_id, source="P", **fields):
        values = (
            dict.fromkeys(FIELDS, "")
            | {"source_website": source, "tender_id": stored_id}
            | fields
        )
        self.tables["tenders"].append({"row_id": next(self._ids), **values})

    def saved(self, index, source="P", **state):
        self.tables["progress"].append(
            {
                "batch_id": next(self._ids),
                "source": source,
                "next_org_index": index,
                **state,
            }
        )

    def response(self, payload, source, run_id=1):
        timestamps = {"run_ts": FIRST_RUN_AT, "fetched_at": FIRST_RUN_AT}
        self.tables["feed_pages"].append(
            {
                "response_id": next(self._ids),
                "source": source,
                "run_id": run_id,
                "payload": payload,
                **timestamps,
            }
        )

    def write(self, data_dir):
        for name, rows in self.tables.items():
            write_table(Path(data_dir, f"{name}.parquet"), name, rows)
        return str(data_dir)
