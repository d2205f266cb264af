"""Select the current version of each page from raw captures and parse its HTML into columns.

HTML is by far the largest column, so full-table extraction never shuffles it. Every usable capture is parsed in the
task that reads it, and only the few extracted values are shuffled to select each page's latest version.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bidloom.catalog import Portal, is_source_in, lookup_portal_setting
from bidloom.functions import markup, outline
from bidloom.functions.arrays import struct_of
from bidloom.functions.text import (
    CHALLENGE_INDICATORS,
    find_challenge_indicators,
    is_blank,
    normalise_text,
)
from bidloom.operators.keyed import last_per_key, split_by_bloom_filter
from bidloom.schema import PAGE_KEY, PAGE_KINDS

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Sort key for the captures of a page; the greatest is the latest version.
PAGE_VERSION_ORDER = ("fetched_at", "capture_id")

# Yielding outlines in small batches keeps few Python objects alive, which reduces garbage collection overhead.
_PAGES_PER_BATCH = 48


def filter_usable_captures(
    captures: DataFrame, portals: Sequence[Portal], kinds: Sequence[str] = PAGE_KINDS
) -> DataFrame:
    """Keep valid captures of the given portals and page kinds, adding each portal's ``template`` and ``base_url``."""
    # A regex match decodes the whole page, so check the first character first; it nearly always short-circuits.
    has_content = F.col("html").startswith("<") | ~is_blank("html")
    return captures.where(
        is_source_in(portals)
        & F.col("page_kind").isin(list(kinds))
        & (F.col("page_no") >= 1)
        & has_content
    ).withColumns(
        {
            setting: lookup_portal_setting(portals, setting)
            for setting in ("template", "base_url")
        }
    )


def repartition_across_cores(
    df: DataFrame, keys: Sequence[str] = ("capture_id",)
) -> DataFrame:
    """Repartition across all cores. Parsing a page costs far more than shuffling it, and input files may be few."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def latest_per_page(captures: DataFrame) -> DataFrame:
    return last_per_key(captures, PAGE_KEY, PAGE_VERSION_ORDER)


def get_current_versions(captures: DataFrame, portals: Sequence[Portal]) -> DataFrame:
    """Return the latest usable capture of each page, including HTML. Only possible duplicates are shuffled."""
    duplicate_keys_df = (
        captures.where(is_source_in(portals))
        .groupBy(*PAGE_KEY)
        .count()
        .where("count > 1")
    )
    maybe_duplicate_df, unique_df = split_by_bloom_filter(
        filter_usable_captures(captures, portals), duplicate_keys_df, PAGE_KEY
    )
    return unique_df.unionByName(latest_per_page(maybe_duplicate_df))


def with_outline(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page outline columns used by ``functions.outline``."""
    return _replace_html(pages, markup.outlines, markup.OUTLINE_SCHEMA)


def with_guarded_outline(
    pages: DataFrame, prepare: Callable[[str], str] | None = None
) -> DataFrame:
    """Like ``with_outline``, but an exception yields an empty outline and a ``parse_error``, not a task failure."""
    parse_fn = partial(markup.guarded_outlines, prepare=prepare)
    return _replace_html(
        pages, parse_fn, f"{markup.OUTLINE_SCHEMA}, parse_error string"
    )


def with_body_text(pages: DataFrame, phrases: Sequence[str] = ()) -> DataFrame:
    """Replace ``html`` with ``body_text``: the visible text, lower-cased and with whitespace collapsed."""
    parse_fn = partial(markup.body_texts, phrases=phrases)
    return _replace_html(pages, parse_fn, "body_text string").withColumn(
        "body_text", normalise_text("body_text")
    )


def flag_challenges(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with ``indicators`` and ``is_challenge``. The flag is a heuristic, so no rows are filtered."""
    text_df = with_body_text(captures, CHALLENGE_INDICATORS)
    indicators_df = text_df.withColumn(
        "indicators", find_challenge_indicators(F.col("body_text"))
    )
    return indicators_df.withColumn("is_challenge", F.col("indicators") != "").drop(
        "body_text"
    )


def positioned_cells() -> Column:
    """Return a page outline's cells as an array in row order. A nested cell appears under every enclosing row."""

    def build_cell(
        row: Column, row_pos: Column, cell: Column, cell_pos: Column
    ) -> Column:
        return struct_of(
            row_pos=row_pos,
            cell_pos=cell_pos,
            row_marker=row["marker"],
            classes=cell["classes"],
            href=outline.first_href(cell),
            tight_text=outline.tight_text(cell),
            spaced_text=outline.spaced_text(cell),
            clean_text=outline.cleaned_text(row["first_cell"] + cell_pos),
        )

    def extract_cells(row: Column, row_pos: Column) -> Column:
        return F.transform(
            outline.descendant_cells(row),
            lambda cell, cell_pos: build_cell(row, row_pos, cell, cell_pos),
        )

    return F.flatten(F.transform("rows", extract_cells))


def _replace_html(
    pages: DataFrame,
    parse_fn: Callable[[Iterable[str | None]], Iterator[tuple]],
    ddl: str,
) -> DataFrame:
    parsed_schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Replace invalid UTF-8 so that one bad page cannot fail a task processing thousands of others.
            results = parse_fn(
                html.as_py().decode(errors="replace") if html.is_valid else None
                for html in batch["html"]
            )
            passthrough = batch.drop_columns("html")
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                values = pa.array(list(islice(results, _PAGES_PER_BATCH)), arrow_type)
                columns = (
                    passthrough.slice(start, len(values)).columns + values.flatten()
                )
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough.column_names + parsed_schema.names
                )

    binary_df = pages.withColumn("html", F.col("html").cast("binary"))
    return binary_df.mapInArrow(
        parse_batches,
        StructType(pages.drop("html").schema.fields + parsed_schema.fields),
    )
