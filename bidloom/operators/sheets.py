"""Validate the headers of external worksheets and conform their rows to the record schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.arrays import let
from bidloom.functions.text import is_blank, null_to_empty, trimmed
from bidloom.operators.keyed import look_up
from bidloom.operators.records import conform_to_schema, trim_keys

SHEET_ORDER = ("sheet_id", "row_no")


def check_headers(sheet_rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Compare each sheet's first row with the expected headers by exact match, and count its data rows."""
    expected = F.lit(list(headers.values()))
    header = F.col("header")
    n_found = F.size(F.array_intersect(header, expected))
    status = (
        F.when(header == expected, "ok")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .when(n_found == 0, "no_header")
        .otherwise("mismatch")
    )
    row_counts = sheet_rows.groupBy("sheet_id").agg(
        F.count_if(F.col("row_no") > 1).alias("n_data_rows")
    )
    sheets = row_counts.join(_header_rows(sheet_rows), "sheet_id", "left")
    return sheets.withColumn("header", F.coalesce(header, F.array())).select(
        "sheet_id",
        status.alias("status"),
        F.size(F.array_except(expected, header)).alias("n_missing"),
        (F.size(header) - n_found).alias("n_extra"),
        "n_data_rows",
    )


def extract_sheet_records(
    sheet_rows: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Return one record per data row, with trimmed keys. Headers are matched ignoring case and surrounding whitespace.

    A blank ``source_website`` defaults to the sheet's ``source``, because older sheets predate the portal column.
    Repeated header rows are dropped.
    """

    def normalise_names(names: Column) -> Column:
        return F.transform(names, lambda name: F.lower(trimmed(name)))

    expected_names = normalise_names(F.lit(list(headers.values())))
    column_indices = let(
        normalise_names(F.col("header")),
        lambda names: F.transform(
            expected_names, lambda name: F.array_position(names, name).cast("int") - 1
        ),
    )
    column_mappings = _header_rows(sheet_rows).select(
        "sheet_id", column_indices.alias("columns")
    )
    data_rows = look_up(
        sheet_rows.filter(F.col("row_no") > 1), column_mappings, ["sheet_id"], "left"
    )
    field_exprs = (
        f"get(cells, columns[{position}]) AS {name}"
        for position, name in enumerate(headers)
    )
    portal = F.when(is_blank("source_website"), F.col("source")).otherwise(
        F.col("source_website")
    )
    records = data_rows.selectExpr(
        *SHEET_ORDER, "source", "cells", *field_exprs
    ).withColumn("source_website", portal)
    conformed = conform_to_schema(
        trim_keys(records), before=SHEET_ORDER, after=["source", "cells"]
    )
    return conformed.filter(
        F.lower("tender_id") != headers["tender_id"].strip().lower()
    )


def _header_rows(sheet_rows: DataFrame) -> DataFrame:
    header = F.transform("cells", lambda cell: null_to_empty(cell))
    return sheet_rows.filter(F.col("row_no") == 1).select(
        "sheet_id", header.alias("header")
    )
