"""Data quality checks on the stored records: invalid keys, unparseable values and inconsistent dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import Portal
from bidloom.functions.text import is_blank, trimmed
from bidloom.operators import records
from bidloom.schema import RECORD_KEY

# The error code to report when a field is present but cannot be parsed.
_PARSE_ERROR_CODES = {
    "tender_value_rs": "bad_value",
    "published_date": "bad_published",
    "bid_submission_end_date": "bad_deadline",
}


def validate_store(tenders: DataFrame, portals: Sequence[Portal]) -> DataFrame:
    """Return one ``(row_id, problem)`` row per failed check.

    Keys are checked on every row; values are checked only on the first record for each key.
    """
    is_known_source = trimmed("source_website").isin(
        [portal.source for portal in portals]
    )
    key_errors = _apply_checks(
        tenders,
        {
            "blank_id": is_blank("tender_id"),
            "unknown_source": is_blank("source_website") | ~is_known_source,
        },
    )

    keyed_rows = records.filter_keyed_rows(tenders)
    first_row_ids = keyed_rows.groupBy(*RECORD_KEY).agg(F.min("row_id").alias("row_id"))
    duplicate_errors = keyed_rows.join(first_row_ids, "row_id", "left_anti").select(
        "row_id", F.lit("repeated_key")
    )

    presence_flags = {
        f"has_{field}": ~trimmed(field).isin("", "NA") for field in _PARSE_ERROR_CODES
    }
    typed = records.cast_fields(
        records.deduplicate_store(tenders).withColumns(presence_flags)
    )
    deadline = F.col("bid_submission_end_date")
    value = F.col("tender_value_rs")
    value_errors = _apply_checks(
        typed,
        {
            **{
                code: F.col(field).isNull() & F.col(f"has_{field}")
                for field, code in _PARSE_ERROR_CODES.items()
            },
            "closes_before_published": deadline < F.col("published_date"),
            "opens_before_closing": F.col("bid_opening_date") < deadline,
            "deposit_over_value": (value > 0) & (F.col("emd_amount_rs") > value),
        },
    )
    return key_errors.union(duplicate_errors).union(value_errors)


def _apply_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    error_codes = F.array(*(F.when(failed, code) for code, failed in checks.items()))
    return df.select("row_id", F.explode(error_codes).alias("problem")).dropna(
        subset="problem"
    )
