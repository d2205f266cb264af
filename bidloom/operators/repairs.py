"""Repair values that the default extraction is known to corrupt, using only the stored text."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.arrays import struct_of
from bidloom.functions.text import WHITE_SPACE, is_blank, trimmed
from bidloom.schema import AMOUNT_FIELDS, FIELDS, PORTAL_DATE_FIELDS

# Fields that share an HTML table row with another field, whose header and value get appended during extraction.
CONCATENATED_FIELDS = ("bid_validity_days", "period_of_work_days", *PORTAL_DATE_FIELDS)

# Matches an amount with a leading dot left over from its "Rs." prefix.
_LEADING_DOT_PATTERN = r"^\.([0-9]+(?:\.[0-9]+)?)\z"


def repair_records(records: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Repair conformed records and list the changed fields in ``repaired``. The repairs are idempotent.

    A concatenated value is split at the first ``CONCATENATED_FIELDS`` header it contains. The text after that
    header backfills the header's field if it is blank; with several candidates, the first in ``headers`` order
    takes precedence. A leading dot is stripped from amounts.
    """
    concat_fields = [name for name in headers if name in CONCATENATED_FIELDS]
    header_pattern = "(?i)" + "|".join(
        map(
            re.escape,
            sorted((headers[name] for name in concat_fields), key=len, reverse=True),
        )
    )

    def split_field(name: str) -> Column:
        segments = F.transform(
            F.split(name, header_pattern, 3),
            lambda segment: F.btrim(segment, F.lit(WHITE_SPACE + ":")),
        )
        parts = struct_of(
            own=segments[0],
            caption=F.lower(F.regexp_extract(name, header_pattern, 0)),
            offered=segments[1],
        )
        return F.when(F.col(name).rlike(header_pattern), parts)

    def repair_field(name: str) -> Column:
        if name in AMOUNT_FIELDS:
            return F.coalesce(
                F.nullif(
                    F.regexp_extract(trimmed(name), _LEADING_DOT_PATTERN, 1), F.lit("")
                ),
                name,
            )
        parts = [F.col("parts")[source_field] for source_field in concat_fields]
        candidates = (
            F.when(part["caption"] == headers[name].lower(), part["offered"])
            for part in parts
        )
        return F.coalesce(
            F.col("parts")[name]["own"],
            F.when(is_blank(name), F.coalesce(*candidates)),
            name,
        )

    repairable_fields = [
        name for name in FIELDS if name in (*CONCATENATED_FIELDS, *AMOUNT_FIELDS)
    ]
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(F.col("mended")[name] != F.col(name), name)
            for name in repairable_fields
        )
    )
    return (
        records.withColumn(
            "parts", struct_of(**{name: split_field(name) for name in concat_fields})
        )
        .withColumn(
            "mended",
            struct_of(**{name: repair_field(name) for name in repairable_fields}),
        )
        .withColumns(
            {"repaired": changed_fields}
            | {name: F.col("mended")[name] for name in repairable_fields}
        )
        .drop("parts", "mended")
    )
