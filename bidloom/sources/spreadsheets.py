"""CSV import and export of tender records for spreadsheet users: UTF-8, RFC 4180 quoting and a header in every file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from bidloom.operators.records import conform_to_schema

# Spark's defaults would escape with backslashes, trim values and rewrite the line breaks inside them.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(records_df: DataFrame, folder: str, headers: Mapping[str, str]) -> None:
    """Write the records as CSV, renaming columns to their display headers. ``folder`` must not exist yet."""
    records_df.select(*headers).toDF(*headers.values()).write.csv(
        folder, quoteAll=True, **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, folder: str, headers: Mapping[str, str]) -> DataFrame:
    """Read exported CSV files back as records. A header mismatch fails the read instead of misaligning columns."""
    schema = StructType(
        [StructField(header, StringType()) for header in headers.values()]
    )
    raw_df = spark.read.csv(
        folder,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
    return conform_to_schema(raw_df.toDF(*headers))
