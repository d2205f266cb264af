"""Parse responses from JSON feed portals into 40-field tender records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bidloom.catalog import Portal, lookup_portal_setting
from bidloom.functions import payloads
from bidloom.functions.links import resolve_link
from bidloom.functions.text import clean_text
from bidloom.functions.values import digits_and_dots, format_utc_timestamp
from bidloom.operators.records import conform_to_schema

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(payloads)

PAYLOAD_SCHEMA = """bids array<struct<
    bid_no: string, title: string, buyer: struct<name: string, offices: array<string>>, category: string,
    value: string, published: string, closes: string, link: string>>"""

FEED_ORDER = ("run_id", "fetched_at", "response_id", "bid_pos")

# Record fields that map directly to a nested bid field and only need text cleaning.
_FIELD_PATHS = {
    "tender_id": "bid.bid_no",
    "title": "bid.title",
    "organisation": "bid.buyer.name",
    "product_category": "bid.category",
    "published_date": "bid.published",
    "bid_submission_end_date": "bid.closes",
}


def with_bids(responses: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``bids``, which is null unless the payload is a complete JSON object with that array.

    The raw ``payload`` is retained only where ``bids`` is null.
    """
    schema = StructType.fromDDL(PAYLOAD_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_batch(json_strings: pa.Array) -> pa.Array:
        return payloads.parse_json_payloads(json_strings, arrow_type)

    parsed_df = responses.withColumn(
        "bids", F.arrow_udf(parse_batch, schema)(F.make_valid_utf8("payload"))["bids"]
    )
    return parsed_df.withColumn(
        "payload", F.when(F.col("bids").isNull(), F.col("payload"))
    )


def find_unreadable_responses(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.where(F.col("bids").isNull())
        .drop("bids")
        .dropDuplicates(["response_id"])
    )


def extract_feed_records(parsed_df: DataFrame, portals: Sequence[Portal]) -> DataFrame:
    """Explode the output of ``with_bids`` into one record per bid, with the ``FEED_ORDER`` columns first."""
    org_chain = F.array_prepend(
        F.coalesce("bid.buyer.offices", F.array()), F.col("bid.buyer.name")
    )
    link = F.col("bid.link")
    field_exprs = {
        "source_website": F.col("source"),
        "fetch_date": format_utc_timestamp("run_ts"),
        "organization_chain": F.array_join(
            F.array_remove(F.transform(org_chain, clean_text), ""), "||"
        ),
        "tender_value_rs": digits_and_dots("bid.value"),
        "tender_detail_url": F.when(
            link != "", resolve_link(lookup_portal_setting(portals, "base_url"), link)
        ),
        **{name: clean_text(F.col(path)) for name, path in _FIELD_PATHS.items()},
    }
    bids_df = parsed_df.select("*", F.posexplode("bids").alias("bid_pos", "bid"))
    return conform_to_schema(bids_df.withColumns(field_exprs), before=FEED_ORDER)
