"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages.

A host's pages are concatenated into one token stream: words, with a markup token on each side of every block. A suffix
array over that stream counts the distinct pages that contain each long substring. Blocks covered by repeated
substrings are boilerplate, and unique text is kept.

Repetition alone gives both false positives and false negatives: articles quote each other, and an advert or a reader's
comment may appear only once. So blocks that the markup clearly identifies as boilerplate are always removed, and a
block inside a marked article is removed only if it belongs to the host's template, which appears on most of its pages.
All other text is unclassified (*open*), and is removed if it also appears as open text on another page.

A large host is split into partitions, each with its own suffix array, and their counts are aggregated exactly:

1. Duplicate pages are counted in only one of the partitions that contain them.
2. A template must be frequent in many partitions, so each one proposes its frequent substrings as candidates.
3. Page counts for those candidates and for all substrings of open text are summed across partitions.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm.page_streams import PageStream, RepetitionConfig, pack_pages
from bidloom.llm.texts import map_texts, whole_text
from bidloom.operators.keyed import look_up
from bidloom.sources.scratch import materialise

PART_BYTES = 6 << 20
PART_PAGES = 500

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PART_KEY_SCHEMA = "host long, part long, key long"
# Tolerance for comparing floating-point sums, so that rounding errors never drop a candidate.
_TOLERANCE_FACTOR = 0.999


def extract_main_text(
    pages: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    part_bytes: int = PART_BYTES,
    part_pages: int = PART_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_repeated_blocks`` for every row of ``(page_id, url, html)``.

    ``text`` is the retained blocks in page order, joined by blank lines; it is empty if there are none or the HTML is
    null. Pages are never truncated, and if several containers tie as the article, the first is used. A partition holds
    at most roughly ``part_bytes`` of HTML or ``part_pages`` pages; neither setting affects the result. Pages without a
    host are grouped as one host. Pages with identical content, including duplicate rows, count as one page. Other
    columns are not read, and empty input returns no rows.
    """
    host = F.xxhash64(
        F.lower(F.regexp_extract(whole_text("url"), _HOST_PATTERN, 1))
    ).alias("host")
    n_parts = F.ceil(
        F.greatest(
            F.sum(F.octet_length("html")) / part_bytes, F.count("*") / part_pages
        )
    )
    large_hosts = materialise(
        pages.groupBy(host).agg(n_parts.alias("n_parts")).filter("n_parts > 1"), "hosts"
    )

    def with_n_parts(df: DataFrame) -> DataFrame:
        return look_up(df, large_hosts, ["host"], "left").fillna(1, "n_parts")

    parsed = pages.select(
        "page_id", "url", host, map_texts(pack_pages, "binary", "html").alias("blocks")
    )
    part = F.pmod(F.xxhash64("page_id", "url", "blocks"), "n_parts")
    partitions = (
        with_n_parts(parsed)
        .withColumns({"content": F.xxhash64("blocks"), "part": part})
        .groupBy("host", "part")
    )

    def apply_per_partition(
        func: Callable[[PageStream, pa.Table], pa.Table],
        side_input: DataFrame,
        schema: str,
    ) -> DataFrame:
        cogrouped = partitions.cogroup(side_input.groupBy("host", "part"))
        return cogrouped.applyInArrow(
            lambda rows, keys: func(PageStream(rows, repetition), keys), schema
        )

    content_hashes = partitions.applyInArrow(
        _get_distinct_content_hashes, _PART_KEY_SCHEMA
    ).filter("host IS NOT NULL AND part IS NOT NULL")
    is_duplicate = (
        F.row_number().over(Window.partitionBy("host", "key").orderBy("part")) > 1
    )
    content_hashes = content_hashes.withColumn("is_copy", is_duplicate)
    duplicates = content_hashes.filter("is_copy").drop("is_copy")
    partition_sizes = content_hashes.groupBy("host", "part").agg(
        F.count_if(~F.col("is_copy")).alias("n_pages")
    )
    thresholds = partition_sizes.groupBy("host").agg(
        (F.sum("n_pages") * repetition.template_share).alias("quorum")
    )

    local_candidates = apply_per_partition(
        PageStream.propose, duplicates, f"{_PART_KEY_SCHEMA}, excess double"
    )
    excess_totals = look_up(
        local_candidates.groupBy("host", "key").agg(F.sum("excess").alias("excess")),
        thresholds,
        ["host"],
    )
    candidates = excess_totals.filter(
        F.col("excess") >= _TOLERANCE_FACTOR * F.col("quorum") / 2
    ).join(partition_sizes, "host")
    duplicates_and_candidates = duplicates.union(candidates.select(*duplicates.columns))
    partial_counts = apply_per_partition(
        PageStream.tally, duplicates_and_candidates, f"{_PART_KEY_SCHEMA}, n_pages long"
    )
    total_pages = F.sum("n_pages").over(Window.partitionBy("host", "key"))
    total_counts = partial_counts.withColumn("n_pages", total_pages).filter(
        "n_pages > 1"
    )
    is_template = F.col("n_pages") >= F.greatest(
        "quorum", F.lit(repetition.template_pages)
    )
    shared_substrings = look_up(total_counts, thresholds, ["host"]).select(
        "host", "part", "key", is_template.alias("is_template")
    )
    schema = (
        parsed.select("page_id", "url")
        .schema.add("text", "string")
        .add("n_repeated_blocks", "long")
    )
    return apply_per_partition(PageStream.clean, shared_substrings, schema.toDDL())


def _get_distinct_content_hashes(part: pa.Table) -> pa.Table:
    return (
        part.group_by(["host", "part", "content"])
        .aggregate([])
        .rename_columns(["host", "part", "key"])
    )
