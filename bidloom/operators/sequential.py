"""Reproduce the cutoffs of a sequential crawl, where an ID collected by one organisation also ends later listings.

An organisation's cutoff depends on the IDs that earlier organisations collected, which depend on their own cutoffs.
Only the few rows whose ID appears under several organisations are involved. They are split into chunks of bounded
size (the ``stretch`` column). One task scans each chunk in order, which resolves dependency chains of any length
within it. A chunk is rescanned only if the state propagated from earlier chunks has changed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.keyed import look_up, with_preceding_sum
from bidloom.operators.listings import is_before_cutoff, page_block
from bidloom.schema import LISTING_ORDER, ORG_KEY, ROW_KEY, RUN_KEY
from bidloom.sources.scratch import drop_scratch_table, materialise

ROWS_PER_CHUNK = 250_000

_ID_KEY = (*RUN_KEY, "tender_id")
_CHUNK_KEY = (*RUN_KEY, "stretch")


def apply_sequential_cutoffs(
    rows: DataFrame, chunk_size: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Keep each listing's rows before the first ID that an earlier organisation in the same run collected.

    An organisation collects the IDs of the rows before its cutoff for which ``has_detail`` is true.
    Each iteration finalises at least one more chunk of every run, so a single-chunk run needs one iteration.
    """
    rows_with_id = rows.filter(F.col("tender_id") != "").select(
        *ROW_KEY, "tender_id", "has_detail"
    )
    shared_ids = (
        rows_with_id.groupBy(*_ID_KEY)
        .agg(
            (
                F.min(F.when(F.col("has_detail"), F.col("org_pos"))) < F.max("org_pos")
            ).alias("is_contested")
        )
        .filter("is_contested")
    )
    shared_rows = look_up(rows_with_id, shared_ids, _ID_KEY, "left_semi")
    block = F.struct("org_pos", page_block().alias("pages"))
    numbered = with_preceding_sum(
        shared_rows, RUN_KEY, LISTING_ORDER, block, F.lit(1), "turn"
    )
    chunks = numbered.withColumns(
        {"stretch": F.expr(f"turn div {chunk_size:d}"), "is_barred": F.lit(False)}
    )

    scanned = materialise(_propagate_blocked_ids(_walk(chunks)), "walked-rows")
    while not (
        stale_chunks := scanned.filter("is_barred != now_barred")
        .select(*_CHUNK_KEY)
        .distinct()
    ).isEmpty():
        unchanged_rows, stale_rows = (
            look_up(scanned, stale_chunks, _CHUNK_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        rescanned = _walk(
            stale_rows.withColumn("is_barred", F.col("now_barred")).select(
                *chunks.columns
            )
        )
        previous, scanned = scanned, materialise(
            _propagate_blocked_ids(rescanned.union(unchanged_rows[rescanned.columns])),
            "walked-rows",
        )
        drop_scratch_table(previous)
    cutoffs = (
        scanned.filter("NOT is_reached")
        .groupBy(*ORG_KEY)
        .agg(F.min(F.struct(*LISTING_ORDER)).alias("cut"))
    )
    return (
        look_up(rows, cutoffs, ORG_KEY, "left").filter(is_before_cutoff()).drop("cut")
    )


def _walk(stretches: DataFrame) -> DataFrame:
    """Scan each chunk in order and add ``is_reached``, which is true for rows before their listing's cutoff.

    The input column ``is_barred`` marks rows whose ID was collected, or whose listing was cut off, in an earlier chunk.
    """

    def scan_chunk(chunk: pa.Table) -> pa.Table:
        sorted_chunk = chunk.sort_by("turn")
        first_org_by_id = {}
        cutoff_org = None
        reached_flags = []
        columns = (
            sorted_chunk.select(["org_pos", "tender_id", "has_detail", "is_barred"])
            .to_pydict()
            .values()
        )
        for org_pos, tender_id, has_detail, is_blocked in zip(*columns, strict=True):
            if is_blocked or first_org_by_id.get(tender_id, org_pos) < org_pos:
                cutoff_org = org_pos
            reached_flags.append(org_pos != cutoff_org)
            if has_detail and org_pos != cutoff_org:
                first_org_by_id.setdefault(tender_id, org_pos)
        return sorted_chunk.append_column("is_reached", pa.array(reached_flags))

    return stretches.groupBy(*_CHUNK_KEY).applyInArrow(
        scan_chunk, stretches.withColumn("is_reached", F.lit(True)).schema
    )


def _propagate_blocked_ids(scanned: DataFrame) -> DataFrame:
    """Add ``now_barred``, the value of ``is_barred`` recomputed from the latest scans of earlier chunks."""
    collected = scanned.filter("is_reached AND has_detail")
    first_occurrences = collected.groupBy(*_ID_KEY).agg(
        F.min(F.struct("stretch", "org_pos")).alias("taker")
    )
    cutoffs = (
        scanned.filter("NOT is_reached")
        .groupBy(*ORG_KEY)
        .agg(F.min("stretch").alias("cut_in"))
    )
    is_blocked = F.expr(
        "(cut_in < stretch OR taker.stretch < stretch AND taker.org_pos < org_pos) IS TRUE"
    )
    joined = look_up(
        look_up(scanned, first_occurrences, _ID_KEY, "left"), cutoffs, ORG_KEY, "left"
    )
    return joined.select(*scanned.columns, is_blocked.alias("now_barred"))
