"""Repair the structure of chat transcripts: an optional system turn, then user and assistant by turns.

Texts are sorted only within blocks of turn numbers, so a huge conversation is spread over many tasks. What meets in
one row is its shape, a letter per turn, which ``turn_alignment`` turns into the audit of edits.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm import turn_alignment
from bidloom.llm.texts import whole_text

TURNS_PER_BLOCK = 256

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# The edits that belong to one turn: the insertions before it, its own, and those that end the conversation.
_TURN_EDITS_PATTERN = "I*[DKR](?:I+$)?"
_ALIGNMENT_SCHEMA = (
    "cost bigint, audits array<string>, first_positions array<bigint>, n_turns bigint"
)
_DIGESTS_PER_BATCH = 4096


class ConversationRepair:
    """The cheapest repair of each conversation in a table of ``(conv_id, turn, role, text)``.

    A turn's first fault counts: it is *blank* (only ASCII white space), a *duplicate* (role and text occurred
    earlier) or *truncated* (it does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. Any
    other is kept, given the role user or assistant, or deleted, and empty turns are inserted, at the costs in
    ``turn_alignment``. A role is known by its initial.

    Turns are ordered by number, nulls first, and ties by role, then text. A repeated row is a duplicate. A null
    text is blank, a null role is no legal one, and rows without ``conv_id`` form one conversation. Long texts are
    compared whole, by SHA-256. Other columns are ignored, and an empty table gives empty results.
    """

    def __init__(self, turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK):
        # A struct equals itself even with nulls inside, so windows, groups and joins all use one shuffle of the texts.
        rows = turns.select(
            F.expr(
                f"struct(bigint(conv_id) AS conv_id, bigint(turn) div {turns_per_block:d} AS number) AS block"
            ),
            F.col("turn").cast("bigint"),
            whole_text("role").alias("role"),
            whole_text("text").alias("text"),
        )
        in_block = Window.partitionBy("block").orderBy("turn", "role", "text")
        self._turns = rows.select(
            "*",
            F.row_number().over(in_block).alias("place"),
            F.lag("turn").over(in_block).alias("turn_before"),
            F.lag("role").over(in_block).alias("role_before"),
        )
        self._aligned = _align_conversations(_summarise_blocks(self._turns))

    def report(self) -> DataFrame:
        """Per conversation: its faults, the repair's ``cost`` and ``audit``, and the repaired ``n_turns``.

        ``gaps`` counts the missing turn numbers, and ``illegal`` the neighbours whose roles may not follow each other.
        """
        faults = ("gaps", "blank", "duplicate", "truncated", "illegal")
        return self._aligned.select(
            "conv_id",
            *faults,
            "cost",
            F.array_join("audits", "").alias("audit"),
            "n_turns",
        )

    def turns(self) -> DataFrame:
        """The repaired ``(conv_id, turn, role, text)``, numbered from 0, with each turn's ``edit`` and ``old_turn``."""
        per_block = F.arrays_zip(
            "block",
            F.col("audits").alias("audit"),
            F.col("first_positions").alias("first"),
        )
        # Without the generator, a join could put off the split and then repeat it for each turn of the block.
        edits = F.explode(
            F.array(F.regexp_extract_all("audit", F.lit(_TURN_EDITS_PATTERN), 0))
        ).alias("edits")
        plans = self._aligned.select("n_turns", F.inline(per_block)).select(
            "block", "n_turns", "first", edits
        )
        earlier = (
            Window.partitionBy("block")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        edited = (
            self._turns.join(plans, "block")
            .withColumn(
                "edits",
                F.regexp_extract_all(
                    F.element_at("edits", F.col("place")), F.lit("[^D]"), 0
                ),
            )
            .withColumn("n_before", F.zeroifnull(F.sum(F.size("edits")).over(earlier)))
            .select("*", F.posexplode("edits").alias("offset", "edit"))
            .withColumn(
                "position", F.col("first") + F.col("n_before") + F.col("offset")
            )
        )
        return edited.selectExpr(
            "block.conv_id",
            "position AS turn",
            "CASE WHEN edit = 'K' THEN role WHEN (n_turns - position) % 2 = 0 THEN 'user' ELSE 'assistant' END AS role",
            "if(edit = 'I', '', text) AS text",
            "edit",
            "if(edit = 'I', NULL, turn) AS old_turn",
        )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, digest)``: the SHA-256 of the ``role:text`` lines, joined by newlines. Turns stream through it."""
    schema = pa.schema({"conv_id": pa.int64(), "digest": pa.string()})

    def digest_of(lines: Iterator[bytes]) -> str:
        digest = hashlib.sha256(next(lines))
        for line in lines:
            digest.update(b"\n" + line)
        return digest.hexdigest()

    def digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        digests = (
            {"conv_id": conv_id, "digest": digest_of(line for _, line in lines)}
            for conv_id, lines in groupby(rows, itemgetter(0))
        )
        while some := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, schema)

    lines = turns.select(
        "conv_id", "turn", F.concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return in_order.mapInArrow(digest_sorted, "conv_id bigint, digest string")


def _is_invalid_transition(role: Column, next_role: Column) -> Column:
    return ~F.concat(F.substring(role, 1, 1), F.substring(next_role, 1, 1)).isin(
        *_VALID_ROLE_TRANSITIONS
    )


def _summarise_blocks(turns: DataFrame) -> DataFrame:
    """One narrow row per block, with its ``shape``. Only the first turn of each role and text gets a letter."""
    initial = F.substring("role", 1, 1)
    ending = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    letter = F.when(initial.isin(*"sua"), initial).otherwise("x")
    letter = (
        F.when(ending.isin(*".!?"), letter)
        .when(ending != "", F.upper(letter))
        .alias("letter")
    )
    letters = (
        turns.groupBy("block.conv_id", "role", F.unhex(F.sha2("text", 256)))
        .agg(F.min(F.struct("block", "place", letter)).alias("first"))
        .filter("first.letter IS NOT NULL")
        .groupBy("first.block")
        .agg(
            F.sort_array(F.collect_list(F.struct("first.place", "first.letter"))).alias(
                "letters"
            )
        )
    )
    blocks = turns.groupBy("block").agg(
        F.max("place").alias("n_rows"),
        F.count_if(ending == "").alias("blank"),
        F.count_if(_is_invalid_transition(F.col("role_before"), F.col("role"))).alias(
            "illegal"
        ),
        F.count_if(~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("n_numbers"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.min_by(initial, "place").alias("first_role"),
        F.max_by(initial, "place").alias("last_role"),
    )

    def after_its_gap(placed: Column, number: Column) -> Column:
        step = placed["place"] - F.zeroifnull(F.get("letters", number - 1)["place"])
        return F.lpad(placed["letter"], step, turn_alignment.DISCARDED)

    shape = F.rpad(
        F.concat_ws("", F.transform("letters", after_its_gap)),
        F.col("n_rows"),
        turn_alignment.DISCARDED,
    )
    return blocks.join(letters, "block", "left").withColumn("shape", shape)


def _align_conversations(blocks: DataFrame) -> DataFrame:
    def count(pattern: str) -> Column:
        return F.sum(F.regexp_count("shape", F.lit(pattern)))

    conversations = blocks.groupBy("block.conv_id").agg(
        F.zeroifnull(
            F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_numbers")
        ).alias("gaps"),
        F.sum("blank").alias("blank"),
        (count(turn_alignment.DISCARDED) - F.sum("blank")).alias("duplicate"),
        count("[A-Z]").alias("truncated"),
        F.sum("illegal").alias("illegal"),
        F.sort_array(
            F.collect_list(F.struct("block", "shape", "first_role", "last_role"))
        ).alias("blocks"),
    )
    illegal_seams = F.filter(
        "blocks",
        lambda block, number: _is_invalid_transition(
            F.get("blocks", number - 1)["last_role"], block["first_role"]
        ),
    )
    return conversations.withColumns(
        {
            "illegal": F.col("illegal") + F.size(illegal_seams),
            "block": F.col("blocks.block"),
            "alignment": F.arrow_udf(_align_shapes, _ALIGNMENT_SCHEMA)("blocks.shape"),
        }
    ).select("*", "alignment.*")


def _align_shapes(conversations: pa.Array) -> pa.Array:
    """Align each conversation's list of block shapes, and deal the audit back to the blocks."""
    align_piece = lru_cache(maxsize=4096)(turn_alignment.align_piece)

    @lru_cache(maxsize=4096)
    def align(shapes: tuple[str, ...]) -> tuple:
        cost, audit = turn_alignment.align("".join(shapes), align_piece)
        per_turn = (edits[0] for edits in re.finditer(_TURN_EDITS_PATTERN, audit))
        audits = ["".join(islice(per_turn, len(shape))) for shape in shapes]
        *first_positions, n_turns = accumulate(
            (len(part) - part.count("D") for part in audits), initial=0
        )
        return cost, audits, first_positions, n_turns

    fields = {
        "cost": pa.int64(),
        "audits": pa.list_(pa.string()),
        "first_positions": pa.list_(pa.int64()),
        "n_turns": pa.int64(),
    }
    return pa.array(
        [align(tuple(shapes)) for shapes in conversations.to_pylist()],
        pa.struct(fields),
    )
