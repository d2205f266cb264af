"""Test conversation repair against a brute-force search over edit sequences. All turns are synthetic."""

import hashlib
import re
import time
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm import conversations, turn_alignment
from tests.llm.support import to_sorted_tuples, with_colliding_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Role codes allowed after each grammar state, where the state is the previous role code.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def enumerate_repairs(turn_codes, repaired_prefix="", n_inserted=0):
    """Yield the cost and edit script of every valid repair with at most two consecutive insertions."""
    if not turn_codes and re.fullmatch("(s?(ua)+)?", repaired_prefix):
        yield 0, ""
    edits = [("D", 3, "")] if turn_codes else []
    for role_code in ROLE_TRANSITIONS[repaired_prefix[-1:]]:
        if role_code != "s" and n_inserted < 2:
            edits.append(("I", 2, role_code))
        if turn_codes[:1].lower() == role_code:
            edits.append(("K", turn_codes[0].isupper(), role_code))
        if role_code != "s" and turn_codes[:1].isalpha():
            edits.append(("R", 2 + turn_codes[0].isupper(), role_code))
    for edit, cost, role_code in edits:
        suffix_repairs = enumerate_repairs(
            turn_codes[edit != "I" :],
            repaired_prefix + role_code,
            n_inserted + 1 if edit == "I" else 0,
        )
        yield from (
            (cost + suffix_cost, edit + edit_script)
            for suffix_cost, edit_script in suffix_repairs
        )


def find_min_cost_repair(turn_codes):
    """Find the minimum-cost repair by backward dynamic programming over the grammar states, for long inputs."""
    best = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for turn_code in reversed(turn_codes):
        candidates = {
            state: [(3 + best[state][0], "D" + best[state][1])] for state in best
        }
        for state, next_roles in ROLE_TRANSITIONS.items() if turn_code != "-" else ():
            for role_code in (
                role_code
                for role_code in next_roles
                if role_code != "s" or turn_code.lower() == "s"
            ):
                edit, cost = ("K", 0) if turn_code.lower() == role_code else ("R", 2)
                candidates[state].append(
                    (
                        cost + turn_code.isupper() + best[role_code][0],
                        edit + best[role_code][1],
                    )
                )
        best = {state: min(repairs) for state, repairs in candidates.items()}
        for state in [*ROLE_TRANSITIONS] * 2:
            cost, edit_script = best[ROLE_TRANSITIONS[state][-1]]
            best[state] = min(best[state], (cost + 2, "I" + edit_script))
    return best[""]


def reference_repair(rows):
    """Map each conversation to ``(gaps, blank, duplicate, truncated, illegal, cost, edit_script)`` and its repaired lines."""
    rows_by_conv, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in rows_by_conv.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows
        } - {None}
        turn_codes, n_blank = "", 0
        for i, (role, text) in enumerate(turns):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            role_code = role[:1] if role[:1] in ("s", "u", "a") else "x"
            n_blank += not last_char
            must_delete = not last_char or (role, text) in turns[:i]
            turn_codes += (
                "-"
                if must_delete
                else role_code if last_char in ".!?" else role_code.upper()
            )
        cost, edit_script = find_min_cost_repair(turn_codes)
        source_turns = iter(turns)
        lines = []
        n_turns = len(edit_script.replace("D", ""))
        for edit in edit_script:
            role, text = ("", "") if edit == "I" else next(source_turns)
            if edit != "D":
                lines.append(
                    f"{role if edit == 'K' else ('user', 'assistant')[(n_turns - len(lines)) % 2]}:{text}"
                )
        n_illegal = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = (
            n_gaps,
            n_blank,
            turn_codes.count("-") - n_blank,
            sum(map(str.isupper, turn_codes)),
            n_illegal,
        )
        results[conv_id] = (*defect_counts, cost, edit_script), lines
    return results


def hash_lines(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_alignment_matches_brute_force_on_all_short_inputs():
    for turn_codes in (
        "".join(codes)
        for length in range(4)
        for codes in product("suaxSUA-", repeat=length)
    ):
        assert (
            turn_alignment.align(turn_codes)
            == find_min_cost_repair(turn_codes)
            == min(enumerate_repairs(turn_codes))
        ), turn_codes


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"suaxSUAX-", "ua", "uaua", "UAUA", "au"]), max_size=25
    ).map("".join)
)
def test_banding_and_splitting_preserve_optimal_repair(turn_codes):
    assert turn_alignment.align(turn_codes) == find_min_cost_repair(turn_codes)


@pytest.mark.parametrize(("period", "cost"), [("u", 1), ("uxa", 3), ("uaua-uu", 5)])
def test_long_conversation_aligns_in_linear_time(period, cost):
    start_time = time.process_time()
    assert turn_alignment.align(period * 20_000)[0] <= cost * 20_000 + 2
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("turns_per_block", [2, 256])
def test_repair_matches_python_reference(spark, turns_per_block):
    rng = Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "Again.",
        "cut of",
        "Why? \n",
        "\xa0",
        "é" * 50_000 + "!",
    ]
    texts += map("Fine {}.".format, range(20))
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 3 * n_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in [
            (None, 5),
            (-1, 200),
            *((i, i % 9 + 1) for i in range(120)),
        ]
        for _ in range(n_turns)
    ]
    rows += rows[:40]
    turns_df = with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    repair = conversations.ConversationRepair(turns_df, turns_per_block)
    expected = reference_repair(rows)
    assert to_sorted_tuples(repair.report().collect()) == to_sorted_tuples(
        (conv_id, *report, len(lines)) for conv_id, (report, lines) in expected.items()
    )
    assert to_sorted_tuples(
        repair.turns().selectExpr("conv_id", "turn", "role || ':' || text").collect()
    ) == to_sorted_tuples(
        (conv_id, turn, line)
        for conv_id, (_, lines) in expected.items()
        for turn, line in enumerate(lines)
    )
    digests = conversations.compute_transcript_digests(repair.turns()).collect()
    assert dict(digests) == {
        conv_id: hash_lines(lines) for conv_id, (_, lines) in expected.items() if lines
    }


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [(1, 4, "assistant", "Hello."), (1, 5, "assistant", "Hello.")]
    rows += [(1, 7, "tool", "Sum?"), (1, 8, "assistant", "4")]
    repair = conversations.ConversationRepair(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(row)[1:] for row in repair.turns().orderBy("turn").collect()] == [
        (0, "user", "", "I", None),
        (1, "assistant", "Hello.", "K", 4),
        (2, "user", "Sum?", "R", 7),
        (3, "assistant", "4", "K", 8),
    ]


def test_empty_input_returns_no_rows(spark):
    repair = conversations.ConversationRepair(spark.createDataFrame([], SCHEMA))
    assert (
        repair.report().collect()
        == conversations.compute_transcript_digests(repair.turns()).collect()
        == []
    )


@pytest.mark.parametrize("turn", ["id", "bigint(NULL)"], ids=["numbered", "all tied"])
def test_repairs_single_large_conversation(spark, turn):
    turns_df = spark.range(60_000).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'user' AS role", "id || '.' AS text"
    )
    counts_df = (
        conversations.ConversationRepair(turns_df)
        .turns()
        .groupBy("role", "edit")
        .count()
    )
    assert to_sorted_tuples(counts_df.collect()) == [
        ("assistant", "R", 30_000),
        ("user", "K", 30_000),
    ]
