"""Minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using Wagner-Fischer alignment.

A conversation is encoded as a *role sequence*, one letter per turn: ``s``, ``u``, ``a``, or ``x`` for any other role,
in upper case if the turn is truncated, and ``-`` for a discarded turn. An *edit script* lists the edits in order: Keep,
Rerole (change the role), Delete and Insert. Ties in cost are broken by choosing the first script in ASCII order.

The grammar has one target string of each length except 1. Their alternating parts are suffixes of one another, so one
cost table over suffixes covers all lengths. Only the band of cells within an upper bound on the cost is computed
(Ukkonen, "Algorithms for Approximate String Matching", 1985).
"""

import math
import re
from collections.abc import Callable, Iterator

DISCARDED = "-"
REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

# Every optimal alignment keeps the middle two of four alternating turns and inserts nothing between them.
_SAFE_SPLIT_PATTERN = re.compile("(?<=ua)(?=ua)", re.IGNORECASE)

# table[i][n] is the cost of aligning turns[i:] with the last n letters of "...uaua".
_CostTable = list[dict[int, int]]


def align_piece(turns: str, may_open: bool) -> tuple[int, str]:
    """Return the cost and edit script for non-discarded turns. A system turn can be kept only if ``may_open``."""
    upper_bound = _greedy_cost(turns)
    table = _build_banded_table(turns, upper_bound)
    candidates = list(_feasible_targets(turns, table, may_open))
    min_cost = min(cost for cost, _, _ in candidates)
    scripts = (
        ("D" * (start - 1) + "K" if start else "")
        + _backtrace(turns, table, start, length)
        for cost, start, length in candidates
        if cost == min_cost
    )
    return min_cost, min(scripts)


def align(
    roles: str, align_piece: Callable[[str, bool], tuple[int, str]] = align_piece
) -> tuple[int, str]:
    """Return the cost and edit script for a full role sequence, aligning it piece by piece to run in linear time."""
    pieces = _SAFE_SPLIT_PATTERN.split(roles.replace(DISCARDED, ""))
    costs, scripts = zip(
        *(align_piece(piece, index == 0) for index, piece in enumerate(pieces)),
        strict=True,
    )
    # "D" sorts before "I", so discarded turns are deleted immediately after the edit for the preceding turn.
    deletions = ("D" * len(run) for run in re.split(f"[^{DISCARDED}]", roles))
    script = next(deletions) + "".join(
        edit if edit == "I" else edit + next(deletions) for edit in "".join(scripts)
    )
    return sum(costs) + DELETE_COST * roles.count(DISCARDED), script


def _matches_target_role(turn: str, length: int) -> bool:
    """Return whether the turn has the role expected ``length`` letters from the end of the target."""
    return turn.lower() == "ua"[length % 2]


def _placement_cost(turn: str, length: int) -> int:
    return (
        REROLE_COST * (not _matches_target_role(turn, length))
        + TRUNCATED_COST * turn.isupper()
    )


def _greedy_cost(turns: str) -> int:
    """Return an initial upper bound: insert a turn between repeated roles, and rerole anything but ``u`` and ``a``."""
    cost = length = 0
    for turn in reversed(turns):
        needs_insert = _matches_target_role(turn, length + 2)
        length += 1 + needs_insert
        cost += INSERT_COST * needs_insert + _placement_cost(turn, length)
    return cost + INSERT_COST * (length % 2)


def _build_banded_table(turns: str, upper_bound: int) -> _CostTable:
    table = [_extend_and_prune_row({0: 0}, upper_bound)]
    for turn in reversed(turns):
        suffix_costs = table[-1]
        row = {length: cost + DELETE_COST for length, cost in suffix_costs.items()}
        for length, cost in suffix_costs.items():
            row[length + 1] = min(
                row.get(length + 1, math.inf), cost + _placement_cost(turn, length + 1)
            )
        table.append(_extend_and_prune_row(row, upper_bound))
    return table[::-1]


def _extend_and_prune_row(row: dict[int, int], upper_bound: int) -> dict[int, int]:
    """Extend a row with insertions, and prune the cells whose cost exceeds the upper bound.

    The row's cheapest cell tightens the bound, because it can replace any other cell after at most two insertions.
    """
    limit = min(upper_bound, min(row.values()) + 2 * INSERT_COST)
    band, cost = {}, math.inf
    for length in range(min(row), max(row) + 3):
        cost = min(cost + INSERT_COST, row.get(length, math.inf))
        if cost <= limit:
            band[length] = cost
    return band


def _feasible_targets(
    turns: str, table: _CostTable, may_open: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the cost of each target within the band, with the start index and length of its alternating part.

    A system turn cannot be inserted or created by a role change, so one is kept and all turns before it are deleted.
    """
    yield from (
        (cost, 0, length) for length, cost in table[0].items() if length % 2 == 0
    )
    for start, turn in enumerate(turns if may_open else "", 1):
        if turn.lower() == "s":
            prefix_cost = DELETE_COST * (start - 1) + TRUNCATED_COST * turn.isupper()
            lengths = (length for length in table[start] if length and length % 2 == 0)
            yield from (
                (prefix_cost + table[start][length], start, length)
                for length in lengths
            )


def _backtrace(turns: str, table: _CostTable, index: int, length: int) -> str:
    """Recover the edit script from a cell, always taking the alphabetically first edit on an optimal path."""
    edits = []
    while index < len(turns):
        cost = table[index][length]
        if table[index + 1].get(length) == cost - DELETE_COST:
            edits.append("D")
        elif table[index].get(length - 1) == cost - INSERT_COST:
            edits.append("I")
        else:
            edits.append("K" if _matches_target_role(turns[index], length) else "R")
        index = index + (edits[-1] != "I")
        length = length - (edits[-1] != "D")
    return "".join(edits) + "I" * length
