"""Licence expressions in SPDX syntax, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Restriction scores: higher values mean tighter limits on reuse.
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED_USE = 0.8
PROPRIETARY = 1.0

# Lower-cased licence families. An identifier is matched to its longest hyphen-delimited prefix.
RESTRICTION_BY_FAMILY = {
    **dict.fromkeys(
        ["0bsd", "cc0", "public-domain", "unlicense", "wtfpl"], PUBLIC_DOMAIN
    ),
    **dict.fromkeys(
        [
            "apache",
            "artistic",
            "bsd",
            "bsl",
            "cc-by",
            "isc",
            "mit",
            "psf",
            "python",
            "zlib",
        ],
        PERMISSIVE,
    ),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"], COPYLEFT),
    **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd", "sspl"], LIMITED_USE),
    **dict.fromkeys(["all-rights-reserved", "proprietary"], PROPRIETARY),
}

_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_RE = re.compile(rb"[ \t]*+([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_MAX_FAMILY_PARTS = 3


class LicenseTerms(NamedTuple):
    restriction: float
    licenses: tuple[str, ...]


def get_restriction_score(identifier: str) -> float:
    parts = identifier.rstrip("+").split("-")
    prefixes = ("-".join(parts[:length]) for length in range(_MAX_FAMILY_PARTS, 0, -1))
    return next(
        (
            RESTRICTION_BY_FAMILY[prefix]
            for prefix in prefixes
            if prefix in RESTRICTION_BY_FAMILY
        ),
        UNKNOWN,
    )


def tokenize_expression(text: bytes, position: int = 0) -> tuple[list[str], int]:
    """Return the tokens and end offset of the lower-cased expression that starts at ``position``.

    Tokenizing stops at the end of the line or where trailing prose begins.
    """
    tokens, depth, is_complete = [], 0, False
    while match := _TOKEN_RE.match(text, position):
        token = match[1].decode()
        if (
            is_complete
            and token not in _OPERATOR_PRECEDENCE
            and not (token == ")" and depth)
        ):
            break
        tokens.append(token)
        position = match.end()
        depth += (token == "(") - (token == ")")
        is_complete = token != "(" and token not in _OPERATOR_PRECEDENCE
    return tokens, position


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm.

    Operator precedence is WITH, then AND, then OR. Raises ``ValueError`` if the expression is malformed.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _OPERATOR_PRECEDENCE):
            raise ValueError(f"unexpected {token!r}")
        if token == "(" and operator_stack[-1:] == ["with"]:
            raise ValueError("an exception is one identifier")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _OPERATOR_PRECEDENCE[operator_stack[-1]]
                >= _OPERATOR_PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError("a parenthesis closes that was not opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate_postfix(postfix: Iterable[str]) -> LicenseTerms:
    """Evaluate a postfix expression to its restriction score and distinct licences.

    OR takes the lower score, AND takes the higher, and a WITH exception reduces copyleft to weak copyleft.
    """
    restrictions, licenses = [], []
    for token in postfix:
        if token not in _OPERATOR_PRECEDENCE:
            restrictions.append(get_restriction_score(token))
            licenses.append(token)
            continue
        right = restrictions.pop()
        left = restrictions.pop()
        if token == "with":
            licenses.pop()
            restrictions.append(WEAK_COPYLEFT if left == COPYLEFT else left)
        else:
            restrictions.append(min(left, right) if token == "or" else max(left, right))
    return LicenseTerms(restrictions.pop(), tuple(dict.fromkeys(licenses)))
