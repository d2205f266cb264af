"""What some queries return, stated a second time as DuckDB SQL over the input tables. The tests compare the two.

A statement may select from the statements in ``_SHARED`` by their names, and may use ``trimmed(column)``
and ``single_spaced(column)``, which know all Unicode white space and read null as ''.
"""

import re
from importlib.resources import files

_SHARED_STATEMENTS = ("current_pages", "known_ids", "store_dedup", "typed_tenders")
_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]+"
_MACROS = {
    "trimmed": lambda column: f"regexp_replace(coalesce({column}, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "single_spaced": lambda column: f"trim(regexp_replace(coalesce({column}, ''), '{_WHITESPACE_PATTERN}', ' ', 'g'))",
}


def build_statement(name: str) -> str:
    """The SQL of a query as one self-contained statement."""
    return expand_sql(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(text: str) -> str:
    """Write out the shared statements and functions that the SQL uses."""
    text = re.sub(
        rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)",
        lambda call: _MACROS[call[1]](call[2]),
        text,
    )
    return re.sub(
        rf"\b({'|'.join(_SHARED_STATEMENTS)})\b",
        lambda shared: f"({build_statement(shared[1])})",
        text,
    )
