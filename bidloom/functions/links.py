"""Make links absolute as RFC 3986 section 5.2 lays down, without leaving the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.arrays import let

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = rf"(?>(?:{_SCHEME_PATTERN})?(?://[^/?#]*)?)"
_URL_PARTS_PATTERN = rf"(?s)^({_ORIGIN_PATTERN})([^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = rf"^{_ORIGIN_PATTERN}[^?#]*/\.\.?(?:[/?#]|\z)"


def resolve_link(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url``, ignoring white space around it as browsers do. Null stays null."""

    def inherited(link: Column) -> Column:
        return (
            F.when(link.startswith("?"), F.regexp_extract(base_url, "^[^?#]*", 0))
            .when(
                link.startswith("//"),
                F.regexp_extract(base_url, f"^{_SCHEME_PATTERN}", 0),
            )
            .when(
                link.startswith("/"),
                F.regexp_extract(base_url, f"^{_ORIGIN_PATTERN}", 0),
            )
            .when(link.rlike(f"^{_SCHEME_PATTERN}"), "")
            .when(link.rlike(r"^(?:#|\z)"), F.substring_index(base_url, "#", 1))
            .otherwise(
                F.concat(
                    F.regexp_extract(
                        base_url, f"^{_ORIGIN_PATTERN}(?:[^?#]*(?=/))?", 0
                    ),
                    F.lit("/"),
                )
            )
        )

    joined = let(
        F.btrim(href, F.lit(" \t\n\f\r")), lambda link: F.concat(inherited(link), link)
    )
    return let(
        joined,
        lambda url: F.when(
            url.rlike(_DOT_SEGMENT_PATTERN), _remove_dot_segments(url)
        ).otherwise(url),
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, rest = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, part) for part in (1, 2, 3)
    )
    # A path that ends in a dot segment names a folder.
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*|[^/]+"), 0
    )
    walked = F.aggregate(
        segments,
        F.lit(""),
        lambda so_far, segment: (
            F.when(segment == "/.", so_far)
            .when(segment == "/..", F.regexp_replace(so_far, r"/[^/]*\z", ""))
            .otherwise(F.concat(so_far, segment))
        ),
    )
    return F.concat(origin, walked, rest)
