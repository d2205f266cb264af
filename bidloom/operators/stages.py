"""Let a portal override the parser for one page kind while sharing the rest of the job.

The custom parser runs as a UDTF, lateral-joined to the matching pages only. It returns one row per page, holding an
array of results or the error it raised, so no regrouping is needed and an error affects only that page.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import Portal
from bidloom.functions.arrays import nested_literal, struct_of
from bidloom.functions.links import resolve_link
from bidloom.functions.text import null_to_empty
from bidloom.operators.listings import ROW_FIELDS
from bidloom.schema import DETAIL_FIELDS

# The keys allowed in a custom stage's results, by page kind.
_RESULT_KEYS = {
    "directory": frozenset({"org_name", "tender_count", "href"}),
    "listing": frozenset(
        {"tender_id", "href", "title", "published_text", "closing_text"}
    ),
    "detail": frozenset(DETAIL_FIELDS),
}


class CustomStages:
    """Per-portal overrides of the parsing stages. If there are none, each method returns its argument unchanged."""

    def __init__(self, portals: Sequence[Portal], kinds: Sequence[str]):
        stages = {
            (portal.source, kind): getattr(portal.stages, kind)
            for portal in portals
            for kind in kinds
        }
        self._stages = {key: stage for key, stage in stages.items() if stage}

    def apply(self, captures: DataFrame) -> DataFrame:
        """Run the custom stages and add ``own_results`` and ``own_error``, both null for template-parsed pages."""
        if not self._stages:
            return captures
        has_custom_stage = F.lit(False)
        for kind in _RESULT_KEYS:
            sources = [
                source for source, stage_kind in self._stages if stage_kind == kind
            ]
            has_custom_stage |= (F.col("page_kind") == kind) & F.col("source").isin(
                sources
            )
        udtf_args = (F.col(name).outer() for name in ("source", "page_kind", "html"))
        custom_pages = captures.filter(has_custom_stage).withColumn(
            "html", F.make_valid_utf8("html")
        )
        parsed = custom_pages.lateralJoin(_build_udtf(self._stages)(*udtf_args))
        return captures.filter(~has_custom_stage).unionByName(
            parsed, allowMissingColumns=True
        )

    def error(self, default: Column) -> Column:
        return F.coalesce("own_error", default) if self._stages else default

    def has_next(self, default: Column) -> Column:
        """Use the template's pagination, but stop at a page whose custom stage raised an error."""
        return default & F.col("own_error").isNull() if self._stages else default

    def entries(self, default: Column) -> Column:
        """Override ``directories.directory_entries`` with the custom stage's results, where present."""

        def to_entry(result: Column) -> Column:
            text_fields = {
                name: null_to_empty(result[name])
                for name in ("org_name", "tender_count")
            }
            return struct_of(
                **text_fields, org_url=resolve_link(F.col("base_url"), result["href"])
            )

        return self._or_standard(lambda: F.transform("own_results", to_entry), default)

    def tenders(self, default: Column, fields: Sequence[str] = ROW_FIELDS) -> Column:
        """Override ``listings.tender_rows`` with the custom stage's results, where present."""

        def to_tender(result: Column) -> Column:
            text_fields = {
                name: null_to_empty(result[name])
                for name in ("title", "published_text", "closing_text", "tender_id")
            }
            values = dict(
                text_fields,
                href=result["href"],
                detail_url=resolve_link(F.col("base_url"), result["href"]),
            )
            return struct_of(**{name: values[name] for name in fields})

        return self._or_standard(lambda: F.transform("own_results", to_tender), default)

    def field_values(self, default: Column, fields: Sequence[str]) -> Column:
        """Override ``details.field_values``. If the stage omits ``tender_detail_url``, the page's URL is used."""

        def get_value(field: Column) -> Column:
            fallback = F.when(field == "tender_detail_url", F.col("url")).otherwise("")
            return F.coalesce(F.get("own_results", 0)[field], fallback)

        return self._or_standard(
            lambda: F.transform(nested_literal(fields), get_value), default
        )

    def _or_standard(
        self, build_custom: Callable[[], Column], default: Column
    ) -> Column:
        return (
            F.when(F.col("own_results").isNotNull(), build_custom()).otherwise(default)
            if self._stages
            else default
        )


def _build_udtf(stages: Mapping[tuple[str, str], Callable]) -> Callable[..., DataFrame]:
    result_keys = _RESULT_KEYS

    def validate_and_clean(results: Iterable[Mapping], kind: str) -> Iterator[dict]:
        for result in results:
            if unknown_keys := result.keys() - result_keys[kind]:
                raise KeyError(f"a {kind} stage cannot give {sorted(unknown_keys)}")
            text_fields = {
                key: str(value).strip()
                for key, value in result.items()
                if value is not None
            }
            # Replace lone surrogates, which would fail the whole batch when it is serialised back to the JVM.
            yield {
                key: text.encode(errors="replace").decode()
                for key, text in text_fields.items()
            }

    class ReadPage:
        def eval(self, source: str, kind: str, html: str) -> Iterator[tuple]:
            try:
                output = stages[source, kind](html)
                results, error = (
                    list(
                        validate_and_clean(
                            [output] if kind == "detail" else output, kind
                        )
                    ),
                    None,
                )
            except Exception as exc:
                results, error = [], f"{type(exc).__name__}: {exc}"
            yield results, error

    return F.udtf(
        ReadPage,
        returnType="own_results array<map<string, string>>, own_error string",
        useArrow=True,
    )
