"""Portal definitions and the templates that describe their page layouts.

A portal with a known layout needs only a ``Portal``. A new HTML layout needs a ``Template``: a few
markers and two ordered lists of rules. Both are configuration and are embedded in the query plan as literals.
A portal that deviates from its layout on one page type can override just that parser with ``CustomParsers``.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.arrays import nested_literal

STANDARD_TEMPLATE_NAME = "standard"
FEED_TEMPLATE_NAME = "feed"

# Appended to a standard portal's base URL to get its organisation directory.
DIRECTORY_QUERY = "?page=FrontEndTendersByOrganisation&service=page"


@dataclass(frozen=True)
class CustomParsers:
    """Portal-specific parsers that each take a page's raw HTML. Page types without one fall back to the template.

    ``directory`` yields one mapping per organisation, with ``org_name``, ``tender_count`` and the ``href`` of its
    listing. ``listing`` yields one mapping per row, with ``tender_id``, the ``href`` of its detail page, and optionally
    ``title``, ``published_text`` and ``closing_text``. ``detail`` returns a mapping of record fields to values. Any
    value may be missing. Values are trimmed, and links are resolved against the portal's base URL. An error in
    ``detail`` fails that tender, an error in ``listing`` that organisation, and an error in ``directory`` the portal.
    """

    directory: Callable[[str], Iterable[Mapping[str, str | None]]] | None = None
    listing: Callable[[str], Iterable[Mapping[str, str | None]]] | None = None
    detail: Callable[[str], Mapping[str, str | None]] | None = None


@dataclass(frozen=True)
class Portal:
    source: str
    base_url: str
    template: str = STANDARD_TEMPLATE_NAME
    enabled: bool = True
    stages: CustomParsers = CustomParsers()


@dataclass(frozen=True)
class CaptionRule:
    """Maps captions containing ``match_key`` to a field. With ``two_way``, substrings of the key also match."""

    priority: int
    match_key: str
    field_name: str
    is_amount: bool = False
    two_way: bool = False

    def matches(self, caption: str) -> bool:
        return self.match_key in caption or (self.two_way and caption in self.match_key)


@dataclass(frozen=True)
class Section:
    """The HTML table enclosing the first occurrence of ``section_label``, and the rules for its rows."""

    section_no: int
    section_label: str
    rules: tuple[CaptionRule, ...]


@dataclass(frozen=True)
class Template:
    """Configuration for one HTML layout. Rules and sections are evaluated in the order given.

    The defaults are the markers of the standard layout, which most portals share.
    """

    template: str = STANDARD_TEMPLATE_NAME
    row_marker: str = "informal"
    directory_cells: int = 3
    name_cell: int = 1
    count_cell: int = 2
    listing_cells: int = 6
    title_cell: int = 4
    link_marker: str = "service=direct"
    next_word: str = "next"
    table_class: str = "tablebg"
    caption_class: str = "td_caption"
    value_class: str = "td_field"
    caption_rules: tuple[CaptionRule, ...] = ()
    sections: tuple[Section, ...] = ()

    def markers(self) -> dict[str, str | int]:
        """Return all settings except the rules and sections, i.e. the template's row in ``page_layouts``."""
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, tuple)
        }


_TARGET_TYPE = "struct<field_code string, is_amount boolean>"
_RULE_TYPE = f"""struct<priority bigint, match_key string, field_name string, is_amount boolean, two_way boolean,
    target {_TARGET_TYPE}>"""
_RULE_SET_TYPE = f"""struct<rules array<{_RULE_TYPE}>, keys array<string>, unshadowed_keys array<string>,
    by_length array<struct<key string, place int, two_way boolean>>, n_fitting array<int>, two_way_text string,
    first_equal map<string, {_TARGET_TYPE}>, first_matching map<string, {_TARGET_TYPE}>>"""
_SETTING_TYPES = {
    "rulebook": _RULE_SET_TYPE,
    "sections": f"array<struct<section_no int, section_label string, rulebook {_RULE_SET_TYPE}>>",
    **{
        name: "int" if isinstance(value, int) else "string"
        for name, value in Template().markers().items()
    },
}


def create_portals_df(spark: SparkSession, portals: Sequence[Portal]) -> DataFrame:
    """Create a DataFrame with one row per portal and a single ``source`` column."""
    return spark.range(1, numPartitions=1).select(
        F.explode(nested_literal([p.source for p in portals])).alias("source")
    )


def is_source_in(portals: Sequence[Portal]) -> Column:
    """Check whether the ``source`` column is one of the portals. Unlike a join, this is pushed down to the file scan."""
    return F.col("source").isin([portal.source for portal in portals])


def lookup_portal_setting(
    portals: Sequence[Portal], setting: str, source: str = "source"
) -> Column:
    """Look up the ``base_url`` or ``template`` of the portal named in the ``source`` column."""
    settings = {portal.source: getattr(portal, setting) for portal in portals}
    return nested_literal(settings, "map<string, string>")[F.col(source)]


def template_setting(templates: Sequence[Template], setting: str) -> Column:
    """Look up a marker, the ``rulebook`` or the ``sections`` of the template named in the ``template`` column.

    This lets one expression handle all layouts. With a single layout, the lookup is constant-folded.
    """
    return _lookup_by_template(
        templates,
        lambda template: _template_to_dict(template)[setting],
        _SETTING_TYPES[setting],
    )


def lookup_field_codes(templates: Sequence[Template], fields: Sequence[str]) -> Column:
    """Look up the short codes that a rule's ``target`` uses for these fields, with "-" for fields no rule populates."""
    return _lookup_by_template(
        templates,
        lambda tmpl: [_codes(tmpl).get(field, "-") for field in fields],
        "array<string>",
    )


def _lookup_by_template(
    templates: Sequence[Template],
    get_value: Callable[[Template], object],
    data_type: str,
) -> Column:
    values_by_name = {template.template: get_value(template) for template in templates}
    name = F.lit(templates[0].template) if len(templates) == 1 else F.col("template")
    return nested_literal(values_by_name, f"map<string, {data_type}>")[name]


@cache
def _codes(template: Template) -> dict[str, str]:
    rules = [
        *template.caption_rules,
        *(rule for section in template.sections for rule in section.rules),
    ]
    return {
        name: str(index)
        for index, name in enumerate(dict.fromkeys(rule.field_name for rule in rules))
    }


@cache
def _template_to_dict(template: Template) -> dict:
    build_rules = partial(_build_rule_set, codes=_codes(template))
    sections = [
        {
            "section_no": section.section_no,
            "section_label": section.section_label,
            "rulebook": build_rules(section.rules),
        }
        for section in template.sections
    ]
    return template.markers() | {
        "rulebook": build_rules(template.caption_rules),
        "sections": sections,
    }


def _build_rule_set(rules: Sequence[CaptionRule], codes: Mapping[str, str]) -> dict:
    """Bundle the rules with lookup indexes on their keys. A key is shadowed if an earlier rule matches it as a caption.

    A rule's ``target`` holds everything needed to populate a record. ``first_equal`` and ``first_matching`` return the
    target for a caption that equals a key, and contain only keys that text cleaning leaves unchanged. Only the first
    ``n_fitting[n]`` keys of ``by_length`` are short enough to occur in a caption of n characters. A caption can be a
    substring of a two-way key only if it is a substring of ``two_way_text``.
    """

    def build_target(rule: CaptionRule) -> dict:
        return {"field_code": codes[rule.field_name], "is_amount": rule.is_amount}

    keys = [rule.match_key for rule in rules]
    unshadowed_keys = [
        None if any(rule.matches(key) for rule in rules[:index]) else key
        for index, key in enumerate(keys)
    ]
    clean_keys = [
        key for key in keys if key == " ".join(key.split()) and not key.endswith(":")
    ]
    key_entries = [
        {"key": rule.match_key, "place": index, "two_way": rule.two_way}
        for index, rule in enumerate(rules)
    ]
    key_lengths = sorted(map(len, keys))
    return {
        "rules": [asdict(rule) | {"target": build_target(rule)} for rule in rules],
        "keys": keys,
        "unshadowed_keys": unshadowed_keys,
        "by_length": sorted(key_entries, key=lambda entry: len(entry["key"])),
        "n_fitting": [
            bisect_right(key_lengths, length)
            for length in range(max(key_lengths, default=0))
        ],
        "two_way_text": "\n".join(rule.match_key for rule in rules if rule.two_way),
        "first_equal": {
            key: build_target(rules[keys.index(key)]) for key in clean_keys
        },
        "first_matching": {
            key: build_target(next(rule for rule in rules if rule.matches(key)))
            for key in clean_keys
        },
    }
