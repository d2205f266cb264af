"""Parse detail pages: extract caption-value pairs, map them to fields using rules, and build a wide record.

A page's pairs stay in an array column on its row until the record is complete, so no shuffle is needed.

The default mode is backward compatible with the stored records, including their known defects. Strict mode
fixes four of them:

* a caption must contain a rule's key, and an exact match takes precedence, so that "Tender Fee Exemption
  Allowed" no longer overwrites the fee and a bare "Address" populates nothing;
* a section row that holds two pairs is no longer concatenated into one value;
* an amount is the value's first number, not all of its digits and dots;
* an empty value never overwrites an earlier one.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import Template, lookup_field_codes, template_setting
from bidloom.functions import outline
from bidloom.functions.arrays import (
    nested_literal,
    index_of,
    let,
    slice_array,
    struct_of,
)
from bidloom.functions.reuse import built_once
from bidloom.functions.text import is_blank
from bidloom.functions.values import digits_and_dots, first_number
from bidloom.schema import DETAIL_FIELDS

# Precomputed pair codes for rows with one pair, two pairs or a heading; see ``_find_caption_pairs``.
_COMMON_ROW_PATTERNS = {"cv": [1], "cvcv": [1, 5], "-": []}


def field_names(fields: Sequence[str] = DETAIL_FIELDS) -> Column:
    return nested_literal(tuple(fields))


def caption_pairs(templates: tuple[Template, ...], strict: bool = False) -> Column:
    """Return an outlined page's caption table pairs as an array of ``(caption, value_text, rule)`` in page order."""
    return F.transform(_find_caption_pairs(templates, strict), _read_pair)


def section_pairs(templates: tuple[Template, ...], strict: bool = False) -> Column:
    """Return an outlined page's named sections as an ordered array of ``(section_no, section_label, pairs)``."""
    return F.transform(
        _find_section_pairs(templates, strict, None),
        lambda section: section.withField(
            "pairs", F.transform(section["pairs"], _read_pair)
        ),
    )


def pairs_by_origin(templates: tuple[Template, ...], strict: bool = False) -> Column:
    """Return an outlined page's pairs as an array of ``(origin, pairs)``. An origin is "generic" or a section label."""
    generic = struct_of(origin=F.lit("generic"), pairs=caption_pairs(templates, strict))
    sections = F.transform(
        section_pairs(templates, strict),
        lambda section: struct_of(
            origin=section["section_label"], pairs=section["pairs"]
        ),
    )
    return F.concat(F.array(generic), sections)


def matching_rule(caption: Column, rulebook: Column, strict: bool = False) -> Column:
    """Return the rule matching a cleaned caption, or null. Most captions equal a key, which avoids a full rule scan."""

    def match_substring(text: Column) -> Column:
        """Match by substring. Keys longer than the caption are scanned only if a pre-check finds it within a key."""
        n_fitting = F.coalesce(
            F.get(rulebook["n_fitting"], F.length(text)), F.size(keys)
        )
        matches = F.filter(
            F.slice(keys, 1, n_fitting), lambda entry: text.contains(entry["key"])
        )
        if not strict:
            reverse_matches = F.filter(
                keys, lambda entry: entry["key"].contains(text) & entry["two_way"]
            )
            matches = F.concat(
                matches,
                F.when(
                    rulebook["two_way_text"].contains(text), reverse_matches
                ).otherwise(F.array()),
            )
        return F.get(rules, F.array_min(matches["place"]))

    def resolve_rule(text: Column) -> Column:
        exact_match_index = index_of(
            rulebook["keys" if strict else "unshadowed_keys"], text
        )
        return F.coalesce(F.get(rules, exact_match_index), match_substring(text))

    rules = rulebook["rules"]
    keys = rulebook["by_length"]
    return let(F.lower(caption), resolve_rule)


@built_once
def field_values(
    templates: tuple[Template, ...],
    strict: bool = False,
    fields: tuple[str, ...] = DETAIL_FIELDS,
) -> Column:
    """Return an outlined page's record as an array in the order of ``fields``. Other fields are not read.

    The page's URL is written first, then the caption pairs, then the sections. The last write to a field wins,
    so only that value is read.
    """
    to_amount = first_number if strict else digits_and_dots

    def parse_value(pair: Column) -> Column:
        return let(
            _value_text(pair),
            lambda text: F.when(pair["rule"]["is_amount"], to_amount(text)).otherwise(
                text
            ),
        )

    def join_field_codes(pairs: Column) -> Column:
        """Join the pairs' field codes into one string, since ``find_in_set`` is much faster than an array search."""
        return F.array_join(pairs["rule"]["field_code"], ",", "")

    def find_last_pair(
        reversed_pairs: Column, field_codes: Column, field_code: Column
    ) -> Column:
        return F.get(reversed_pairs, F.find_in_set(field_code, field_codes) - 1)

    def get_last_value(
        reversed_pairs: Column, field_codes: Column, field_code: Column
    ) -> Column:
        return let(
            find_last_pair(reversed_pairs, field_codes, field_code),
            lambda pair: F.when(pair.isNotNull(), parse_value(pair)),
        )

    def may_have_value(pair: Column) -> Column:
        """Check for content first, to avoid building empty values: a value repeats its nested cells at every level."""
        text = outline.cell_span_text(pair["first_cell"], pair["n_cells"])
        has_content = F.when(
            pair["rule"]["is_amount"], to_amount(text) != ""
        ).otherwise(~is_blank(text))
        return F.when(pair["n_cells"] > 1, has_content).otherwise(True)

    def get_last_non_empty(
        reversed_pairs: Column, field_codes: Column, field_code: Column
    ) -> Column:
        """Return the field's last non-empty value. Earlier pairs are scanned only if the last write is empty."""

        def keep_first_non_empty(acc: Column, pair: Column) -> Column:
            value = F.when(may_have_value(pair), parse_value(pair))
            return F.when(acc != "", acc).when(
                pair["rule"]["field_code"] == field_code, value
            )

        fallback = F.aggregate(
            reversed_pairs,
            F.lit(None).cast("string"),
            keep_first_non_empty,
            lambda acc: F.when(acc != "", acc),
        )

        def get_value_or_fallback(pair: Column) -> Column:
            value = F.when(may_have_value(pair), parse_value(pair))
            return F.when(
                pair.isNotNull(),
                F.coalesce(let(value, lambda text: F.when(text != "", text)), fallback),
            )

        return let(
            find_last_pair(reversed_pairs, field_codes, field_code),
            get_value_or_fallback,
        )

    def build_record(reversed_pairs: Column, field_codes: Column) -> Column:
        def resolve_field(name: Column, field_code: Column) -> Column:
            default = F.when(name == "tender_detail_url", F.col("url")).otherwise("")
            return F.coalesce(
                (get_last_non_empty if strict else get_last_value)(
                    reversed_pairs, field_codes, field_code
                ),
                default,
            )

        return F.zip_with(
            field_names(fields), lookup_field_codes(templates, fields), resolve_field
        )

    sections = _find_section_pairs(templates, strict, fields)
    pairs = F.concat(
        _find_caption_pairs(templates, strict, repeats=False),
        F.flatten(sections["pairs"]),
    )
    return let(
        F.reverse(pairs),
        lambda reversed_pairs: let(
            join_field_codes(reversed_pairs),
            lambda field_codes: build_record(reversed_pairs, field_codes),
        ),
    )


def find_conflicting_fields(templates: tuple[Template, ...]) -> Column:
    """Return an outlined page's fields written by multiple pairs, as an array of ``(field_name, n_writes, value)``."""

    def count_writes(written_fields: Column) -> Column:
        return F.zip_with(
            field_names(),
            field_values(templates),
            lambda field, value: struct_of(
                field_name=field,
                n_writes=F.size(written_fields)
                - F.size(F.array_remove(written_fields, field)),
                value=value,
            ),
        )

    write_counts = let(
        F.flatten(pairs_by_origin(templates)["pairs"])["rule"]["field_name"],
        count_writes,
    )
    return F.filter(write_counts, lambda field: field["n_writes"] > 1)


def expand_field_values(
    pages: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Replace the ``field_values`` column with one column per field."""
    columns = (
        f"field_values[{position}] AS {name}" for position, name in enumerate(fields)
    )
    return pages.selectExpr("* EXCEPT (field_values)", *columns)


def explode_pairs(pages: DataFrame) -> DataFrame:
    """Explode ``pairs`` into rows with ``pair_no``, ``caption``, ``value_text`` and the rule's priority and field."""
    other_columns = [column for column in pages.columns if column != "pairs"]
    return pages.select(
        *other_columns, F.posexplode("pairs").alias("pair_no", "pair")
    ).select(
        *other_columns,
        "pair_no",
        "pair.caption",
        "pair.value_text",
        "pair.rule.priority",
        "pair.rule.field_name",
    )


@built_once
def _find_caption_pairs(
    templates: tuple[Template, ...], strict: bool, repeats: bool = True
) -> Column:
    """Pair up the cells in every row of the caption tables.

    A cell may be a caption (c), a value (v) or both (b), and a cell consumed as a value cannot start a pair.
    Encoding a row's cells as a string of these tags lets one left-to-right regex replacement mark the pairs (P).

    With nested tables, a row is visited once per enclosing table, and a pair once per enclosing row. If ``repeats``
    is false, both are deduplicated to their last occurrence, which avoids cubic work on deeply nested pages.
    Deduplicated pairs are only used to populate a record, so they have no ``caption``.
    """
    get_setting = partial(template_setting, templates)

    def maybe_deduplicate(values: Column) -> Column:
        return values if repeats else F.reverse(F.array_distinct(F.reverse(values)))

    def get_row_numbers(table: Column) -> Column:
        return F.transform(
            F.array_repeat(table["first_row"], table["n_rows"]),
            lambda first_row, i: first_row + i,
        )

    def classify_cell(cell: Column) -> Column:
        is_caption, is_value = (
            outline.has_class(cell, get_setting(name))
            for name in ("caption_class", "value_class")
        )
        return (
            F.when(is_caption, F.when(is_value, "b").otherwise("c"))
            .when(is_value, "v")
            .otherwise("-")
        )

    def get_cell_tag(classes: Column) -> Column:
        """Return a cell's tag. Most cells have just one of the two classes or none; these cases are constant-folded."""
        fast_path = F.when(classes.isNull(), "-")
        for class_name in map(get_setting, ("caption_class", "value_class")):
            fast_path = fast_path.when(
                classes == class_name, classify_cell(struct_of(classes=class_name))
            )
        return fast_path.otherwise(classify_cell(struct_of(classes=classes)))

    def encode_pair(role: Column, position: Column) -> Column:
        """Encode a pair as twice the caption's position, plus one if a value follows."""
        return F.when(
            role.isin("P", "c", "b"), 2 * position + (role == "P").cast("int")
        )

    def encode_pattern(row_pattern: Column) -> Column:
        roles = F.split(F.regexp_replace(row_pattern, "[cb][vb]", "P-"), "")
        precomputed = nested_literal(_COMMON_ROW_PATTERNS, "map<string, array<int>>")[
            row_pattern
        ]
        return F.coalesce(precomputed, F.array_compact(F.transform(roles, encode_pair)))

    def encode_row(row: Column, cell_tags: Column) -> Column:
        """Return a row's pair codes. ``cell_tags`` is binary, as a string would be rescanned from the start per row."""
        row_pattern = F.substring(
            cell_tags, row["first_cell"] + 1, row["n_cells"]
        ).cast("string")
        return F.transform(
            encode_pattern(row_pattern), lambda code: code + 2 * row["first_cell"]
        )

    def build_pairs(cell_tags: Column) -> Column:
        codes = maybe_deduplicate(
            F.flatten(
                F.transform(
                    row_numbers,
                    lambda row_no: encode_row(F.col("rows")[row_no], cell_tags),
                )
            )
        )
        find_pair = _find_pair if repeats else _find_target_pair
        return F.transform(
            codes,
            lambda code: find_pair(
                F.shiftright(code, 1), code % 2, get_setting("rulebook"), strict
            ),
        )

    tables = F.filter(
        "tables", lambda table: outline.has_class(table, get_setting("table_class"))
    )
    row_numbers = maybe_deduplicate(F.flatten(F.transform(tables, get_row_numbers)))
    return let(
        F.array_join(F.transform(F.col("cells")["classes"], get_cell_tag), "").cast(
            "binary"
        ),
        build_pairs,
    )


@built_once
def _find_section_pairs(
    templates: tuple[Template, ...], strict: bool, fields: tuple[str, ...] | None
) -> Column:
    """Return sections with their pairs. Given ``fields``, keep only sections that populate any and omit ``caption``."""
    get_setting = partial(template_setting, templates)
    find_pair = _find_pair if fields is None else _find_target_pair

    def count_value_cells(row: Column) -> Column:
        if not strict:
            return row["n_cells"] - 1
        remaining_cells = slice_array(
            F.col("cells"), row["first_cell"] + 1, row["n_cells"] - 1
        )
        is_caption = F.transform(
            remaining_cells,
            lambda cell: outline.has_class(cell, get_setting("caption_class")),
        )
        return index_of(F.array_append(is_caption, True), F.lit(True))

    def parse_section(section: Column) -> Column:
        rows = let(
            outline.find_enclosing_table(section["section_label"]), outline.rows_of
        )
        pairs = F.transform(
            F.filter(rows, lambda row: row["n_cells"] >= 2),
            lambda row: find_pair(
                row["first_cell"], count_value_cells(row), section["rulebook"]
            ),
        )
        return struct_of(
            section_no=section["section_no"],
            section_label=section["section_label"],
            pairs=F.coalesce(pairs, F.array()),
        )

    def has_requested_field(section: Column) -> Column:
        return F.arrays_overlap(
            section["rulebook"]["rules"]["field_name"], field_names(fields)
        )

    return F.transform(
        (
            F.filter(get_setting("sections"), has_requested_field)
            if fields
            else get_setting("sections")
        ),
        parse_section,
    )


def _find_pair(
    caption_at: Column, n_value_cells: Column, rulebook: Column, strict: bool = False
) -> Column:
    """Return a caption, its rule and the span of value cells that follow it. The value is read only when needed."""
    return let(
        outline.cleaned_text(caption_at),
        lambda caption: struct_of(
            caption=caption,
            rule=matching_rule(caption, rulebook, strict),
            first_cell=caption_at + 1,
            n_cells=n_value_cells,
        ),
    )


def _find_target_pair(
    caption_at: Column, n_value_cells: Column, rulebook: Column, strict: bool = False
) -> Column:
    """Like ``_find_pair``, but omit the caption and keep only the rule's ``target``.

    Most raw captions already equal a key, so they need no cleaning.
    """
    exact_match = rulebook["first_equal" if strict else "first_matching"][
        F.lower(outline.cell_text_at(caption_at))
    ]
    rule = F.coalesce(
        exact_match,
        matching_rule(outline.cleaned_text(caption_at), rulebook, strict)["target"],
    )
    return struct_of(rule=rule, first_cell=caption_at + 1, n_cells=n_value_cells)


def _value_text(pair: Column) -> Column:
    return outline.cleaned_text(pair["first_cell"], pair["n_cells"])


def _read_pair(pair: Column) -> Column:
    return struct_of(
        caption=pair["caption"], value_text=_value_text(pair), rule=pair["rule"]
    )
