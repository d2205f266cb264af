"""Read input tables from a folder using their declared schemas."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from bidloom.catalog import (
    FEED_TEMPLATE_NAME,
    STANDARD_TEMPLATE_NAME,
    Portal,
    CaptionRule,
    Section,
    CustomParsers,
    Template,
)
from bidloom.schema import FIELDS, TABLE_SCHEMAS
from bidloom.sources.folders import Folder
from bidloom.sources.screening import ParquetFiles

# Portals, layouts and rules are embedded in the query plan as literals, so their number must be bounded.
MAX_SETTINGS_ROWS_SETTING = "spark.bidloom.maxSettingsRows"
DEFAULT_MAX_SETTINGS_ROWS = 10_000


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``LIMIT 0`` lets the optimiser prune joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


class Tables:
    """A folder with a ``<name>.parquet`` file or directory for the tables in ``schema.TABLE_SCHEMAS``.

    ``stages`` maps portal names to custom page parsers, which cannot be stored in the catalogue table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stages: Mapping[str, CustomParsers] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self._stages = stages or {}
        self._loaded: dict[str, list[Row]] = {}
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no folder of tables at {data_dir}")

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def files(self, name: str) -> ParquetFiles:
        return ParquetFiles(self.spark, [self.location(name).path], TABLE_SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        return self.files(name).read()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist. A corrupt table still fails."""
        return (
            self.read(name)
            if self.location(name).exists()
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )

    @cached_property
    def portals(self) -> tuple[Portal, ...]:
        """All portals in the catalogue. A null ``enabled`` flag is treated as enabled."""
        rows = self._settings("sources")
        if unknown_portals := self._stages.keys() - {row.source for row in rows}:
            raise ValueError(
                f"there are stages for portals that the catalogue lacks: {sorted(unknown_portals)}"
            )
        return tuple(
            Portal(
                source,
                base_url,
                template,
                enabled is not False,
                self._stages.get(source, CustomParsers()),
            )
            for source, base_url, template, enabled in rows
        )

    def enabled_portals(self, template: str | None = None) -> tuple[Portal, ...]:
        return tuple(
            portal
            for portal in self.portals
            if portal.enabled and template in (None, portal.template)
        )

    def custom_template_names(self) -> set[str]:
        return {portal.template for portal in self.portals} - {
            STANDARD_TEMPLATE_NAME,
            FEED_TEMPLATE_NAME,
        }

    def templates(self, names: Collection[str]) -> tuple[Template, ...]:
        """Load the HTML templates among ``names`` with their rules. The standard template's markers are built in."""
        layouts = (
            [{"template": STANDARD_TEMPLATE_NAME}]
            if STANDARD_TEMPLATE_NAME in names
            else []
        )
        if (
            custom_names := set(names) - {STANDARD_TEMPLATE_NAME, FEED_TEMPLATE_NAME}
        ) and self.location("page_layouts").exists():
            layouts += [
                row.asDict()
                for row in self._settings("page_layouts")
                if row.template in custom_names
            ]
        return tuple(
            Template(**layout, **self._rules_of(layout["template"]))
            for layout in layouts
        )

    def headers(self) -> dict[str, str]:
        """Map each field name to its worksheet header, in worksheet order."""
        headers = {
            row.field_name: row.header_text for row in self._settings("record_fields")
        }
        if set(headers) != set(FIELDS):
            raise ValueError(
                f"record_fields and the tender record differ in {sorted(set(headers) ^ set(FIELDS))}"
            )
        return headers

    def _rules_of(self, template: str) -> dict[str, tuple]:
        """Return a template's ``caption_rules`` sorted by priority and its ``sections`` sorted by number and label."""
        caption_rules = tuple(
            CaptionRule(
                row.priority, row.match_key, row.field_name, row.is_amount, row.two_way
            )
            for row in self._settings("caption_rules")
            if row.template == template
        )
        rules_by_section = defaultdict(list)
        for row in self._settings("section_rules"):
            if row.template == template:
                rule = CaptionRule(
                    row.priority, row.match_key.lower(), row.field_name, row.is_amount
                )
                rules_by_section[row.section_no, row.section_label].append(rule)
        sections = tuple(
            Section(*section, tuple(rules_by_section[section]))
            for section in sorted(rules_by_section)
        )
        return {"caption_rules": caption_rules, "sections": sections}

    def _settings(self, name: str) -> list[Row]:
        """Collect a settings table, sorted by its first column. The result is cached after the first read."""
        if name not in self._loaded:
            limit = int(
                self.spark.conf.get(
                    MAX_SETTINGS_ROWS_SETTING, str(DEFAULT_MAX_SETTINGS_ROWS)
                )
            )
            rows = self.read(name).take(limit + 1)
            if len(rows) > limit:
                raise ValueError(
                    f"{name} may have at most {limit} rows, unless {MAX_SETTINGS_ROWS_SETTING} is raised"
                )
            self._loaded[name] = sorted(rows, key=lambda row: row[0])
        return self._loaded[name]
