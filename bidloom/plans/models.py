"""Machine learning queries. Each trains on the input tables at call time and returns results for all rows."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.learning import (
    block_pages,
    categories,
    estimates,
    layouts,
    rule_suggestions,
)
from bidloom.operators import details
from bidloom.plans.crawl import Crawl
from bidloom.sources.scratch import materialise
from bidloom.sources.store import stored_records, typed_records
from bidloom.sources.tables import Tables


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product category for every stored tender, training on the text of the labelled ones."""
    return categories.predict_categories(stored_records(Tables(spark, data_dir)))


def value_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of every stored tender from its deposit, fee, duration, category and buyer."""
    return estimates.estimate_values(typed_records(Tables(spark, data_dir)))


def block_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each successful page load is to be a challenge, rate-limit or expired-session page."""
    tables = Tables(spark, data_dir)
    return block_pages.score_pages(tables.read("captures"), tables.read("page_labels"))


def caption_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely target field for each unmapped caption on the standard portals."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    pairs = rule_suggestions.flatten_pairs_with_context(
        details.pairs_by_origin(crawl.templates, strict=True)
    )
    detail_pairs = crawl.extract(["detail"], pairs=pairs).select("source", "pairs")
    return rule_suggestions.suggest_rules(materialise(detail_pairs, "pairs"))


def layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster page layouts to find those each captured portal uses, and which portals could share a template."""
    return layouts.cluster_layouts(
        layouts.add_layout_markers(Tables(spark, data_dir).read("captures"))
    )
