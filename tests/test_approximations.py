"""Compare sketches, the ID Bloom filter and the similarity search against exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from bidloom.analytics import id_filter, profiles
from bidloom.plans import insights
from bidloom.plans.job import Workspace
from bidloom.plans.sql import build_statement
from bidloom.schema import FIELDS
from bidloom.sources.tables import Tables
from tests.support.compare import run_sql, collect_sorted_values
from tests.support.model import Model
from tests.support.plain import group_by, strip


def test_profile_is_exact_except_for_distinct_counts(spark, data_dir, model):
    tenders = model.table("tenders")
    profile = insights.store_profile(spark, data_dir).collect()
    assert len(profile) == len(FIELDS) * (
        len({strip(row.source_website) for row in tenders}) + 1
    )
    for stats in profile:
        values = [
            strip(row[stats.field_name])
            for row in tenders
            if stats.source in (None, strip(row.source_website))
        ]
        n_distinct = len(set(values) - {""})
        assert (stats.n_rows, stats.n_blank, stats.max_chars) == (
            len(values),
            values.count(""),
            max(map(len, values)),
        )
        assert stats.approx_distinct == (
            pytest.approx(n_distinct, rel=0.05, abs=2) if n_distinct else 0
        )


def assert_quantiles(stats, sorted_values):
    assert stats.n_tenders == len(sorted_values)
    for name, quantile in profiles.QUANTILES.items():
        min_rank = bisect_left(sorted_values, stats[name]) + 1
        max_rank = bisect_right(sorted_values, stats[name])
        tolerance = 0.005 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_quantiles_are_stored_values_within_rank_tolerance(spark, data_dir):
    rows_with_value = [
        row
        for row in run_sql(build_statement("typed_tenders"), data_dir)
        if row["tender_value_rs"]
    ]
    quantile_rows = insights.value_quantiles(spark, data_dir).collect()
    assert (
        len(quantile_rows)
        == len({row["product_category"].strip() for row in rows_with_value}) + 1
    )
    for stats in quantile_rows:
        group = (
            row
            for row in rows_with_value
            if stats.product_category in (None, row["product_category"].strip())
        )
        assert_quantiles(stats, sorted(row["tender_value_rs"] for row in group))


def test_quantiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    amounts_df = spark.range(1, 300_001).selectExpr(
        "'x' AS product_category", "cast(id * id AS decimal(18,2)) AS tender_value_rs"
    )
    for stats in profiles.compute_value_quantiles(amounts_df).collect():
        assert_quantiles(stats, [n * n for n in range(1, 300_001)])


def test_bloom_filter_checks_every_listed_id(spark, data_dir, model):
    results = {
        (source, tender): maybe_known
        for source, tender, maybe_known in insights.known_id_filter(
            spark, data_dir
        ).collect()
    }
    assert set(results) == {
        row.pick("source tender_id") for row in model.listing_rows if row.tender_id
    }
    assert all(results[key] for key in model.known & set(results))
    assert sum(results[key] for key in set(results) - model.known) <= 5


def test_published_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, site, tmp_path
):
    for index in range(30_000):
        site.stored(f"T{index}")
    site.stored("T-1", source="Q")
    workspace = Workspace(
        spark, tmp_path / "output", Tables(spark, site.write(tmp_path / "input"))
    )
    probe_df = spark.range(60_000).selectExpr(
        "id", "explode(array('P', 'Q', 'R')) AS source", "concat('T', id) AS tender_id"
    )
    results_df = id_filter.probe_bloom_filter(
        probe_df, insights.publish_id_filter(workspace)
    )
    is_stored = ((F.col("source") == "P") & (F.col("id") < 30_000)).alias("is_stored")
    positive_rates = dict(
        results_df.groupBy(is_stored)
        .agg(F.avg(F.col("maybe_known").cast("int")))
        .collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.002
    assert (
        sum(file.stat().st_size for file in (tmp_path / "output").rglob("*.parquet"))
        < 4 * 30_000
    )


def assert_all_refloats_found(spark, data_dir, model):
    def tokenise(title):
        return {word.lower() for word in regex.findall(r"[\pL\pM\p{Nd}]+", title)}

    tokenised_rows = (
        row(organisation=row.organisation.strip(), words=tokenise(row.title))
        for row in model.store_dedup
    )
    eligible_rows = (
        row for row in tokenised_rows if row.organisation and len(row.words) >= 4
    )
    jaccard_by_pair = {}
    for (source, _), rows in group_by(
        eligible_rows, "source_website organisation"
    ).items():
        for earlier, later in combinations(rows, 2):
            n_intersection = len(later.words & earlier.words)
            n_union = len(later.words | earlier.words)
            if 5 * n_intersection >= 4 * n_union:
                jaccard_by_pair[source, later.tender_id, earlier.tender_id] = (
                    n_intersection / n_union
                )
    actual = collect_sorted_values(
        insights.refloated_tenders(spark, data_dir),
        "source_website",
        "tender_id",
        "earlier_id",
        "similarity",
    )
    assert sorted(row[:2] for row in actual) == sorted(
        {pair[:2] for pair in jaccard_by_pair}
    )
    assert all(jaccard_by_pair[row[:3]] == row[3] for row in actual)


def test_refloat_search_is_exact(spark, data_dir, model):
    assert_all_refloats_found(spark, data_dir, model)


def test_refloat_search_is_exact_across_title_lengths(spark, site, tmp_path):
    rng = Random(3)
    for length in range(4, 45):
        for index in range(12):
            words = [f"w{word}" for word in range(length) if rng.random() < 0.85]
            site.stored(
                f"{length}-{index}",
                organisation=f"Buyer {length // 2}",
                title=" ".join(words),
            )
    data_dir = site.write(tmp_path)
    assert_all_refloats_found(spark, data_dir, Model(data_dir))
