"""Tests that evaluate the models on held-out rows and synthetic ground truth."""

from math import isfinite, log
from statistics import mean, median

import pytest

from bidloom.learning import categories
from bidloom.plans import insights, models
from tests.support.build import caption_table
from tests.support.compare import collect_sorted_values
from tests.support.plain import Row, group_by


def held_out(rows):
    return [row for row in rows if row.split == "test"]


def test_category_classifier_is_accurate_and_deterministic(spark, sample_dir, model_of):
    rows = sorted(models.category_classifier(spark, sample_dir).collect())
    assert (
        len(rows) == len(model_of(sample_dir).store_dedup)
        and len(held_out(rows)) >= 300
    )
    assert mean(row.predicted == row.label for row in held_out(rows)) >= 0.8
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert sorted(models.category_classifier(spark, sample_dir).collect()) == rows


def test_category_classifier_handles_thousands_of_small_classes(spark):
    records_df = spark.range(25_000).selectExpr(
        "id AS row_id",
        "'P' AS source_website",
        "string(id) AS tender_id",
        "concat('Kind ', id div 5) AS product_category",
        "concat('Supply of thing', id div 5) AS title",
        "concat('in town', id % 7) AS work_description",
        "'Goods' AS tender_category",
    )
    test_df = categories.predict_categories(records_df).filter("split = 'test'")
    assert test_df.filter("predicted = label").count() == 5_000


def test_value_estimator_beats_median_baseline_and_is_deterministic(spark, sample_dir):
    rows = sorted(models.value_estimator(spark, sample_dir).collect())
    median_log_value = median(log(row.actual) for row in rows if row.split == "train")
    errors = sorted(abs(log(row.estimate) - log(row.actual)) for row in held_out(rows))
    baseline_errors = sorted(
        abs(median_log_value - log(row.actual)) for row in held_out(rows)
    )
    for rank in (len(errors) // 2, len(errors) * 9 // 10):
        assert errors[rank] <= baseline_errors[rank] / 2
    assert sorted(models.value_estimator(spark, sample_dir).collect()) == rows


def test_block_page_classifier_beats_keyword_baseline(spark, sample_dir, model_of):
    keyword_flags = {
        page.capture_id: page.is_challenge
        for page in model_of(sample_dir).challenge_pages
        if (page.html or "").strip()
    }
    rows = models.block_page_classifier(spark, sample_dir).collect()
    assert sorted(row.capture_id for row in rows) == sorted(keyword_flags)
    n_errors = sum(row.predicted != row.label for row in held_out(rows))
    assert (
        n_errors
        <= sum(keyword_flags[row.capture_id] != row.label for row in held_out(rows)) / 2
    )


def test_models_return_valid_predictions_for_every_record(spark, data_dir, model):
    estimates = collect_sorted_values(
        models.value_estimator(spark, data_dir), "estimate"
    )
    assert len(estimates) == len(model.store_dedup) and all(
        value > 0 and isfinite(value) for value in estimates
    )
    rows = models.category_classifier(spark, data_dir).collect()
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }


@pytest.mark.parametrize(
    ("labelled_id", "is_learnt"), [(5, False), (6, True)], ids=["held-out", "training"]
)
def test_single_label_is_learnt_only_from_training_split(
    spark, site, tmp_path, labelled_id, is_learnt
):
    site.stored("empty")
    site.stored("labelled", product_category="Roads", tender_value_rs="1000")
    site.tables["tenders"][1]["row_id"] = labelled_id
    site.capture("detail", "", "<p>")["capture_id"] = labelled_id
    site.tables["page_labels"].append({"capture_id": labelled_id, "is_blocked": True})
    data_dir = site.write(tmp_path)
    assert (
        collect_sorted_values(models.category_classifier(spark, data_dir), "predicted")
        == ["Roads" if is_learnt else None] * 2
    )
    assert (
        collect_sorted_values(models.value_estimator(spark, data_dir), "estimate")
        == [pytest.approx(1000, rel=0.01) if is_learnt else None] * 2
    )
    assert collect_sorted_values(
        models.block_page_classifier(spark, data_dir), "score"
    ) == [float(is_learnt)]


def test_rule_suggestions_map_renamed_caption_to_its_field(spark, site, tmp_path):
    for i in range(12):
        emd_caption = "EMD Amount in ₹" if i < 8 else "Bid Security in ₹"
        pairs = [
            ("Tender Type", "Open"),
            (emd_caption, f"{i},000"),
            ("Location", "Town"),
            ("Payment Mode", "Online"),
        ]
        site.capture("detail", f"?{i}", caption_table(*pairs))
    suggestions_df = models.caption_rule_suggestions(spark, site.write(tmp_path))
    assert collect_sorted_values(suggestions_df, "match_key", "recommended") == [
        ("bid security in ₹", True),
        ("payment mode", False),
    ]
    assert collect_sorted_values(
        suggestions_df.filter("recommended"), "field_name", "is_amount"
    ) == [("emd_amount_rs", True)]


def test_discovered_templates_match_catalogue(spark, sample_dir, model_of):
    templates = {
        portal.source: portal.template
        for portal in model_of(sample_dir).table("sources")
    }
    assignments = {
        pair
        for pair in collect_sorted_values(
            models.layout_discovery(spark, sample_dir), "source", "template_of"
        )
        if pair[0] in templates
    }
    assert all(
        templates[source] == templates[representative]
        for source, representative in assignments
    )
    assert (
        len({representative for _, representative in assignments})
        == len({templates[source] for source, _ in assignments})
        == 2
    )


def test_buyer_matching_merges_name_variants_but_not_distinct_buyers(
    spark, site, tmp_path
):
    canonical_name = "Velmora Irrigation & Works Department"
    expected = {
        canonical_name: (canonical_name, "exact"),
        "VELMORA  IRRIGATION & WORKS DEPARTMENT.": (canonical_name, "spelling"),
        "Velmora Irrigation and Works Dept.": (canonical_name, "abbreviation"),
        "Velmroa Irrigation & Works Dept": (canonical_name, "typo"),
        "Velmira Irrigation & Works Department": (
            "Velmira Irrigation & Works Department",
            "exact",
        ),
        "Canal Division 1": ("Canal Division 1", "exact"),
        "Canal Division 2": ("Canal Division 2", "exact"),
    }
    for i, name in enumerate([canonical_name, *expected]):
        site.stored(
            str(i),
            "PQ"[i % 2],
            organisation=name,
            organization_chain=name if "Velmira" in name else "",
        )
    matches = insights.buyer_matching(spark, site.write(tmp_path)).collect()
    assert {
        row.organisation: (row.buyer_name, row.match_kind) for row in matches
    } == expected
    assert {
        (row.buyer_id, row.buyer_tenders, row.buyer_portals)
        for row in matches
        if row.buyer_name == canonical_name
    } == {(1, 5, 2)}


def test_buyer_matching_agrees_with_held_out_organisation_chains(
    spark, sample_dir, model_of, site, tmp_path
):
    tenders = [
        row
        for row in model_of(sample_dir).store_dedup
        if "||" in row.organization_chain and row.organisation.strip()
    ]
    site.tables["tenders"] = [row(organization_chain="") for row in tenders]
    buyer_id_by_org = dict(
        collect_sorted_values(
            insights.buyer_matching(spark, site.write(tmp_path)),
            "organisation",
            "buyer_id",
        )
    )
    pairs = [
        Row(
            buyer=buyer_id_by_org[row.organisation],
            head=row.organization_chain.split("||")[0].strip(),
        )
        for row in tenders
    ]
    for key_col, value_col in (("buyer", "head"), ("head", "buyer")):
        assert (
            mean(
                len({pair[value_col] for pair in group}) == 1
                for group in group_by(pairs, key_col).values()
            )
            >= 0.98
        )
