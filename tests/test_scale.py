"""Scalability tests for the properties that keep jobs balanced on large, skewed tables."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from bidloom.analytics import graphs, refloats
from bidloom.operators import feeds, keyed, sequential
from bidloom.plans import extraction, insights, landing, upkeep
from bidloom.plans.extractors import HtmlExtractor
from bidloom.sources.batches import BatchTable
from bidloom.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.plans import count_shuffled_rows_with_column


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large tables: no auto-broadcast, small input splits and a low skew threshold."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "2000",
    }.items():
        session.conf.set(key, value)
    return session


def test_aggregate_lookup_splits_skewed_partition(as_if_large):
    df = as_if_large.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS load"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        df.join(counts_df, "key").groupBy("key").agg(F.max("load"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(
        keyed.look_up(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("load"), F.max("count"))
    )


def test_join_key_skewed_on_both_sides_is_spread_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(900).selectExpr("if(id < 300, 0, id) AS key", "id AS one")
    pairs_df = keyed.join_skewed(
        left_df, left_df.toDF("key", "other"), "key", pairs_per_part=1000
    )
    rows_per_task = collect_sorted_values(
        pairs_df.groupBy(F.spark_partition_id().alias("task")).count(), "count"
    )
    assert (
        sum(rows_per_task) == pairs_df.distinct().count() == 300 * 300 + 600
        and max(rows_per_task) < sum(rows_per_task) / 2
    )


def test_backfill_parses_pages_once_and_prunes_partitions_by_run(spark, site, tmp_path):
    for run_id in (1, 2, 3):
        site.crawl({"Roads": [f"T{run_id}"]}, run_id=run_id)
    tables = Tables(spark, site.write(tmp_path))
    extractor = HtmlExtractor(
        tables.read("captures"), tables.templates(["standard"])
    ).parsed_once(tables.portals, False)
    plan = get_final_plan(extractor.of_run(2).captures)
    assert "html" not in plan and re.search(
        r"PartitionFilters: \[.*run_id#\d+L = 2", plan
    )


def test_detail_pages_are_parsed_once_without_shuffling_html(as_if_large, sample_dir):
    plan = get_final_plan(extraction.tender_details(as_if_large, sample_dir))
    post_parse_plan, pre_parse_plan = plan.split("MapInArrow")
    assert post_parse_plan.count("Exchange") == 1 and "Exchange" not in pre_parse_plan
    assert re.search(r"WindowGroupLimit .* Partial", post_parse_plan)
    assert re.search(
        r"PushedFilters: .*In\(source.*EqualTo\(page_kind,detail\)", pre_parse_plan
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (upkeep.known_ids, ["source_website", "tender_id"]),
        (
            insights.chain_rollup,
            [
                "row_id",
                "source_website",
                "organization_chain",
                "tender_id",
                "tender_value_rs",
            ],
        ),
    ],
)
def test_store_scan_prunes_unused_columns(as_if_large, sample_dir, query, columns):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(query(as_if_large, sample_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns


def test_saturated_bloom_filter_does_not_change_results(
    as_if_large, data_dir, model, monkeypatch
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", 1)
    assert_same_rows(
        extraction.enriched_tenders(as_if_large, data_dir), model.enriched_tenders
    )


def test_bloom_filter_stays_selective_with_millions_of_keys(spark):
    df = spark.range(2_400_000, 2_600_000)
    keys_df = spark.range(2_500_000)
    candidates_df, pruned_df = keyed.split_by_bloom_filter(df, keys_df, ["id"])
    assert pruned_df.agg(F.min("id")).first()[0] >= 2_500_000
    assert 100_000 <= candidates_df.count() < 100_500


def test_unneeded_detail_pages_are_filtered_before_parsing(as_if_large, sample_dir):
    plan = get_final_plan(extraction.enriched_tenders(as_if_large, sample_dir))
    pre_parse_plan = plan.partition("MapInArrow")[2].partition("FileScan")[0]
    assert re.search(r"BroadcastHashJoin .*_word_no.*LeftSemi", pre_parse_plan)


def test_cell_extraction_shuffles_only_refetched_pages(
    as_if_large, sample_dir, model_of
):
    cells_df = extraction.html_cells(as_if_large, sample_dir).filter(
        "row_pos + cell_pos = 0"
    )
    assert (
        0
        < count_shuffled_rows_with_column(cells_df, "html")
        < len(model_of(sample_dir).current_pages) / 10
    )


def test_capture_ingestion_shuffles_few_pages_before_write(
    as_if_large, sample_dir, model_of, monkeypatch
):
    shuffled_counts = []
    monkeypatch.setattr(
        BatchTable,
        "append",
        lambda _, df, tag: shuffled_counts.append(
            count_shuffled_rows_with_column(df, "html")
        ),
    )
    landing.capture_intake(as_if_large, sample_dir)
    assert 0 < shuffled_counts[0] < len(model_of(sample_dir).current_pages) / 10


def test_each_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(
            feeds.with_bids(Tables(spark, sample_dir).read("feed_pages"))
        ).count("read(")
        == 1
    )


def test_directory_ranking_does_not_shuffle_entries(as_if_large, sample_dir):
    plan = get_final_plan(extraction.org_directory(as_if_large, sample_dir))
    projections = re.findall(
        r"Exchange hashpartitioning\(.*_block.*\n.*Project \[(.*)\]", plan
    )
    assert projections and not any(
        re.search(r"(^|, )entries#|AS entries#", columns) for columns in projections
    )


def test_top_n_per_key_ranks_in_two_stages_for_large_limit(spark):
    top_n_df = keyed.top_n_per_key(
        spark.range(9000).selectExpr("0 AS key", "id"), ["key"], ["id"], 1500, "nth"
    )
    assert sorted(top_n_df.collect()) == [(0, i, i + 1) for i in range(1500)]
    assert get_final_plan(top_n_df).count("Window [") == 2


@pytest.mark.parametrize(
    ("n_orgs", "stretch_rows", "max_passes"), [(500, 10_000, 1), (7, 5, 4)]
)
def test_cascading_cutoffs_take_at_most_one_pass_per_chunk(
    spark, monkeypatch, n_orgs, stretch_rows, max_passes
):
    walk_calls, original_walk = [], sequential._walk
    monkeypatch.setattr(
        sequential,
        "_walk",
        lambda chunks: walk_calls.append(1) or original_walk(chunks),
    )
    # Each organisation lists its predecessor's ID and then its own twice, so every other one stops at its first row.
    stubs_df = spark.range(3 * n_orgs).selectExpr(
        "'P' AS source",
        "1L AS run_id",
        "int(id div 3) AS org_pos",
        "1 AS page_no",
        "int(id % 3) AS row_pos",
        "string(org_pos - int(row_pos = 0)) AS tender_id",
        "true AS has_detail",
    )
    retained_rows = (
        sequential.apply_sequential_cutoffs(stubs_df, stretch_rows)
        .select("org_pos", "row_pos")
        .collect()
    )
    assert sorted(retained_rows) == [
        (org_pos, row_pos) for org_pos in range(0, n_orgs, 2) for row_pos in range(3)
    ]
    assert len(walk_calls) <= max_passes


def test_boilerplate_titles_from_one_buyer_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(1)
    candidate_counts = []
    original_similar = refloats._similar
    monkeypatch.setattr(
        refloats,
        "_similar",
        lambda pairs_df, titles_df: candidate_counts.append(pairs_df.count())
        or original_similar(pairs_df, titles_df),
    )
    boilerplate = "construction and repair of approach road with side drains at"
    titles = (
        " ".join([boilerplate, *(f"place{n}" for n in rng.sample(range(40), 8))])
        for _ in range(3000)
    )
    rows = [(i, "P", str(i), "Roads", title) for i, title in enumerate(titles)]
    columns = ["row_id", "source_website", "tender_id", "organisation", "title"]
    refloats.find_earlier_attempts(spark.createDataFrame(rows, columns))
    assert sum(candidate_counts) < 3 * len(rows)


def test_skewed_title_blocking_keys_are_split_without_losing_matches(
    spark, monkeypatch
):
    rng = Random(2)
    join_calls = []
    original_join = refloats._meet
    monkeypatch.setattr(
        refloats, "_meet", lambda *args: join_calls.append(args) or original_join(*args)
    )
    monkeypatch.setattr(refloats, "_COMPARISONS_PER_KEY", 4)
    monkeypatch.setattr(refloats, "_TITLES_PER_PART", 8)
    boilerplate = "construction and repair of approach road with side drains at".split()
    titles = [
        {
            *boilerplate,
            *(f"place{n}" for n in rng.sample(range(36), rng.randint(7, 11))),
        }
        for _ in range(2000)
    ]
    rows = [
        (i, "P", str(i), "Roads", " ".join(title)) for i, title in enumerate(titles)
    ]
    records_df = spark.createDataFrame(
        rows, ["row_id", "source_website", "tender_id", "organisation", "title"]
    )
    expected_ids = [
        i
        for i, title in enumerate(titles)
        if any(
            9 * len(title & earlier_title) >= 4 * (len(title) + len(earlier_title))
            for earlier_title in titles[:i]
        )
    ]
    assert len(expected_ids) > 50
    assert (
        sorted(
            int(row.tender_id)
            for row in refloats.find_earlier_attempts(records_df).collect()
        )
        == expected_ids
    )

    (pair_keys_df, *_), (probes_df, candidates_df, join_on, _) = join_calls
    n_unsplit_comparisons = (
        pair_keys_df.groupBy("key").count().selectExpr("sum(count * count)").first()[0]
    )
    assert probes_df.join(candidates_df, join_on).count() < n_unsplit_comparisons / 3


def test_running_aggregates_carry_across_blocks(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS key", "id", "(id * 37 + 90) % 101 AS value"
    )
    block = F.floor(F.col("id") / 7)
    summed_df = keyed.with_preceding_sum(df, ["key"], ["id"], block, "value", "sum")
    rows = (
        keyed.with_preceding_min(summed_df, ["key"], ["id"], block, "value", "min")
        .filter("key = 1")
        .orderBy("id")
        .collect()
    )
    preceding_values = [row.value for row in rows[:-1]]
    assert [row["sum"] for row in rows] == [0, *accumulate(preceding_values)]
    assert [row["min"] for row in rows] == [None, *accumulate(preceding_values, min)]


@pytest.fixture
def passes(monkeypatch):
    """Record one entry for each table that a graph algorithm materialises."""
    calls = []
    original_materialise = graphs.materialise
    monkeypatch.setattr(
        graphs,
        "materialise",
        lambda df, purpose: calls.append(purpose) or original_materialise(df, purpose),
    )
    return calls


def test_find_roots_resolves_long_chain_in_few_passes(spark, passes):
    roots_df = graphs.find_roots(
        spark.range(1, 300).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert sorted(roots_df.collect()) == [(node, 0, node) for node in range(1, 300)]
    assert len(passes) <= 10


def test_connected_components_resolves_random_path_and_star_in_few_passes(
    spark, passes
):
    path = Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1000, leaf) for leaf in range(500, 1000)),
        (2000, 2000),
    ]
    components = dict(
        graphs.connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(501, 1001), 500
    )
    assert len(passes) <= 10
