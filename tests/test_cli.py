"""End-to-end tests that run sequences of CLI commands against one installation."""

from bidloom.catalog import DIRECTORY_QUERY
from bidloom.cli import main
from bidloom.plans import reports, steps
from tests.support.build import BASE_URL, tender_id, write_table
from tests.support.compare import collect_sorted_values


def test_commands_run_end_to_end(spark, site, tmp_path, capsys):
    home = str(tmp_path / "home")
    main(["init", home, "--portal", "P", BASE_URL])
    site.crawl({"Roads": ["A"]}, run_id=1)
    write_table(
        tmp_path / "home" / "captures.parquet", "captures", site.tables["captures"]
    )
    main(["land", home])
    main(["run", home, "--landed"])
    assert "n_written" in capsys.readouterr().out

    site.tables["captures"].clear()
    site.crawl({"Roads": ["B", "A", "HIDDEN"]}, run_id=2)
    write_table(tmp_path / "inbox" / "2.parquet", "captures", site.tables["captures"])
    main(["follow", home, str(tmp_path / "inbox")])
    for command in ("merge", "index", "history", "publish"):
        main([command, home])

    main(["query", home, "known_ids", "--to", str(tmp_path / "known")])
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "known")), "tender_id"
    ) == [tender_id("A"), tender_id("B")]
    main(["export", home, str(tmp_path / "csv")])
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 2


def test_incomplete_crawl_is_searchable_after_close(spark, site, tmp_path, capsys):
    main(["init", str(tmp_path), "--portal", "P", BASE_URL])
    captures = [
        site.directory("Roads"),
        site.listing("Roads", ["A", "NOPAGE"]),
        site.detail("A", ("Title", "Bridge")),
    ]
    write_table(tmp_path / "inbox" / "1.parquet", "captures", captures)
    main(["live", str(tmp_path), str(tmp_path / "inbox"), "--close"])
    main(["search", str(tmp_path), "new bridge"])
    assert tender_id("A") in capsys.readouterr().out


def test_new_installation_bootstraps_crawl_from_catalogue(spark, site, tmp_path):
    main(["init", str(tmp_path), "--portal", "P", BASE_URL])
    assert set(
        collect_sorted_values(steps.store_schema_check(spark, tmp_path), "status")
    ) == {"ok"}
    site.crawl({"Roads": ["A"]})
    site.tables["captures"][0]["url"] += DIRECTORY_QUERY
    pages_by_url = {page["url"]: page for page in site.tables["captures"]}
    while frontier := reports.crawl_frontier(spark, tmp_path).collect():
        path = tmp_path / "captures.parquet" / f"{len(pages_by_url)}.parquet"
        write_table(
            path,
            "captures",
            [pages_by_url.pop(page.url) | {"run_id": page.run_id} for page in frontier],
        )
    main(["run", str(tmp_path)])
    assert collect_sorted_values(
        steps.conform_record(spark, tmp_path), "tender_id"
    ) == [tender_id("A")]
    assert set(
        collect_sorted_values(
            steps.store_schema_check(spark, tmp_path), "status", "n_null"
        )
    ) == {("ok", 0)}

    main(["frontier", str(tmp_path), "--open-run", "2", "--to", str(tmp_path / "next")])
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "next")), "run_id", "page_kind"
    ) == [(2, "directory")]
