"""End-to-end CLI tests covering job listing, job runs and search."""

import pytest

from bistrolake.cli import CHECKS_FAILED, main
from tests.builders import anchor, categories, hours, snapshot, write_tables
from tests.support import assert_rows


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].startswith("full_refresh") and all(
        line.endswith(".") for line in lines
    )


def test_rebuild_then_search(spark, tmp_path, capsys):
    overnight_hours = hours((6, "2000", "0300", True))
    raw = [
        snapshot(
            "bar",
            categories=categories("Taprooms"),
            business_hours=overnight_hours,
            review_count=90,
        ),
        snapshot(
            "cafe", categories=categories("Cafés"), business_hours=overnight_hours
        ),
        snapshot("shop", categories=categories("Cafés"), latitude=1.0, longitude=2.0),
    ]
    source = write_tables(tmp_path, raw_listings=raw)
    target = str(tmp_path / "warehouse")
    assert (
        main(["run", "rebuild_marts", "--source", source, "--target", target], spark)
        == 0
    )

    monday_night_args = [
        "search",
        "--target",
        target,
        "--day",
        "Monday",
        "--at",
        "01:00",
    ]
    main(monday_night_args, spark)
    assert (
        "0 restaurants (of 3 total); rating –; popularity –" in capsys.readouterr().out
    )

    output = str(tmp_path / "found")
    filter_args = ["--category", "Cafés", "--category", "Taprooms", "--carry-overnight"]
    main([*monday_night_args, *filter_args, "--output", output], spark)
    assert "2 restaurants (of 3 total); rating 4.00" in capsys.readouterr().out
    assert_rows(
        spark.read.parquet(output).select("row_pos", "id"), [(0, "bar"), (1, "cafe")]
    )

    main(
        ["search", "--target", target, "--category", "Cafés", "--view", "markers"],
        spark,
    )
    stdout = capsys.readouterr().out
    assert "Place shop" in stdout and "Place cafe" not in stdout

    main(["search", "--target", target, "--city", "Nowhere", "--locate", "shop"], spark)
    assert "Place shop" in capsys.readouterr().out
    main(
        ["search", "--target", target, "--category", "Cafés", "--view", "facets"], spark
    )
    assert "Taprooms" in capsys.readouterr().out


def test_page_requests_use_term_option(spark, tmp_path):
    source = write_tables(tmp_path, anchors=[anchor(1, 10.0, 20.0)])
    output = f"{tmp_path}/planned"
    options = ["--source", source, "--term", "bakeries", "--output", output]
    main(["run", "plan_page_requests", *options], spark)
    assert_rows(spark.read.parquet(output).groupBy("term").count(), [("bakeries", 80)])


def test_failed_check_sets_exit_code(spark, empty_dir):
    assert (
        main(["run", "raw_quality_scan", "--source", empty_dir], spark) == CHECKS_FAILED
    )


def test_rejects_unsupported_or_missing_job_options(spark, empty_dir, capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "cell_yield", "--source", empty_dir, "--target", "anywhere"], spark
        )
    assert "takes no --target" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "apply_lookup_edits", "--source", empty_dir], spark)
    assert "needs --csv-dir" in capsys.readouterr().err
