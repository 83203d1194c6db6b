"""Tests for the command-line interface."""

import json
import os
import re
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import shop
from tillroll.catalog import discover_queries
from tillroll.cli import main
from tillroll.scratch import get_shared_folder
from tillroll.sources.database import open_database


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_clean_output_is_usable_by_downstream_commands(spark, run, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    stdout = run("clean", shop.write_order_file(tmp_path / "in"), cleaned_dir)
    assert json.JSONDecoder().raw_decode(stdout)[0]["kept"] == 5

    assert "|2018|       90.0|" in run("report", cleaned_dir, tmp_path / "reports")
    run("segment", cleaned_dir, tmp_path / "segments", "--segments", 2)
    assert spark.read.parquet(str(tmp_path / "segments" / "summary")).count() == 2
    run(
        "sql",
        cleaned_dir,
        "SELECT sum(Sales) AS sold FROM fact_trans",
        "--output",
        tmp_path / "sold",
    )
    assert spark.read.parquet(str(tmp_path / "sold")).first().sold == 150

    # Dummy credentials; the embedded database does not require authentication.
    (tmp_path / "jdbc.json").write_text('{"user": "shop"}')
    with open_database(spark) as database:
        connection_args = (
            "--database",
            database.url,
            "--properties",
            tmp_path / "jdbc.json",
        )
        assert "time_dim" in run("mart", cleaned_dir, *connection_args, "--rows", 50)
        assert "reactivate" in run(
            "analyse", cleaned_dir, tmp_path / "analysis", *connection_args
        )
        assert database.read(spark, "shop.fact_trans").count() == 5


def test_refresh_reports_executed_stages(run, tmp_path):
    args = "refresh", shop.write_order_file(tmp_path / "in"), tmp_path / "out"
    assert run(*args) == "stages run: cleaned, star, reports\n"
    assert run(*args) == "stages run: none\n"


def test_query_persists_output_tables_and_cleans_up_scratch_data(
    spark, run, messy_data, tmp_path
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))
    run("query", "csv_quarantine", messy_data, "--folder", tmp_path)
    assert {path.name for path in tmp_path.glob("*=*")} == {
        "status=accepted",
        "status=quarantined",
    }
    assert set(shared_dir.rglob("part-*")) <= files_before


def test_list_prints_all_query_names(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "sales_weekly", "data"], "there is no query"),
        (["query", "stream_daily_sales", "data", "--every", "5"], "and a --folder"),
        (["report", "cleaned", "out", "--conf", "spark.app.name"], "NAME=VALUE"),
        (["report", "nowhere", "out"], "tillroll: there is no input at nowhere"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_spark_submit_config_overrides_defaults(messy_data, tmp_path):
    submit_args = (
        "--master local[1] --conf spark.sql.session.timeZone=Asia/Tokyo pyspark-shell"
    )
    env_overrides = {
        "PYSPARK_SUBMIT_ARGS": submit_args,
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    args = "sql", f"{messy_data}/order_history.parquet", "SELECT current_timezone()"
    command = sys.executable, "-m", "tillroll", *args
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=os.environ | env_overrides
    )
    assert b"Asia/Tokyo" in stdout
