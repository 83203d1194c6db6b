"""Resumable refresh job: build the cleaned table, star schema and reports from CSV files."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillroll.jobs.cleaning import clean_orders
from tillroll.jobs.reporting import save_reports
from tillroll.plans.star.schema import Star
from tillroll.sources import files
from tillroll.sources.cleaned import read_for_analysis

log = logging.getLogger(__name__)


def refresh(spark: SparkSession, source: str, target: str) -> list[str]:
    """Refresh ``cleaned``, ``star`` and ``reports`` in ``target`` from the CSV files.

    Each completed stage writes a marker with a fingerprint of the files under ``source``, and is
    skipped while that fingerprint is unchanged. The marker is invalidated before the stage writes
    anything, so partial output is always rebuilt. Returns the names of the stages that ran.
    """
    files.require_input(spark, source)
    files.require_disjoint_paths(spark, source, target)
    cleaned_path, star_path, reports_path = (
        f"{target}/{name}" for name in ("cleaned", "star", "reports")
    )
    stages: dict[str, Callable[[], object]] = {
        "cleaned": lambda: clean_orders(spark, source, cleaned_path),
        "star": lambda: save_star(spark, cleaned_path, star_path),
        "reports": lambda: save_reports(Star.load(spark, star_path), reports_path),
    }
    completion_marker = {"finished_for": files.fingerprint(spark, source)}
    executed_stages = []
    for name, run_stage in stages.items():
        marker_path = f"{target}/_progress/{name}.json"
        if files.read_json(spark, marker_path) == completion_marker:
            log.info("stage %s is up to date", name)
            continue
        files.write_json(spark, marker_path, {"finished_for": None})
        run_stage()
        files.write_json(spark, marker_path, completion_marker)
        executed_stages.append(name)
    return executed_stages


def save_star(spark: SparkSession, source: str, folder: str) -> Star:
    """Save the star schema of the cleaned table at ``source`` and reconcile the row counts."""
    cleaned_df = read_for_analysis(spark, source)
    star = Star.of(cleaned_df).save(folder)
    expected = cleaned_df.count()
    actual = star.fact_trans.count()
    if actual != expected:
        raise RuntimeError(
            f"the fact table has {actual} rows, the cleaned table {expected}"
        )
    return star
