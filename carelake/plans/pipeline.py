"""The whole lakehouse run under one root folder.

Steps, in order: land the six feeds (raw layer), build the cleaned layer,
merge the change feed into the cleaned encounters, roll up the merged
encounters, build the patient view and write the check report.  Each step
replaces its tables and then records a commit marker under ``root/_run``; a
restarted run skips committed steps.  A step that stopped before its marker
runs again, which is safe because every step fully replaces what it writes and
the merge is idempotent, so a run that stops midway and is started again ends
with the same tables as an uninterrupted one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.profiles import patient_view
from carelake.operators.quality import slo_report
from carelake.operators.rollups import encounter_daily
from carelake.plans.layers import build_silver, land_feeds, store_rollup
from carelake.plans.merge import merge_stored
from carelake.plans.publish import exists, publish_table, read_published, write_marker
from carelake.plans.refresh import store_patient_view
from carelake.session import use_utc
from carelake.sources.schemas import FEEDS

STEPS = ("land", "clean", "merge", "rollup", "patient_view", "checks")


def _step(spark: SparkSession, root: str, run_id: str, name: str, work: Callable[[], None]) -> bool:
    marker = f"{root}/_run/{run_id}/{name}"
    if exists(spark, marker):
        return False
    work()
    write_marker(spark, marker, name)
    return True


def run_lakehouse(
    spark: SparkSession,
    feeds: dict[str, str],
    changes: DataFrame,
    root: str,
    stop_after: str | None = None,
    run_id: str = "current",
) -> DataFrame:
    """Run (or resume) every layer under ``root``; rows per written table.

    ``feeds`` maps each feed name to its header CSV location.  ``stop_after``
    ends the run after the named step, as an interrupted run would.  Steps
    committed under the same ``run_id`` are skipped on a restart; a new load of
    the feeds takes a new ``run_id`` and runs every step again.
    """
    use_utc(spark)
    root = root.rstrip("/")
    bronze, silver, gold = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    read = partial(read_published, spark)
    work = {
        "land": lambda: land_feeds(spark, feeds, bronze),
        "clean": lambda: build_silver(spark, bronze, silver),
        "merge": lambda: merge_stored(spark, f"{silver}/encounters", changes),
        "rollup": lambda: store_rollup(encounter_daily(read(f"{silver}/encounters")), f"{gold}/encounter_daily"),
        "patient_view": lambda: store_patient_view(
            patient_view(read(f"{silver}/demographics"), read(f"{silver}/encounters"), read(f"{silver}/claims"), read(f"{silver}/labs")),
            f"{gold}/patient_360",
        ),
        "checks": lambda: publish_table(slo_report(read(f"{silver}/encounters")).coalesce(1), f"{root}/checks/slo_report"),
    }
    for name in STEPS:
        _step(spark, root, run_id, name, work[name])
        if name == stop_after:
            break
    return run_summary(spark, root)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table the run publishes (tables not yet written are absent)."""
    layers = [f"{layer}/{feed}" for layer in ("bronze", "silver") for feed in FEEDS]
    tables = [*layers, "gold/encounter_daily", "gold/patient_360", "checks/slo_report"]
    rows = [(t, read_published(spark, f"{root}/{t}").count()) for t in tables if exists(spark, f"{root}/{t}")]
    return spark.createDataFrame(rows, "table_name string, rows long")
