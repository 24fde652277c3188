"""Raw, cleaned and aggregated layer tables.

* raw layer (bronze): each feed as received, plus ``_ingested_at`` (one time
  per run) and ``_source_file``
* cleaned layer (silver): clean encounters partitioned by ``event_date``; the
  other feeds copied unchanged
* aggregated layer (gold): the daily rollup and the patient view

Writes are laid out for partition pruning: rows are range-partitioned by
(date, patient) before a partitioned write, so tasks stay balanced even when
one day is much busier than the rest, and each file holds one patient range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.cleaning import clean_encounters
from carelake.plans.publish import publish_table, read_published
from carelake.sources.feeds import read_feed_text
from carelake.sources.schemas import FEEDS, SILVER_ENCOUNTER_COLUMNS, SILVER_ENCOUNTER_SCHEMA

DATE_COL = "event_date"


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the ingestion time of this run and the file each row came from."""
    return df.withColumn("_ingested_at", F.current_timestamp()).withColumn(
        "_source_file", F.col("_metadata.file_path")
    )


def land_feed(spark: SparkSession, source: str, target: str, keep_empty_strings: bool = True, multiline: bool | None = None) -> int:
    """Land one header CSV feed unchanged (all text) with audit columns; the
    landed table replaces any earlier one.  Returns the rows landed.  ``multiline``
    tells whether values hold line breaks; by default the feed is searched for them."""
    feed = read_feed_text(spark, source, keep_empty_strings=keep_empty_strings, multiline=multiline)
    publish_table(with_audit_columns(feed), target)
    return read_published(spark, target).count()


def land_feeds(spark: SparkSession, sources: dict[str, str], bronze_root: str, multiline: bool | None = None) -> DataFrame:
    """Land every feed in ``sources`` under ``bronze_root``; rows landed per feed."""
    rows = [(feed, land_feed(spark, path, f"{bronze_root}/{feed}", multiline=multiline)) for feed, path in sources.items()]
    return spark.createDataFrame(rows, "feed string, rows_landed long")


def layout_by_date(df: DataFrame, cluster_by: str = "patient_id") -> DataFrame:
    """Balanced layout for a date-partitioned write, rows clustered by patient.

    The encounter id comes last, so one patient's rows of a day can be split."""
    return df.repartitionByRange(DATE_COL, cluster_by, "encounter_id").sortWithinPartitions(DATE_COL, cluster_by)


def store_encounters(df: DataFrame, target: str) -> str:
    """Store encounters in the cleaned layer, partitioned by event date."""
    return publish_table(layout_by_date(df), target, partition_by=[DATE_COL])


def read_encounters(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored encounters table.  The schema is declared, so an empty table,
    which has no files to take one from, gives no rows."""
    return read_published(spark, table, SILVER_ENCOUNTER_SCHEMA).select(*SILVER_ENCOUNTER_COLUMNS)


def build_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Store clean encounters and copy the other landed feeds; rows per table."""
    rows = []
    enc_target = f"{silver_root}/encounters"
    store_encounters(clean_encounters(read_published(spark, f"{bronze_root}/encounters")), enc_target)
    rows.append(("silver/encounters", read_encounters(spark, enc_target).count()))
    for feed in FEEDS:
        if feed == "encounters":
            continue
        target = f"{silver_root}/{feed}"
        publish_table(read_published(spark, f"{bronze_root}/{feed}"), target)
        rows.append((f"silver/{feed}", read_published(spark, target).count()))
    return spark.createDataFrame(rows, "table_name string, rows long")


def store_rollup(rollup: DataFrame, target: str) -> str:
    """Store the daily rollup, partitioned by event date."""
    return publish_table(rollup.repartition(DATE_COL), target, partition_by=[DATE_COL])
