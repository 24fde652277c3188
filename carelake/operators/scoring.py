"""Rule-based deterioration risk scoring over the patient view.

The rule table is data: each feature has bands of (threshold, points), the
highest band met wins, and band points add up.  The table folds into one
``CASE`` expression per feature, so scoring is a single projection that works
the same on a batch or a stream (each row is scored alone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Risk rules: feature -> bands of (at least this value, points), highest first.
RISK_RULES = {
    "total_encounters": ((10, 30), (5, 15)),
    "facilities_visited": ((8, 20), (4, 10)),
    "total_claim_amount": ((80000, 25), (30000, 12)),
    "total_labs": ((12, 15),),
}

# Tiers by total score, highest first; anything lower is LOW.
RISK_TIERS = (("HIGH", 60), ("MEDIUM", 35))
LOW_TIER = "LOW"
ALERT_TEXT = "🚨 ALERT care team"

ALERT_COLUMNS = (
    "patient_id",
    "risk_score",
    "total_encounters",
    "facilities_visited",
    "total_claim_amount",
    "total_labs",
    "alert",
)


def _band_points(feature: str, bands) -> Column:
    expr = None
    for threshold, points in bands:
        cond = F.col(feature) >= threshold
        expr = F.when(cond, points) if expr is None else expr.when(cond, points)
    return expr.otherwise(0)


def risk_score_expr(rules=RISK_RULES) -> Column:
    """Sum of band points over all features; a null feature adds 0."""
    total = None
    for feature, bands in rules.items():
        part = _band_points(feature, bands)
        total = part if total is None else total + part
    return total.cast("int")


def risk_tier_expr(score: Column, tiers=RISK_TIERS) -> Column:
    expr = None
    for name, floor in tiers:
        expr = F.when(score >= floor, name) if expr is None else expr.when(score >= floor, name)
    return expr.otherwise(LOW_TIER)


def score_patients(view: DataFrame, rules=RISK_RULES, tiers=RISK_TIERS) -> DataFrame:
    """Add ``risk_score`` (int), ``risk_tier`` and ``alert`` to every row."""
    scored = view.withColumn("risk_score", risk_score_expr(rules))
    top_tier = tiers[0][0]
    return scored.withColumn("risk_tier", risk_tier_expr(F.col("risk_score"), tiers)).withColumn(
        "alert", F.when(F.col("risk_tier") == top_tier, F.lit(ALERT_TEXT)).otherwise(F.lit(""))
    )


def high_risk_alerts(scored: DataFrame) -> DataFrame:
    """Rows of the top tier, as the care-team alert table holds them."""
    return scored.filter(F.col("risk_tier") == RISK_TIERS[0][0]).select(*ALERT_COLUMNS)


def tier_counts(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Patients and mean score per tier; every tier appears, empty ones with 0."""
    names = [name for name, _ in RISK_TIERS] + [LOW_TIER]
    tiers = spark.createDataFrame([(n,) for n in names], "risk_tier string")
    counts = scored.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("risk_score").alias("avg_score")
    )
    return tiers.join(counts, "risk_tier", "left").select(
        "risk_tier", F.coalesce("patients", F.lit(0)).cast("long").alias("patients"), "avg_score"
    )


def top_by_encounters(view: DataFrame, k: int = 5) -> DataFrame:
    """The k patients with most encounters (ties: smallest id), ranked 1..k.

    The limit is planned as a per-partition top-k followed by one merge of k rows
    per partition, so no global sort of the view happens.
    """
    order = [F.col("total_encounters").desc(), F.col("patient_id").asc()]
    top = view.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "patient_id",
        "total_encounters",
        "last_encounter",
        "facilities_visited",
    )


def threshold_report(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each risk score, taken as an alert threshold: the labelled patients that it
    flags, those of them that deteriorated, precision and recall.

    Patients are reduced to one row per score first, of which the rule table allows
    only a few dozen; the running totals go over those.
    """
    labels = outcomes.select("patient_id", "deteriorated").distinct()
    per_score = scored.join(labels, "patient_id").groupBy("risk_score", "risk_tier").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("deteriorated") == 1).alias("bad")
    )
    down = Window.orderBy(F.col("risk_score").desc())
    totals = per_score.select("risk_score", "risk_tier", F.sum("n").over(down).alias("flagged"), F.sum("bad").over(down).alias("caught"), F.sum("bad").over(Window.partitionBy()).alias("all"))
    return totals.select(
        "risk_score", "risk_tier", "flagged", "caught",
        (F.col("caught") / F.col("flagged")).alias("precision"),
        F.try_divide(F.col("caught").cast("double"), F.col("all")).alias("recall"),
    )
