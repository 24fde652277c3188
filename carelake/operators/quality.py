"""Data-quality checks, service levels and audit reports.

The check report computes every measure in one aggregate over the table, so it
scans the table once however many checks it holds, and turns that single row
into one row per check with ``inline``.  Rates are rounded half up with integer
arithmetic, so 1 null in 32 rows gives 0.0313 exactly.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import latency_seconds, parse_amount, parse_event_time, parse_message_time
from carelake.functions.text import normalize_code, title_case
from carelake.operators.ordering import exact_percentile
from carelake.sources.schemas import SILVER_ENCOUNTER_COLUMNS

NULL_RATE_LIMIT = 0.02
NULL_CHECKED_COLUMNS = ("patient_id", "event_time", "provider_id")
DEFAULT_CHECK_DATE = dt.date(2024, 6, 1)
AVAILABILITY_SLO = 0.9999
LATENCY_TARGET_SECONDS = 45.0


def half_up_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` decimals, exact for counts >= 0."""
    scale = 10 ** digits
    return (F.floor((num * (2 * scale) + den) / (den * 2)) / F.lit(scale)).cast("double")


# ---------------------------------------------------------------- single checks


def freshness(df: DataFrame, check_date: dt.date = DEFAULT_CHECK_DATE, max_age_days: int | None = None) -> DataFrame:
    """Latest event date, its age in days at ``check_date`` and a status that
    alerts only when a maximum age is given."""
    latest = df.agg(F.max("event_date").alias("latest_event_date"))
    age = F.datediff(F.lit(check_date), F.col("latest_event_date")).cast("int")
    if max_age_days is None:
        status = F.lit("OK")
    else:
        status = F.when(age.isNotNull() & (age <= max_age_days), "OK").otherwise("ALERT")
    return latest.select("latest_event_date", age.alias("age_days"), status.alias("status"))


def schema_drift(spark: SparkSession, df: DataFrame, expected=SILVER_ENCOUNTER_COLUMNS) -> DataFrame:
    """Missing and unexpected column names against ``expected``; no rows are read."""
    missing, unexpected = _drift(df.columns, expected)
    status = "OK" if not missing and not unexpected else "ALERT"
    return spark.range(1).select(
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing"),
        F.array(*[F.lit(c) for c in unexpected]).cast("array<string>").alias("unexpected"),
        F.lit(status).alias("status"),
    )


def _drift(columns, expected) -> tuple[list[str], list[str]]:
    have = set(columns)
    return sorted(set(expected) - have), sorted(have - set(expected))


def _null_measures(df: DataFrame, columns) -> list[Column]:
    present = set(df.columns)
    return [F.count_if(F.col(c).isNull()).alias(f"_nulls_{c}") for c in columns if c in present]


def _null_row(df: DataFrame, c: str, rows: Column) -> Column:
    if c in df.columns:
        nulls = F.col(f"_nulls_{c}")
        rate = F.when(rows == 0, F.lit(0.0)).otherwise(half_up_ratio(nulls, rows, 4))
        limit = Fraction(str(NULL_RATE_LIMIT))
        below = nulls * limit.denominator < rows * limit.numerator
        status = F.when((rows == 0) | below, "OK").otherwise("ALERT")
    else:
        nulls, rate, status = F.lit(None).cast("long"), F.lit(None).cast("double"), F.lit("ALERT")
    return F.struct(
        F.lit(c).alias("column_name"), nulls.alias("null_rows"), rows.alias("rows"),
        rate.alias("null_rate"), status.alias("status"),
    )


def null_rates(df: DataFrame, columns=NULL_CHECKED_COLUMNS) -> DataFrame:
    """Per checked column: nulls, rows, rate (4 decimals) and OK below 2%.
    A checked column missing from the table alerts."""
    measured = df.agg(F.count(F.lit(1)).alias("_rows"), *_null_measures(df, columns))
    rows = F.col("_rows")
    return measured.select(F.inline(F.array(*[_null_row(df, c, rows) for c in columns])))


def row_count(df: DataFrame) -> DataFrame:
    """Rows of the table and OK when there is at least one."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "status", F.when(F.col("rows") > 0, "OK").otherwise("ALERT")
    )


def slo_report(
    df: DataFrame,
    expected=SILVER_ENCOUNTER_COLUMNS,
    columns=NULL_CHECKED_COLUMNS,
    check_date: dt.date = DEFAULT_CHECK_DATE,
    max_age_days: int | None = None,
) -> DataFrame:
    """All checks and the overall verdict as (check_name, status, value) rows,
    computed from one aggregate over the table."""
    measures = [F.count(F.lit(1)).alias("_rows"), *_null_measures(df, columns)]
    if "event_date" in df.columns:
        measures.append(F.max("event_date").alias("_latest"))
    measured = df.agg(*measures)
    if "_latest" not in measured.columns:
        measured = measured.withColumn("_latest", F.lit(None).cast("date"))
    rows = F.col("_rows")

    def check(name: str, status: Column, value: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), status.alias("status"), value.cast("string").alias("value"))

    age = F.datediff(F.lit(check_date), F.col("_latest"))
    fresh_status = F.lit("OK") if max_age_days is None else F.when(age.isNotNull() & (age <= max_age_days), "OK").otherwise("ALERT")
    missing, unexpected = _drift(df.columns, expected)
    drift_value = f"missing={','.join(missing)};unexpected={','.join(unexpected)}"
    checks = [
        check("freshness", fresh_status, F.date_format("_latest", "yyyy-MM-dd")),
        check("schema_drift", F.lit("OK" if not missing and not unexpected else "ALERT"), F.lit(drift_value)),
    ]
    for c in columns:
        r = _null_row(df, c, rows)
        checks.append(check(f"null_anomaly[{c}]", r["status"], F.format_string("%.4f", r["null_rate"])))
    checks.append(check("row_count", F.when(rows > 0, "OK").otherwise("ALERT"), rows))
    all_ok = None
    for ch in checks:
        ok = ch["status"] == "OK"
        all_ok = ok if all_ok is None else all_ok & ok
    checks.append(check("SLA/SLO", F.when(all_ok, "MET").otherwise("BREACHED"), F.lit(None)))
    return measured.select(F.inline(F.array(*checks)))


# ---------------------------------------------------------------- service levels


def availability(uptime: DataFrame, keys=("service",), slo: float = AVAILABILITY_SLO) -> DataFrame:
    """Uptime over window per group of ``keys``; copies of a (service, window)
    count once, a null uptime adds 0, a zero window gives 0 and BREACHED."""
    windows = uptime.dropDuplicates(["service", "window_start"])
    agg = windows.groupBy(*keys).agg(
        F.coalesce(F.sum("uptime_minutes"), F.lit(0.0)).alias("uptime_total"),
        F.sum("window_minutes").cast("long").alias("window_total"),
    )
    ratio = F.when(F.col("window_total") == 0, F.lit(0.0)).otherwise(F.col("uptime_total") / F.col("window_total"))
    return agg.select(
        *keys,
        "uptime_total",
        "window_total",
        F.round(ratio, 6).alias("availability"),
        F.lit(slo).alias("slo"),
        F.when(ratio >= slo, "MET").otherwise("BREACHED").alias("status"),
    )


def daily_availability(uptime: DataFrame, slo: float = AVAILABILITY_SLO) -> DataFrame:
    """Availability per service and UTC start date of the window."""
    dated = uptime.withColumn("report_date", F.to_date("window_start"))
    return availability(dated, ("service", "report_date"), slo).drop("slo")


def message_latency(messages: DataFrame) -> DataFrame:
    """Messages with ``latency_seconds`` = arrival minus parsed event time."""
    return messages.withColumn(
        "latency_seconds", latency_seconds("received_at", parse_message_time("event_time"))
    )


def latency_p95(messages: DataFrame, target: float = LATENCY_TARGET_SECONDS) -> DataFrame:
    """Exact 95th percentile of arrival latency per facility against ``target``."""
    p95 = exact_percentile(message_latency(messages), ["facility"], "latency_seconds", 0.95, "messages", "p95_seconds")
    return p95.withColumn("within_target", F.col("p95_seconds") < target)


def latency_p95_approx(messages: DataFrame, target: float = LATENCY_TARGET_SECONDS, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th percentile per facility from a bounded quantile sketch."""
    lat = message_latency(messages).filter(F.col("latency_seconds").isNotNull())
    return lat.groupBy("facility").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("latency_seconds", 0.95, accuracy).alias("p95_seconds"),
    ).withColumn("within_target", F.col("p95_seconds") < target)


# ---------------------------------------------------------------- audit reports


def duplicate_keys(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys seen in two or more raw rows per feed, with their number of distinct
    full rows (null equals null), so ``versions = 1`` means exact copies only.
    Keys are counted first, and only rows of repeated keys are compared in full."""
    parts = []
    for feed, (df, key) in feeds.items():
        repeated = df.groupBy(F.col(key).alias("_key")).count().filter("count >= 2")
        rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        parts.append(per_key.select(F.lit(feed).alias("feed"), "key_value", "rows", "versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(registry: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per fact feed: rows, rows without a patient, rows and distinct ids whose
    patient id matches no registry entry exactly.

    Facts are counted per patient id before they meet the registry, so the join
    sees one row per id and a placeholder id holding a large share of the rows
    costs one row, not a skewed partition.
    """
    ids = registry.select("patient_id").distinct().withColumn("_registered", F.lit(True))
    parts = []
    for feed, df in feeds.items():
        per_id = df.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_rows"))
        flagged = per_id.join(ids, "patient_id", "left")
        orphan = F.col("patient_id").isNotNull() & F.col("_registered").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("patient_id").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_patient_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_patients"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_mappings(encounters: DataFrame) -> DataFrame:
    """Every raw facility, encounter type and status value with its normalised
    form and row count, from one scan and one aggregate."""
    cols = (("facility", normalize_code), ("encounter_type", title_case), ("status", normalize_code))
    pairs = encounters.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c, _ in cols])).alias("_p")
    ).select("_p.*")
    counted = pairs.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.when(F.col("column_name") == "encounter_type", title_case("raw_value")).otherwise(normalize_code("raw_value"))
    return counted.select("column_name", "raw_value", normalized.alias("normalized_value"), "rows")


def event_time_audit(encounters: DataFrame) -> DataFrame:
    """Each distinct raw encounter time with its parsed value, date and rows."""
    counted = encounters.groupBy(F.col("event_time").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_event_time("raw_value")
    return counted.select("raw_value", parsed.alias("parsed"), F.to_date(parsed).alias("event_date"), "rows")


def amount_audit(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Each distinct raw amount per feed with its value in cents precision."""
    parts = []
    for feed, (df, column) in feeds.items():
        counted = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counted.select(
                F.lit(feed).alias("feed"),
                "raw_value",
                F.round(parse_amount("raw_value"), 2).cast("double").alias("amount"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dominant_ids(feeds: dict[str, DataFrame], column: str = "patient_id", share: float = 0.01, tracked: int = 65_536) -> DataFrame:
    """Ids that hold about ``share`` of a feed's rows or more, such as a shared
    placeholder patient, from one pass with a frequent-items sketch.

    A sketch tracks ``tracked`` ids and is wrong by at most 3.5 / ``tracked`` of the
    rows.  Ids are reported from 95% of ``share`` on, which leaves that error room on
    both sides.  Null ids are skipped; all others count exactly as given.
    """
    most = int(1 / share * 1.1)
    reports = []
    for feed, rows in feeds.items():
        known = rows.filter(F.col(column).isNotNull())
        top = known.agg(F.count(F.lit(1)).alias("feed_rows"), F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"))
        found = top.select(F.lit(feed).alias("feed"), "feed_rows", F.explode("top").alias("top"))
        reports.append(
            found.select("feed", F.col("top.item").alias(column), F.col("top.count").alias("approx_rows"), "feed_rows").filter(
                F.col("approx_rows") >= 0.95 * share * F.col("feed_rows")
            )
        )
    return reduce(DataFrame.unionByName, reports)
