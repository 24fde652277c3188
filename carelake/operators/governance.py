"""Column masking by role, lineage tags and releases for research.

A masking policy maps protected column names (matched ignoring case) to mask
expressions.  Privileged roles, matched exactly, see the input unchanged; every
other role sees one projection with the protected columns replaced.  The role
comes from the caller, so this is a view over the data, not access control.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import normalize_code, title_case

PRIVILEGED_ROLES = frozenset({"admin", "clinician"})
MASKED_NAME = "*** MASKED ***"


def mask_ssn(c: Column) -> Column:
    """``***-**-`` and the last four characters (all of a shorter value); null stays null."""
    return F.concat(F.lit("***-**-"), F.substring(c, -4, 4))


def mask_birth_date(c: Column) -> Column:
    """The year part and ``-**-**``; null stays null."""
    return F.concat(F.substring(c, 1, 4), F.lit("-**-**"))


def mask_name(c: Column) -> Column:
    """A fixed text, also for null names."""
    return F.lit(MASKED_NAME)


DEFAULT_POLICY: dict[str, Callable[[Column], Column]] = {
    "ssn": mask_ssn,
    "date_of_birth": mask_birth_date,
    "name": mask_name,
}


def mask_columns(
    df: DataFrame,
    role: str | None,
    policy: dict[str, Callable[[Column], Column]] | None = None,
    privileged: frozenset[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Role-appropriate view of ``df``; absent protected columns are skipped."""
    if role in privileged:
        return df
    rules = {k.lower(): v for k, v in (policy or DEFAULT_POLICY).items()}
    cols = []
    for name in df.columns:
        rule = rules.get(name.lower())
        cols.append(rule(F.col(name)).alias(name) if rule else F.col(name))
    return df.select(*cols)


def lineage_tag(df: DataFrame, source: str, column: str = "_lineage_source") -> DataFrame:
    """Every row unchanged plus a constant column naming the producing source."""
    return df.withColumn(column, F.lit(source))


def release_encounters(encounters: DataFrame, registry: DataFrame, secret: str, least_patients: int = 5) -> DataFrame:
    """Encounters of registered patients for research, without protected data.

    ``patient_key`` links the visits of one patient and cannot be worked out from
    the patient id without ``secret``.  Sex and birth year are withheld where fewer
    than ``least_patients`` of the released patients share them.
    """
    born = F.col("date_of_birth")
    year = (
        F.when(born.rlike(r"^[0-9]{4}(-[0-9]{2}-[0-9]{2})?\z"), F.substring(born, 1, 4))
        .when(born.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.substring(born, 7, 4))
        .cast("int")
    )
    once = registry.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"), F.first("sex").alias("sex"), F.first("date_of_birth").alias("date_of_birth"))
    people = once.filter("_n = 1").select("patient_id", normalize_code("sex").alias("sex"), year.alias("birth_year"))
    people = people.join(encounters.select("patient_id").distinct(), "patient_id", "left_semi").checkpoint(eager=True)
    groups = people.groupBy("sex", "birth_year").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least_patients)
    groups = groups.select(F.struct("sex", "birth_year").alias("_shared"))
    shown = people.join(groups, F.struct("sex", "birth_year").eqNullSafe(F.col("_shared")), "left")
    key = F.lit(secret)
    shown = shown.select(
        "patient_id",
        F.sha2(F.concat(key, F.sha2(F.concat(key, "patient_id"), 256)), 256).alias("patient_key"),
        F.col("_shared.sex").alias("sex"),
        F.col("_shared.birth_year").alias("birth_year"),
    )
    return encounters.join(shown, "patient_id").select(
        "patient_key",
        "sex",
        "birth_year",
        F.trunc("event_date", "month").alias("event_month"),
        normalize_code("facility").alias("facility"),
        title_case("encounter_type").alias("encounter_type"),
    )


def release_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two releases hold in different numbers, with both numbers.

    Releases have no key and many equal rows, so each row counts: replacing
    ``rows_before`` copies of every listed row by ``rows_after`` turns one release
    into the other.  Nulls are equal here, and one aggregate finds all of it.
    """
    marked = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)))
    counted = marked.groupBy(*before.columns).agg(
        F.count_if(F.col("_after") == 0).alias("rows_before"), F.count_if(F.col("_after") == 1).alias("rows_after")
    )
    return counted.filter("rows_before != rows_after")
