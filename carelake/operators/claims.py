"""Claims and the visits they are for.

``links`` pairs claim ids with encounter ids.  One claim can name several visits
and one visit can have several claims, so links are reduced to distinct pairs
before any join and never multiply the rows that are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import normalize_code


def denial_rate_by_specialty(claims: DataFrame, links: DataFrame, encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims, denied claims and their share per provider specialty.

    Exact copies of a claim count once, resubmissions with other values count
    again.  A claim counts once in each specialty that its visits lead to, and in
    the null specialty only when they lead to none.
    """
    dim = providers.select("provider_id", normalize_code("specialty").alias("specialty")).filter(F.col("specialty").isNotNull())
    seen_by = encounters.select("encounter_id", "provider_id").join(dim, "provider_id")
    reached = links.select("claim_id", "encounter_id").distinct().join(seen_by, "encounter_id").select("claim_id", "specialty").distinct()
    denied = F.coalesce(normalize_code("claim_status") == "DENIED", F.lit(False))
    per_id = claims.distinct().groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(denied).alias("denied_claims")
    )
    return (
        per_id.join(reached, "claim_id", "left")
        .groupBy("specialty")
        .agg(F.sum("claims").alias("claims"), F.sum("denied_claims").alias("denied_claims"))
        .withColumn("denial_rate", F.col("denied_claims") / F.col("claims"))
    )


def unclaimed(encounters: DataFrame, claims: DataFrame, links: DataFrame) -> DataFrame:
    """Encounters that no known claim names, cancelled ones left out."""
    claimed = links.join(claims.select("claim_id").distinct(), "claim_id", "left_semi").select("encounter_id").distinct()
    took_place = F.coalesce(normalize_code("status") != "CANCELLED", F.lit(True))
    return encounters.filter(took_place).join(claimed, "encounter_id", "left_anti")
