"""Identity clusters: registry entries of one person under several patient ids.

Two entries link when their SSNs reduced to digits are equal and nine digits
long, or when their normalised names are equal and non-empty and their birth
dates are equal and non-null.  Clusters are the connected components of the
links, so links chain.

Each link rule defines match groups (one per SSN, one per name and birth date).
Components come from ``carelake.operators.components``, which never pairs the
members of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import digits_only, normalize_name
from carelake.operators.components import connected_labels


def match_groups(demographics: DataFrame) -> DataFrame:
    """(patient_id, group) memberships of groups with at least two entries."""
    keys = demographics.select(
        "patient_id",
        digits_only("ssn").alias("_ssn"),
        normalize_name("name").alias("_name"),
        F.col("date_of_birth").alias("_dob"),
    )
    by_ssn = keys.filter(F.length("_ssn") == 9).select("patient_id", F.concat(F.lit("ssn:"), "_ssn").alias("group"))
    by_name = keys.filter((F.col("_name") != "") & F.col("_dob").isNotNull()).select(
        "patient_id", F.concat_ws("\u0001", F.lit("name"), "_name", "_dob").alias("group")
    )
    members = by_ssn.unionByName(by_name)
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_size")).filter("_size >= 2")
    return members.join(sizes.select("group"), "group").select("patient_id", "group")


def identity_clusters(demographics: DataFrame) -> DataFrame:
    """One row per registry entry: its cluster (smallest patient id of the
    component, itself when unlinked) and the cluster's number of entries."""
    labels = connected_labels(match_groups(demographics), "patient_id")
    entries = demographics.select("patient_id").join(labels, "patient_id", "left").select(
        "patient_id", F.coalesce("label", "patient_id").alias("cluster_id")
    )
    sizes = entries.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return entries.join(sizes, "cluster_id").select("patient_id", "cluster_id", "cluster_size")
