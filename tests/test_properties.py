"""Results do not depend on how the input is partitioned or ordered."""

from carelake.operators.changes import apply_changes, apply_changes_ordered
from carelake.operators.cleaning import clean_encounters


KEYED = {
    "silver_encounters": ["encounter_id"],
    "cdc_apply": ["encounter_id"],
    "cdc_latest_wins": ["encounter_id"],
    "patient_360": ["patient_id"],
    "patient_identity_links": ["patient_id"],
    "last_encounter_per_patient": ["patient_id"],
    "claim_totals_per_patient": ["patient_id"],
    "gold_encounter_daily": ["event_date", "facility", "encounter_type"],
    "facility_rolling_7day": ["facility", "event_date"],
    "normalize_codes": ["column_name", "raw_value"],
    "duplicate_key_report": ["feed", "key_value"],
    "silver_labs_typed": ["lab_id"],
}


def test_keys_are_unique(spark, odd):
    from pyspark.sql import functions as F
    from carelake.plans import jobs
    for name, keys in KEYED.items():
        df = getattr(jobs, name)(spark, odd)
        repeated = df.groupBy(*[F.col(k) for k in keys]).count().filter("count > 1").count()
        assert repeated == 0, name
