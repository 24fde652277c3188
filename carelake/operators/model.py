"""A learned deterioration-risk model on patient-view features.

Training and scoring run on Spark ML (distributed logistic regression over
assembled, standardised features), so they scale with the patient count.  The
feature table is checkpointed once, so the optimiser's passes read it instead
of recomputing the patient view on every iteration.
Labels come from care outcomes: copies count once and a patient with
conflicting labels counts as deteriorated.  A deterministic hash of the patient
id holds a quarter of the labelled patients out of training, so the split does
not depend on partitioning and the same patients are held out on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "total_encounters",
    "facilities_visited",
    "providers_seen",
    "total_claims",
    "total_claim_amount",
    "total_labs",
)
HOLDOUT_PERCENT = 25


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """One label per patient: 1 if any outcome says deteriorated."""
    return outcomes.groupBy("patient_id").agg(F.max("deteriorated").cast("double").alias("label"))


def is_held_out(c: str = "patient_id", percent: int = HOLDOUT_PERCENT):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(100)) < percent


def feature_frame(view: DataFrame) -> DataFrame:
    """Log-scaled measures: counts and money are heavy-tailed."""
    return view.select(
        "patient_id", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_f_{c}") for c in FEATURES]
    )


def train_and_score(view: DataFrame, outcomes: DataFrame, reg: float = 0.01) -> DataFrame:
    """Fit on labelled patients outside the hold-out and score every view row.

    Output: patient_id, probability of deterioration, predicted_high
    (probability >= 0.5) and held_out (labelled and held out of training).
    """
    feats = feature_frame(view).checkpoint(eager=True)
    labels = outcome_labels(outcomes)
    train = feats.join(labels, "patient_id").filter(~is_held_out()).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats.join(labels, "patient_id", "left"))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "patient_id",
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted_high"),
        (F.col("label").isNotNull() & is_held_out()).alias("held_out"),
    )


def held_out_auc(scores: DataFrame, outcomes: DataFrame) -> float:
    """Area under the ROC curve of the probabilities on held-out patients."""
    rows = scores.filter("held_out").join(outcome_labels(outcomes), "patient_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(rows)
