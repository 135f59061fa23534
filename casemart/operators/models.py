"""Fraud models trained on flags and review outcomes, to replace the manually assigned rule points.

A case's only features are the rules that flagged it, so cases are aggregated by rule set before training.
The weighted rule sets give the same model as the individual cases, and remain few as case volume grows.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.calibration import case_labels
from casemart.sources.scratch import materialize

_COLUMN_PARAMS = {"labelCol": "target", "weightCol": "cases"}
_ESTIMATOR_FACTORIES = {
    "logistic": lambda: LogisticRegression(regParam=0.001, tol=1e-4, **_COLUMN_PARAMS),
    "boosted": lambda: GBTClassifier(
        maxIter=15,
        maxDepth=2,
        stepSize=0.4,
        minWeightFractionPerNode=0.01,
        seed=1,
        **_COLUMN_PARAMS
    ),
}
MODEL_KINDS = tuple(_ESTIMATOR_FACTORIES)


def rules_by_case(flags: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``rules`` that flagged each case. Null rules are ignored, but their case is kept."""
    valid_flags = flags.filter("case_id IS NOT NULL")
    return valid_flags.groupBy("case_id").agg(
        F.sort_array(F.collect_set("rule_id")).alias("rules")
    )


def labelled_cases(
    flags: DataFrame, outcomes: DataFrame, test_from: date | None = None
) -> DataFrame:
    """Return each flagged case with its ``rules``, ``label`` and ``split`` (train, test or unlabelled).

    Cases last decided on or after ``test_from`` are held out for out-of-time testing.
    """
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("decided_on") >= F.lit(test_from), "test")
        .otherwise("train")
    )
    cases = rules_by_case(flags).join(case_labels(outcomes), "case_id", "left")
    return cases.select("case_id", "rules", "label", split.alias("split"))


def fit_risk_model(cases: DataFrame, kind: str, path: str) -> PipelineModel | None:
    """Fit one of the ``MODEL_KINDS`` on the train split and save it to ``path``, which must not exist yet.

    Returns None if the split lacks either class, and otherwise the model reloaded from ``path``. A freshly fitted
    model references its training summary, and through it the session, which would be serialized into every
    scoring task.
    """
    train_df = materialize(
        cases.filter("split = 'train'")
        .groupBy("rules", F.col("label").cast("double").alias("target"))
        .agg(F.count("*").cast("double").alias("cases"))
    )
    exploded = train_df.select("target", F.explode_outer("rules").alias("rule"))
    targets, rules = exploded.agg(
        F.collect_set("target"), F.collect_set("rule")
    ).first()
    if len(targets) < 2:
        return None
    encoder = CountVectorizerModel.from_vocabulary(
        sorted(rules), "rules", "features", binary=True
    )
    PipelineModel(
        [encoder, _ESTIMATOR_FACTORIES[kind]().fit(encoder.transform(train_df))]
    ).save(path)
    return PipelineModel.load(path)


def with_probability(cases: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the fraud ``probability`` predicted from each case's ``rules``, or null if ``model`` is None."""
    if model is None:
        return cases.withColumn("probability", F.lit(None).cast("double"))
    return model.transform(cases).select(
        *cases.columns, vector_to_array("probability")[1].alias("probability")
    )


def score_cases(
    active_cases: DataFrame, flags: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return every active case, flagged or not, with its ``rules_fired`` count and fraud ``probability``."""
    case_rules = flags.select("case_id", "rule_id").unionByName(
        active_cases.select("case_id"), allowMissingColumns=True
    )
    scored = with_probability(rules_by_case(case_rules), model)
    return scored.selectExpr(
        "case_id", "bigint(size(rules)) AS rules_fired", "probability"
    )


def area_under_roc(cases: DataFrame, score_col: str = "probability") -> float | None:
    """Return the ROC AUC of ``score_col``, or None unless there are both confirmed and cleared cases."""
    counts = materialize(
        cases.dropna(subset=["label", score_col])
        .groupBy(
            F.col(score_col).cast("double").alias("score"),
            F.col("label").cast("double").alias("target"),
        )
        .count()
    )
    if counts.select("target").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", weightCol="count", numBins=0
    )
    return evaluator.evaluate(counts)
