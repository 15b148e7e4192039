"""How likely a guest is to confirm an offer.

Labels come from each request's latest answer: 1 when it confirms (exactly
``'1'``), 0 for any other non-null confirmation text.  Features describe the
stay and the offer: the chosen option number, the stay length, how far ahead
the stay is, the party, whether preferences were given, the arrival month and
weekday, and how long the guest took to answer; never the confirmation.

Requests with ``request_id % 10 = 0`` are held out of fitting, and the
model's quality on them (area under the ROC curve, mean score against the
share of confirmations) is reported next to the scores.  Fitting and scoring
use Spark ML's gradient-boosted trees, which train on the partitioned
DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import parse_count
from innkeep.operators.booking import latest_answers
from innkeep.operators.requests import clean_requests
from innkeep.session import cut_lineage

HOLD_OUT_MOD = 10
# Most rows that one task keeps in memory while the trees are fitted, about 500 bytes each.
TASK_ROWS = 250_000
FEATURES = [
    "opt",
    "opt_valid",
    "answered",
    "nights",
    "lead_days",
    "adults",
    "kids",
    "party",
    "any_room",
    "any_bed",
    "start_month",
    "start_weekday",
    "delay_hours",
]


def _no_pref(c) -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col(c))).isin("any", ""), F.lit(True)).cast("double")


def confirm_features(raw_requests: DataFrame, choices: DataFrame) -> DataFrame:
    """Valid requests with their feature columns and ``label`` (null when there is no answer)."""
    valid = clean_requests(raw_requests).where(F.col("reject_reason").isNull())
    answers = latest_answers(choices)
    opt = parse_count("option_no")
    joined = valid.join(answers.select("request_id", "chosen_at", "option_no", "confirm"), "request_id", "left")
    return joined.select(
        "request_id",
        F.when(F.col("confirm").isNotNull(), (F.col("confirm") == "1").cast("double")).alias("label"),
        F.coalesce(F.least(F.greatest(opt, F.lit(-1)), F.lit(9)), F.lit(-2)).cast("double").alias("opt"),
        F.coalesce(opt.between(1, 5), F.lit(False)).cast("double").alias("opt_valid"),
        F.col("chosen_at").isNotNull().cast("double").alias("answered"),
        F.datediff("end_date", "start_date").cast("double").alias("nights"),
        F.datediff("start_date", F.to_date("received_at")).cast("double").alias("lead_days"),
        F.col("adults").cast("double").alias("adults"),
        F.col("kids").cast("double").alias("kids"),
        (F.col("adults") + F.col("kids")).cast("double").alias("party"),
        _no_pref("pref_room").alias("any_room"),
        _no_pref("pref_bed").alias("any_bed"),
        F.month("start_date").cast("double").alias("start_month"),
        F.weekday("start_date").cast("double").alias("start_weekday"),
        F.coalesce(
            (F.col("chosen_at").cast("double") - F.col("received_at").cast("double")) / 3600.0, F.lit(-1.0)
        ).alias("delay_hours"),
    )


def spread(rows: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` in so many partitions that each holds about ``task_rows``; small tables stay as they are.

    Stored rows are far smaller than in memory, so a file split may hold many millions.
    """
    parts = -(-rows.count() // task_rows)
    return rows.repartition(parts, key) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows


def confirm_propensity(raw_requests: DataFrame, choices: DataFrame, seed: int = 7):
    """Return ``(scores, quality)``.

    ``scores``: one row per valid request, ``request_id, p_confirm``.
    ``quality``: one row with the held-out ``auc``, ``mean_p`` and
    ``share_confirmed`` and the number of held-out requests.
    """
    data = cut_lineage(confirm_features(raw_requests, choices))
    held = F.col("request_id") % HOLD_OUT_MOD == 0
    train = spread(data.where(F.col("label").isNotNull() & ~held), "request_id")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxDepth=5, maxIter=20, stepSize=0.1, seed=seed),
        ]
    ).fit(train)
    scored = model.transform(data).withColumn("p_confirm", vector_to_array("probability")[1])
    test = scored.where(F.col("label").isNotNull() & held)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(test)
    quality = test.agg(
        F.lit(auc).alias("auc"),
        F.avg("p_confirm").alias("mean_p"),
        F.avg("label").alias("share_confirmed"),
        F.count(F.lit(1)).alias("n_held_out"),
    )
    return scored.select("request_id", F.col("p_confirm").cast("double").alias("p_confirm")), quality
