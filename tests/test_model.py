from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from support import sf_dir
from tickforge.functions.grid import utc_date
from tickforge.plans.model import anomaly_flag_model
from tickforge.sources.tables import read_ticks


def test_held_out_auc(spark):
    d = sf_dir("sf0.1")
    ticks = read_ticks(spark, d)
    scores = anomaly_flag_model(spark, d)
    dates = sorted(r[0] for r in ticks.select(utc_date("timestamp")).distinct().collect())
    cutoff = dates[-7]
    held = ticks.where(utc_date("timestamp") >= F.lit(cutoff))
    assert scores.count() == held.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    labelled = scores.join(held.where(F.col("is_anomaly").isNotNull())
                           .select("id", F.col("is_anomaly").cast("double").alias("label")), "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.75, auc


def test_scores_ignore_labels_of_scored_ticks(spark):
    d = sf_dir("sf0.01")
    ticks = read_ticks(spark, d)
    dates = sorted(r[0] for r in ticks.select(utc_date("timestamp")).distinct().collect())
    cutoff = dates[-7]
    from tickforge.operators.model import score_anomalies

    flipped = ticks.withColumn(
        "is_anomaly", F.when(utc_date("timestamp") >= F.lit(cutoff), ~F.col("is_anomaly"))
        .otherwise(F.col("is_anomaly")))
    a = score_anomalies(ticks).withColumnRenamed("score", "a")
    b = score_anomalies(flipped).withColumnRenamed("score", "b")
    diff = a.join(b, "id").where(F.abs(F.col("a") - F.col("b")) > 1e-12).count()
    assert diff == 0
