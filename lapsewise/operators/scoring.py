"""A multi-factor lapse-risk score and the weight of each risk driver.

Features use only panel rows up to the cutoff month; the label is whether the
three-miss rule fires in the following months.  The registrar's lapse flag and
date, and the investor id itself, never enter the features, since they leak
the outcome.  Training and scoring are Spark ML pipelines, so they scale with
the number of investors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, PAID
from lapsewise.operators.common import INVESTOR, MONTH, with_miss_runs
from lapsewise.operators.lapses import label_lapses
from lapsewise.session import scratch_path

NUMERIC_FEATURES = (
    "rows_so_far",
    "months_on_book",
    "missing_months",
    "total_missed",
    "miss_rate",
    "current_miss_run",
    "longest_miss_run",
    "missed_last_3",
    "missed_last_6",
    "run_is_1",
    "run_is_2",
    "months_since_miss",
    "unknown_statuses",
    "log_amount",
    "amount_changed",
)
CATEGORICAL_FEATURES = ("sebi_category", "city_tier")


def _month_number(c):
    return F.year(c) * 12 + F.month(c)


def risk_features(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per investor with a row in the cutoff month: features from rows up to the cutoff only."""
    return features_from_runs(with_miss_runs(panel.filter(F.col(MONTH) <= F.lit(cutoff))), cutoff)


def features_from_runs(runs: DataFrame, cutoff: dt.date) -> DataFrame:
    """``risk_features`` from rows that have their ``miss_run``, which no later row changes."""
    runs = runs.filter(F.col(MONTH) <= F.lit(cutoff))
    months_back = _month_number(F.lit(cutoff)) - _month_number(F.col(MONTH))
    missed = F.col("payment_status") == MISSED
    per = runs.groupBy(INVESTOR).agg(
        F.count(F.lit(1)).alias("rows_so_far"),
        F.min(MONTH).alias("_first"),
        F.max(MONTH).alias("_last"),
        F.count_if(missed).alias("total_missed"),
        F.max_by("miss_run", MONTH).alias("current_miss_run"),
        F.max("miss_run").alias("longest_miss_run"),
        F.count_if(missed & (months_back < 3)).alias("missed_last_3"),
        F.count_if(missed & (months_back < 6)).alias("missed_last_6"),
        F.min(F.when(missed, months_back)).alias("_since_miss"),
        F.count_if(~F.col("payment_status").isin(PAID, MISSED) | F.col("payment_status").isNull()).alias("unknown_statuses"),
        F.max_by(F.struct("sip_amount", "sebi_category", "city_tier"), MONTH).alias("_now"),
        (F.min("sip_amount") != F.max("sip_amount")).alias("_changed"),
    )
    on_book = _month_number(F.col("_last")) - _month_number(F.col("_first")) + 1
    return per.filter(F.col("_last") == F.lit(cutoff)).select(
        INVESTOR,
        F.col("rows_so_far").cast("double"),
        on_book.cast("double").alias("months_on_book"),
        (on_book - F.col("rows_so_far")).cast("double").alias("missing_months"),
        F.col("total_missed").cast("double"),
        (F.col("total_missed") / F.col("rows_so_far")).alias("miss_rate"),
        F.col("current_miss_run").cast("double"),
        F.col("longest_miss_run").cast("double"),
        F.col("missed_last_3").cast("double"),
        F.col("missed_last_6").cast("double"),
        (F.col("current_miss_run") == 1).cast("double").alias("run_is_1"),
        (F.col("current_miss_run") == 2).cast("double").alias("run_is_2"),
        F.log1p(F.coalesce(F.col("_since_miss"), F.col("rows_so_far") + 12)).cast("double").alias("months_since_miss"),
        F.col("unknown_statuses").cast("double"),
        F.log1p(F.coalesce(F.col("_now.sip_amount"), F.lit(0))).alias("log_amount"),
        F.coalesce(F.col("_changed"), F.lit(False)).cast("double").alias("amount_changed"),
        F.coalesce(F.col("_now.sebi_category"), F.lit("unknown")).alias("sebi_category"),
        F.coalesce(F.col("_now.city_tier"), F.lit("unknown")).alias("city_tier"),
    )


def risk_labels(panel: DataFrame, cutoff: dt.date, horizon_end: dt.date, k: int = 3) -> DataFrame:
    """Per investor: whether the rule lapse falls after the cutoff and no later than ``horizon_end``.

    Investors already lapsed by the cutoff are marked so they can be excluded.
    """
    lapse = label_lapses(panel, k).groupBy(INVESTOR).agg(F.max("discontinuation_date").alias("_lapse"))
    return lapse.select(
        INVESTOR,
        F.coalesce((F.col("_lapse") > F.lit(cutoff)) & (F.col("_lapse") <= F.lit(horizon_end)), F.lit(False)).cast("double").alias("label"),
        F.coalesce(F.col("_lapse") <= F.lit(cutoff), F.lit(False)).alias("lapsed_before"),
    )


def area_under_curve(scored: DataFrame, by: str, value: str) -> DataFrame:
    """Per ``by``: the exact area under the ROC curve of ``value`` for telling label 1 from 0 (``area``).

    Tied pairs count half.  Rows are first counted per distinct value, and the
    running sums go over these counts: the values must be few, as counts of months
    or scores of a few decimals are.  NULL if either label is missing.
    """
    counts = scored.groupBy(by, value).agg(F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no"))
    below = F.sum("no").over(Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    won = F.col("yes") * (F.coalesce(below, F.lit(0)) + F.col("no") / 2)
    pairs = F.sum("yes") * F.sum("no")
    return counts.withColumn("_won", won).groupBy(by).agg(F.when(pairs > 0, F.sum("_won") / pairs).alias("area"))


def add_months(day: dt.date, months: int) -> dt.date:
    """The first day of the month that comes so many months after a day's own."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def risk_score_backtest(panel: DataFrame, cutoffs: tuple[dt.date, ...], horizon: int = 6, lookbacks: tuple[int, ...] = (6, 9, 12)) -> DataFrame:
    """How well a risk score would have found coming lapses at past dates, beside the missed-payment count.

    At each cutoff a model is trained anew on snapshots of ``lookbacks`` months
    before, whose following ``horizon`` months had passed by then, and scores the
    investors with a row at the cutoff and no lapse yet.  Snapshots hold only rows up
    to their month, and each is made once for all cutoffs that use it.  The rows are
    stored by investor with their runs of misses, so each snapshot is one aggregate that
    combines them before its shuffle.  Scores have four decimals.  Each model is saved
    and loaded before it scores: a freshly trained one keeps its training summary and with
    it the session, which cannot go to the tasks once any query in it was observed.
    """
    if min(lookbacks) < horizon:
        raise ValueError("a snapshot can only teach what had happened by the cutoff")
    spark = panel.sparkSession
    path = scratch_path(spark, "risk-backtest")
    columns = (INVESTOR, MONTH, "payment_status", "sip_amount", "sebi_category", "city_tier")
    lapse = label_lapses(panel).groupBy(INVESTOR).agg(F.max("discontinuation_date").alias("lapse"))
    lapse.write.parquet(f"{path}/lapses")
    with_miss_runs(panel.select(*columns)).select(*columns, "miss_run").write.parquet(f"{path}/runs")
    runs, lapse = spark.read.parquet(f"{path}/runs"), spark.read.parquet(f"{path}/lapses")

    snapshots = {add_months(c, -back) for c in cutoffs for back in (0, *lookbacks)}
    for day in sorted(snapshots):
        coming = F.coalesce(F.col("lapse") <= F.lit(add_months(day, horizon)), F.lit(False)).cast("double")
        known = features_from_runs(runs, day).join(lapse, INVESTOR).filter(F.col("lapse").isNull() | (F.col("lapse") > F.lit(day)))
        known.withColumn("label", coming).drop("lapse").write.parquet(f"{path}/snapshots/day={day}")

    at = lambda *days: spark.read.parquet(*[f"{path}/snapshots/day={d}" for d in days])
    parts = []
    for cutoff in cutoffs:
        past, now = at(*[add_months(cutoff, -back) for back in lookbacks]), at(cutoff)
        both = past.agg(F.count_distinct("label")).first()[0] == 2
        chance = vector_to_array("probability")[1]
        if both:
            risk_pipeline().fit(past).save(model := f"{path}/models/{cutoff}")
            scored = PipelineModel.load(model).transform(now).withColumn("score", F.round(chance, 4))
        else:
            scored = now.withColumn("score", F.lit(0.0))
        parts.append(scored.select(F.lit(cutoff).alias("cutoff_month"), "label", "total_missed", "score"))
    scored = reduce(DataFrame.union, parts)
    scored.write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    sizes = scored.groupBy("cutoff_month").agg(F.count("*").alias("scored_investors"), F.count_if(F.col("label") == 1).alias("lapsed_investors"))
    months = spark.createDataFrame([(c,) for c in cutoffs], "cutoff_month date")
    areas = [area_under_curve(scored, "cutoff_month", c).withColumnRenamed("area", name) for c, name in (("total_missed", "missed_count_auc"), ("score", "score_auc"))]
    return reduce(lambda a, b: a.join(b, "cutoff_month", "left"), [months, sizes, *areas]).fillna(0, ["scored_investors", "lapsed_investors"])


def held_out_flag(digits: tuple[str, ...] = ("0", "1", "2")) -> F.Column:
    return F.substring(F.col(INVESTOR), -1, 1).isin(*digits)


def risk_dataset(panel: DataFrame, cutoff: dt.date, horizon_end: dt.date) -> DataFrame:
    """Scored investors (a row at the cutoff, no rule lapse by then) with features, label and hold-out flag."""
    feats = risk_features(panel, cutoff)
    labels = risk_labels(panel, cutoff, horizon_end)
    return (
        feats.join(labels, INVESTOR, "left")
        .filter(~F.coalesce(F.col("lapsed_before"), F.lit(False)))
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
        .withColumn("held_out", held_out_flag())
        .drop("lapsed_before")
    )


def risk_pipeline(kind: str = "logistic", reg: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES])
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    if kind == "boosted":
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=7)
    else:
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def fit_risk_model(data: DataFrame, kind: str = "logistic") -> PipelineModel:
    """Fits the pipeline on the investors not held out."""
    return risk_pipeline(kind).fit(data.filter(~F.col("held_out")))


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    scored = model.transform(data)
    return scored.select(INVESTOR, vector_to_array("probability")[1].alias("risk_score"), "held_out", "label")


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the score against the label over held-out investors."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.filter(F.col("held_out"))))


def driver_weights(model: PipelineModel, data: DataFrame) -> DataFrame:
    """One row per feature: standardized coefficient, odds ratio per standard deviation, and rank.

    Category and tier levels are separate drivers named after the level.  The
    one-hot encoder drops the bucket kept for unseen levels, so each
    categorical contributes one coefficient per level seen in training.
    """
    spark = data.sparkSession
    names = list(NUMERIC_FEATURES)
    for i, c in enumerate(CATEGORICAL_FEATURES):
        names += [f"{c}={label}" for label in model.stages[i].labels]
    coefs = [float(x) for x in model.stages[-1].coefficients.toArray()]
    rows = list(zip(names, coefs))
    weights = spark.createDataFrame(rows, "driver string, coefficient double")
    rank = F.row_number().over(Window.orderBy(F.desc(F.abs(F.col("coefficient"))), "driver"))
    return weights.withColumn("odds_ratio", F.exp("coefficient")).withColumn("rank", rank.cast("int")).orderBy("rank")
