"""Remaining-life regressor for engine cycles: boosted trees with patience-based early stopping.

Training fits up to ``max_rounds`` boosting rounds on the training units,
reads the validation error after every round (``evaluateEachIteration``),
picks the best round under the patience rule and cuts the ensemble after it.
Later trees have no part in earlier ones, so what is left equals a fit of that many
rounds.  The fitted pipeline (assembler and trees) is
saved with its ordered feature names, parameters and metrics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.columns import asymmetric_penalty, clip, cycle_urgency
from telemetra.models.store import load_latest, new_version, save_metadata

#: Boosting rounds between two checkpoints of the running predictions; writing them takes as long as several rounds on small data.
CHECKPOINT_ROUNDS = 50


@dataclass
class BoostParams:
    max_rounds: int = 500
    max_depth: int = 5
    step_size: float = 0.03
    subsampling_rate: float = 0.8
    feature_fraction: float = 0.8
    min_instances: int = 5
    patience: int = 30
    seed: int = 42
    extra: dict = field(default_factory=dict)


def _regressor(p: BoostParams, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction", lossType="squared",
        maxIter=rounds, maxDepth=p.max_depth, stepSize=p.step_size, subsamplingRate=p.subsampling_rate,
        featureSubsetStrategy=str(p.feature_fraction), minInstancesPerNode=p.min_instances, seed=p.seed,
        maxBins=64, checkpointInterval=CHECKPOINT_ROUNDS,
    )


def training_partitions(df: DataFrame, rows_per_partition: int = 100_000) -> int:
    """Partitions for an iterative fit, by the number of rows alone, so that sampling doesn't depend on the cluster."""
    return max(1, -(-df.count() // rows_per_partition))


def best_round(errors: list[float], patience: int) -> int:
    """1-based round with the lowest validation error, stopping after ``patience`` rounds without improvement."""
    best, best_i = float("inf"), 0
    for i, e in enumerate(errors):
        if e < best:
            best, best_i = e, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The ensemble's first ``rounds`` trees with their weights, as a model of its own."""
    context = SparkContext.getOrCreate()  # side threads have no active session
    whole = model._java_obj
    trees = context._gateway.new_array(context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for n, (tree, weight) in enumerate(zip(whole.trees()[:rounds], whole.treeWeights()[:rounds])):
        trees[n], weights[n] = tree, weight
    cut = context._jvm.org.apache.spark.ml.regression.GBTRegressionModel(whole.uid(), trees, weights, whole.numFeatures())
    return model._copyValues(GBTRegressionModel(cut)._resetUid(model.uid))


def fit(train: DataFrame, valid: DataFrame | None, features=config.MODEL_FEATURES, params: BoostParams | None = None,
        label: str = "rul") -> tuple[PipelineModel, int]:
    """Fit with early stopping on ``valid``; returns the pipeline and the chosen round count."""
    p = params or BoostParams()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    labelled = train.withColumn("label", F.col(label).cast("double"))
    tr = assembler.transform(labelled).select("features", "label")
    tr = tr.repartition(training_partitions(tr)).cache()
    trees, rounds = _regressor(p, p.max_rounds).fit(tr), p.max_rounds
    tr.unpersist()
    # without validation units (tiny fleets) every round stays
    if valid is not None and not valid.isEmpty():
        va = assembler.transform(valid.withColumn("label", F.col(label).cast("double"))).select("features", "label")
        rounds = best_round(list(trees.evaluateEachIteration(va, "squared")), p.patience)
        trees = first_rounds(trees, rounds)
    return PipelineModel(stages=[assembler, trees]), rounds


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``rul_raw``, ``rul_clipped`` and ``urgency``; absent features count as 0."""
    feats = model.stages[0].getInputCols()
    missing = [c for c in feats if c not in features.columns]
    filled = features.select("*", *[F.lit(0.0).alias(c) for c in missing])
    out = model.transform(filled).withColumnRenamed("prediction", "rul_raw")
    clipped = clip(F.col("rul_raw"), 0.0, float(config.RUL_CLIP))
    return out.withColumn("rul_clipped", clipped).withColumn("urgency", cycle_urgency("rul_clipped")).drop("features")


def rmse_mae_score(df: DataFrame, pred: str, truth: str) -> dict:
    d = F.col(pred) - F.col(truth)
    r = df.agg(
        F.sqrt(F.avg(d * d)).alias("rmse"), F.avg(F.abs(d)).alias("mae"), F.sum(asymmetric_penalty(d)).alias("score")
    ).first()
    return {"rmse": r["rmse"], "mae": r["mae"], "asymmetric_score": r["score"]}


def split_errors(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """The model's errors on each split of a prepared dataset: counts, RMSE, MAE, summed penalty, mean and spread.

    Predictions for test engines are clipped to the range of the labels, others are as the model gives them.
    """
    scored = model.transform(dataset)
    predicted = F.when(F.col("split") == "test", clip(F.col("prediction"), 0.0, float(config.RUL_CLIP))).otherwise(F.col("prediction"))
    rows = scored.select("split", "unit_number", (predicted - F.col("rul")).alias("error"))
    found = rows.groupBy("split").agg(
        F.count_distinct("unit_number").alias("units"), F.count(F.lit(1)).alias("row_count"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
        F.sum(asymmetric_penalty("error")).alias("asymmetric_score"), F.avg("error").alias("mean_error"),
        F.stddev_pop("error").alias("std_error"),
    )
    splits = dataset.sparkSession.createDataFrame([(s,) for s in ("train", "validation", "test")], "split string")
    return splits.join(found, "split", "left").fillna(0, ["units", "row_count"])


def train_and_save(spark: SparkSession, dataset: DataFrame, home: str, params: BoostParams | None = None) -> None:
    """Fit on the train split, stop early on validation, evaluate, save model and metadata as a new version."""
    p = params or BoostParams()
    ds = dataset.cache()
    train = ds.filter(F.col("split") == "train")
    valid = ds.filter(F.col("split") == "validation")
    test = ds.filter(F.col("split") == "test")
    model, rounds = fit(train, valid, params=p)
    metrics = {}
    for name, part in (("train", train), ("validation", valid)):
        if not part.isEmpty():
            metrics[name] = rmse_mae_score(model.transform(part), "prediction", "rul")
    scored_test = score(model, test)
    metrics["test"] = rmse_mae_score(scored_test, "rul_clipped", "rul")
    path = new_version(home)
    model.write().save(f"{path}/model")
    meta = {
        "model_name": "cycle_rul_gbt",
        "feature_names": list(config.MODEL_FEATURES),
        "parameters": {
            "max_rounds": p.max_rounds, "rounds": rounds, "max_depth": p.max_depth, "learning_rate": p.step_size,
            "subsample": p.subsampling_rate, "colsample": p.feature_fraction, "min_child_weight": p.min_instances,
            "patience": p.patience, "seed": p.seed, "clip": config.RUL_CLIP,
        },
        "metrics": metrics,
    }
    save_metadata(spark, path, meta)
    ds.unpersist()


def load(spark: SparkSession, home: str) -> tuple[PipelineModel, dict] | None:
    """The newest saved model with its metadata, if there is one."""
    meta = load_latest(spark, home)
    return meta and (PipelineModel.load(f"{meta['path']}/model"), meta)
