"""Fleet model jobs: sequence remaining-life, reconstruction anomalies, isolation forest, failure classes.

Trained models live in the shared model folder of the data folder; scoring
jobs load them and train only when nothing has been saved yet.  Every fit
uses training rows only.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.columns import calendar_urgency
from telemetra.models import boosting, classifier, isolation, reconstruction, saved_network, sequence
from telemetra.models.cycle_rul import training_partitions
from telemetra.models.store import load_latest, load_metadata, new_version, save_metadata
from telemetra.operators import cleaning, history, readings as rd
from telemetra.operators.features import apply_sequence_scaling, fit_sequence_scaling
from telemetra.operators.quantiles import exact_quantiles
from telemetra.sources.maintenance import normalise_records
from telemetra.workspace import checkpoint_root, cut_lineage, model_path, read_table, run_path

SEQ_LEN, SEQ_STRIDE = 10, 5


def _series(spark, data_dir):
    return cleaning.series_readings(read_table(spark, data_dir, "sensor_readings"))


def _stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series' keys and numbers, stored: removing copies shuffles whole readings, so jobs that read them often do it once."""
    path = run_path(spark, "series")
    _series(spark, data_dir).select("vehicle_id", "timestamp", "ingest_seq", *config.READING_NUMERIC).write.parquet(path)
    return spark.read.parquet(path)


def _history(spark, data_dir):
    return normalise_records(read_table(spark, data_dir, "maintenance_records"))[0]


# ---------------------------------------------------------------- sequence remaining life

def _labelled_windows(spark: SparkSession, series: DataFrame, hist: DataFrame) -> DataFrame:
    """Sliding windows with the target at their last reading and the split of that reading, materialised."""
    path = run_path(spark, "sequence_windows")
    # Windows hold few of the columns; the others would be shuffled and stored with every step.
    series = series.select("vehicle_id", "timestamp", "ingest_seq", *config.SEQUENCE_FEATURES)
    labelled = history.split_ordered(history.label_calendar_rul(series, hist)).drop("next_failure_date", "rul_category")
    labelled.write.parquet(f"{path}/readings")
    windows = rd.sliding_sequences(spark.read.parquet(f"{path}/readings"), SEQ_LEN, SEQ_STRIDE, keep=["rul_days", "split"])
    windows.filter("rul_days is not null and end_ingest_seq is not null").write.parquet(f"{path}/windows")
    return spark.read.parquet(f"{path}/windows")


def _train_sequence(spark: SparkSession, windows: DataFrame, home: str) -> dict:
    """Fit scaler and regressor on the training windows of a stored table and save them as a new version."""
    train = windows.filter(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("no labelled training windows")
    if train.agg(F.countDistinct("rul_days").alias("k")).first()["k"] < 2:
        raise ValueError("remaining-life labels are constant; nothing to learn")
    stats = fit_sequence_scaling(train, len(config.SEQUENCE_FEATURES))
    scaled = sequence.design(apply_sequence_scaling(windows, stats))
    coefs = sequence.fit(scaled.filter(F.col("split") == "train"), "rul_days")
    valid = sequence.predict(scaled.filter(F.col("split") == "validation"), coefs, ["vehicle_id", "end_row", "rul_days"])
    d = F.col("predictions")[0] - F.col("rul_days")
    m = valid.agg(F.sqrt(F.avg(d * d)).alias("rmse"), F.avg(F.abs(d)).alias("mae"), F.count(F.lit(1)).alias("n")).first()
    meta = {
        "model_name": "sequence_rul_linear",
        "feature_names": [f"t{t}_{c}" for t in range(SEQ_LEN) for c in config.SEQUENCE_FEATURES],
        "parameters": {"length": SEQ_LEN, "stride": SEQ_STRIDE, "ridge": sequence.RIDGE},
        "scaling": stats,
        "coefficients": coefs.tolist(),
        "metrics": {"validation_rmse": m["rmse"], "validation_mae": m["mae"], "validation_windows": m["n"],
                    "training_windows": train.count()},
    }
    save_metadata(spark, new_version(home), meta)
    return meta


def ensure_sequence_model(spark: SparkSession, data_dir: str, series: DataFrame | None = None, windows: DataFrame | None = None) -> dict:
    """The newest saved sequence model; trained first if there is none, on the stored ``series`` or ``windows`` that the caller has."""
    checkpoint_root(spark)
    home = model_path(spark, data_dir, "sequence_rul")
    if found := load_latest(spark, home):
        return found
    if windows is None:
        windows = _labelled_windows(spark, _stored_series(spark, data_dir) if series is None else series, _history(spark, data_dir))
    return _train_sequence(spark, windows, home)


def train_sequence_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sequence model; validation windows with actual and predicted days to the next failure."""
    checkpoint_root(spark)
    windows = _labelled_windows(spark, _stored_series(spark, data_dir), _history(spark, data_dir))
    meta = _train_sequence(spark, windows, model_path(spark, data_dir, "sequence_rul"))
    scaled = sequence.design(apply_sequence_scaling(windows.filter(F.col("split") == "validation"), [tuple(s) for s in meta["scaling"]]))
    pred = sequence.predict(scaled, np.array(meta["coefficients"]), ["vehicle_id", "end_row", "rul_days"])
    return pred.select(
        "vehicle_id", "end_row", F.col("rul_days").cast("bigint").alias("actual_rul_days"),
        F.col("predictions")[0].alias("predicted_rul_days"),
    )


def _latest_design(series: DataFrame, meta: dict) -> DataFrame:
    latest = rd.latest_sequence(series, SEQ_LEN).withColumn("end_row", F.col("last_ingest_seq"))
    return sequence.design(apply_sequence_scaling(latest, [tuple(s) for s in meta["scaling"]]))


def score_sequence_rul(spark: SparkSession, data_dir: str, series: DataFrame | None = None) -> DataFrame:
    """Each vehicle's predicted days of remaining life and urgency from its latest window; ``series`` are stored readings that the caller has."""
    checkpoint_root(spark)
    series = _stored_series(spark, data_dir) if series is None else series
    meta = ensure_sequence_model(spark, data_dir, series)
    pred = sequence.predict(_latest_design(series, meta), np.array(meta["coefficients"]), ["vehicle_id"])
    return pred.select("vehicle_id", F.col("predictions")[0].alias("rul_days")).withColumn(
        "urgency", calendar_urgency("rul_days")
    )


def saved_network_scoring(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    """Each vehicle's remaining days by a network of the caller's own, from its latest window; ``network`` is the file's path."""
    latest = rd.latest_sequence(_series(spark, data_dir), SEQ_LEN)
    scored = saved_network.score_sequences(latest, network, SEQ_LEN, len(config.SEQUENCE_FEATURES), name="rul_days")
    return scored.select("vehicle_id", "last_ingest_seq", "rul_days")


def rul_interval(spark: SparkSession, data_dir: str, members: int = 100, seed: int = 42) -> DataFrame:
    """Bagged ensemble: mean, population std and a 1.96-std band per vehicle's latest window."""
    checkpoint_root(spark)
    series = _stored_series(spark, data_dir)
    windows = _labelled_windows(spark, series, _history(spark, data_dir))
    meta = ensure_sequence_model(spark, data_dir, windows=windows)
    stats = [tuple(s) for s in meta["scaling"]]
    scaled = sequence.design(apply_sequence_scaling(windows.filter(F.col("split") == "train"), stats))
    coefs = sequence.fit(scaled, "rul_days", members=members, seed=seed, bootstrap=True)
    pred = sequence.predict(_latest_design(series, meta), coefs, ["vehicle_id"])
    n = F.size("predictions")
    mean = F.aggregate("predictions", F.lit(0.0), lambda a, x: a + x) / n
    out = pred.select("vehicle_id", "predictions", mean.alias("mean_rul"), n.cast("int").alias("members"))
    var = F.aggregate("predictions", F.lit(0.0), lambda a, x: a + (x - F.col("mean_rul")) * (x - F.col("mean_rul"))) / F.col("members")
    out = out.withColumn("std_rul", F.sqrt(var))
    return out.select(
        "vehicle_id", "members", "mean_rul", "std_rul",
        (F.col("mean_rul") - 1.96 * F.col("std_rul")).alias("lower"),
        (F.col("mean_rul") + 1.96 * F.col("std_rul")).alias("upper"),
    )


# ---------------------------------------------------------------- reconstruction anomalies

def _train_reconstruction(spark: SparkSession, train: DataFrame, medians: dict, home: str, k: int = 3) -> dict:
    """Fit scaler, components and threshold on the training readings, which are read several times, and save them as a new version."""
    model = reconstruction.fit(train, k)
    model["medians"] = medians
    thr = reconstruction.threshold(reconstruction.reconstruct(train, model).select("ingest_seq", "error"))
    path = new_version(home)
    reconstruction.save(spark, path, model, thr)
    return load_metadata(spark, path)


def _model_inputs(filled: DataFrame) -> DataFrame:
    """What fits read of the filled readings, stored: the model's inputs and the sensors that mark a reading as normal."""
    return cut_lineage(filled.select("ingest_seq", *config.ZSCORE_SENSORS, *[f"_f_{c}" for c in reconstruction.FEATURES]))


def _fit_reconstruction(spark: SparkSession, data_dir: str, series: DataFrame, k: int) -> dict:
    medians = cleaning.median_values(series, reconstruction.FEATURES)
    train = reconstruction.training_rows(_model_inputs(reconstruction.with_inputs(series, medians)))
    return _train_reconstruction(spark, train, medians, model_path(spark, data_dir, f"reconstruction_k{k}"), k)


def ensure_reconstruction_model(spark: SparkSession, data_dir: str, k: int = 3, series: DataFrame | None = None) -> dict:
    """The newest saved reconstruction model; trained first if there is none, on ``series`` if the caller has it stored."""
    checkpoint_root(spark)
    found = load_latest(spark, model_path(spark, data_dir, f"reconstruction_k{k}"))
    return found or _fit_reconstruction(spark, data_dir, _stored_series(spark, data_dir) if series is None else series, k)


def train_reconstruction_model(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Train the model; its training readings (normal by the z-score rule) with their reconstruction error."""
    checkpoint_root(spark)
    series = _stored_series(spark, data_dir)
    meta = _fit_reconstruction(spark, data_dir, series, k)
    rows = reconstruction.training_rows(reconstruction.with_inputs(series, meta["model"]["medians"]))
    return reconstruction.reconstruct(rows, meta["model"]).select("ingest_seq", "error")


def reconstruction_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = ensure_reconstruction_model(spark, data_dir)
    t = meta["threshold"]
    return spark.createDataFrame([(t["threshold"], t["mean_error"], t["std_error"], t["n"])],
                                 "threshold double, mean_error double, std_error double, n bigint")


def _detected(spark: SparkSession, data_dir: str, series: DataFrame | None = None) -> DataFrame:
    checkpoint_root(spark)
    series = _stored_series(spark, data_dir) if series is None else series
    meta = ensure_reconstruction_model(spark, data_dir, series=series)
    return reconstruction.detect(reconstruction.with_inputs(series, meta["model"]["medians"]), meta["model"], meta["threshold"]["threshold"])


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reading error, flag and score; the summary (count, rate, mean score, mean error per feature) is written beside it."""
    path = run_path(spark, "anomalies")
    residuals = [f"_r_{c}" for c in reconstruction.FEATURES]
    found = _detected(spark, data_dir).select("ingest_seq", "error", "is_anomaly", "score_ratio", "anomaly_score", *residuals)
    found.write.parquet(f"{path}/readings")
    det = spark.read.parquet(f"{path}/readings")
    summary = det.agg(
        F.count_if("is_anomaly").alias("anomalies"), F.avg(F.col("is_anomaly").cast("double")).alias("anomaly_rate"),
        F.avg("anomaly_score").alias("mean_score"),
        *[F.avg(F.col(f"_r_{c}") * F.col(f"_r_{c}")).alias(f"mean_error_{c}") for c in reconstruction.FEATURES],
    )
    summary.write.json(f"{path}/summary")
    return det.select("ingest_seq", "error", "is_anomaly", "score_ratio", "anomaly_score")


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconstruction.explain(_detected(spark, data_dir).filter("is_anomaly"))


# ---------------------------------------------------------------- isolation forest

def isolation_forest(spark: SparkSession, data_dir: str, trees: int = 100, sample_size: int = 256,
                     contamination: float = 0.1) -> DataFrame:
    """Isolation-forest scores of every deduplicated reading; flags above the training 90th percentile."""
    checkpoint_root(spark)
    series = _stored_series(spark, data_dir)
    filled = _model_inputs(reconstruction.with_inputs(series, cleaning.median_values(series, reconstruction.FEATURES)))
    train = reconstruction.training_rows(filled)
    stats = train.agg(*[F.avg(f"_f_{c}").alias(f"m_{c}") for c in reconstruction.FEATURES],
                      *[F.stddev_pop(f"_f_{c}").alias(f"s_{c}") for c in reconstruction.FEATURES]).first()
    mean = [stats[f"m_{c}"] for c in reconstruction.FEATURES]
    std = [stats[f"s_{c}"] or 1.0 for c in reconstruction.FEATURES]
    zcols = [f"_z_{c}" for c in reconstruction.FEATURES]
    train_z = reconstruction.standardise(train, mean, std)
    nodes = isolation.train(train_z, zcols, trees, sample_size)
    size = nodes.attrs["sample_size"]
    path = run_path(spark, "isolation_forest")
    spark.createDataFrame(nodes).coalesce(1).write.parquet(f"{path}/trees")
    # Every reading is scored once; the cut, the range and the result read the stored scores.
    isolation.score(reconstruction.standardise(filled, mean, std), zcols, nodes, size, ["ingest_seq"]).write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    train_scores = scored.join(train.select("ingest_seq"), "ingest_seq", "left_semi")
    cut = exact_quantiles(train_scores, ["raw_score"], [1.0 - contamination])["raw_score"][1.0 - contamination]
    save_metadata(spark, path, {"model_name": "isolation_forest", "feature_names": list(reconstruction.FEATURES),
                                "parameters": {"trees": trees, "sample_size": size, "contamination": contamination},
                                "threshold": cut, "mean": mean, "std": std})
    scored = scored.withColumn("is_anomaly", F.col("raw_score") > F.lit(cut))
    rng = scored.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi"))
    return scored.crossJoin(F.broadcast(rng)).select(
        "ingest_seq", "raw_score", "is_anomaly",
        F.when(F.col("hi") > F.col("lo"), (F.col("raw_score") - F.col("lo")) / (F.col("hi") - F.col("lo")))
        .otherwise(F.lit(0.0)).alias("anomaly_score"),
    )


# ---------------------------------------------------------------- failure classifiers

def _training_set(spark: SparkSession, series: DataFrame, hist: DataFrame) -> DataFrame:
    path = run_path(spark, "failure_training_set")
    history.failure_training_set(series, hist).write.parquet(path)
    return spark.read.parquet(path)


def _records(spark: SparkSession, data_dir: str, series: DataFrame | None = None) -> DataFrame:
    return _training_set(spark, _series(spark, data_dir) if series is None else series, _history(spark, data_dir))


def _train_classifiers(spark: SparkSession, records: DataFrame, home: str, target: str = "failure_type") -> dict:
    """Fit every candidate for the target and save them as a new version; its metadata lists classes and accuracies."""
    data, classes = classifier.prepared(classifier.split(records), target)
    if len(classes) < 2:
        raise ValueError(f"{target} has a single class; a classifier needs at least two")
    path = new_version(home)
    data = data.cache()
    results = classifier.train_candidates(data, classes)
    data.unpersist()
    for r in results:
        classifier.save_candidate(r["candidate"], r["model"], f"{path}/{r['candidate']}")
    meta = {
        "model_name": f"failure_classifier_{target}",
        "target": target,
        "classes": classes,
        "feature_names": list(classifier.FEATURES),
        "candidates": [{k: r[k] for k in ("candidate", "position", "validation_accuracy", "selected")} for r in results],
        "selected": next(r["candidate"] for r in results if r["selected"]),
        "parameters": {"random_forest": {"trees": 100, "depth": 10, "min_leaf": 2},
                       "gradient_boosting": {"rounds": 100, "depth": 5, "rate": 0.1},
                       "logistic_regression": {"max_iter": 1000}},
    }
    save_metadata(spark, path, meta)
    return {**meta, "path": path}


def ensure_classifiers(spark: SparkSession, data_dir: str, target: str = "failure_type", records: DataFrame | None = None) -> dict:
    """The newest saved classifiers of the target; trained first if there are none, on ``records`` if the caller has them."""
    checkpoint_root(spark)
    home = model_path(spark, data_dir, f"classifier_{target}")
    return load_latest(spark, home) or _train_classifiers(spark, _records(spark, data_dir) if records is None else records, home, target)


def train_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all candidates and report their validation accuracy and which one is selected."""
    checkpoint_root(spark)
    meta = _train_classifiers(spark, _records(spark, data_dir), model_path(spark, data_dir, "classifier_failure_type"))
    return spark.createDataFrame(
        [(c["candidate"], c["position"], c["validation_accuracy"], c["selected"]) for c in meta["candidates"]],
        "candidate string, position int, validation_accuracy double, selected boolean",
    )


def _prob_map(classes):
    return F.map_from_arrays(F.array(*[F.lit(c) for c in classes]), F.col("_probs"))


def _scored(records, meta, name) -> DataFrame:
    data, _ = classifier.prepared(records, meta["target"])
    return classifier.class_probabilities(name, classifier.load_candidate(name, f"{meta['path']}/{name}"), data)


def classify_failures(spark: SparkSession, data_dir: str, threshold: float = 0.5, series: DataFrame | None = None) -> DataFrame:
    """Each record's failure type with the classes' probabilities; ``series`` are stored readings that the caller has."""
    records = _records(spark, data_dir, series)
    meta = ensure_classifiers(spark, data_dir, records=records)
    classes = meta["classes"]
    scored = _scored(records, meta, meta["selected"])
    conf = F.array_max("_probs")
    out = scored.select(
        "record_id",
        F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("_pred").cast("int") + 1).alias("predicted_failure"),
        _prob_map(classes).alias("probabilities"),
        conf.alias("confidence"),
        (conf >= threshold).alias("is_confident"),
    )
    out.groupBy("predicted_failure").agg(F.count(F.lit(1)).alias("records"), F.avg("confidence").alias("mean_confidence")) \
        .write.json(run_path(spark, "classification_summary"))
    return out


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = ensure_classifiers(spark, data_dir)
    name = meta["selected"]
    imp = classifier.importance(name, classifier.load_candidate(name, f"{meta['path']}/{name}"))
    df = spark.createDataFrame(imp, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def voting_ensemble(spark: SparkSession, data_dir: str, voting: str = "soft") -> DataFrame:
    """Soft (mean probability) or hard (majority, ties to the better member) vote of the three best."""
    records = _records(spark, data_dir)
    meta = ensure_classifiers(spark, data_dir, records=records)
    ranked = sorted(meta["candidates"], key=lambda c: (-(c["validation_accuracy"] or 0.0), c["position"]))[:3]
    if len(ranked) < 2:
        raise ValueError("voting needs at least two fitted candidates")
    classes = meta["classes"]
    data, _ = classifier.prepared(records, meta["target"])
    out = data.select("record_id", "features", "label")
    for i, c in enumerate(ranked):
        out = classifier.class_probabilities(c["candidate"], classifier.load_candidate(c["candidate"], f"{meta['path']}/{c['candidate']}"), out)
        out = out.withColumnRenamed("_probs", f"_p{i}").withColumnRenamed("_pred", f"_c{i}")
    k = len(ranked)
    if voting == "soft":
        probs = F.transform(F.sequence(F.lit(0), F.lit(len(classes) - 1)),
                            lambda j: sum((F.col(f"_p{i}")[j] for i in range(k)), F.lit(0.0)) / k)
        out = out.withColumn("_probs", probs)
        pred = F.array_position("_probs", F.array_max("_probs")) - 1
    else:
        votes = F.transform(F.sequence(F.lit(0), F.lit(len(classes) - 1)),
                            lambda j: sum(((F.col(f"_c{i}") == j).cast("int") for i in range(k)), F.lit(0)))
        out = out.withColumn("_votes", votes).withColumn(
            "_probs", F.transform("_votes", lambda v: v / F.lit(float(k))))
        top = F.array_max("_votes")
        # the best member whose label has the top vote count wins the tie
        pred = F.coalesce(*[F.when(F.col("_votes")[F.col(f"_c{i}").cast("int")] == top, F.col(f"_c{i}").cast("int"))
                            for i in range(k)])
    return out.select(
        "record_id",
        F.element_at(F.array(*[F.lit(c) for c in classes]), pred.cast("int") + 1).alias("predicted_failure"),
        _prob_map(classes).alias("probabilities"),
    )


def multi_target_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent selection per target (failure type, severity); label and confidence per record."""
    parts = []
    records = _records(spark, data_dir)
    for target in ("failure_type", "severity"):
        meta = ensure_classifiers(spark, data_dir, target, records)
        classes = meta["classes"]
        scored = _scored(records, meta, meta["selected"])
        parts.append(scored.select(
            "record_id", F.lit(target).alias("target"),
            F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("_pred").cast("int") + 1).alias("predicted"),
            F.array_max("_probs").alias("confidence"),
        ))
    return parts[0].unionByName(parts[1])


def cross_validate_classifier(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Stratified folds: within each class, records go round-robin to folds in seeded-hash order."""
    data, classes = classifier.prepared(_records(spark, data_dir), "failure_type")
    w = Window.partitionBy("failure_type").orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col("record_id"))), "record_id")
    data = data.withColumn("fold", ((F.row_number().over(w) - 1) % folds + 1).cast("int")).cache()
    jobs = [(name, k) for name in classifier.CANDIDATES for k in range(1, folds + 1)]
    boosted = boosting.fit_without(data.coalesce(training_partitions(data)), len(classes), range(1, folds + 1))

    train = {k: classifier.for_fitting(data.filter(F.col("fold") != k)) for k in range(1, folds + 1)}

    def run(job):
        name, k = job
        held = data.filter(F.col("fold") == k)
        if held.isEmpty():
            return (name, k, 0, None, None)
        model = boosted[k - 1] if name == "gradient_boosting" else classifier.fit_candidate(name, train[k], len(classes))
        pred = classifier.class_probabilities(name, model, held).select(
            F.lit("m").alias("model_name"), F.col("label").alias("actual"), F.col("_pred").alias("predicted"))
        from telemetra.operators.metrics import classification_metrics

        r = classification_metrics(pred).first()
        return (name, k, int(r["n"]), r["accuracy"], r["weighted_f1"])

    # independent fits: run them as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(run, jobs))
    for df in (data, *train.values()):
        df.unpersist()
    out = spark.createDataFrame(rows, "candidate string, fold int, held_out bigint, accuracy double, weighted_f1 double")
    out.groupBy("candidate").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"),
        F.avg("weighted_f1").alias("mean_f1"), F.stddev_pop("weighted_f1").alias("std_f1"),
    ).write.json(run_path(spark, "classifier_cv_summary"))
    return out


# ---------------------------------------------------------------- end to end

def fleet_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings, build their features and train the three fleet models on them; row counts and headline metric of each.

    The models get homes of their own, apart from those that single training jobs fit on readings as landed.
    """
    checkpoint_root(spark)
    path = run_path(spark, "fleet_training")
    clean, _, _ = cleaning.clean_sensor_readings(read_table(spark, data_dir, "sensor_readings"), arrivals=True)
    clean.write.parquet(f"{path}/clean")
    rd.sensor_features(spark.read.parquet(f"{path}/clean")).write.parquet(f"{path}/features")
    readings, hist = spark.read.parquet(f"{path}/features"), _history(spark, data_dir)

    seq = _train_sequence(spark, _labelled_windows(spark, readings, hist), model_path(spark, data_dir, "fleet_sequence_rul"))["metrics"]

    inputs = readings.select("vehicle_id", "timestamp", "ingest_seq", *reconstruction.FEATURES)
    labelled = history.split_ordered(rd.zscore_anomaly_labels(inputs))
    labelled.select("ingest_seq", "split", "is_anomaly").write.parquet(f"{path}/sides")
    sides = spark.read.parquet(f"{path}/sides")
    normal = inputs.join(sides.filter("split = 'train' and is_anomaly = 0"), "ingest_seq", "left_semi")
    medians = cleaning.median_values(normal, reconstruction.FEATURES)
    train = reconstruction.with_inputs(normal, medians).cache()
    rec = _train_reconstruction(spark, train, medians, model_path(spark, data_dir, "fleet_reconstruction"))
    train.unpersist()
    held_out = sides.filter("split = 'validation'").count()

    records = _training_set(spark, readings, hist)
    cls = _train_classifiers(spark, records, model_path(spark, data_dir, "fleet_classifier"))
    selected = next(c for c in cls["candidates"] if c["selected"])
    n_valid = classifier.split(records).filter("_valid").count()
    rows = [
        ("sequence_rul_linear", "rul", seq["training_windows"], seq["validation_windows"], "validation_rmse", seq["validation_rmse"]),
        ("reconstruction_pca", "anomaly", rec["threshold"]["n"], held_out, "threshold", rec["threshold"]["threshold"]),
        (f"failure_{selected['candidate']}", "failure", records.count() - n_valid, n_valid, "validation_accuracy", selected["validation_accuracy"]),
    ]
    return spark.createDataFrame(rows, "model_name string, task string, training_rows bigint, validation_rows bigint, metric string, value double")


def fleet_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's predictions, alerts, health score and advice from the trained models."""
    from telemetra.operators import decisions

    checkpoint_root(spark)
    series = _stored_series(spark, data_dir)
    rul = score_sequence_rul(spark, data_dir, series)
    det = _detected(spark, data_dir, series)
    latest_reading = series.groupBy("vehicle_id").agg(F.max_by("ingest_seq", F.struct("timestamp", "ingest_seq")).alias("ingest_seq"))
    anomaly = latest_reading.join(det.select("ingest_seq", "is_anomaly", "anomaly_score"), "ingest_seq").drop("ingest_seq")
    cls = classify_failures(spark, data_dir, series=series)
    hist = _history(spark, data_dir).select("record_id", "vehicle_id", "date")
    latest_record = hist.groupBy("vehicle_id").agg(F.max_by("record_id", F.struct("date", "record_id")).alias("record_id"))
    failure = latest_record.join(cls, "record_id").select("vehicle_id", "predicted_failure", "confidence", "is_confident")
    vehicles = series.select("vehicle_id").distinct()
    combined = vehicles.join(rul, "vehicle_id", "left").join(anomaly, "vehicle_id", "left").join(failure, "vehicle_id", "left")
    combined = combined.withColumnRenamed("urgency", "rul_urgency").cache()
    alerts = decisions.generate_alerts(combined).groupBy("vehicle_id").agg(F.count(F.lit(1)).cast("int").alias("alert_count"))
    health = decisions.health_score(combined)
    return combined.join(alerts, "vehicle_id", "left").join(health, "vehicle_id").select(
        "vehicle_id", "rul_days", F.col("rul_urgency").alias("urgency"), "is_anomaly", "anomaly_score",
        "predicted_failure", "confidence", F.coalesce("alert_count", F.lit(0)).alias("alert_count"), "health_score",
        decisions.advice_column().alias("advice"),
    )


def persist_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload from disk without the training path, and compare predictions of three models."""
    from pyspark.ml import PipelineModel

    from telemetra.plans.engine_models import ensure_cycle_model

    rows = []
    # Models that aren't saved yet are fitted side by side: small fits leave most of the cores idle.
    with ThreadPoolExecutor(max_workers=3) as pool:
        fits = [pool.submit(fit, spark, data_dir) for fit in (ensure_cycle_model, ensure_classifiers, ensure_reconstruction_model)]
        (cyc_model, cyc_meta), cls, rec = [fit.result() for fit in fits]
    from telemetra.operators import cycles as ops

    test = ops.rolling_features(ops.drop_flat_sensors(read_table(spark, data_dir, "engine_cycles")))
    path = run_path(spark, "persisted_models")
    cyc_model.write().save(f"{path}/cycle_rul")
    again = PipelineModel.load(f"{path}/cycle_rul")
    a = cyc_model.transform(test).select(*config.CYCLE_KEYS, F.col("prediction").alias("a"))
    b = again.transform(test).select(*config.CYCLE_KEYS, F.col("prediction").alias("b"))
    same = a.join(b, config.CYCLE_KEYS).filter(~F.col("a").eqNullSafe(F.col("b"))).isEmpty()
    rows.append(("cycle_rul_gbt", cyc_meta["feature_names"], json.dumps(cyc_meta["parameters"], sort_keys=True), same))

    name = cls["selected"]
    model = classifier.load_candidate(name, f"{cls['path']}/{name}")
    classifier.save_candidate(name, model, f"{path}/classifier")
    reloaded = classifier.load_candidate(name, f"{path}/classifier")
    data, _ = classifier.prepared(_records(spark, data_dir), "failure_type")
    p1 = classifier.class_probabilities(name, model, data).select("record_id", F.col("_probs").alias("a"))
    p2 = classifier.class_probabilities(name, reloaded, data).select("record_id", F.col("_probs").alias("b"))
    same = p1.join(p2, "record_id").filter(~F.col("a").eqNullSafe(F.col("b"))).isEmpty()
    rows.append((f"failure_{name}", cls["feature_names"], json.dumps(cls["parameters"][name], sort_keys=True), same))

    save_metadata(spark, f"{path}/reconstruction", rec)
    rec2 = load_metadata(spark, f"{path}/reconstruction")
    filled = reconstruction.with_inputs(_stored_series(spark, data_dir), rec["model"]["medians"])
    e1 = reconstruction.reconstruct(filled, rec["model"]).select("ingest_seq", F.col("error").alias("a"))
    e2 = reconstruction.reconstruct(filled, rec2["model"]).select("ingest_seq", F.col("error").alias("b"))
    same = e1.join(e2, "ingest_seq").filter(~F.col("a").eqNullSafe(F.col("b"))).isEmpty()
    rows.append(("reconstruction_pca", rec["feature_names"], json.dumps(rec["parameters"], sort_keys=True), same))
    return spark.createDataFrame(rows, "model_name string, feature_names array<string>, parameters string, reload_identical boolean")
