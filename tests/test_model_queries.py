"""Model jobs on small tables keep the laws that hold for any data."""

import math

import pytest
from pyspark.sql import functions as F

from telemetra.operators import cleaning, history
from telemetra.plans import fleet_models
from telemetra.sources.maintenance import normalise_records
from telemetra.workspace import model_path, read_table


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return {r["task"]: r for r in fleet_models.fleet_model_training(spark, small_dir).collect()}


def test_fleet_training_counts_cleaned_readings_on_each_side(spark, small_dir, trained):
    readings = read_table(spark, small_dir, "sensor_readings")
    kept = cleaning.clean_sensor_readings(readings, arrivals=True)[0].cache()
    assert kept.select("ingest_seq").distinct().count() == kept.count()
    n = kept.count()
    anomaly = trained["anomaly"]
    assert anomaly["validation_rows"] == n - math.floor(0.8 * n)
    assert 0 < anomaly["training_rows"] <= math.floor(0.8 * n)
    records = history.failure_training_set(kept, normalise_records(read_table(spark, small_dir, "maintenance_records"))[0])
    assert trained["failure"]["training_rows"] + trained["failure"]["validation_rows"] == records.count()
    assert trained["rul"]["training_rows"] > 0 and math.isfinite(trained["rul"]["value"])


def test_fleet_training_scales_with_training_readings_only(spark, small_dir, trained):
    meta = fleet_models.load_latest(spark, model_path(spark, small_dir, "fleet_reconstruction"))
    kept = cleaning.clean_sensor_readings(read_table(spark, small_dir, "sensor_readings"), arrivals=True)[0]
    sides = history.split_ordered(fleet_models.rd.zscore_anomaly_labels(kept)).filter("split = 'train' and is_anomaly = 0")
    want = sides.agg(*[F.avg(c) for c in meta["feature_names"]]).first()
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(meta["model"]["mean"], want))


def test_training_again_saves_a_new_version(spark, small_dir):
    home = model_path(spark, small_dir, "reconstruction_k3")
    fleet_models.train_reconstruction_model(spark, small_dir)
    first = fleet_models.load_latest(spark, home)
    fleet_models.train_reconstruction_model(spark, small_dir)
    second = fleet_models.load_latest(spark, home)
    assert first["path"] != second["path"] and first["threshold"] == pytest.approx(second["threshold"])
    assert fleet_models.ensure_reconstruction_model(spark, small_dir)["path"] == second["path"]


def test_detected_anomalies_exceed_the_stored_threshold(spark, small_dir):
    limit = fleet_models.reconstruction_threshold(spark, small_dir).first()
    found = fleet_models.detect_anomalies(spark, small_dir)
    assert found.filter(F.col("is_anomaly") != (F.col("error") > limit["threshold"])).count() == 0
    errors = fleet_models.train_reconstruction_model(spark, small_dir)
    assert errors.count() == limit["n"] and errors.filter("error < 0").count() == 0
    named = fleet_models.explain_anomalies(spark, small_dir)
    assert named.count() == 5 * found.filter("is_anomaly").count()


def test_all_components_reconstruct_every_reading(spark, small_dir):
    assert fleet_models.train_reconstruction_model(spark, small_dir, k=9).agg(F.max("error")).first()[0] < 1e-9


def test_classifier_jobs_agree_with_each_other(spark, small_dir):
    candidates = fleet_models.train_failure_classifier(spark, small_dir).collect()
    best = max(candidates, key=lambda r: (r["validation_accuracy"], -r["position"]))
    assert [r["candidate"] for r in candidates if r["selected"]] == [best["candidate"]]
    scored = fleet_models.classify_failures(spark, small_dir).cache()
    top = F.array_max(F.map_values("probabilities"))
    total = F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda a, x: a + x)
    assert scored.filter((F.abs(total - 1) > 1e-6) | (F.col("confidence") != top) | (F.col("probabilities")[F.col("predicted_failure")] != top)).count() == 0
    importance = fleet_models.model_feature_importance(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in importance] == list(range(1, 10)) and importance == sorted(importance, key=lambda r: (-r["importance"], r["feature"]))
    ensemble = fleet_models.voting_ensemble(spark, small_dir)
    assert ensemble.count() == scored.count()


def test_intervals_hold_their_mean(spark, small_dir):
    rows = fleet_models.rul_interval(spark, small_dir, members=20).collect()
    assert rows and all(r["members"] == 20 and r["lower"] <= r["mean_rul"] <= r["upper"] for r in rows)
    assert {r["vehicle_id"] for r in rows} == {r["vehicle_id"] for r in fleet_models.score_sequence_rul(spark, small_dir).collect()}


def test_isolation_flags_a_tenth_of_the_training_scores(spark, small_dir):
    found = fleet_models.isolation_forest(spark, small_dir, trees=20).cache()
    assert found.filter("anomaly_score < 0 or anomaly_score > 1").count() == 0
    assert found.filter("is_anomaly").count() >= 0.08 * found.count()


def test_windows_store_only_the_columns_they_hold(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(fleet_models, "run_path", lambda spark, job: f"{tmp_path}/{job}")
    series = cleaning.series_readings(read_table(spark, small_dir, "sensor_readings"))
    fleet_models._labelled_windows(spark, series, normalise_records(read_table(spark, small_dir, "maintenance_records"))[0])
    stored = spark.read.parquet(f"{tmp_path}/sequence_windows/readings")
    assert {*stored.columns} == {"vehicle_id", "timestamp", "ingest_seq", "rul_days", "split", *fleet_models.config.SEQUENCE_FEATURES}


def test_both_targets_share_one_training_set(spark, small_dir, monkeypatch):
    made, records = [], fleet_models._records
    monkeypatch.setattr(fleet_models, "_records", lambda *where: made.append(where) or records(*where))
    found = fleet_models.multi_target_classifier(spark, small_dir)
    counts = {r["target"]: r["count"] for r in found.groupBy("target").count().collect()}
    assert len(made) == 1 and counts["failure_type"] == counts["severity"] == records(spark, small_dir).count()


def test_anomaly_fits_store_only_their_inputs(spark, small_dir, monkeypatch):
    stored, cut_lineage = [], fleet_models.cut_lineage
    monkeypatch.setattr(fleet_models, "cut_lineage", lambda df: stored.append({*df.columns}) or cut_lineage(df))
    fleet_models.train_reconstruction_model(spark, small_dir)
    inputs = {f"_f_{c}" for c in fleet_models.reconstruction.FEATURES}
    assert stored == [{"ingest_seq", *fleet_models.config.ZSCORE_SENSORS, *inputs}]


def test_copies_are_removed_once_for_an_explanation(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(fleet_models, "model_path", lambda spark, data_dir, model: f"{tmp_path}/{model}")
    plans, quantiles = [], cleaning.exact_quantiles
    monkeypatch.setattr(cleaning, "exact_quantiles", lambda df, *rest: plans.append(df._jdf.queryExecution().toString()) or quantiles(df, *rest))
    found = fleet_models.explain_anomalies(spark, small_dir)
    plans.append(found._jdf.queryExecution().toString())
    assert len(plans) == 2 and not any("Aggregate" in p for p in plans)


@pytest.mark.parametrize("job", ["rul_interval", "train_sequence_rul", "fleet_health_report"])
def test_jobs_remove_copies_and_cut_windows_once(spark, small_dir, tmp_path, monkeypatch, job):
    monkeypatch.setattr(fleet_models, "model_path", lambda spark, data_dir, model: f"{tmp_path}/{model}")
    calls = []
    for owner, name in ((cleaning, "series_readings"), (fleet_models, "_labelled_windows")):
        monkeypatch.setattr(owner, name, lambda *a, name=name, real=getattr(owner, name): calls.append(name) or real(*a))
    assert getattr(fleet_models, job)(spark, small_dir).count() > 0
    assert sorted(calls) == ["_labelled_windows", "series_readings"]
