"""Model laws on planted data: early stopping, linear recovery, bagging bands, isolation, reconstruction."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from telemetra.models import  isolation
from telemetra.models import cycle_rul
from telemetra.models.cycle_rul import best_round


def test_best_round_stops_after_patience():
    errors = [10, 9, 8, 8.5, 8.6, 8.7, 7.9, 9, 9, 9, 9]
    assert best_round(errors, patience=3) == 3
    assert best_round(errors, patience=4) == 7
    assert best_round([5.0] * 4, patience=30) == 1


def _engines(spark, units=6, cycles=40):
    """Made-up engines whose first feature grows towards failure."""
    rnd = np.random.default_rng(1)
    rows = [
        (u, t, "train" if u % 3 else "validation", cycles - t, float(t + rnd.normal()), float(rnd.normal())) for u in range(units) for t in range(1, cycles + 1)
    ]
    return spark.createDataFrame(rows, "unit_number long, time_in_cycles int, split string, rul int, a double, b double")


def test_the_first_rounds_of_an_ensemble_equal_a_shorter_fit(spark):
    data = _engines(spark).repartition(1).cache()
    fits = [cycle_rul.fit(data, None, ["a", "b"], cycle_rul.BoostParams(max_rounds=n))[0] for n in (9, 4)]
    cut = cycle_rul.first_rounds(fits[0].stages[1], 4)
    assert cut.getNumTrees == 4 and cut.getStepSize() == fits[0].stages[1].getStepSize()
    scored = cut.transform(fits[0].stages[0].transform(data))
    short = fits[1].transform(data)
    assert [r["prediction"] for r in scored.collect()] == [r["prediction"] for r in short.collect()]


def test_early_stopping_keeps_the_best_rounds(spark, tmp_path):
    data = _engines(spark).cache()
    train, valid = data.filter("split = 'train'"), data.filter("split = 'validation'")
    params = cycle_rul.BoostParams(max_rounds=40, step_size=0.5, patience=3)
    model, rounds = cycle_rul.fit(train, valid, ["a", "b"], params)
    assert 1 <= rounds < 40 and model.stages[1].getNumTrees == rounds
    model.write().overwrite().save(f"{tmp_path}/model")
    again = type(model).load(f"{tmp_path}/model")
    assert [r["prediction"] for r in again.transform(valid).collect()] == [r["prediction"] for r in model.transform(valid).collect()]


def test_early_stopping_works_in_side_threads(spark):
    data = _engines(spark).cache()
    train, valid = data.filter("split = 'train'"), data.filter("split = 'validation'")
    params = cycle_rul.BoostParams(max_rounds=3, step_size=0.5, patience=1)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = list(pool.map(lambda _: cycle_rul.fit(train, valid, ["a", "b"], params), range(2)))
    assert all(model.stages[1].getNumTrees == rounds for model, rounds in fits)


def _windows(spark, n=300, seed=3):
    rnd = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rnd.normal(size=(2, 3))
        y = 5.0 + 2.0 * x[0, 0] - 3.0 * x[1, 2]
        rows.append((f"V{i % 7}", i, [[float(v) for v in step] for step in x], float(y)))
    return spark.createDataFrame(rows, "vehicle_id string, end_row bigint, sequence array<array<double>>, y double")


def test_isolation_forest_isolates_planted_outliers(spark):
    rnd = np.random.default_rng(7)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rnd.normal(size=(500, 2)))]
    rows += [(1000 + i, 8.0 + i, -8.0 - i) for i in range(5)]
    df = spark.createDataFrame(rows, "ingest_seq bigint, a double, b double")
    nodes = isolation.train(df, ["a", "b"], trees=30, sample_size=64)
    scored = isolation.score(df, ["a", "b"], nodes, nodes.attrs["sample_size"], ["ingest_seq"])
    top = [r["ingest_seq"] for r in scored.orderBy(F.col("raw_score").desc()).limit(5).collect()]
    assert set(top) == {1000, 1001, 1002, 1003, 1004}


def test_rows_walk_isolation_trees_together_as_one_by_one():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)).round(1)
    nodes = isolation._grow(0, x[:64], rng, 6)
    tree = pd.DataFrame(nodes, columns=["tree", "node", "feature", "split", "left", "right", "size"])

    def length(row):
        node, steps = nodes[0], 0
        while node[2] >= 0:
            node, steps = nodes[node[4] if row[node[2]] < node[3] else node[5]], steps + 1
        return steps + isolation._c(node[6])

    assert isolation.Walk.of(tree).lengths(x).tolist() == [length(row) for row in x]
