"""Per-area forests: the grower, the JVM-side tree walk, and the day-type jobs' laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.operators.forest import grow_tree, score_forests, train_forests
from loadscope.plans import forest_jobs as fj


def _walk(tree, x):
    node = 0
    while tree["feature"][node] >= 0:
        f = tree["feature"][node]
        node = tree["left"][node] if x[f] <= tree["threshold"][node] else tree["right"][node]
    return tree["value"][node]


def test_tree_fits_separable_rows_exactly():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = ((x[:, 0] > 0.2).astype(int) + (x[:, 2] > 0.5).astype(int)).astype("int64")
    tree = grow_tree(x, y, np.ones(len(y)), 3, 2, np.random.default_rng(1))
    pred = [int(np.argmax(_walk(tree, row))) for row in x]
    assert pred == y.tolist()
    assert all(abs(sum(v) - 1.0) < 1e-12 for v in tree["value"])


def test_spark_walk_equals_python_walk(spark):
    rng = np.random.default_rng(3)
    rows = []
    for area in ("01003", "25001"):
        for i in range(60):
            a, b = float(rng.normal()), float(rng.normal())
            rows.append((area, i, int(a + 0.3 * b > 0), 2, 1.0, a, b))
    df = spark.createDataFrame(rows, "postalcode string, date int, class_index int, n_classes int, weight double, f1 double, f2 double")
    trees = train_forests(df, ["f1", "f2"], n_trees=10, seed=42, max_features=1, blocks=3)
    got = {(r.postalcode, r.date): r.proba for r in score_forests(df, trees, ["f1", "f2"], ["postalcode", "date"]).collect()}
    local = {}
    for t in trees.collect():
        local.setdefault(t.postalcode, []).append(t.asDict())
    for area, i, _, _, _, a, b in rows:
        want = np.mean([_walk(t, [a, b]) for t in local[area]], axis=0)
        assert np.allclose(got[(area, i)], want, atol=1e-12)
    assert sorted(trees.groupBy("postalcode").count().collect()) == [("01003", 10), ("25001", 10)]


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return fj.run_day_type(spark, sf0001)


def test_probabilities_are_distributions(run):
    rows = run.test_scores.collect()
    assert rows
    for r in rows:
        p = list(r.probabilities.values())
        assert all(0.0 <= v <= 1.0 for v in p) and abs(sum(p) - 1.0) < 1e-9
        assert r.predicted in r.classes
        assert r.probabilities[r.predicted] == max(p)


def test_forest_beats_majority_class(run):
    train = run.rows.where("is_train").groupBy("postalcode", "cluster").count()
    majority = {r.postalcode: r.cluster for r in train.orderBy("postalcode", F.desc("count"), "cluster").dropDuplicates(["postalcode"]).collect()}
    rows = run.test_scores.collect()
    model_hits = sum(r.predicted == r.cluster for r in rows)
    base_hits = sum(majority[r.postalcode] == r.cluster for r in rows)
    assert model_hits > base_hits


def test_report_and_model_table(spark, sf0001, run):
    report = fj.day_type_report(run.test_scores).collect()
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 and r.log_loss >= 0 for r in report)
    areas = run.areas.collect()
    assert all(r.status in ("ok", "too_few_rows") for r in areas)
    assert all(len(r.feature_means) == 6 and len(r.feature_sds) == 6 for r in areas)
    ok = [r for r in areas if r.status == "ok"]
    assert ok and all(r.trees == 200 for r in ok)
    again = fj.predict(
        run.rows.where("is_test").select("postalcode", "date", "cluster", *fj.DAY_FEATURES),
        spark.read.parquet(run.areas.inputFiles()[0].rsplit("/", 1)[0]),
        run.trees,
        ["postalcode", "date"],
    )
    a = {(r.postalcode, r.date): r.probabilities for r in again.collect()}
    b = {(r.postalcode, r.date): r.probabilities for r in run.test_scores.collect()}
    assert a == b
