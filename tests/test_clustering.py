"""Clustering: exact silhouette, PCA, k-means laws and the jobs' reference SQL."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.functions.profile import SHARE_COLS
from loadscope.plans import clustering_jobs as cj

from .oracle import assert_matches


def _points(spark, rows, dims=1):
    cols = [f"f{i}" for i in range(dims)]
    schema = "postalcode string, date date, " + ", ".join(f"{c} double" for c in cols) + ", cluster int"
    import datetime

    data = [(f"{i:05d}", datetime.date(2024, 1, 1), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema), cols


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return out


def test_pca_matches_numpy_svd(spark, sf001):
    shares = cj._shares(spark, sf001)
    pdf = shares.orderBy("postalcode", "date").toPandas()
    x = pdf[SHARE_COLS].to_numpy()
    xc = x - x.mean(0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    want = []
    for j in range(2):
        v = vt[j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        want.append(xc @ v)
    got = cj.pca_projection(spark, sf001).orderBy("postalcode", "date").toPandas()
    np.testing.assert_allclose(got["pca1"], want[0], atol=1e-8)
    np.testing.assert_allclose(got["pca2"], want[1], atol=1e-8)


def _check_kmeans_laws(points_pdf, labels, features):
    x = points_pdf[features].to_numpy()
    k = labels.max() + 1
    assert set(labels) == set(range(k)), "every cluster is used"
    means = np.stack([x[labels == c].mean(0) for c in range(k)])
    d = np.sqrt(((x[:, None, :] - means[None, :, :]) ** 2).sum(-1))
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(1) + 1e-12), "each point is nearest to its own cluster mean"


def test_cluster_profiles_laws(spark, sf001):
    shares = cj._shares(spark, sf001).toPandas()
    got = cj.cluster_profiles(spark, sf001).toPandas()
    merged = shares.merge(got, on=["postalcode", "date"])
    assert len(merged) == len(shares) == len(got)
    _check_kmeans_laws(merged, merged["cluster"].to_numpy(), SHARE_COLS)


def test_area_pattern_clustering_laws(spark, sf001):
    got = cj.area_pattern_clustering(spark, sf001).toPandas()
    assert got["cluster"].notna().all()
    _check_kmeans_laws(got, got["cluster"].to_numpy(), SHARE_COLS)


def test_load_curve_clustering(spark, sf001):
    res = cj.find_load_shapes(spark, sf001)
    table = res.table.toPandas()
    scores = res.scores.toPandas().sort_values("k")
    assert list(scores["k"]) == list(range(2, 11))
    best = scores.sort_values(["silhouette", "k"], ascending=[False, True]).iloc[0]
    assert res.k == best["k"]
    labelled = table[table["cluster"].notna()]
    shares = cj._shares(spark, sf001).toPandas().merge(labelled[["postalcode", "date", "cluster"]])
    _check_kmeans_laws(shares, shares["cluster"].astype(int).to_numpy(), SHARE_COLS)
    assert res.centroids.count() == res.k
    back = spark.read.option("header", True).csv(res.csv_path)
    assert back.count() == len(table)


SQL_CASES = [
    (cj.silhouette, cj.SILHOUETTE_SQL),
    (cj.silhouette_sampled, cj.SILHOUETTE_SAMPLED_SQL),
    (cj.best_k, cj.BEST_K_SQL),
    (cj.cluster_centroids, cj.CLUSTER_CENTROIDS_SQL),
    (cj.cluster_transitions, cj.CLUSTER_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clustering_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)
