import numpy as np
from pyspark.sql import functions as F
from tillwise.operators import segmentation as S


def _points(spark, rows):
    return spark.createDataFrame(rows, "segment int, b0 double, b1 double, b2 double").withColumn(
        "weight", F.lit(1.0))


def _brute_silhouette(x, s):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(x)):
        own = s == s[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, s == o].mean() for o in set(s) if o != s[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_kmeans_recovers_planted_clusters_and_clients_sit_nearest(spark):
    rng = np.random.default_rng(4)
    centres = np.array([[1, 1, 1], [8, 8, 1], [1, 8, 8]])
    rows = []
    for cid in range(600):
        c = centres[cid % 3]
        p = np.clip(c + rng.integers(-1, 2, 3), 0, 9)
        rows.append((cid, *map(float, p)))
    df = spark.createDataFrame(rows, "clientId long, r double, f double, m double")
    seg = S.kmeans_segmentation(df, "clientId", ["r", "f", "m"], 3)
    got = seg.segmented.collect()
    fitted = np.array(seg.centres)
    for row in got:
        p = np.array([row.b0, row.b1, row.b2])
        d = ((fitted - p) ** 2).sum(1)
        assert d[row.segment] == d.min()
    truth = {}
    for row in got:
        truth.setdefault(row.clientId % 3, set()).add(row.segment)
    assert all(len(v) == 1 for v in truth.values()) and len({min(v) for v in truth.values()}) == 3


def test_select_k_has_one_choice_with_the_best_score(spark):
    rng = np.random.default_rng(9)
    rows = [(i, float(rng.integers(0, 300)), float(rng.integers(1, 20)), float(rng.random() * 500))
            for i in range(400)]
    df = spark.createDataFrame(rows, "clientId long, recency double, frequency double, monetary double")
    table, k = S.select_k(df, "clientId", ["recency", "frequency", "monetary"], ks=[5, 4, 3])
    rows = table.collect()
    assert sorted(r.k for r in rows) == [3, 4, 5]
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.silhouette, r.k))
    assert best.k == k and best.chosen
    assert all(-1 <= r.silhouette <= 1 for r in rows)
