"""Segmentation pipeline over any per-entity numeric features.

Features, however many, are cut into exact deciles, the bucket points are clustered with
K-Means on weighted distinct points, and k is chosen by cross-validated
silhouette with the bucket limits refitted inside each fold. RFM is the
default feature builder; any other (entity id, numeric features) table plugs in.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators import clustering as C
from tillwise.operators.rfm import bucket, bucket_points, decile_splits

DEFAULT_KS = (10, 9, 8, 7, 6, 5, 4, 3)
KMEANS_SEED = 1
MAX_ITER = 20
TOLERANCE = 1e-4
# Models of the k search that train at the same time.
FITS_AT_ONCE = 8


def fold_of(id_col: str, seed: int, folds: int) -> Column:
    """A client's fold, drawn from a hash of the seed and its id (stable across runs)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(folds)).cast("int")


def _bucket_with(col: Column, key_col: Column, splits: dict, keys: list, feature: str) -> Column:
    """Bucket by the splits of the row's key (one small CASE per key)."""
    expr = None
    for key in keys:
        this = bucket(col, splits.get((key, feature), []))
        expr = F.when(key_col == key, this) if expr is None else expr.when(key_col == key, this)
    return expr


def select_k(
    features: DataFrame,
    id_col: str,
    feature_cols: list[str],
    ks=DEFAULT_KS,
    folds: int = 2,
    seed: int = 0,
    kmeans_seed: int = KMEANS_SEED,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> tuple[DataFrame, int]:
    """Mean held-out silhouette per k over ``folds`` folds; returns (table of k, silhouette, chosen) and k.

    For each held-out fold h, the bucket limits and a K-Means model are fitted
    on the other folds' clients, the held-out clients are bucketed and assigned
    with them, and their silhouette is taken. The highest mean wins; ties go to
    the larger k. The models train side by side.
    """
    spark = features.sparkSession
    coords = C.coordinates(len(feature_cols))
    fold = fold_of(id_col, seed, folds)
    with_fold = features.select(id_col, *feature_cols, fold.alias("_fold")).persist()
    # Each client trains the models of every fold it is not held out of.
    train = with_fold.withColumn(
        "_h", F.explode(F.array(*[F.when(F.col("_fold") != h, F.lit(h)) for h in range(folds)]))
    ).where(F.col("_h").isNotNull())
    splits = decile_splits(train, id_col, feature_cols, ["_h"])
    hs = list(range(folds))

    def points(df: DataFrame, key: str) -> DataFrame:
        return df.select(*[
            _bucket_with(F.col(f).cast("double"), F.col(key), splits, hs, f).cast("double").alias(f"b{i}")
            for i, f in enumerate(feature_cols)
        ], F.col(key).alias("_h"))

    train_points = C.weighted_points(points(train, "_h"), ["_h"], coords).persist()
    test_points = C.weighted_points(points(with_fold, "_fold"), ["_h"], coords)
    ordered = {h: C.in_fixed_order(train_points.where(F.col("_h") == h), coords).persist() for h in hs}

    def fit(model: tuple[int, int]) -> tuple:
        h, k = model
        centres = C.fit_kmeans(ordered[h], k, kmeans_seed, max_iter, tol)
        return h, k, list(enumerate(centres))

    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        models = list(pool.map(fit, product(hs, ks)))
    centre_table = spark.createDataFrame(models, "_h int, k int, _centres array<struct<i:int,c:array<double>>>")
    dist = F.transform("_centres", lambda e: F.struct(
        sum(((F.col(x) - e["c"][j]) * (F.col(x) - e["c"][j]) for j, x in enumerate(coords)), F.lit(0.0)).alias("d"),
        e["i"].alias("i"),
    ))
    assigned = test_points.join(F.broadcast(centre_table), "_h").withColumn(
        "segment", F.array_min(dist)["i"]
    ).drop("_centres").persist()
    per_fold = C.silhouette_by(assigned, ["_h", "k"], coords)
    mean = per_fold.groupBy("k").agg(F.avg("silhouette").alias("silhouette"))
    best = Window.orderBy(F.desc_nulls_last("silhouette"), F.desc("k"))
    table = mean.withColumn("chosen", F.row_number().over(best) == 1).select(
        F.col("k").cast("int"), "silhouette", "chosen"
    )
    rows = table.collect()
    table = spark.createDataFrame(rows, table.schema)
    chosen = next(r["k"] for r in rows if r["chosen"])
    for df in (assigned, *ordered.values(), train_points, with_fold):
        df.unpersist()
    return table, chosen


@dataclass
class Segmentation:
    """A fitted segmentation: assignments, centres and the points used for quality."""

    assignments: DataFrame
    segmented: DataFrame
    weighted: DataFrame
    centres: list[list[float]]
    k: int
    coords: tuple[str, ...]


def kmeans_segmentation(
    features: DataFrame,
    id_col: str,
    feature_cols: list[str],
    k: int,
    kmeans_seed: int = KMEANS_SEED,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    splits: dict | None = None,
) -> Segmentation:
    """Deciles over all entities, K-Means on the weighted points, nearest-centre assignment.

    ``splits`` may carry decile limits already computed over all entities.
    """
    splits = splits if splits is not None else decile_splits(features, id_col, feature_cols)
    points = features.select(
        id_col, *feature_cols,
        *[bucket(F.col(f).cast("double"), splits.get((f,), [])).cast("double").alias(f"b{i}")
          for i, f in enumerate(feature_cols)],
    )
    coords = C.coordinates(len(feature_cols))
    weighted = C.weighted_points(points, coords=coords).persist()
    ordered = C.in_fixed_order(weighted, coords).persist()
    centres = C.fit_kmeans(ordered, k, kmeans_seed, max_iter, tol)
    ordered.unpersist()
    nearest = C.nearest_centre([F.col(c) for c in coords], centres)
    segmented = points.withColumn("segment", nearest)
    weighted_segments = weighted.withColumn("segment", nearest)
    assignments = segmented.select(id_col, "segment")
    return Segmentation(assignments, segmented, weighted_segments, centres, k, coords)


def bucketed_points(features: DataFrame, id_col: str, feature_cols: list[str]) -> DataFrame:
    """(id, b0, b1, b2) over exact deciles computed on all entities."""
    splits = decile_splits(features, id_col, feature_cols)
    return bucket_points(features, id_col, feature_cols, splits)
