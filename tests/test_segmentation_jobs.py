"""Laws of the K-Means jobs over the test tables (their segment numbers carry no meaning)."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import rfm as R
from tillwise.operators import segmentation as S
from tillwise.plans import segmentation


def _nearest_ok(points, centres):
    c = np.array(centres)
    for p, seg in points:
        d = ((c - np.array(p)) ** 2).sum(1)
        assert d[seg] <= d.min() + 1e-12


def test_kmeans_segments_and_centres_agree(spark, small):
    seg = segmentation.kmeans_segments(spark, small, as_of="2025-01-01").collect()
    centres = {r.segment: [r.recency, r.frequency, r.monetary]
               for r in segmentation.cluster_centers(spark, small, as_of="2025-01-01").collect()}
    assert len({r.clientId for r in seg}) == len(seg) and {r.segment for r in seg} == set(centres)
    assert all(0 <= x <= 9 for c in centres.values() for x in c) and len(centres) <= 4
    points = {r.clientId: r.features for r in segmentation.feature_vectors(spark, small, "2025-01-01").collect()}
    ordered = [centres.get(i, [1e9] * 3) for i in range(max(centres) + 1)]
    _nearest_ok([(points[r.clientId], r.segment) for r in seg], ordered)


def test_centres_do_not_depend_on_how_the_baskets_are_stored(spark, small, workdir):
    baskets = spark.read.parquet(f"{small}/baskets.parquet")
    found = []
    for files in (1, 7, 16):
        folder = os.path.join(workdir, str(files))
        baskets.orderBy(F.xxhash64(F.lit(files), "id")).repartition(files).write.parquet(f"{folder}/baskets.parquet")
        feats = R.filled(segmentation.client_rfm(spark, folder, "2025-01-01"))
        result = S.kmeans_segmentation(feats, "clientId", list(R.FEATURES), 4)
        found.append(result.centres)
        rows = result.segmented.collect()
        _nearest_ok([([r.b0, r.b1, r.b2], r.segment) for r in rows], result.centres)
    assert found[0] == found[1] == found[2] and len(found[0]) == 4


@pytest.mark.parametrize("width", [2, 4])
def test_any_number_of_features_is_clustered(spark, workdir, width):
    # Two groups of clients that only the last feature tells apart.
    names = [f"f{i}" for i in range(width)]
    rows = [(i, *[float(i % 10)] * (width - 1), float(i % 2) * 100 + i % 5) for i in range(200)]
    features = spark.createDataFrame(rows, f"clientId long, {', '.join(f'{n} double' for n in names)}")
    table, k = S.select_k(features, "clientId", names, ks=[4, 3])
    assert k in (3, 4) and all(-1 <= row.silhouette <= 1 for row in table.collect())
    result = S.kmeans_segmentation(features, "clientId", names, 4)
    assert [len(centre) for centre in result.centres] == [width] * 4
    assigned = segmentation.segment_entities(spark, features, "clientId", names, workdir, ["made"], {}, ks=[4])
    assert assigned.select("segment").distinct().count() == 4
    with open(os.path.join(workdir, "segmentation.json")) as f:
        assert len(json.loads(f.read())["segments"]) == 4


def test_segment_customers_writes_ordered_assignments_and_report(spark, small, workdir):
    out = os.path.join(workdir, "seg")
    assigned = segmentation.segment_customers(spark, small, as_of="2025-01-01", output_dir=out).collect()
    clients = spark.read.parquet(f"{small}/baskets.parquet").select("clientId").distinct().count()
    assert len(assigned) == clients == len({r.clientId for r in assigned})
    k = len({r.segment for r in assigned})
    assert 1 <= k <= 10 and all(0 <= r.segment < 10 for r in assigned)
    lines = segmentation.read_assignment_lines(spark, os.path.join(out, "assignments")).orderBy("line").collect()
    keys = [(r.segment, r.clientId) for r in lines]
    assert keys == sorted(keys) and len(keys) == clients
    with open(os.path.join(out, "segmentation.json")) as f:
        doc = json.loads(f.read())
    assert set(doc) >= {"silhouetteValue", "wssseValue", "segments", "datasetIds", "params"}
    assert doc["datasetIds"] == ["baskets"] and doc["params"]["k_values"] == "10,9,8,7,6,5,4,3"
    assert sum(s["totalItems"] for s in doc["segments"].values()) == clients


def test_output_path_equal_to_input_is_refused(spark, small):
    with pytest.raises(ValueError):
        segmentation.segment_customers(spark, small, output_dir=os.path.join(small, "baskets.parquet"))


def test_approx_deciles_are_values_within_rank_error(spark, small):
    rfm = segmentation.rfm(spark, small, "2025-01-01").collect()
    cuts = segmentation.approx_rfm_deciles(spark, small, "2025-01-01").collect()
    for feature in R.FEATURES:
        vals = sorted(getattr(r, feature) for r in rfm if getattr(r, feature) is not None)
        n = len(vals)
        mine = sorted((r.j, r.cut_value) for r in cuts if r.feature == feature)
        assert [j for j, _ in mine] == list(range(1, 10))
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        for j, v in mine:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - j * n / 10) for r in ranks) <= 0.001 * n + 1


def test_store_profile_matches_brute_force_on_odd_rows(spark, workdir):
    import datetime as dt
    from collections import defaultdict
    from decimal import Decimal

    from tillwise.schemas import BASKETS

    day = dt.date(2024, 6, 30)
    rows = []
    # Made-up baskets: a hot walk-in client (0) in two stores, a null client, a
    # null store, a repeated row, a refund, null and zero charges, a null id.
    for i in range(30):
        rows.append((f"w{i}", day - dt.timedelta(days=i), 0, "cash", 1 + i % 2, 10.0 + i))
    for c in range(1, 13):
        for j in range(c % 4 + 1):
            rows.append((f"c{c}-{j}", day - dt.timedelta(days=40 * c + j), c, "card", c % 3 + 1, 5.5 * c - j))
    rows += [
        ("n1", day, None, "card", 2, 7.25),
        ("n2", day - dt.timedelta(days=3), None, None, None, 1.0),
        ("c1-0", day - dt.timedelta(days=40), 1, "card", 2, 5.5),
        ("r1", day - dt.timedelta(days=5), 2, "card", 3, -4.0),
        ("z1", day - dt.timedelta(days=6), 3, "card", None, 0.0),
        ("x1", day - dt.timedelta(days=7), 4, "card", 1, None),
        (None, day - dt.timedelta(days=8), 5, "card", 1, 2.0),
    ]
    from pyspark.sql import types as T

    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in BASKETS.fields])
    data = [dict(zip(["id", "time", "clientId", "paymentMethod", "posId", "charge"], r)) for r in rows]
    spark.createDataFrame([tuple(d.get(f.name) for f in nullable.fields) for d in data], nullable) \
        .write.parquet(os.path.join(workdir, "baskets.parquet"))

    got = {(r.posId, r.segment): r for r in segmentation.store_rfm_profile(spark, workdir, day).collect()}

    segment_of = {r.clientId: r.segment for r in segmentation.fixed_rfm_segments(spark, workdir, day).collect()}
    clients, baskets = defaultdict(set), defaultdict(int)
    revenue, store_total = {}, defaultdict(Decimal)
    for d in data:
        key = (d["posId"], segment_of[d["clientId"]])
        clients[key].add(d["clientId"])
        baskets[key] += d["id"] is not None
        if d["charge"] is not None:
            revenue[key] = revenue.get(key, Decimal(0)) + Decimal(str(d["charge"]))
            store_total[d["posId"]] += Decimal(str(d["charge"]))
    assert set(got) == set(clients)
    for key, row in got.items():
        assert row.clients == len(clients[key])
        assert row.baskets == baskets[key]
        want = revenue.get(key)
        assert (row.revenue is None) == (want is None)
        if want is not None:
            assert row.revenue == float(want)
            total = store_total[key[0]]
            assert row.revenue_share == (float(want) / float(total) if total != 0 else None)
