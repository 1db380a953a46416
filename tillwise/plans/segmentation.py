"""Customer segmentation jobs over the baskets of a data folder.

Who are our clients? Each client gets recency, frequency and monetary value
(RFM), the features are cut into deciles, and clients are segmented either by
a fixed, reproducible rule or by K-Means with k chosen by cross-validated
silhouette. Reports profile each segment.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import as_of_date, exact_mean, recency_days
from tillwise.functions.money import MONEY_DECIMAL
from tillwise.operators import clustering as C
from tillwise.operators import profiles as P
from tillwise.operators import rfm as R
from tillwise.operators import segmentation as S
from tillwise.plans.provenance import write_provenance
from tillwise.session import scratch_path
from tillwise.sinks.files import (
    ensure_distinct_output,
    read_lines_in_order,
    write_json_document,
    write_sorted_csv,
)
from tillwise.tables import read_table, table_path

FEATURES = list(R.FEATURES)
SEGMENTATION_PARAMS = {"features": "recency,frequency,monetary", "k_values": "10,9,8,7,6,5,4,3"}
Day = dt.date | str | None


def client_rfm(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Per client recency, frequency and monetary value of the baskets, relative to ``as_of``."""
    return R.rfm(read_table(spark, folder, "baskets"), as_of)


def rfm(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """RFM per client of the baskets."""
    return client_rfm(spark, folder, as_of)


def rfm_deciles(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """RFM with exact decile buckets of each feature."""
    return R.rfm_deciles(client_rfm(spark, folder, as_of).persist())


def approx_rfm_deciles(spark: SparkSession, folder: str, as_of: Day = None,
                       relative_error: float = 0.001) -> DataFrame:
    """Decile limits j = 1..9 of each feature from a mergeable quantile sketch.

    The sketch merges partial summaries from every task, so it scales to any
    number of clients; each limit is a data value within the stated rank error.
    """
    values = R.long_features(client_rfm(spark, folder, as_of), "clientId", FEATURES)
    accuracy = max(1, math.ceil(1.0 / relative_error))
    probs = [j / 10 for j in range(1, 10)]
    cuts = values.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("_cuts")
    )
    return cuts.select(
        "feature", F.posexplode("_cuts").alias("_j", "cut_value")
    ).select("feature", (F.col("_j") + 1).cast("int").alias("j"), "cut_value")


def feature_vectors(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Each client's point in bucket space, missing monetary value as 0."""
    return R.feature_vectors(client_rfm(spark, folder, as_of).persist())


def _fixed(spark: SparkSession, folder: str, as_of: Day) -> DataFrame:
    return R.fixed_rfm_segments(client_rfm(spark, folder, as_of).persist()).persist()


def fixed_rfm_segments(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Reproducible four-way segments by recency and monetary buckets."""
    return _fixed(spark, folder, as_of).select("clientId", "segment")


DEFAULT_CENTRES = [[2 + 5 * (i // 2), 4.5, 2 + 5 * (i % 2)] for i in range(4)]


def assign_segments(spark: SparkSession, folder: str, as_of: Day = None,
                    centres: list[list[float]] | None = None) -> DataFrame:
    """Label each client with the nearest of the given centres (ties to the lowest index)."""
    centres = centres or DEFAULT_CENTRES
    points = S.bucketed_points(R.filled(client_rfm(spark, folder, as_of)).persist(), "clientId", FEATURES)
    return points.select("clientId", C.nearest_centre([F.col(c) for c in C.COORDS], centres).alias("segment"))


def segment_sizes(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Clients in each non-empty fixed segment."""
    return P.segment_sizes(_fixed(spark, folder, as_of)).select(
        F.col("segment").cast("int"), F.col("total_items").cast("long")
    )


def segment_members(spark: SparkSession, folder: str, as_of: Day = None, segment: int = 0) -> DataFrame:
    """Clients of one fixed segment with their raw features."""
    return _fixed(spark, folder, as_of).where(F.col("segment") == segment).select("clientId", *FEATURES)


def segment_statistics(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Exact per-segment statistics of the raw features."""
    return P.segment_statistics(_fixed(spark, folder, as_of), "clientId", FEATURES)


def approx_segment_statistics(spark: SparkSession, folder: str, as_of: Day = None,
                              relative_error: float = 0.001) -> DataFrame:
    """Per-segment statistics with sketch quartiles."""
    return P.approx_segment_statistics(_fixed(spark, folder, as_of), "clientId", FEATURES, relative_error)


def segment_typical_item(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Mean raw features of each fixed segment."""
    return P.typical_item(_fixed(spark, folder, as_of), FEATURES)


def segment_mode(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Most frequent value of each raw feature per fixed segment."""
    return P.segment_mode(_fixed(spark, folder, as_of), "clientId", FEATURES)


def _fixed_weighted(fixed: DataFrame) -> DataFrame:
    return C.weighted_points(fixed, ["segment"])


def silhouette(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Mean squared-Euclidean silhouette of the fixed segmentation in bucket space."""
    return C.silhouette(_fixed_weighted(_fixed(spark, folder, as_of)))


def wssse(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Within-segment sum of squared errors of the fixed segmentation."""
    return C.wssse(_fixed_weighted(_fixed(spark, folder, as_of)))


def segmentation_report(spark: SparkSession, folder: str, as_of: Day = None,
                        output_dir: str | None = None) -> DataFrame:
    """Write the fixed segmentation's report as one JSON document with its provenance, and return
    it flattened: sizes, statistics, typical values, silhouette and WSSSE."""
    output_dir = output_dir or scratch_path(spark, "segmentation-report")
    write_provenance(spark, os.path.join(output_dir, "provenance"), "segmentation", ["baskets"],
                     SEGMENTATION_PARAMS)
    return sink_segmentation_json(spark, folder, as_of, os.path.join(output_dir, "report.json"))


def fixed_report(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """Sizes, statistics, typical values, silhouette and WSSSE of the fixed segmentation."""
    fixed = _fixed(spark, folder, as_of)
    weighted = _fixed_weighted(fixed).persist()
    return P.segmentation_report(fixed, "clientId", FEATURES, C.silhouette(weighted), C.wssse(weighted))


# ---------------------------------------------------------------- report documents

def report_document(report: DataFrame, dataset_ids: list[str], params: dict[str, str]) -> DataFrame:
    """Nest report rows into one record: scores, segments by number, provenance."""
    measures = F.create_map(
        F.lit("count"), F.col("count").cast("double"), F.lit("mean"), F.col("mean"),
        F.lit("stdDev"), F.col("std_dev"), F.lit("min"), F.col("min"),
        F.lit("lowerQuartile"), F.col("lower_quartile"), F.lit("median"), F.col("median"),
        F.lit("upperQuartile"), F.col("upper_quartile"), F.lit("max"), F.col("max"),
    )
    per_segment = report.groupBy("segment").agg(
        F.first("total_items").alias("totalItems"),
        F.map_from_entries(F.collect_list(F.struct("feature", measures))).alias("statisticsValuesByFeature"),
        F.map_from_entries(F.collect_list(F.struct("feature", "typical"))).alias("typicalItem"),
        F.first("silhouette").alias("_sil"),
        F.first("wssse").alias("_wssse"),
    )
    return per_segment.agg(
        F.first("_sil").alias("silhouetteValue"),
        F.first("_wssse").alias("wssseValue"),
        F.map_from_entries(F.collect_list(F.struct(
            F.col("segment").cast("string"),
            F.struct("totalItems", "statisticsValuesByFeature", "typicalItem"),
        ))).alias("segments"),
    ).select(
        "silhouetteValue", "wssseValue", "segments",
        F.array(*[F.lit(d) for d in dataset_ids]).alias("datasetIds"),
        F.create_map(*[x for kv in params.items() for x in map(F.lit, kv)]).alias("params"),
    )


DOCUMENT_SCHEMA = T.StructType([
    T.StructField("silhouetteValue", T.DoubleType()),
    T.StructField("wssseValue", T.DoubleType()),
    T.StructField("segments", T.MapType(T.StringType(), T.StructType([
        T.StructField("totalItems", T.LongType()),
        T.StructField("statisticsValuesByFeature",
                      T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
        T.StructField("typicalItem", T.MapType(T.StringType(), T.DoubleType())),
    ]))),
    T.StructField("datasetIds", T.ArrayType(T.StringType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])


def read_report_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a report document back, flattened to one row per segment and feature."""
    doc = spark.read.schema(DOCUMENT_SCHEMA).json(path)
    seg = doc.select("silhouetteValue", "wssseValue", F.explode("segments").alias("segment", "s"))
    feat = seg.select(
        "silhouetteValue", "wssseValue", "segment", "s.totalItems", "s.typicalItem",
        F.explode("s.statisticsValuesByFeature").alias("feature", "m"),
    )
    return feat.select(
        F.col("segment").cast("int").alias("segment"), "feature",
        F.col("totalItems").alias("total_items"),
        F.col("m")["count"].cast("long").alias("count"), F.col("m")["mean"].alias("mean"),
        F.col("m")["stdDev"].alias("std_dev"), F.col("m")["min"].alias("min"),
        F.col("m")["lowerQuartile"].alias("lower_quartile"), F.col("m")["median"].alias("median"),
        F.col("m")["upperQuartile"].alias("upper_quartile"), F.col("m")["max"].alias("max"),
        F.col("typicalItem")[F.col("feature")].alias("typical"),
        F.col("silhouetteValue").alias("silhouette"), F.col("wssseValue").alias("wssse"),
    )


def sink_segmentation_json(spark: SparkSession, folder: str, as_of: Day = None,
                           path: str | None = None) -> DataFrame:
    """Write the fixed segmentation's report as one JSON document and read it back flattened."""
    path = path or scratch_path(spark, "segmentation") + ".json"
    doc = report_document(fixed_report(spark, folder, as_of), ["baskets"], SEGMENTATION_PARAMS)
    write_json_document(doc, path)
    return read_report_document(spark, path)


ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("clientId", T.LongType()), T.StructField("segment", T.IntegerType()),
])


def read_assignment_lines(spark: SparkSession, path: str, id_type=T.LongType()) -> DataFrame:
    """Read written assignments back with each line's 0-based position over files in name order."""
    lines = read_lines_in_order(spark, path)
    schema = T.StructType([T.StructField("clientId", id_type), T.StructField("segment", T.IntegerType())])
    parsed = F.from_csv("text", schema.simpleString(), {"escape": '"'})
    return lines.select(parsed.alias("_r"), "line").select("_r.clientId", "_r.segment", "line")


def sink_segment_assignments(spark: SparkSession, folder: str, as_of: Day = None,
                             path: str | None = None) -> DataFrame:
    """Write fixed-segment assignments ordered by segment and client, and read the lines back."""
    path = path or scratch_path(spark, "assignments")
    write_sorted_csv(fixed_rfm_segments(spark, folder, as_of), path, ["segment", "clientId"])
    return read_assignment_lines(spark, path)


# ---------------------------------------------------------------- K-Means segmentation

def kmeans_segments(spark: SparkSession, folder: str, as_of: Day = None, k: int = 4,
                    seed: int = S.KMEANS_SEED) -> DataFrame:
    """K-Means segments of the clients' RFM bucket points."""
    features = R.filled(client_rfm(spark, folder, as_of)).persist()
    return S.kmeans_segmentation(features, "clientId", FEATURES, k, seed).assignments


def cluster_centers(spark: SparkSession, folder: str, as_of: Day = None, k: int = 4,
                    seed: int = S.KMEANS_SEED) -> DataFrame:
    """Centres, in bucket space, of the segments that hold clients."""
    features = R.filled(client_rfm(spark, folder, as_of)).persist()
    seg = S.kmeans_segmentation(features, "clientId", FEATURES, k, seed)
    used = seg.weighted.select("segment").distinct()
    return C.centres_frame(spark, seg.centres).join(used, "segment")


def select_k(spark: SparkSession, folder: str, as_of: Day = None, seed: int = 0) -> DataFrame:
    """Held-out silhouette of k = 10..3 over two folds, and the chosen k."""
    features = R.filled(client_rfm(spark, folder, as_of)).persist()
    table, _ = S.select_k(features, "clientId", FEATURES, seed=seed)
    return table


def segment_entities(
    spark: SparkSession,
    features: DataFrame,
    id_col: str,
    feature_cols: list[str],
    output_dir: str,
    dataset_ids: list[str],
    params: dict[str, str],
    ks=S.DEFAULT_KS,
    seed: int = 0,
    raw: DataFrame | None = None,
    centres_path: str | None = None,
) -> DataFrame:
    """Choose k, refit on all entities, write assignments, report and provenance; return assignments.

    ``features`` must be numeric and non-null; ``raw`` (default ``features``)
    supplies the raw values profiled in the report. ``centres_path`` also gets the final centres.
    """
    features = features.persist()
    ks = list(ks)
    # The decile limits over all entities do not depend on k: compute them while k is chosen.
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(R.decile_splits, features, id_col, feature_cols)
        k = ks[0] if len(ks) == 1 else S.select_k(features, id_col, feature_cols, ks, seed=seed)[1]
        splits = pending.result()
    seg = S.kmeans_segmentation(features, id_col, feature_cols, k, splits=splits)
    assignments = seg.assignments.persist()
    # The segmented table already holds the features beside each segment: no join back.
    profiled = seg.segmented if raw is None else raw.join(assignments, id_col)
    report = P.segmentation_report(profiled, id_col, feature_cols,
                                   C.silhouette(seg.weighted, seg.coords), C.wssse(seg.weighted, coords=seg.coords))
    writes = [
        lambda: write_sorted_csv(assignments, os.path.join(output_dir, "assignments"), ["segment", id_col]),
        lambda: write_json_document(report_document(report, dataset_ids, params),
                                    os.path.join(output_dir, "segmentation.json")),
        lambda: write_provenance(spark, os.path.join(output_dir, "provenance"), "segmentation", dataset_ids, params),
    ]
    if centres_path:
        writes.append(lambda: C.centres_frame(spark, seg.centres, feature_cols).write.mode("overwrite").parquet(centres_path))
    # Assignments, report and provenance are independent outputs; write them together.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        list(pool.map(lambda w: w(), writes))
    return assignments


def segment_customers(spark: SparkSession, folder: str, as_of: Day = None,
                      output_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Segment clients by RFM with K-Means, k from 10 to 3 by cross-validated silhouette.

    Writes assignments ordered by segment, the report document and provenance
    to ``output_dir``, which may not be the baskets input.
    """
    output_dir = output_dir or scratch_path(spark, "segmentation")
    ensure_distinct_output(output_dir, [table_path(folder, "baskets")])
    features = R.filled(client_rfm(spark, folder, as_of))
    return segment_entities(spark, features, "clientId", FEATURES, output_dir, ["baskets"],
                            SEGMENTATION_PARAMS, seed=seed)


def basket_habits(baskets: DataFrame) -> DataFrame:
    """A second feature builder: per client, mean basket charge, stores visited and active days.

    Missing charges count as 0 in the mean; the counts are exact distinct counts.
    """
    return baskets.groupBy("clientId").agg(
        exact_mean(F.coalesce(F.col("charge"), F.lit(0.0))).alias("mean_charge"),
        F.count_distinct("posId").cast("double").alias("stores"),
        F.count_distinct("time").cast("double").alias("active_days"),
    )


HABIT_FEATURES = ["mean_charge", "stores", "active_days"]


def custom_features(spark: SparkSession, folder: str, k: int = 4, output_dir: str | None = None) -> DataFrame:
    """Segment clients by basket habits instead of RFM, through the same pipeline (fixed k)."""
    output_dir = output_dir or scratch_path(spark, "habits")
    features = basket_habits(read_table(spark, folder, "baskets"))
    return segment_entities(spark, features, "clientId", HABIT_FEATURES, output_dir, ["baskets"],
                            {"features": ",".join(HABIT_FEATURES), "k_values": str(k)}, ks=[k])


def analysis_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance records of a basket analysis and a segmentation run with their defaults."""
    from tillwise.plans.baskets import analyze_baskets
    from tillwise.plans.provenance import read_provenance

    baskets_dir = scratch_path(spark, "basket-analysis")
    segments_dir = scratch_path(spark, "segmentation")
    analyze_baskets(spark, folder, output_dir=baskets_dir)
    segment_customers(spark, folder, output_dir=segments_dir)
    return read_provenance(spark, os.path.join(baskets_dir, "provenance"),
                           os.path.join(segments_dir, "provenance"))


def raw_order_segments(spark: SparkSession, folder: str, as_of: Day = None, seed: int = 0,
                       output_dir: str | None = None) -> DataFrame:
    """Segment the users of the raw orders: normalise orders into baskets, then segment by RFM."""
    from tillwise.plans.etl import baskets_from_raw, read_raw

    output_dir = output_dir or scratch_path(spark, "raw-segmentation")
    baskets = baskets_from_raw(read_raw(spark, folder, "cart_orders"), as_of).withColumn(
        "id", F.col("id").cast("string")
    )
    features = R.filled(R.rfm(baskets, as_of))
    return segment_entities(spark, features, "clientId", FEATURES, output_dir, ["cart_orders"],
                            SEGMENTATION_PARAMS, seed=seed)


RFM_DECILES_SQL = """
WITH r AS (
  SELECT clientId, CAST(date_diff('day', max(time), current_date) AS BIGINT) AS recency,
         count(id) AS frequency, CAST(sum(CAST(charge AS DECIMAL(38, 6))) AS DOUBLE) AS monetary
  FROM baskets GROUP BY clientId),
v AS (
  SELECT 'recency' AS f, CAST(recency AS DOUBLE) AS x FROM r
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM r
  UNION ALL SELECT 'monetary', monetary FROM r WHERE monetary IS NOT NULL),
o AS (SELECT f, x, row_number() OVER (PARTITION BY f ORDER BY x) AS pos, count(*) OVER (PARTITION BY f) AS n FROM v),
s AS (SELECT DISTINCT o.f, o.x FROM o, range(1, 10) t(j) WHERE o.pos = (t.j * o.n + 9) // 10)
SELECT clientId, recency, frequency, monetary,
  CAST((SELECT count(*) FROM s WHERE f = 'recency' AND x <= recency) AS INTEGER) AS recency_bucket,
  CAST((SELECT count(*) FROM s WHERE f = 'frequency' AND x <= frequency) AS INTEGER) AS frequency_bucket,
  CASE WHEN monetary IS NULL THEN NULL
       ELSE CAST((SELECT count(*) FROM s WHERE f = 'monetary' AND x <= monetary) AS INTEGER) END AS monetary_bucket
FROM r
"""

# Fixed segments over exact deciles, shared by the SQL of the fixed-segment queries.
def _fixed_segments_cte(prefix: str = "", day: str = "current_date", source: str = "baskets") -> str:
    p = prefix
    return f"""
{p}r AS (
  SELECT clientId, CAST(date_diff('day', max(time), {day}) AS BIGINT) AS recency,
         count(id) AS frequency, CAST(sum(CAST(charge AS DECIMAL(38, 6))) AS DOUBLE) AS monetary
  FROM {source} GROUP BY clientId),
{p}rf AS (SELECT clientId, recency, frequency, monetary, coalesce(monetary, 0) AS m0 FROM {p}r),
{p}v AS (
  SELECT 'r' AS f, CAST(recency AS DOUBLE) AS x FROM {p}rf
  UNION ALL SELECT 'f', CAST(frequency AS DOUBLE) FROM {p}rf
  UNION ALL SELECT 'm', m0 FROM {p}rf),
{p}o AS (SELECT f, x, row_number() OVER (PARTITION BY f ORDER BY x) AS pos, count(*) OVER (PARTITION BY f) AS n
         FROM {p}v),
{p}s AS (SELECT DISTINCT o.f, o.x FROM {p}o AS o, range(1, 10) t(j) WHERE o.pos = (t.j * o.n + 9) // 10),
{p}p AS (
  SELECT clientId, recency, frequency, monetary, m0,
    CAST((SELECT count(*) FROM {p}s WHERE f = 'r' AND x <= recency) AS DOUBLE) AS b0,
    CAST((SELECT count(*) FROM {p}s WHERE f = 'f' AND x <= frequency) AS DOUBLE) AS b1,
    CAST((SELECT count(*) FROM {p}s WHERE f = 'm' AND x <= m0) AS DOUBLE) AS b2
  FROM {p}rf),
{p}seg AS (
  SELECT *, CAST((CASE WHEN b0 >= 5 THEN 2 ELSE 0 END) + (CASE WHEN b2 >= 5 THEN 1 ELSE 0 END) AS INTEGER) AS segment
  FROM {p}p)
"""


FIXED_SEGMENTS_CTE = _fixed_segments_cte()

FIXED_RFM_SEGMENTS_SQL = "WITH " + FIXED_SEGMENTS_CTE + "SELECT clientId, segment FROM seg"

FEATURE_VECTORS_SQL = (
    "WITH " + FIXED_SEGMENTS_CTE + "SELECT clientId, [b0, b1, b2] AS features FROM seg"
)

ASSIGN_SEGMENTS_SQL = "WITH " + FIXED_SEGMENTS_CTE + """,
c AS (SELECT i, 2 + 5 * (i // 2) AS c0, 4.5 AS c1, 2 + 5 * (i % 2) AS c2 FROM range(4) t(i)),
d AS (SELECT clientId, i, (b0 - c0) ^ 2 + (b1 - c1) ^ 2 + (b2 - c2) ^ 2 AS dist FROM seg, c)
SELECT clientId, CAST(arg_min(i, (dist, i)) AS INTEGER) AS segment FROM d GROUP BY clientId
"""

SEGMENT_SIZES_SQL = (
    "WITH " + FIXED_SEGMENTS_CTE + "SELECT segment, count(*) AS total_items FROM seg GROUP BY segment"
)

SEGMENT_MEMBERS_SQL = (
    "WITH " + FIXED_SEGMENTS_CTE + "SELECT clientId, recency, frequency, monetary FROM seg WHERE segment = 0"
)

_LONG = """,
lv AS (
  SELECT segment, 'recency' AS feature, CAST(recency AS DOUBLE) AS value FROM seg
  UNION ALL SELECT segment, 'frequency', CAST(frequency AS DOUBLE) FROM seg
  UNION ALL SELECT segment, 'monetary', m0 FROM seg)
"""

SEGMENT_STATISTICS_SQL = "WITH " + FIXED_SEGMENTS_CTE + _LONG + """,
ov AS (SELECT segment, feature, value,
              row_number() OVER (PARTITION BY segment, feature ORDER BY value) AS pos,
              count(*) OVER (PARTITION BY segment, feature) AS n FROM lv)
SELECT segment, feature, count(*) AS count,
       CAST(sum(CAST(value AS DECIMAL(38, 6))) / count(*) AS DOUBLE) AS mean,
       stddev_samp(value) AS std_dev, min(value) AS min,
       max(CASE WHEN pos = (n + 3) // 4 THEN value END) AS lower_quartile,
       max(CASE WHEN pos = (n + 1) // 2 THEN value END) AS median,
       max(CASE WHEN pos = (3 * n + 3) // 4 THEN value END) AS upper_quartile,
       max(value) AS max
FROM ov GROUP BY segment, feature
"""

SEGMENT_TYPICAL_ITEM_SQL = "WITH " + FIXED_SEGMENTS_CTE + """
SELECT segment,
       CAST(sum(CAST(recency AS DECIMAL(38, 6))) / count(*) AS DOUBLE) AS recency,
       CAST(sum(CAST(frequency AS DECIMAL(38, 6))) / count(*) AS DOUBLE) AS frequency,
       CAST(sum(CAST(m0 AS DECIMAL(38, 6))) / count(*) AS DOUBLE) AS monetary
FROM seg GROUP BY segment
"""

SEGMENT_MODE_SQL = "WITH " + FIXED_SEGMENTS_CTE + _LONG + """,
c AS (SELECT segment, feature, value, count(*) AS n FROM lv GROUP BY ALL)
SELECT segment, feature, arg_min(value, (-n, value)) AS mode, max(n) AS occurrences
FROM c GROUP BY segment, feature
"""

WSSSE_SQL = "WITH " + FIXED_SEGMENTS_CTE + """,
m AS (SELECT segment, avg(b0) AS c0, avg(b1) AS c1, avg(b2) AS c2 FROM seg GROUP BY segment)
SELECT sum((b0 - c0) ^ 2 + (b1 - c1) ^ 2 + (b2 - c2) ^ 2) AS wssse FROM seg JOIN m USING (segment)
"""

SILHOUETTE_SQL = "WITH " + FIXED_SEGMENTS_CTE + """,
st AS (SELECT segment, count(*) AS n, sum(b0) AS s0, sum(b1) AS s1, sum(b2) AS s2,
              sum(b0 * b0 + b1 * b1 + b2 * b2) AS q FROM seg GROUP BY segment),
pd AS (SELECT p.clientId, p.segment AS own, st.segment, st.n,
              (b0 * b0 + b1 * b1 + b2 * b2) * st.n + st.q - 2 * (b0 * st.s0 + b1 * st.s1 + b2 * st.s2) AS tot
       FROM seg p, st),
ab AS (SELECT clientId,
              max(CASE WHEN segment = own THEN n END) AS na,
              max(CASE WHEN segment = own THEN tot / nullif(n - 1, 0) END) AS a,
              min(CASE WHEN segment <> own THEN tot / n END) AS b
       FROM pd GROUP BY clientId)
SELECT avg(CASE WHEN na <= 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM ab
"""

SEGMENTATION_REPORT_SQL = "WITH " + FIXED_SEGMENTS_CTE + _LONG + """,
ov AS (SELECT segment, feature, value,
              row_number() OVER (PARTITION BY segment, feature ORDER BY value) AS pos,
              count(*) OVER (PARTITION BY segment, feature) AS n FROM lv),
stats AS (
  SELECT segment, feature, count(*) AS count,
         CAST(sum(CAST(value AS DECIMAL(38, 6))) / count(*) AS DOUBLE) AS mean,
         stddev_samp(value) AS std_dev, min(value) AS min,
         max(CASE WHEN pos = (n + 3) // 4 THEN value END) AS lower_quartile,
         max(CASE WHEN pos = (n + 1) // 2 THEN value END) AS median,
         max(CASE WHEN pos = (3 * n + 3) // 4 THEN value END) AS upper_quartile,
         max(value) AS max,
         count(*) AS total_items
  FROM ov GROUP BY segment, feature),
st AS (SELECT segment, count(*) AS n, sum(b0) AS s0, sum(b1) AS s1, sum(b2) AS s2,
              sum(b0 * b0 + b1 * b1 + b2 * b2) AS q FROM seg GROUP BY segment),
pd AS (SELECT p.clientId, p.segment AS own, st.segment, st.n,
              (b0 * b0 + b1 * b1 + b2 * b2) * st.n + st.q - 2 * (b0 * st.s0 + b1 * st.s1 + b2 * st.s2) AS tot
       FROM seg p, st),
ab AS (SELECT clientId,
              max(CASE WHEN segment = own THEN n END) AS na,
              max(CASE WHEN segment = own THEN tot / nullif(n - 1, 0) END) AS a,
              min(CASE WHEN segment <> own THEN tot / n END) AS b
       FROM pd GROUP BY clientId),
sil AS (SELECT avg(CASE WHEN na <= 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM ab),
cm AS (SELECT segment, avg(b0) AS c0, avg(b1) AS c1, avg(b2) AS c2 FROM seg GROUP BY segment),
ws AS (SELECT sum((b0 - c0) ^ 2 + (b1 - c1) ^ 2 + (b2 - c2) ^ 2) AS wssse FROM seg JOIN cm USING (segment))
SELECT s.segment, s.feature, s.total_items, s.count, s.mean, s.std_dev, s.min, s.lower_quartile, s.median,
       s.upper_quartile, s.max, s.mean AS typical, (SELECT silhouette FROM sil) AS silhouette,
       (SELECT wssse FROM ws) AS wssse
FROM stats s
"""

SINK_SEGMENT_ASSIGNMENTS_SQL = "WITH " + FIXED_SEGMENTS_CTE + (
    "SELECT clientId, segment, row_number() OVER (ORDER BY segment, clientId) - 1 AS line FROM seg"
)


def segment_transitions(spark: SparkSession, folder: str, earlier: Day = None, later: Day = None) -> DataFrame:
    """How clients move between fixed RFM segments from one reference day to another.

    A client's segment on a day uses only its baskets up to that day, with
    decile limits refitted over the clients known then. ``later`` defaults to
    the latest basket day and ``earlier`` to 365 days before it. Clients with
    no basket by ``earlier`` come from a null segment (new clients). Returns
    one row per (from_segment, to_segment) with the number of clients.
    """
    baskets = read_table(spark, folder, "baskets").select("id", "time", "clientId", "charge")
    if later is None:
        later = baskets.agg(F.max("time")).first()[0]
    later_day = dt.date.fromisoformat(str(later))
    earlier_day = dt.date.fromisoformat(str(earlier)) if earlier is not None else later_day - dt.timedelta(days=365)

    rfm_then, rfm_now = R.rfm_on_days(baskets, [earlier_day, later_day])
    before = R.fixed_rfm_segments(rfm_then).select("clientId", F.col("segment").alias("from_segment"))
    after = R.fixed_rfm_segments(rfm_now).select("clientId", F.col("segment").alias("to_segment"))
    return after.join(before, "clientId", "left").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("clients")
    )


SEGMENT_TRANSITIONS_SQL = (
    "WITH d AS (SELECT max(time) AS later, CAST(max(time) - INTERVAL 365 DAY AS DATE) AS earlier FROM baskets),"
    + _fixed_segments_cte("a_", "(SELECT earlier FROM d)",
                          "(SELECT * FROM baskets WHERE time <= (SELECT earlier FROM d))") + ","
    + _fixed_segments_cte("b_", "(SELECT later FROM d)",
                          "(SELECT * FROM baskets WHERE time <= (SELECT later FROM d))")
    + """
SELECT a.segment AS from_segment, b.segment AS to_segment, count(*) AS clients
FROM b_seg b LEFT JOIN a_seg a USING (clientId)
GROUP BY ALL
"""
)


def segment_drift(spark: SparkSession, folder: str, earlier: Day = None, later: Day = None) -> DataFrame:
    """One row: how many returning clients changed fixed RFM segment between two days.

    Returning clients had a basket by ``earlier`` (and so have a segment on
    both days); ``changed`` of them sit in another segment on ``later``, and
    ``drift_share`` is changed / returning (null with no returning client).
    New clients (first basket after ``earlier``) are counted apart. Days
    default as in :func:`segment_transitions`, whose small table this reduces.
    """
    moves = segment_transitions(spark, folder, earlier, later)
    known = F.col("from_segment").isNotNull()
    changed = known & (F.col("from_segment") != F.col("to_segment"))
    totals = moves.agg(
        F.coalesce(F.sum(F.when(known, F.col("clients"))), F.lit(0)).cast("long").alias("returning_clients"),
        F.coalesce(F.sum(F.when(changed, F.col("clients"))), F.lit(0)).cast("long").alias("changed"),
        F.coalesce(F.sum(F.when(~known, F.col("clients"))), F.lit(0)).cast("long").alias("new_clients"),
    )
    return totals.select(
        "returning_clients", "changed", "new_clients",
        F.when(F.col("returning_clients") > 0,
               F.col("changed") / F.col("returning_clients")).alias("drift_share"),
    )


def store_rfm_profile(spark: SparkSession, folder: str, as_of: Day = None) -> DataFrame:
    """How each store's trade splits over the fixed RFM segments of its clients.

    A client's segment comes from all of its baskets, in every store. Per store
    (``posId``, null for baskets without one) and segment: the distinct clients
    who bought there, their baskets there, the revenue (exact sum of charges,
    null when all are null) and its share of the store's revenue.

    Baskets are first reduced to one row per (store, client) with map-side
    combining, so the walk-in client adds at most one row per store to the
    join with the segments. Each client's RFM is re-aggregated exactly from
    those rows (latest day, summed counts, summed exact charges), so the fact
    table is scanned and shuffled once. The null client keeps its segment
    through a null-safe join.
    """
    baskets = read_table(spark, folder, "baskets")
    per_client = baskets.groupBy("posId", "clientId").agg(
        F.max("time").alias("_last"),
        F.count("id").alias("_baskets"),
        F.sum(F.col("charge").cast(MONEY_DECIMAL)).alias("_revenue"),
    ).persist()
    totals = per_client.groupBy("clientId").agg(
        F.max("_last").alias("_last"), F.sum("_baskets").alias("_frequency"), F.sum("_revenue").alias("_money")
    )
    client_rfm_table = totals.select(
        "clientId",
        recency_days(as_of_date(as_of), "_last").alias("recency"),
        F.col("_frequency").cast("long").alias("frequency"),
        F.col("_money").cast("double").alias("monetary"),
    ).persist()
    segments = R.fixed_rfm_segments(client_rfm_table).select(F.col("clientId").alias("_client"), "segment")
    joined = per_client.join(segments, per_client["clientId"].eqNullSafe(segments["_client"]))
    grouped = joined.groupBy("posId", "segment").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("_baskets").alias("baskets"),
        F.sum("_revenue").alias("_revenue"),
    )
    store_total = F.sum("_revenue").over(Window.partitionBy("posId")).cast("double")
    revenue = F.col("_revenue").cast("double")
    return grouped.select(
        "posId",
        F.col("segment").cast("int"),
        F.col("clients").cast("long"),
        F.col("baskets").cast("long"),
        revenue.alias("revenue"),
        F.when(store_total != 0, revenue / store_total).alias("revenue_share"),
    )


STORE_RFM_PROFILE_SQL = "WITH " + FIXED_SEGMENTS_CTE + """,
pc AS (SELECT posId, clientId, count(id) AS baskets, sum(CAST(charge AS DECIMAL(38, 6))) AS revenue
       FROM baskets GROUP BY posId, clientId),
g AS (SELECT pc.posId, seg.segment, count(*) AS clients, sum(pc.baskets) AS baskets, sum(pc.revenue) AS revenue
      FROM pc JOIN seg ON pc.clientId IS NOT DISTINCT FROM seg.clientId GROUP BY pc.posId, seg.segment),
t AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY posId) AS DOUBLE) AS store_total FROM g)
SELECT posId, CAST(segment AS INTEGER) AS segment, clients, CAST(baskets AS BIGINT) AS baskets,
       CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN store_total <> 0 THEN CAST(revenue AS DOUBLE) / store_total END AS revenue_share
FROM t
"""

SEGMENT_DRIFT_SQL = """
SELECT CAST(coalesce(sum(clients) FILTER (WHERE from_segment IS NOT NULL), 0) AS BIGINT) AS returning_clients,
       CAST(coalesce(sum(clients) FILTER (WHERE from_segment <> to_segment), 0) AS BIGINT) AS changed,
       CAST(coalesce(sum(clients) FILTER (WHERE from_segment IS NULL), 0) AS BIGINT) AS new_clients,
       CASE WHEN coalesce(sum(clients) FILTER (WHERE from_segment IS NOT NULL), 0) > 0
            THEN CAST(coalesce(sum(clients) FILTER (WHERE from_segment <> to_segment), 0) AS DOUBLE)
                 / sum(clients) FILTER (WHERE from_segment IS NOT NULL) END AS drift_share
FROM (""" + SEGMENT_TRANSITIONS_SQL + """) AS moves
"""
