"""Looking ahead: the demand for each product, and the visits of each client.

Both forecasts learn from the past alone. A model is fitted to an earlier day, for which the
outcome is already known, and then applied to the reference day; nothing dated on or after that
day is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.tables import read_table

WALK_IN = 0
WEEK, WEEKS_AHEAD = 7, 4
VISIT_DAYS = 90
# Days before the reference day over which past behaviour is summed.
DEMAND_SPANS = (7, 28, 91, 364)
VISIT_SPANS = (30, 90, 180, 365)


def _day(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _sums_before(amount: str, day: dt.date, spans: tuple[int, ...]) -> list[F.Column]:
    """Sums of ``amount`` over the last days before ``day``, one column per span, null as 0."""
    return [
        F.coalesce(
            F.sum(F.when((F.col("time") >= F.lit(day - dt.timedelta(span))) & (F.col("time") < F.lit(day)), F.col(amount))),
            F.lit(0),
        ).cast("double").alias(f"x_{span}")
        for span in spans
    ]


def _sum_within(amount: str, first: dt.date, days: int) -> F.Column:
    inside = (F.col("time") >= F.lit(first)) & (F.col("time") < F.lit(first + dt.timedelta(days)))
    return F.coalesce(F.sum(F.when(inside, F.col(amount))), F.lit(0)).cast("double")


def _fitted(known: DataFrame, inputs: list[str], regressor: LinearRegression) -> PipelineModel:
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), regressor]).fit(known)


def daily_demand(purchases: DataFrame, baskets: DataFrame, before: dt.date) -> DataFrame:
    """Units sold per product and day, of baskets dated before a day; copies of a basket count once.

    Lines are summed per basket and product first, so that repeated ones cross the network once.
    """
    dated = baskets.where(F.col("time") < F.lit(before)).select("id", "time").dropDuplicates(["id"])
    lines = purchases.where("units IS NOT NULL AND basketId IS NOT NULL").groupBy("basketId", "productId").agg(
        F.sum("units").alias("units")
    )
    return lines.join(dated, lines["basketId"] == dated["id"]).groupBy("productId", "time").agg(
        F.sum("units").alias("units")
    )


def demand_ahead(purchases: DataFrame, baskets: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected units of each product in each of the four weeks from ``as_of`` on.

    The mean week is a linear function of what was sold over several spans before, fitted to the
    four weeks that end at ``as_of``. Every product with a line before ``as_of`` gets all weeks.
    """
    days = daily_demand(purchases, baskets, as_of).persist()
    past = as_of - dt.timedelta(WEEK * WEEKS_AHEAD)
    inputs = [f"x_{span}" for span in DEMAND_SPANS]
    known = days.groupBy("productId").agg(
        *_sums_before("units", past, DEMAND_SPANS),
        (_sum_within("units", past, WEEK * WEEKS_AHEAD) / WEEKS_AHEAD).alias("weekly"),
    )
    now = days.groupBy("productId").agg(*_sums_before("units", as_of, DEMAND_SPANS))
    if known.limit(1).count():
        model = _fitted(known, inputs, LinearRegression(labelCol="weekly", regParam=1e-3, predictionCol="units"))
        now = model.transform(now)
    else:
        now = now.withColumn("units", F.lit(0.0))
    weeks = F.array(*[F.lit(as_of + dt.timedelta(WEEK * i)) for i in range(WEEKS_AHEAD)])
    return now.select("productId", F.explode(weeks).alias("week"), F.greatest("units", F.lit(0.0)).alias("units"))


def forecast_demand(spark: SparkSession, folder: str, as_of: dt.date | str = "2024-12-02") -> DataFrame:
    """How much of each product the chain will sell in the next four weeks."""
    return demand_ahead(read_table(spark, folder, "purchases"), read_table(spark, folder, "baskets"), _day(as_of))


def _visit_features(visits: DataFrame, day: dt.date) -> DataFrame:
    """Clients with a basket before ``day``: recency, frequency, and baskets over several spans."""
    seen = F.col("time") < F.lit(day)
    return visits.groupBy("clientId").agg(
        F.datediff(F.lit(day), F.max(F.when(seen, F.col("time")))).cast("long").alias("recency"),
        F.count_if(seen).alias("frequency"),
        F.datediff(F.lit(day), F.min(F.when(seen, F.col("time")))).cast("double").alias("x_known"),
        *_sums_before("one", day, VISIT_SPANS),
        _sum_within("one", day, VISIT_DAYS).alias("ahead"),
    ).where("frequency > 0").withColumns({
        "x_recency": F.col("recency").cast("double"), "x_frequency": F.col("frequency").cast("double"),
    })


def visits_ahead(baskets: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected baskets of each client in the 90 days from ``as_of`` on.

    A linear function of how lately and how often a client came is fitted to the 90 days that end
    at ``as_of``. Copies of a basket count once; walk-in trade is no client.
    """
    visits = (
        baskets.where((F.col("time") < F.lit(as_of)) & (F.col("clientId") != WALK_IN)).dropDuplicates(["id"])
        .select("clientId", "time", F.lit(1).alias("one")).persist()
    )
    known = _visit_features(visits, as_of - dt.timedelta(VISIT_DAYS))
    now = _visit_features(visits, as_of).drop("ahead")
    inputs = [c for c in now.columns if c.startswith("x_")]
    if known.limit(1).count():
        line = LinearRegression(labelCol="ahead", predictionCol="expected", regParam=1e-3)
        now = _fitted(known, inputs, line).transform(now)
    else:  # no client is old enough to learn from: the pace so far goes on
        now = now.withColumn("expected", F.col("frequency") * VISIT_DAYS / F.greatest("x_known", F.lit(VISIT_DAYS)))
    return now.select(
        "clientId", "recency", "frequency", F.greatest("expected", F.lit(0.0)).alias("expected_baskets")
    )


def predict_client_visits(spark: SparkSession, folder: str, as_of: dt.date | str = "2024-10-01") -> DataFrame:
    """How often each client will shop in the next 90 days."""
    return visits_ahead(read_table(spark, folder, "baskets"), _day(as_of))
