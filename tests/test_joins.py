from pyspark.sql import functions as F

from tillwise.operators.joins import salted_lookup


def test_salted_lookup_equals_plain_left_join(spark):
    # Made-up lines: key "hot" on most rows, plus unknown and null keys.
    facts = spark.range(3000).select(
        F.col("id").alias("line"),
        F.when(F.col("id") % 10 < 7, F.lit("hot"))
        .when(F.col("id") % 10 == 7, F.lit(None).cast("string"))
        .otherwise((F.col("id") % 13).cast("string")).alias("k"),
    )
    lookup = spark.createDataFrame([("hot", "H"), ("1", "one"), ("2", "two")], "key string, name string")
    got = salted_lookup(facts, lookup, "k", "key", salts=8)
    want = facts.join(lookup, facts["k"] == lookup["key"], "left").select("line", "k", "name")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.columns == ["line", "k", "name"]
