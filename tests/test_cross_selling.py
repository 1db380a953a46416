"""Rules matched to baskets by a join, against plain subset tests."""

import random
from tillwise.plans.cross_selling import basket_segments, rule_strength_by_segment, strength_by_segment
from tillwise.plans.baskets import association_rules, frequent_itemsets


def _baskets(spark, rows):
    return spark.createDataFrame(rows, "basketId string, items array<string>")


def test_rules_that_never_apply_in_a_segment_keep_a_row(spark):
    rules = spark.createDataFrame([(["a"], "b", 0.5), (["c"], "d", 0.9)],
                                  "antecedent array<string>, consequent string, confidence double")
    counts = spark.createDataFrame([(1, ["a"], "b", 4, 1)], "segment int, antecedent array<string>, "
                                   "consequent string, antecedent_baskets long, rule_baskets long")
    segments = spark.createDataFrame([(7, 1), (8, 3), (9, 3)], "clientId long, segment int")
    got = sorted(map(tuple, strength_by_segment(rules, counts, segments).collect()))
    assert got == [(["a"], "b", 1, 4, 1, 0.25, 0.5), (["a"], "b", 3, 0, 0, None, 0.5),
                   (["c"], "d", 1, 0, 0, None, 0.9), (["c"], "d", 3, 0, 0, None, 0.9)]


def test_copies_of_a_basket_count_once(spark):
    baskets = spark.createDataFrame([("p", 1), ("p", 1), ("q", 2), ("r", 5)], "id string, clientId long")
    segments = spark.createDataFrame([(1, 0), (2, 3)], "clientId long, segment int")
    assert sorted(map(tuple, basket_segments(baskets, segments).collect())) == [("p", 0), ("q", 3)]


def test_strength_keeps_within_the_mined_counts(spark, small):
    rows = rule_strength_by_segment(spark, small, "2025-04-01", 0.05, 0.3).collect()
    rules = association_rules(spark, small, 0.05, 0.3).collect()
    freq = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(spark, small, 0.05).collect()}
    segments = {r["segment"] for r in rows}
    assert len(rows) == len(rules) * len(segments) > 0
    total = {}
    for r in rows:
        assert r["rule_baskets"] <= r["antecedent_baskets"]
        key = tuple(sorted([*r["antecedent"], r["consequent"]]))
        total[tuple(r["antecedent"]), key] = total.get((tuple(r["antecedent"]), key), 0) + r["rule_baskets"]
    assert all(0 < n <= freq[key] for (_, key), n in total.items())
