"""Reference checks: counts of all rows, and orphans found without moving the referring rows."""

import pytest

from tillwise.plans.quality import reference_check


@pytest.mark.parametrize("hot_keys", [False, True])
def test_orphans_are_found_by_their_keys(spark, hot_keys):
    lines = spark.createDataFrame([("a", 1), ("a", 1), ("x", 2), ("x", 3), ("A", 4), (None, 5)], "item string, line int")
    known = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    orphans, counts = reference_check(lines, "item", known, "id", hot_keys)
    assert sorted(map(tuple, orphans.collect())) == [("A", 4), ("x", 2), ("x", 3)]
    assert counts.first().asDict() == {"row_count": 6, "nulls": 1}
    assert any("unmatched-" in file for file in orphans.inputFiles())

    none, _ = reference_check(lines.where("item = 'a'"), "item", known, "id", hot_keys)
    assert none.collect() == []
