from tillwise.operators import profiles as P


def _seg(spark, rows):
    return spark.createDataFrame(rows, "clientId long, segment int, x double")


def test_statistics_golden_and_single_member(spark):
    df = _seg(spark, [(1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0), (4, 0, 4.0), (5, 1, 7.0)])
    got = {r.segment: r for r in P.segment_statistics(df, "clientId", ["x"]).collect()}
    a = got[0]
    assert (a["count"], a["mean"], a["min"], a["lower_quartile"], a["median"], a["upper_quartile"], a["max"]) == (
        4, 2.5, 1.0, 1.0, 2.0, 3.0, 4.0)
    assert abs(a["std_dev"] - 1.290994) < 1e-6
    assert got[1]["std_dev"] is None and got[1]["median"] == 7.0


def test_mode_prefers_smallest_on_tie(spark):
    df = _seg(spark, [(1, 0, 3.0), (2, 0, 1.0), (3, 0, 3.0), (4, 0, 1.0), (5, 0, 2.0)])
    row = P.segment_mode(df, "clientId", ["x"]).first()
    assert (row["mode"], row["occurrences"]) == (1.0, 2)


def test_approx_quartiles_are_member_values_within_rank_error(spark):
    rows = [(i, i % 3, float((i * 7919) % 1000)) for i in range(3000)]
    df = _seg(spark, rows)
    e = 0.01
    for r in P.approx_segment_statistics(df, "clientId", ["x"], e).collect():
        vals = sorted(v for _, s, v in rows if s == r.segment)
        n = len(vals)
        for q, got in ((0.25, r.lower_quartile), (0.5, r.median), (0.75, r.upper_quartile)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= e * n + 1


def test_means_are_not_rounded(spark):
    from tillwise.operators import profiles

    members = spark.createDataFrame([(1, 0, 1.0), (2, 0, 1.0), (3, 0, 2.0)], "id long, segment int, x double")
    for stats in (profiles.segment_statistics, profiles.approx_segment_statistics):
        assert abs(stats(members, "id", ["x"]).first()["mean"] - 4 / 3) < 1e-12
    assert abs(profiles.typical_item(members, ["x"]).first()["x"] - 4 / 3) < 1e-12
