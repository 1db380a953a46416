"""Property tests: exact order statistics equal sorting; text cleansing laws hold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillwise.functions import sanitize_text
from tillwise.operators.order_stats import decile_targets, order_statistics_rows, quartile_targets

values = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_order_statistics_equal_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    targets = decile_targets() + quartile_targets()
    got = {(r[0], r[1]): r[2] for r in order_statistics_rows(df, ["g"], "v", targets)}
    want = {}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        for tag, num, den in targets if n else []:
            want[(g, tag)] = vals[(num * n + den - 1) // den - 1]
    assert got == want


text = st.text(alphabet=st.sampled_from(list(" \t\n\r\x00\x1f,ab éx")), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(st.one_of(st.none(), text), min_size=1, max_size=20))
def test_sanitize_laws(spark, items):
    df = spark.createDataFrame([(t,) for t in items], "s string")
    once = [r[0] for r in df.select(sanitize_text("s")).collect()]
    twice = [r[0] for r in spark.createDataFrame([(t,) for t in once], "s string").select(sanitize_text("s")).collect()]
    assert once == twice
    for src, out in zip(items, once):
        if src is None:
            assert out is None
            continue
        stripped = src
        while stripped and ord(stripped[0]) <= 0x20:
            stripped = stripped[1:]
        while stripped and ord(stripped[-1]) <= 0x20:
            stripped = stripped[:-1]
        assert out == stripped.replace(",", ".")
