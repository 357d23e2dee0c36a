from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.operators.ordering import positions

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(-50, 50)),
    min_size=1,
    max_size=300,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot=st.integers(0, 400), parts=st.integers(1, 9))
def test_positions_match_a_plain_sort(spark, rows, hot, parts):
    # Made-up rows: one group gets `hot` extra rows so it spans many slices.
    data = [(g, v, i) for i, (g, v) in enumerate(rows)] + [(1, (i * 37) % 101, len(rows) + i) for i in range(hot)]
    df = spark.createDataFrame(data, "g INT, v INT, k INT").repartition(parts)
    got = positions(df, ["g"], [F.col("v").desc(), F.col("k").asc()], name="pos").collect()
    expected = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, start=1):
            expected[r[2]] = pos
    assert len(got) == len(data)
    assert {r.k: r.pos for r in got} == expected
