from __future__ import annotations

from pyspark.ml.linalg import Vectors

from courtcast.models.tabular import _gbt, first_trees


def test_first_trees_equal_a_shorter_fit(spark):
    rows = [(float((i * 7) % 11 > 4), Vectors.dense([i % 5, (i * 3) % 7])) for i in range(200)]
    df = spark.createDataFrame(rows, ["label", "features"])
    shorter, longer = _gbt(4, 3, 0.1, 42).fit(df), _gbt(9, 3, 0.1, 42).fit(df)
    want = [r.probability for r in shorter.transform(df).collect()]
    assert [r.probability for r in first_trees(longer, 4).transform(df).collect()] == want
