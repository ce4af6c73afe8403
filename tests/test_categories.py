"""Tests for collecting the categories of multiple columns in a single pass."""

from hashlib import shake_128

from aftercare.operators.encoding import collect_model_categories
from tests.shuffles import measure_shuffle_write_bytes


def test_shuffle_size_is_independent_of_column_names(spark):
    df = spark.range(1000).selectExpr("nullif(id % 3, 1)", "if(id % 2 = 0, '', '?')")
    shuffle_sizes = set()
    for names in (
        ["a", "b"],
        [shake_128(name).hexdigest(500) for name in (b"a", b"b")],
    ):
        actual, shuffle_bytes = measure_shuffle_write_bytes(
            spark, lambda names=names: collect_model_categories(df.toDF(*names), names)
        )
        assert actual == dict(zip(names, [["0", "2", "?"], ["", "?"]]))
        shuffle_sizes.add(shuffle_bytes)
    assert len(shuffle_sizes) == 1
