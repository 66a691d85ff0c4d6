"""Values that end in a line ending, and payloads that hold more than one JSON value, are taken literally."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.messages import decode_messages
from tidepool.functions.text import parse_long, split_tokens, trim_control
from tidepool.functions.time import parse_local_timestamp

ENDINGS = ["\r", "\n", "\u0085", "\u2028"]


@pytest.mark.parametrize("end", ENDINGS)
def test_anchors_mean_the_very_end(spark, end):
    row = spark.createDataFrame([("x,y,," + end, "7" + end, " a b " + end, "1772409600000" + end)], "words string, n string, body string, t string").select(
        split_tokens("words").alias("words"), parse_long("n").alias("n"), trim_control("body").alias("body"),
        parse_local_timestamp("t", ["yyyy-MM-dd"], "+08:00").alias("t")).first()
    assert row.words == ["x", "y", "", end]
    assert row.n is None and row.t is None
    assert row.body == ("a b" if end < " " else "a b " + end)


def test_only_one_json_object_is_a_message(spark):
    # Made-up payloads.
    good = ['{"title":"a"}', ' {"title":"a","x":[1,{"y":"}"}]}\n', '{}']
    bad = ['{"title":"a"}{"title":"b"}', '{"title":"a"},{"title":"b"}', '{"title":"a"} x', '[{"title":"a"}]', '"a"', "", "{", '{"title":"a"},"#end#"]']
    rows = decode_messages(spark.createDataFrame([(v.encode(), v in good) for v in good + bad], "value binary, good boolean"))
    assert [r.raw for r in rows.filter(F.col("ok") != F.col("good")).collect()] == []
