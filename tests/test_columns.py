"""Typed attributes and elapsed time at their edges."""

import pytest
from pyspark.sql import functions as F

from forumlens.functions.columns import elapsed_seconds, parse_int_sql, parse_timestamp_sql
from forumlens.operators.graph import pagerank
from forumlens.sources.xmlrows import unescape_sql


def test_only_whole_values_parse(spark):
    texts = ["12", "-3", "12\n", "1.5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(F.expr(parse_int_sql("t"))).collect()] == [12, -3, None, None, None, None]
    times = ["2014-06-04T13:18:18.120", "2014-06-04T13:18:18", "2014", "2014-06-04T13:18:18+05:00", "2014-06-04T13:18:18\n", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] for r in df.select(F.expr(parse_timestamp_sql("t")).isNotNull()).collect()] == [True, True, False, False, False, False]


def test_elapsed_time_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ntz = lambda text: F.lit(text).cast("timestamp_ntz")
        pairs = [("2014-03-09 01:30:00", "2014-03-09 02:30:00"), ("1969-12-31 23:59:58.5", "1970-01-01 00:00:01.2")]
        got = spark.range(1).select(*(elapsed_seconds(ntz(a), ntz(b)) for a, b in pairs)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (3600, 3)


@pytest.mark.parametrize("raw, text", [("&#38;lt;", "&lt;"), ("&#x26;amp;", "&amp;"), ("&amp;lt;", "&lt;"), ("&#60;b&gt;", "<b>")])
def test_references_decode_once(spark, raw, text):
    assert spark.createDataFrame([(raw,)], "v string").select(F.expr(unescape_sql("v"))).first()[0] == text


def test_pagerank_says_when_it_has_not_converged(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    with pytest.raises(RuntimeError, match="converge"):
        pagerank(edges, max_rounds=2)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert pagerank(edges).count() == 4
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
