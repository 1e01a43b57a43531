"""Loading a folder of raw XML files. The records are made up for the test."""

from pyspark.sql import functions as F
from forumlens.sources import tables


def post(i, more=""):
    return f'  <row Id="{i}" PostTypeId="1" Score="{i}"{more} />'


def test_equal_names_in_different_folders_are_numbered_apart(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
        (tmp_path / name / "Posts.xml").write_text("<posts>\n" + post(1) + "\n</posts>\n")
    lines = tables.read_text_dump(spark, str(tmp_path / "*" / "Posts.xml"), "stats", "2016-03-01").collect()
    assert sorted((r.file[-11:], r.line_no) for r in lines) == [(f"{name}/Posts.xml", n) for name in "ab" for n in (1, 2, 3)]


def test_numbering_leaves_lines_where_they_are_read(spark, tmp_path):
    """Only the counts of the splits are dealt out anew, never the lines, however large the files are."""
    (tmp_path / "a.xml").write_text("x\ny\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = tables.numbered_lines(spark.read.text(str(tmp_path)), [F.regexp_extract("path", r"([^/.]+)\.xml$", 1).alias("name")])
        plan = lines._jdf.queryExecution().toString()
        assert sorted((r.name, r.line_no, r.value) for r in lines.collect()) == [("a", 1, "x"), ("a", 2, "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
