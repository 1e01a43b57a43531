"""Record-line validation and attribute decoding against Python's XML parser."""

import xml.etree.ElementTree as ET

import hypothesis.strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

from forumlens.sources import tables as T
from forumlens.sources.xmlrows import is_record_line, is_well_formed, lit, named_sql, names_sql, pairs_sql, values_sql, well_formed_sql

# Lines made up for the test: each with whether it is a record line and whether it is malformed.
LINES = [
    ('<?xml version="1.0"?>', False, False),
    ("<posts>", False, False),
    ('  <row Id="1" Body="a &lt;p&gt; é&#xA;" />', True, False),
    ('\t<row Id="1" Body="tab indented" />', True, False),
    ('<row Id="17" Body=" pad " />', True, False),
    ("<row Id='23' Body='a>b' />", True, False),
    ('<row Id="19"></row>', True, False),
    ("<row />", True, False),
    ('<row Id="x" />', True, False),
    ('<rows Id="14" />', True, False),
    ('<row Id="3" Body="cut', True, True),
    ('<row Id="4" Body="x">', True, True),
    ('<row Id="5" Body="a & b" />', True, True),
    ('<row Id="6" Body="&nbsp;" />', True, True),
    ('<row Id="7" Id="8" />', True, True),
    ('<row Id="12" Body="a<b" />', True, True),
    ('<row Id="13" Body="&#x1;" />', True, True),
    ("<row Id=15 />", True, True),
    ('<row Id="9" /> junk', True, True),
    ('<row Id="10" /><row Id="11" />', True, True),
    ('<row Id="20" Body="&#55296;" />', True, True),
    ('<row Id="21" Body="&#128512; &#x1F600;" />', True, False),
    ('<row Id="22" id="23" />', True, False),
    ('<row Id="24"a="b" />', True, True),
    ('<row Id="25"><b c="1">x<d/></b><b/></row>', True, False),
    ('<row Id="26"><!-- a & b --><![CDATA[ <x> & ]]><?go on?></row>', True, False),
    ('<row Id="27"><b c="1" c="2"/></row>', True, True),
    ('<row Id="28">a]]>b</row>', True, True),
    ('<row Id="29" Body="]]>" />', True, False),
    ('<row Id="30"><b></row></b>', True, True),
    ('<row Id="31"><b/></row><b/>', True, True),
]


def _classify(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select("value", is_record_line("value").alias("rec"), is_well_formed("value").alias("ok")).collect()
    return {r.value: (r.rec, r.ok) for r in rows}


def test_hand_made_lines(spark):
    got = _classify(spark, [v for v, _, _ in LINES])
    for value, record, malformed in LINES:
        rec, ok = got[value]
        assert rec == record, value
        if record:
            assert ok == (not malformed), value


def test_attributes_are_scanned_once_for_each_line():
    assert well_formed_sql("value").count(pairs_sql("value")) == 1


def test_only_named_attributes_are_taken(spark):
    line = """  <row Id="1" Body="a = b" \t Score\t= '2' OwnerUserId="3"/>"""
    named = named_sql(pairs_sql(lit(line)), ["Score", "Id", "Missing"])
    assert spark.sql(f"SELECT {names_sql(named)}, {values_sql(named)}").first()[:] == (["Id", "Score"], ["1", "2"])


def test_non_characters_are_malformed(spark):
    values = [f'<row Id="1" Body="{c}" />' for c in "\ufffd\ufffe\uffff"]
    assert [_classify(spark, values)[v][1] for v in values] == [True, False, False]


def _python_ok(value):
    try:
        ET.fromstring(value.strip())
        return True
    except ET.ParseError:
        return False


# Fragments of record lines, made up for the test, including damaged ones.
_PIECES = st.sampled_from([
    ' Id="1"', " Id='2'", ' Body="x &amp; y"', ' Body="&lt;p&gt;"', ' T="&#xA;"', ' T="&#1;"',
    ' T="&nbsp;"', ' T="a & b"', ' T="a<b"', " T=3", ' Id="5"', ' U="é ü"', ' V=""', '  W = "w"',
    ' X="&#65;&#x42;"', ' Y="\t"', ' Z="&#xFFFE;"',
])
_ENDS = st.sampled_from([" />", "/>", "></row>", ">text</row>", ">", "", " /> junk", " /><row />", "></rows>",
    "><b/></row>", "><b>x<c/></b>y</row>", "><!-- & --></row>", "><![CDATA[<&]]></row>", ">]]></row>", "><b></row>"])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(_PIECES, max_size=5), _ENDS), min_size=1, max_size=20))
def test_agrees_with_python_parser(spark, lines):
    values = ["  <row" + "".join(p) + e for p, e in lines]
    got = _classify(spark, values)
    for v in values:
        assert got[v][1] == _python_ok(v), v


_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00￾￿"), max_size=40)


def _escape(text):
    out = []
    for ch in text:
        code = ord(ch)
        if ch == "&":
            out.append("&amp;")
        elif ch == "<":
            out.append("&lt;")
        elif ch == ">":
            out.append("&gt;")
        elif ch == '"':
            out.append("&quot;")
        elif ch in "\n\r\t" or code < 0x20:
            out.append(f"&#x{code:X};")
        elif code > 0x7F and code % 3 == 0:
            out.append(f"&#{code};")
        else:
            out.append(ch)
    return "".join(out)


@settings(max_examples=60, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=15))
def test_decoding_round_trip(spark, texts):
    legal = [t for t in texts if all(ord(c) >= 0x20 or c in "\t\n\r" for c in t)]
    if not legal:
        return
    lines = spark.createDataFrame(
        [("s", "d", "f", i, f'  <row Id="{i}" Body="{_escape(t)}" />') for i, t in enumerate(legal)],
        "site string, dump string, file string, line_no bigint, value string",
    )
    parsed = T.parse_records(lines, T.select_fields("posts", ["body"])).orderBy("id").collect()
    assert [r.body for r in parsed] == legal


def test_integer_and_timestamp_attributes(spark):
    rows = [
        ("s", "d", "f", 1, '<row Id="1" Score="12" CreationDate="2014-06-04T13:18:18.120" />'),
        ("s", "d", "f", 2, '<row Id="2" Score="" CreationDate="" />'),
        ("s", "d", "f", 3, '<row Id="3" Score=" 7" CreationDate="yesterday" />'),
        ("s", "d", "f", 4, '<row Id="4" Score="1.5" />'),
        ("s", "d", "f", 5, '<row Id="99999999999999999999" />'),
        ("s", "d", "f", 6, '<row Id="6" Score="&#x35;" />'),
    ]
    lines = spark.createDataFrame(rows, "site string, dump string, file string, line_no bigint, value string")
    got = {r.line_no: r for r in T.parse_records(lines, T.select_fields("posts", ["score", "creation_date"])).collect()}
    assert got[1].score == 12 and str(got[1].creation_date) == "2014-06-04 13:18:18.120000"
    assert got[2].score is None and got[2].creation_date is None
    assert got[3].score is None and got[3].creation_date is None
    assert got[4].score is None
    assert got[5].id is None
    assert got[6].score == 5


def test_optimizer_never_builds_the_map_for_bad_lines(spark):
    lines = spark.createDataFrame(
        [("s", "d", "f", 1, '<row Id="7" Id="8" />'), ("s", "d", "f", 2, '<row Id="9" />')],
        "site string, dump string, file string, line_no bigint, value string",
    )
    current = T.current_records(lines, "posts", ["score"]).where(F.col("id") > 0).collect()
    assert [r.id for r in current] == [9]
