"""Typed tables of a dump: schemas, parsing, quarantine and current versions.

A dump is delivered as line tables with columns (site, dump, file, line_no, value),
one row per line of a delivered XML file. Parsing keeps only well-formed record
lines, turns the requested attributes into typed columns, and never fails on a
bad line. Malformed record lines go to a quarantine with their provenance.

The current version of a record is, per integer Id, the one from the latest dump,
then the greatest (file, line_no): the order in which dumps supersede each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import parse_int_sql, parse_timestamp_sql, tag_list
from forumlens.sources.xmlrows import (
    distinct_sql,
    well_formed_sql,
    named_sql,
    names_sql,
    pairs_sql,
    record_line_sql,
    references_sql,
    shape_sql,
    unescape_sql,
    values_sql,
)

PROVENANCE = ("site", "dump", "file", "line_no")


@dataclass(frozen=True)
class Field:
    """One attribute of a record and the typed column it becomes."""

    column: str
    attribute: str
    kind: str  # "int", "ts" or "str"


def _fields(spec: str) -> tuple[Field, ...]:
    out = []
    for item in spec.split():
        column, attribute, kind = item.split(":")
        out.append(Field(column, attribute, kind))
    return tuple(out)


# Column name, attribute name and kind of every table, in output order.
POSTS = _fields(
    "id:Id:int post_type_id:PostTypeId:int parent_id:ParentID:int "
    "accepted_answer_id:AcceptedAnswerId:int score:Score:int view_count:ViewCount:int "
    "owner_user_id:OwnerUserId:int last_editor_user_id:LastEditorUserId:int "
    "answer_count:AnswerCount:int comment_count:CommentCount:int favorite_count:FavoriteCount:int "
    "creation_date:CreationDate:ts last_edit_date:LastEditDate:ts "
    "last_activity_date:LastActivityDate:ts closed_date:ClosedDate:ts "
    "body:Body:str title:Title:str tags:Tags:str"
)
USERS = _fields(
    "id:Id:int reputation:Reputation:int views:Views:int up_votes:UpVotes:int "
    "down_votes:DownVotes:int age:Age:int creation_date:CreationDate:ts "
    "last_access_date:LastAccessDate:ts display_name:DisplayName:str email_hash:EmailHash:str "
    "website_url:WebsiteUrl:str location:Location:str about_me:AboutMe:str"
)
VOTES = _fields(
    "id:Id:int post_id:PostId:int vote_type_id:VoteTypeId:int user_id:UserId:int "
    "bounty_amount:BountyAmount:int creation_date:CreationDate:ts"
)
COMMENTS = _fields(
    "id:Id:int post_id:PostId:int score:Score:int user_id:UserId:int "
    "creation_date:CreationDate:ts text:Text:str user_display_name:UserDisplayName:str"
)
BADGES = _fields("user_id:UserId:int name:Name:str date:Date:ts")
POST_HISTORY = _fields(
    "id:Id:int post_history_type_id:PostHistoryTypeId:int post_id:PostId:int user_id:UserId:int "
    "close_reason_id:CloseReasonId:int creation_date:CreationDate:ts revision_guid:RevisionGUID:str "
    "user_display_name:UserDisplayName:str comment:Comment:str text:Text:str"
)
POST_LINKS = _fields(
    "id:Id:int post_id:PostId:int related_post_id:RelatedPostId:int "
    "post_link_type_id:PostLinkTypeId:int creation_date:CreationDate:ts"
)
TAGGED = _fields(
    "id:Id:int post_type_id:PostTypeId:int score:Score:int view_count:ViewCount:int "
    "owner_user_id:OwnerUserId:int answer_count:AnswerCount:int creation_date:CreationDate:ts "
    "body:Body:str title:Title:str tags:Tags:str"
)

# Line table that holds each kind of record.
LINE_TABLES = {
    "posts": "post_rows",
    "users": "user_rows",
    "votes": "vote_rows",
    "comments": "comment_rows",
    "badges": "badge_rows",
    "post_history": "history_rows",
    "post_links": "link_rows",
    "tagged": "tagged_rows",
}

SCHEMAS = {
    "posts": POSTS,
    "users": USERS,
    "votes": VOTES,
    "comments": COMMENTS,
    "badges": BADGES,
    "post_history": POST_HISTORY,
    "post_links": POST_LINKS,
    "tagged": TAGGED,
}


def read_lines(spark: SparkSession, root: str, kind: str, sites: Sequence[str] | None = None) -> DataFrame:
    """Line table of one kind of record under ``root`` (``{root}/{table}.parquet``).

    A site filter is applied on the scan, so Parquet skips other sites' row
    groups. Lines are parsed in the scan's own splits. For tables stored in fewer
    row groups than there are cores, the session setting
    ``forumlens.parsePartitions`` spreads the lines over that many partitions
    first; it is off by default and never changes a result.
    """
    lines = spark.read.parquet(f"{root.rstrip('/')}/{LINE_TABLES[kind]}.parquet")
    if sites is not None:
        lines = lines.where(F.col("site").isin(list(sites)))
    partitions = spark.conf.get("forumlens.parsePartitions", None)
    if partitions:
        keys = [c for c in ("site", "dump", "split", "file", "line_no") if c in lines.columns]
        lines = lines.repartition(int(partitions), *keys)
    return lines


def numbered_lines(text: DataFrame, names: Sequence[Column] = ()) -> DataFrame:
    """``path``, ``names``, ``line_no`` and ``value`` of text files, as ``spark.read.text`` reads them.

    ``line_no`` counts from 1 in each file. Large files are read in several
    splits: a first pass counts the lines of each split, so that every split
    knows how many lines lie before it. ``names`` are columns taken from ``path``, worked
    out once for each split. The lines themselves aren't shuffled.
    """
    lines = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), "value",
    )
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "path", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    ).select("*", *names)
    found = [c for c in splits.columns if c not in ("path", "_split", "_shift")]
    # One row for each split of a file: about as many as the file names that the driver lists.
    return lines.join(F.broadcast(splits), ["path", "_split"]).select(
        "path", *found, (F.col("_row") + F.col("_shift")).alias("line_no"), "value"
    )


def read_text_dump(spark: SparkSession, path_glob: str, site: str, dump: str) -> DataFrame:
    """Delivered XML files of one site and dump as a line table; ``file`` holds the path of each file."""
    return numbered_lines(spark.read.text(path_glob)).select(
        F.lit(site).alias("site"), F.lit(dump).alias("dump"), F.col("path").alias("file"), "line_no", "value"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``is_record`` and ``is_malformed`` to every line.

    The flags come out of a one-element generator, so filters on them are not
    pushed below it (for instance under a repartition that spreads the parse).
    """
    flags = f"struct({record_line_sql('value')} AS is_record, {record_line_sql('value')} AND NOT {well_formed_sql('value')} AS is_malformed)"
    return lines.select("*", F.expr(f"inline(array({flags}))"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed record lines with their provenance, every delivered copy kept."""
    keep = [c for c in lines.columns if c != "value"] + ["value"]
    return classify_lines(lines).where(F.col("is_malformed")).select(*keep)


def _typed(field: Field) -> Column:
    text = unescape_sql(f"_attrs[{field.attribute!r}]")
    if field.kind == "int":
        return F.expr(parse_int_sql(text)).alias(field.column)
    if field.kind == "ts":
        return F.expr(parse_timestamp_sql(text)).alias(field.column)
    return F.expr(text).alias(field.column)


def checked_records(lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = PROVENANCE) -> DataFrame:
    """Typed records of all record lines, one row per line.

    ``malformed`` holds the text of a malformed line, whose fields are null, and is
    null for others. ``keep`` names the line columns carried along (provenance by
    default). Only the listed fields are decoded and cast, so narrow analyses stay cheap.
    """
    kept = [F.col(c) for c in keep]
    # One-element generators are optimizer barriers: each step is computed once
    # per line, and later filters on typed columns stop above them instead of
    # being pushed down with the whole map inlined.
    empty = "CAST(array() AS ARRAY<STRING>)"
    checked = (
        lines.where(F.expr(record_line_sql("value")))
        .select(*kept, "value", F.expr(f"inline(array(struct({shape_sql('value')} AND {references_sql('value')} AS _valid)))"))
        .select(*kept, "value", "_valid", F.expr(f"inline(array(struct(CASE WHEN _valid THEN {pairs_sql('value')} ELSE {empty} END AS _pairs)))"))
        .select(*kept, "value", "_pairs", F.expr(f"inline(array(struct(_valid AND {distinct_sql(names_sql('_pairs'))} AS _ok)))"))
        .select(*kept, F.expr(
            f"inline(array(struct(CASE WHEN _ok THEN {named_sql('_pairs', [f.attribute for f in fields])} ELSE {empty} END AS _named, "
            "CASE WHEN NOT _ok THEN value END AS malformed)))"
        ))
        .select(*kept, "malformed", F.expr(f"inline(array(struct(map_from_arrays({names_sql('_named')}, {values_sql('_named')}) AS _attrs)))"))
    )
    return checked.select(*kept, *[_typed(f) for f in fields], "malformed")


def parse_records(lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = PROVENANCE) -> DataFrame:
    """Typed records of the well-formed record lines, one row per line, as ``checked_records`` gives them."""
    return checked_records(lines, fields, keep).where(F.col("malformed").isNull()).drop("malformed")


def select_fields(kind: str, columns: Sequence[str] | None) -> tuple[Field, ...]:
    """Fields of a table, restricted to ``columns`` (always including the key)."""
    fields = SCHEMAS[kind]
    if columns is None:
        return fields
    wanted = set(columns)
    return tuple(f for f in fields if f.column in wanted or f.column == "id")


def latest_per_key(records: DataFrame, key: Sequence[str], order: Sequence[str] = ("dump", "file", "line_no")) -> DataFrame:
    """One row per key: the greatest ``order`` wins.

    Written as ``row_number() = 1`` so that Spark inserts a partial group limit
    before the shuffle: copies of a hot key collapse map-side instead of
    landing in one task.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_records(lines: DataFrame, kind: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct records of a table: the current version of every integer Id.

    Output columns are the requested fields, then ``site`` and ``dump`` of the
    chosen line.
    """
    fields = select_fields(kind, columns)
    records = parse_records(lines, fields).where(F.col("id").isNotNull())
    latest = latest_per_key(records, ["id"])
    return latest.select(*[f.column for f in fields], "site", "dump")


def posts_table(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current posts; with ``tag_list`` when ``tags`` is among the columns."""
    posts = current_records(lines, "posts", columns)
    if "tags" in posts.columns:
        cols = [c for c in posts.columns if c not in ("site", "dump")]
        posts = posts.select(*cols, tag_list(F.col("tags")).alias("tag_list"), "site", "dump")
    return posts


def badge_awards(lines: DataFrame) -> DataFrame:
    """Distinct (user_id, name, date) awards per site of well-formed badge lines."""
    records = parse_records(lines, BADGES, keep=("site",))
    return (
        records.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .select("user_id", "name", "date", "site")
        .distinct()
    )


def tagged_records(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Classifier extracts: one row per (split, integer Id), the greatest (file, line_no) wins."""
    fields = select_fields("tagged", columns)
    records = parse_records(lines, fields, keep=("split", "file", "line_no")).where(F.col("id").isNotNull())
    latest = latest_per_key(records, ["split", "id"], order=("file", "line_no"))
    out = latest.select("split", *[f.column for f in fields])
    if "tags" in out.columns:
        out = out.withColumn("tag_list", tag_list(F.col("tags")))
    return out


# -- DuckDB statements building typed tables from the line tables, used to test the jobs ----
#
# They state the same rules with DuckDB's RE2 expressions. RE2 has no
# back-references, so an explicit end tag is only checked to be a well-formed
# name; decoding covers the predefined entities and line-break references.

def _duck_attr(name: str) -> str:
    return f"CASE WHEN regexp_matches(value, '\\s{name}\\s*=\\s*\"') THEN regexp_extract(value, '\\s{name}\\s*=\\s*\"([^\"]*)\"', 1) END"


def _duck_int(name: str) -> str:
    raw = _duck_attr(name)
    return f"CASE WHEN regexp_matches({raw}, '^[+-]?[0-9]+$') THEN TRY_CAST({raw} AS BIGINT) END"


def _duck_ts(name: str) -> str:
    raw = _duck_attr(name)
    return f"CASE WHEN regexp_matches({raw}, '^[0-9]') THEN TRY_CAST({raw} AS TIMESTAMP) END"


def _duck_str(name: str) -> str:
    s = _duck_attr(name)
    for a, b in (("&#xA;", "chr(10)"), ("&#xD;", "chr(13)"), ("&#x9;", "chr(9)"), ("&lt;", "'<'"), ("&gt;", "'>'"),
                 ("&quot;", "'\"'"), ("&apos;", "''''"), ("&amp;", "'&'")):
        s = f"replace({s}, '{a}', {b})"
    return s


DUCKDB_WELL_FORMED = (
    "regexp_matches(value, '^[ \\t]*<row') "
    "AND regexp_matches(value, '^\\s*<[A-Za-z_:][-\\w:.]*(\\s+[A-Za-z_:][-\\w:.]*\\s*=\\s*(\"[^\"<\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]*\"|''[^''<\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]*''))*\\s*(/>|>[^<]*</[A-Za-z_:][-\\w:.]*\\s*>)\\s*$') "
    "AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);', '', 'g'), '&') "
    "AND NOT regexp_matches(value, '&#(x0*([0-8bBcCeEfF]|1[0-9a-fA-F])|0*([0-8]|1[124-9]|2[0-9]|3[01]));') "
    "AND len(list_distinct(regexp_extract_all(value, '\\s([A-Za-z_:][-\\w:.]*)\\s*=\\s*[\"'']', 1))) "
    "= len(regexp_extract_all(value, '\\s([A-Za-z_:][-\\w:.]*)\\s*=\\s*[\"'']', 1))"
)


def duckdb_current_sql(kind: str, columns: Sequence[str]) -> str:
    """DuckDB statement of the current records of ``kind`` from its line table."""
    fields = [f for f in SCHEMAS[kind] if f.column in set(columns) | {"id"}]
    typed = {"int": _duck_int, "ts": _duck_ts, "str": _duck_str}
    cols = ", ".join(f"{typed[f.kind](f.attribute)} AS {f.column}" for f in fields)
    names = ", ".join(f.column for f in fields)
    return (
        f"SELECT {names}, site, dump FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY id ORDER BY dump DESC, file DESC, line_no DESC) AS _rn FROM ("
        f"SELECT {cols}, site, dump, file, line_no FROM {LINE_TABLES[kind]} WHERE {DUCKDB_WELL_FORMED}) WHERE id IS NOT NULL"
        f") WHERE _rn = 1"
    )


DUCKDB_POSTS_SQL = (
    "SELECT *, CASE WHEN tags IS NOT NULL THEN list_filter(regexp_split_to_array(tags, '[<>]'), lambda x: x <> '') END AS tag_list "
    "FROM (" + duckdb_current_sql("posts", [f.column for f in POSTS]) + ")"
)
DUCKDB_USERS_SQL = duckdb_current_sql("users", ["reputation", "creation_date", "display_name"])

DUCKDB_MALFORMED_ROW_COUNT_SQL = (
    "SELECT count(*) AS n_rejected FROM post_rows WHERE site = 'stats' AND regexp_matches(value, '^[ \\t]*<row') "
    f"AND NOT ({DUCKDB_WELL_FORMED})"
)
