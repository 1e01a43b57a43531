"""Brute-force typed tables built without Spark, to check the Spark jobs against.

Lines are parsed one by one with Python's standard XML parser, and current
versions are chosen with plain sorting. The result is a dict of pandas frames
with the same column names as the Spark tables, ready to register in DuckDB.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq

from forumlens.sources.tables import LINE_TABLES, SCHEMAS

RECORD = re.compile(r"^[ \t]*<row")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def well_formed_attrs(value: str):
    """The attribute dict of a well-formed line, or None."""
    try:
        return ET.fromstring(value.strip()).attrib
    except ET.ParseError:
        return None


def to_int(text):
    if text is None or not INTEGER.match(text):
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


def to_ts(text):
    if text is None:
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def typed_rows(root: str, kind: str):
    """Every well-formed record line of one kind as a dict of typed values plus provenance."""
    table = pq.read_table(f"{root}/{LINE_TABLES[kind]}.parquet").to_pylist()
    out = []
    for line in table:
        if not RECORD.match(line["value"]):
            continue
        attrs = well_formed_attrs(line["value"])
        if attrs is None:
            continue
        row = {k: line.get(k) for k in ("site", "dump", "file", "line_no", "split")}
        for f in SCHEMAS[kind]:
            raw = attrs.get(f.attribute)
            row[f.column] = to_int(raw) if f.kind == "int" else to_ts(raw) if f.kind == "ts" else raw
        out.append(row)
    return out


def current(rows, key=("id",), order=("dump", "file", "line_no")):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if any(v is None for v in k):
            continue
        rank = tuple(r[c] for c in order)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


def tag_list(tags):
    if tags is None:
        return None
    return [t for t in re.split("[<>]", tags) if t != ""]


def tables(root: str) -> dict[str, pd.DataFrame]:
    """Typed tables: posts, users, votes, comments, post_history, post_links, badges, tagged."""
    out = {}
    for kind in ("posts", "users", "votes", "comments", "post_history", "post_links"):
        rows = current(typed_rows(root, kind))
        cols = [f.column for f in SCHEMAS[kind]] + ["site", "dump"]
        df = pd.DataFrame([{c: r[c] for c in cols} for r in rows], columns=cols)
        out[kind] = df
    out["posts"]["tag_list"] = out["posts"]["tags"].map(tag_list)
    badges = {}
    for r in typed_rows(root, "badges"):
        if r["user_id"] is not None and r["date"] is not None:
            badges[(r["user_id"], r["name"], r["date"], r["site"])] = True
    out["badges"] = pd.DataFrame(list(badges), columns=["user_id", "name", "date", "site"])
    tagged = current(typed_rows(root, "tagged"), key=("split", "id"), order=("file", "line_no"))
    cols = ["split"] + [f.column for f in SCHEMAS["tagged"]]
    out["tagged"] = pd.DataFrame([{c: r[c] for c in cols} for r in tagged], columns=cols)
    return out


def line_counts(root: str, kind: str):
    """(record lines, malformed record lines) of one line table, every copy counting."""
    table = pq.read_table(f"{root}/{LINE_TABLES[kind]}.parquet").to_pylist()
    records = [t for t in table if RECORD.match(t["value"])]
    bad = [t for t in records if well_formed_attrs(t["value"]) is None]
    return table, records, bad
