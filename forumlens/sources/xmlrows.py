"""Recognise, validate and take apart one-line XML records with Spark built-ins.

A dump file holds one ``<row A="..." B="..." />`` element per line. Each line is
checked on its own, so a damaged line never affects its neighbours and never
fails the job. All checks are JVM-side regular expressions and higher-order
functions, so they stay inside whole-stage code generation.

A record line is well-formed when, without surrounding white space, it is exactly
one XML 1.0 element: a legal name, quoted and non-repeated attributes, no raw
``<`` in values, only the five predefined entities or references to legal
characters, no illegal raw characters, and either ``/>`` or a matching end tag.

Expressions are composed as Spark SQL text and turned into Columns with a
single ``expr`` call each: building the same trees call by call through the
Python API costs several hundred gateway round trips per query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML white space is exactly these four characters.
_WS = "[ \\t\\r\\n]"
_NAME = "[\\p{L}_:][\\p{L}\\p{N}\\p{M}_:.\\-\\x{B7}]*+"

# Java evaluates a negated class with one range much faster than one with
# several, so the shape test has a fast form that also rejects tab, CR and LF
# inside values, and an exact form that is only tried when the fast one fails.
_FAST_QUOTED = "(?:\"[^\"<\\x{0}-\\x{1F}]*+\"|'[^'<\\x{0}-\\x{1F}]*+')"
_CTRL = "\\x{0}-\\x{8}\\x{B}\\x{C}\\x{E}-\\x{1F}"
_EXACT_QUOTED = f"(?:\"[^\"<{_CTRL}]*+\"|'[^'<{_CTRL}]*+')"
_QUOTED = "(?:\"[^\"]*+\"|'[^']*+')"


def _shape(quoted: str, content: str) -> str:
    attr = f"{_WS}++{_NAME}{_WS}*+={_WS}*+{quoted}"
    return f"\\A{_WS}*+<({_NAME})(?:{attr})*+{_WS}*+(?:/>|>{content}*+</\\1{_WS}*+>){_WS}*+\\z"


# A record line starts with "<row" after leading spaces and tabs.
RECORD_LINE = "^[ \\t]*<row"

# The whole line is one element: start tag, attributes, then "/>" or
# character data and the matching end tag; no raw control character.
FAST_SHAPE = _shape(_FAST_QUOTED, "[^<>\\x{0}-\\x{1F}]")
ELEMENT_SHAPE = _shape(_EXACT_QUOTED, f"(?:(?!\\]\\]>)[^<{_CTRL}])")

# Comments, CDATA sections and processing instructions, which may stand between tags.
_ANY = f"[^{_CTRL}]"
MARKUP = (
    f"<!--(?:(?!--){_ANY})*+-->|<!\\[CDATA\\[(?:(?!\\]\\]>){_ANY})*+\\]\\]>"
    f"|<\\?(?![xX][mM][lL]\\b){_NAME}(?:{_WS}(?:(?!\\?>){_ANY})*+)?\\?>"
)

# An element without child elements that is not the first thing on the line, and
# whose attributes do not repeat.
_ATTR = f"{_WS}++{_NAME}{_WS}*+={_WS}*+{_EXACT_QUOTED}"
_REPEATED = f"<{_NAME}(?:{_ATTR})*?{_WS}++({_NAME}){_WS}*+={_WS}*+{_EXACT_QUOTED}(?:{_ATTR})*?{_WS}++\\1{_WS}*+="
INNER_ELEMENT = (
    f"(?<!\\A)(?!{_REPEATED})<({_NAME})(?:{_ATTR})*+{_WS}*+"
    f"(?:/>|>(?:(?!\\]\\]>)[^<{_CTRL}])*+</\\2{_WS}*+>)"
)

# The two non-characters XML forbids besides controls.
NON_CHARACTERS = ("\ufffe", "\uffff")

# Any ampersand other than the entities and line-break references found on
# nearly every line. Lines without one skip the detailed reference checks.
UNUSUAL_AMPERSAND = "&(?!(?:amp|lt|gt|quot|apos|#x[aA]|#x[dD]|#x9);)"

# An ampersand that does not open one of the five entities or a numeric reference.
BAD_AMPERSAND = "&(?!(?:amp|lt|gt|quot|apos|#[0-9]++|#x[0-9a-fA-F]++);)"

NUMERIC_REF = "&#(x[0-9a-fA-F]++|[0-9]++);"

# One attribute of the start tag, as group 1. "\G" chains each match to the end of the
# previous one, so a scan never strays into attribute values or content.
ATTR_IN_TAG = f"(?:\\G|\\A{_WS}*+<{_NAME}){_WS}++({_NAME}{_WS}*+={_WS}*+{_QUOTED})"

# The five predefined entities and their characters, "&amp;" last.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))


def lit(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# -- SQL text builders; ``v`` is the SQL text of a string expression -------------------

def record_line_sql(v: str) -> str:
    return f"({v} RLIKE {lit(RECORD_LINE)})"


def _holds_sql(v: str, *texts: str) -> str:
    """Whether any of ``texts`` occurs: compares bytes, many times faster than ``instr`` or a pattern."""
    return "(" + " OR ".join(f"contains({v}, {lit(text)})" for text in texts) + ")"


def _without_markup_sql(v: str) -> str:
    """The line with a letter in place of each comment, CDATA section and instruction."""
    return f"(CASE WHEN {_holds_sql(v, '<!', '<?')} THEN regexp_replace({v}, {lit(MARKUP)}, 'x') ELSE {v} END)"


def _without_children_sql(v: str) -> str:
    """The line with a letter in place of each child element.

    Every pass replaces the elements that have no children left, so there are at
    most as many passes as tags. The letter keeps text behind the root element visible.
    """
    trimmed = f"regexp_replace({_without_markup_sql(v)}, {lit(f'{chr(92)}A{_WS}++')}, '')"
    passes = f"regexp_extract_all({v}, '</|/>', 0)"
    return f"aggregate({passes}, {trimmed}, (rest, tag) -> regexp_replace(rest, {lit(INNER_ELEMENT)}, 'x'))"


def shape_sql(v: str) -> str:
    return (
        f"(CASE WHEN {_holds_sql(v, *NON_CHARACTERS)} THEN false "
        f"WHEN {v} RLIKE {lit(FAST_SHAPE)} OR {v} RLIKE {lit(ELEMENT_SHAPE)} THEN true "
        f"WHEN {v} RLIKE '>[^<]*<[^/]' THEN {_without_children_sql(v)} RLIKE {lit(ELEMENT_SHAPE)} ELSE false END)"
    )


def _code_point_sql(r: str) -> str:
    """Code point of a reference body (``x41`` or ``65``), -1 when implausibly long."""
    digits = f"regexp_replace(CASE WHEN startswith({r}, 'x') THEN substring({r}, 2) ELSE {r} END, '^0+(?=.)', '')"
    value = f"CAST(CASE WHEN startswith({r}, 'x') THEN conv({digits}, 16, 10) ELSE {digits} END AS BIGINT)"
    limit = f"CASE WHEN startswith({r}, 'x') THEN 6 ELSE 7 END"
    return f"(CASE WHEN length({digits}) > {limit} THEN -1L ELSE {value} END)"


def references_sql(v: str) -> str:
    """Every ``&`` opens a predefined entity or a reference to a legal XML character."""
    cp, text = _code_point_sql("r"), _without_markup_sql(v)
    legal = (
        f"({cp} IN (9, 10, 13) OR {cp} BETWEEN 32 AND 55295 OR {cp} BETWEEN 57344 AND 65533 "
        f"OR {cp} BETWEEN 65536 AND 1114111)"
    )
    detailed = (
        f"(NOT ({text} RLIKE {lit(BAD_AMPERSAND)}) AND "
        f"forall(regexp_extract_all({text}, {lit(NUMERIC_REF)}, 1), r -> {legal}))"
    )
    return f"(CASE WHEN {v} RLIKE {lit(UNUSUAL_AMPERSAND)} THEN {detailed} ELSE true END)"


def pairs_sql(v: str) -> str:
    """The ``name="value"`` pieces of the start tag, in order, still escaped."""
    return f"regexp_extract_all({v}, {lit(ATTR_IN_TAG)}, 1)"


_SPACES = "(' ' || char(9) || char(13) || char(10))"
_PAIR_NAME = f"trim(TRAILING {_SPACES} FROM substring_index(p, '=', 1))"


def names_sql(pairs: str) -> str:
    return f"transform({pairs}, p -> {_PAIR_NAME})"


def named_sql(pairs: str, names: Iterable[str]) -> str:
    """The pieces whose attribute is one of ``names``."""
    return f"filter({pairs}, p -> {_PAIR_NAME} IN ({', '.join(map(lit, names))}))"


def values_sql(pairs: str) -> str:
    quoted = f"trim(LEADING {_SPACES} FROM substring(p, instr(p, '=') + 1))"
    return f"transform({pairs}, p -> substring({quoted}, 2, length({quoted}) - 2))"


def distinct_sql(names: str) -> str:
    # The lambda binds the names, which would else be extracted twice.
    return f"forall(array({names}), n -> size(array_distinct(n)) = size(n))"


def well_formed_sql(v: str) -> str:
    return f"(CASE WHEN {shape_sql(v)} THEN {references_sql(v)} AND {distinct_sql(names_sql(pairs_sql(v)))} ELSE false END)"


def attribute_map_sql(pairs: str) -> str:
    """Map from name to still-escaped value; empty when a name repeats, so it never fails."""
    names = names_sql(pairs)
    ok = distinct_sql(names)
    empty = "CAST(array() AS ARRAY<STRING>)"
    return (
        f"map_from_arrays(CASE WHEN {ok} THEN {names} ELSE {empty} END, "
        f"CASE WHEN {ok} THEN {values_sql(pairs)} ELSE {empty} END)"
    )


def unescape_sql(raw: str) -> str:
    """Decode entities and character references of a well-formed value.

    Line breaks take a fast path; other numeric references are decoded
    generically; ``&amp;`` is replaced last so it never forms a new entity.
    ``raw`` should be cheap (a map lookup): it is referenced twice.
    """
    s = f"replace(replace(replace({raw}, '&#xA;', char(10)), '&#xD;', char(13)), '&#x9;', char(9))"
    ref = "regexp_extract(p, '^(x[0-9a-fA-F]+|[0-9]+);', 1)"
    hex_digits = f"regexp_replace(CASE WHEN startswith({ref}, 'x') THEN substring({ref}, 2) ELSE conv({ref}, 10, 16) END, '^0+(?=.)', '')"
    # An ampersand becomes an entity again, which the last replacement decodes once.
    char = f"CASE {hex_digits} WHEN '26' THEN '&amp;' ELSE decode(unhex(lpad({hex_digits}, 8, '0')), 'UTF-32') END"
    piece = f"concat({char}, substring(p, length({ref}) + 2))"
    s = f"array_join(transform(split({s}, '&#'), (p, i) -> CASE WHEN i = 0 THEN p ELSE {piece} END), '')"
    for entity, char in ENTITIES:
        s = f"replace({s}, {lit(entity)}, {lit(char)})"
    return f"(CASE WHEN instr({raw}, '&') = 0 THEN {raw} ELSE {s} END)"


# -- Column wrappers; ``col`` names a string column ---------------------------------------

def is_record_line(col: str = "value") -> Column:
    """True for lines that start with ``<row`` after leading spaces and tabs."""
    return F.expr(record_line_sql(col))


def has_element_shape(col: str = "value") -> Column:
    return F.expr(shape_sql(col))


def references_valid(col: str = "value") -> Column:
    return F.expr(references_sql(col))


def is_well_formed(col: str = "value") -> Column:
    """True when the line is exactly one well-formed XML element."""
    return F.expr(well_formed_sql(col))


def attribute_pairs(col: str = "value") -> Column:
    return F.expr(pairs_sql(col))


def attribute_names(col: str = "value") -> Column:
    return F.expr(names_sql(pairs_sql(col)))


def attribute_map(col: str = "value") -> Column:
    """Map from attribute name to its still-escaped value, for one line."""
    return F.expr(attribute_map_sql(pairs_sql(col)))


def unescape(col: str) -> Column:
    return F.expr(unescape_sql(col))


# Patterns naming the rule a malformed record line breaks.
CONTROL_CHAR = "[\\x{0}-\\x{8}\\x{B}\\x{C}\\x{E}-\\x{1F}]"
UNQUOTED_VALUE = "<[^>]*=[ \\t\\r\\n]*+[^\"' \\t\\r\\n]"
BARE_AMPERSAND = "&(?![^;\\s&]*;)"
RAW_ANGLE_BRACKET = "=[ \\t\\r\\n]*+(?:\"[^\"]*<|'[^']*<)"
UNCLOSED_ELEMENT = "(?<!/)>[ \\t\\r\\n]*+\\z"
TRAILING_TEXT = "/>[ \\t\\r\\n]*+\\S"


def malformed_reason_sql(v: str) -> str:
    """SQL: the first rule a malformed record line breaks, in this order, else ``truncated_or_other``."""
    reasons = [
        ("illegal_character", f"{_holds_sql(v, *NON_CHARACTERS)} OR {v} RLIKE {lit(CONTROL_CHAR)}"),
        ("unquoted_value", f"{v} RLIKE {lit(UNQUOTED_VALUE)}"),
        ("bare_ampersand", f"{v} RLIKE {lit(BARE_AMPERSAND)}"),
        ("undefined_entity", f"{v} RLIKE {lit(BAD_AMPERSAND)}"),
        ("illegal_reference", f"NOT {references_sql(v)}"),
        ("raw_angle_bracket", f"{v} RLIKE {lit(RAW_ANGLE_BRACKET)}"),
        ("repeated_attribute", f"NOT {distinct_sql(names_sql(pairs_sql(v)))}"),
        ("trailing_text", f"{v} RLIKE {lit(TRAILING_TEXT)}"),
        ("unclosed_element", f"{v} RLIKE {lit(UNCLOSED_ELEMENT)}"),
    ]
    cases = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in reasons)
    return f"(CASE {cases} ELSE 'truncated_or_other' END)"
