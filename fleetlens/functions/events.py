"""Parsing extended-event payloads and normalising statement text.

A payload is one ``<event name="..">`` element whose ``<data name="N">``
children carry a ``<value>`` and whose optional ``<action
name="statement_text">`` carries the statement.  ``from_xml`` parses it on
the executors; a payload that is not well-formed lands in the corrupt-record
field instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAMED_VALUE = T.ArrayType(T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

EVENT_XML_SCHEMA = T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("data", _NAMED_VALUE),
    T.StructField("action", _NAMED_VALUE),
    T.StructField("_corrupt_record", T.StringType()),
])

# Options that keep text verbatim: no trimming of values, XML entities decoded.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "rowTag": "event",
}

# Typed fields of the event payloads: name -> Spark type.
EVENT_FIELDS = {
    "duration_us": "bigint",
    "cpu_us": "bigint",
    "logical_reads": "bigint",
    "error_number": "int",
    "severity": "int",
    "blocked_spid": "int",
    "blocking_spid": "int",
    "database_name": "string",
    "message": "string",
    "wait_resource": "string",
}

# A payload must have one ``event`` element as its root and nothing after it
# but white space, comments and processing instructions.
_ASIDES = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[(CDATA)\[.*?\]\]>"
_EVENT_ROOT = r"^\s*<event[\s/>]"
_EVENT_TAG = r"""</event\s*>|<event(?:\s+[^\s=<>]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*/?>"""


def parse_payload(payload) -> Column:
    """Struct of the parsed payload (see ``EVENT_XML_SCHEMA``)."""
    return F.from_xml(payload if isinstance(payload, Column) else F.col(payload),
                      EVENT_XML_SCHEMA, XML_OPTIONS)


def with_parsed(df: DataFrame, parse: Column, name: str = "_p") -> DataFrame:
    """``df`` with the parsed struct ``parse`` added as column ``name``.

    The struct comes out of a one-row generator.  Catalyst pushes a filter on
    a projected column below the projection by inlining its expression, so a
    filter on a parsed field (the event name, say) would parse every payload
    again; filters on generator output stay above the generator, and each
    payload is parsed exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(parse.alias(name)))))


def _has_one_root(payload: Column) -> Column:
    """Whether everything in a parsed payload belongs to one ``event`` element; such elements may be nested."""
    # Nearly always the only closing tag of that name ends the text.
    plain = (payload.startswith("<event ") & (F.instr(payload, "</event") == F.length(payload) - 7)
             & payload.endswith("</event>") & ~payload.contains("/>"))
    elements = F.regexp_replace(payload, _ASIDES, "$1")
    step = lambda tag: F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
    nesting = F.aggregate(
        F.regexp_extract_all(elements, F.lit(_EVENT_TAG), F.lit(0)), F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots")),
        lambda s, tag: F.struct((s["depth"] + step(tag)).alias("depth"),
                                (s["roots"] + (s["depth"] + step(tag) == 0).cast("int")).alias("roots")))
    # Not an OR: Spark works out repeated parts of its right side for every row.
    return F.when(plain, True).otherwise(
        elements.rlike(_EVENT_ROOT) & elements.rlike(rf"(?s)^.*(?:{_EVENT_TAG})\s*$")
        & (nesting == F.struct(F.lit(0).alias("depth"), F.lit(1).alias("roots"))))


def is_malformed(parsed: Column, payload: Column) -> Column:
    """Whether a payload is anything but one well-formed ``event`` element."""
    return parsed.isNull() | parsed["_corrupt_record"].isNotNull() | ~_has_one_root(payload)


def first_value(items: Column, name: str) -> Column:
    """Text of the first element named ``name``; the first wins on repeats."""
    return F.get(F.filter(items, lambda x: x["_name"] == F.lit(name)), 0)["value"]


def typed_field(parsed: Column, name: str, dtype: str) -> Column:
    text = first_value(parsed["data"], name)
    if dtype == "string":
        return text
    return text.try_cast(dtype)


def statement_text(parsed: Column) -> Column:
    return first_value(parsed["action"], "statement_text")


# Statement shapes: statements that differ only in literals, case or spacing
# share a shape.  Quoted literals (with an optional N prefix) and digit runs
# that stand alone become ``?``; white-space runs collapse to one space.
# Possessive repeats: a long literal is matched without a stack frame per character.
_QUOTED_LITERAL = r"(?:\bn)?'[^']*+(?:''[^']*+)*+'"
_STANDALONE_DIGITS = r"(?<![\p{L}\p{N}_])[0-9]+(?![\p{L}\p{N}_])"


def statement_shape(text) -> Column:
    c = text if isinstance(text, Column) else F.col(text)
    c = F.lower(c)
    c = F.regexp_replace(c, _QUOTED_LITERAL, "?")
    c = F.regexp_replace(c, _STANDALONE_DIGITS, "?")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.trim(c)


# Deadlock graphs: the ``graph`` data element holds a nested ``deadlock``
# element with a victim list and a process list.
DEADLOCK_XML_SCHEMA = T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("_name", T.StringType()),
        T.StructField("value", T.StructType([
            T.StructField("deadlock", T.StructType([
                T.StructField("victim-list", T.StructType([
                    T.StructField("victimProcess", T.ArrayType(T.StructType([
                        T.StructField("_id", T.StringType())]))),
                ])),
                T.StructField("process-list", T.StructType([
                    T.StructField("process", T.ArrayType(T.StructType([
                        T.StructField("_id", T.StringType()),
                        T.StructField("_spid", T.StringType()),
                        T.StructField("inputbuf", T.StringType()),
                    ]))),
                ])),
            ])),
        ])),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])


def parse_deadlock(payload) -> Column:
    return F.from_xml(payload if isinstance(payload, Column) else F.col(payload),
                      DEADLOCK_XML_SCHEMA, XML_OPTIONS)
