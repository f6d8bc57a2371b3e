"""Parsing and encoding of post JSON."""

from pyspark.sql import Column, functions as F, types as T

from trendlake.schemas import POST

_JSON_OPTIONS = {"allowSingleQuotes": "false"}

#: A field added before a line's last brace. The first object has it only if it ends there.
LINE_END = "~end of line~"
_WHITE = " \t\r\n"
# What a JSON value other than a string looks like once it is read into a string field.
_NOT_A_STRING = r"\A(?:-?[0-9][0-9.eE+-]*|true|false|\[(?s:.*)\]|\{(?s:.*)\})\z"


def parse_object(value: Column, schema: T.StructType | str) -> Column:
    """Parse the first JSON object of a line into ``schema`` plus the field ``LINE_END``.

    The schema is a struct or its fields as DDL text.

    Spark's JSON reader stops after the first object, whatever follows. So the line's last
    closing brace gets the field ``LINE_END``, which the first object shows only if it is
    well-formed and fills the line. A field of the wrong JSON type (``"user": "bob"``)
    becomes null on its own while its siblings are kept. See ``is_object_line``.
    """
    line = F.rtrim(value, F.lit(_WHITE))
    marked = F.concat(F.left(line, F.length(line) - 1), F.lit(f',"{LINE_END}":1}}'))
    if isinstance(schema, str):
        parsed: T.StructType | str = f"{schema}, `{LINE_END}` INT"
    else:
        parsed = T.StructType([*schema.fields, T.StructField(LINE_END, T.IntegerType())])
    return F.from_json(F.when(F.endswith(line, F.lit("}")), marked).otherwise(value), parsed, _JSON_OPTIONS)


def only_objects(value: Column) -> Column:
    """Whether a line consists of complete JSON objects and white space.

    The objects are read as the elements of an array and as the fields of an object, with a
    separator put where one ends and the next begins. Text between or after objects fits at most
    one of the two. A separator that lands inside a string leaves it a string.
    """
    joined = lambda separator: F.regexp_replace(value, r"\}[ \t\r\n]*\{", f"}},{separator}{{")
    elements = F.from_json(F.concat(F.lit("["), joined(""), F.lit("]")), "array<string>", _JSON_OPTIONS)
    fields = F.from_json(F.concat(F.lit('{"0":'), joined("'0':"), F.lit("}")), "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    bounded = value.rlike(r"\A[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*\z")
    return F.when(bounded, elements.isNotNull() & fields["_corrupt"].isNull()).otherwise(F.lit(False))


def is_object_line(value: Column, line_end: Column) -> Column:
    """Whether a line is one JSON object, or several back to back; never null.

    ``line_end`` is that field of ``parse_object``. It settles lines of a single object; the
    others are read again in a ``CASE`` branch, which Spark never hoists out of its condition.
    """
    return F.when(line_end.isNotNull(), F.lit(True)).otherwise(F.coalesce(only_objects(value), F.lit(False)))


def parse_post(value: Column) -> Column:
    """The ``POST`` fields of a line's first object, plus ``LINE_END``."""
    return parse_object(value, POST)


def string_only(found: Column, value: Column, path: str) -> Column:
    """``found``, the text at ``path`` in the line, unless the JSON holds another type there.

    Only text that could stem from a number, boolean, array or object is looked up again.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), path, "variant"))
    return F.when(found.rlike(_NOT_A_STRING), F.when(kind == F.lit("STRING"), found)).otherwise(found)


def post_text(full_text: Column, text: Column) -> Column:
    """The post's text: the extended text when present (even empty), else the short
    text, else ``''``."""
    return F.coalesce(full_text, text, F.lit(""))


def post_location(location: Column) -> Column:
    """The author's location, ``''`` when missing."""
    return F.coalesce(location, F.lit(""))


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object per row, writing nulls as ``null``.

    Line breaks inside strings are escaped, so the result is always a single line.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
