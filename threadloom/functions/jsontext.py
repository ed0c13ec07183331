"""JSON text checks: strict validity, value kind and error previews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Jackson options that turn Spark's lenient JSON reader into standard JSON syntax.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# The parser refuses deeper nesting, longer strings and longer numbers than these. A nested
# value that is read as text or variant stays limited to about 1,000 levels, whatever the
# options; fields that no schema names are skipped at any depth. See ``functions.deepjson``.
ANY_SIZE = {"maxNestingDepth": "2147483647", "maxStringLen": "2147483647", "maxNumLen": "2147483647"}

# Spark's parser stops after the first complete value and ignores what follows, so the
# text is parsed as the first element of an array closed by a marker string: trailing
# text, a second value or an empty text then breaks the array or its length.
_END_MARK = "\u0000threadloom-end\u0000"
_END_MARK_JSON = '"\\u0000threadloom-end\\u0000"'


def parse_json(text: Column | str, schema, options: dict[str, str] | None = None) -> Column:
    """``from_json`` without the parser's limits on nesting depth and value lengths."""
    return F.from_json(text, schema, ANY_SIZE | (options or {}))


# Named in a schema, this field tells whether a text fits it: null if it does, else the text.
MISFIT = "_misfit"


def parse_fitting(text: Column | str, fields: str | T.StructType) -> Column:
    """``parse_json`` into ``fields`` and ``MISFIT``. Values are sure only where that is null: after a value of another type some may be missing."""
    schema = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    return parse_json(text, T.StructType([*schema, T.StructField(MISFIT, T.StringType())]), {"columnNameOfCorruptRecord": MISFIT})


def starts_object(text: Column) -> Column:
    """True when the first character after white space opens an object. Only the start is looked at, whatever the length."""
    return F.startswith(F.ltrim(text, F.lit(" \t\n\x0b\f\r")), F.lit("{"))


def strict_json_options() -> dict[str, str]:
    return dict(STRICT_JSON)


def json_valid(text: Column | str) -> Column:
    """True when ``text`` is exactly one JSON value in standard syntax; false for null."""
    t = F.col(text) if isinstance(text, str) else text
    wrapped = parse_json(
        F.concat(F.lit("["), t, F.lit("\n," + _END_MARK_JSON + "]")), "array<string>", STRICT_JSON
    )
    value = let(wrapped, lambda w: (F.size(w) == 2) & (F.get(w, F.lit(1)) == F.lit(_END_MARK)))
    # An object's fields are checked but not copied, so it may nest to any depth.
    objects = parse_json(
        F.concat(F.lit("["), t, F.lit("\n,{" + _END_MARK_JSON + ":0}]")), f"array<struct<`{_END_MARK}`:int>>", STRICT_JSON
    )
    fields = let(objects, lambda o: (F.size(o) == 2) & (F.get(o, F.lit(1))[_END_MARK] == 0))
    return F.coalesce(F.when(starts_object(t), fields).otherwise(value), F.lit(False))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def json_preview(text: Column | str, width: int = 120) -> Column:
    """First ``width`` characters with line feeds turned into spaces, as error messages show."""
    t = F.col(text) if isinstance(text, str) else text
    return F.translate(F.substring(t, 1, width), "\n", " ")


def json_string(v: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other type."""
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def json_kind(v: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string.

    A missing value (SQL null) gives SQL null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "STRING", "string")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )
