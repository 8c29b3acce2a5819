"""Parsing landed lake files: one JSON object, or an array of objects, per file.

Everything runs as JVM expressions. A file is valid when its bytes are UTF-8
without a byte-order mark and hold exactly one JSON value with only white space
around it. Spark's JSON readers stop after the first value and ignore the rest,
so the text is parsed twice, wrapped as ``[text]`` and as ``{"v": text}``: any
content after the first value breaks one of the two wrappers, whichever way the
stray text starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import RECORD

UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])

# The JSON reader's defaults refuse strings over 20 million characters, and accept
# single quotes and numbers such as NaN, which are not JSON.
ANY_LENGTH = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Bytes counted as white space when deciding whether a file is empty.
BLANK_PATTERN = r"\A[ \t\n\r\x0b\x0c]*\z"


def wrapped_as_array(content: Column) -> Column:
    """The file text parsed as ``[text]``: a variant, null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), content.cast("string"), F.lit("]")))


def single_value(content: Column) -> Column:
    """True when the text, wrapped as ``{"v": text}``, is valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), content.cast("string"), F.lit("}"))).isNotNull()


def file_objects(wrapped: Column) -> Column:
    """The file's JSON objects as ``array<map<string, variant>>``, from ``wrapped_as_array``.

    An object gives a one-element array; an array of objects gives its elements.
    Scalars, empty arrays and arrays holding a non-object give null.
    """
    as_object = F.try_variant_get(wrapped, "$[0]", "map<string,variant>")
    as_array = F.try_variant_get(wrapped, "$[0]", "array<variant>")
    elements = F.transform(as_array, lambda e: F.try_variant_get(e, "$", "map<string,variant>"))
    from_array = F.when(
        (F.size(elements) > 0) & F.forall(elements, lambda m: m.isNotNull()), elements
    )
    return F.when(as_object.isNotNull(), F.array(as_object)).otherwise(from_array)


def _last_of_each_key(obj: Column) -> Column:
    keys = F.map_keys(obj)
    return F.map_from_entries(
        F.filter(F.map_entries(obj), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    )


def large_file_objects(content: Column) -> Column:
    """The same as ``file_objects`` for files that exceed what one variant holds.

    Only single values become variants here, so neither a very long text nor an
    array of very many objects is too large. Null when the text is not valid JSON.
    """
    text = content.cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    as_array = F.from_json(wrapped, "array<array<map<string,variant>>>", ANY_LENGTH)[0]
    objects = F.coalesce(
        F.from_json(wrapped, "array<map<string,variant>>", ANY_LENGTH),
        F.when((F.size(as_array) > 0) & F.forall(as_array, lambda m: m.isNotNull()), as_array),
    )
    single = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", ANY_LENGTH)["v"].isNotNull()
    return F.when(single, F.transform(objects, _last_of_each_key))


def file_status(content: Column, wrapped: Column, single: Column, objects: Column) -> Column:
    """``'ok'``, ``'empty'`` (no non-white-space byte) or ``'malformed'``.

    ``wrapped``, ``single`` and ``objects`` are the columns computed by
    ``wrapped_as_array``, ``single_value`` and ``file_objects`` (or
    ``large_file_objects`` where ``wrapped`` is null), so each file is parsed once.
    """
    text = content.cast("string")
    return (
        F.when(~F.is_valid_utf8(text), F.lit("malformed"))
        .when(F.regexp_like(text, F.lit(BLANK_PATTERN)), F.lit("empty"))
        .when(F.substring(content, 1, 3) == F.lit(UTF8_BOM), F.lit("malformed"))
        .when(wrapped.isNotNull() & ~single, F.lit("malformed"))
        .when(F.size(objects) > 0, F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def record_fields(obj: Column) -> list[Column]:
    """The eight typed record fields of one parsed object.

    A missing key or JSON null gives null; unknown keys are ignored; a counter
    written as a quoted integer reads as that integer; ``message_date`` is an
    ISO-8601 instant with offset.
    """
    return [
        F.try_variant_get(obj[f.name], "$", f.dataType.simpleString()).alias(f.name)
        for f in RECORD.fields
    ]
