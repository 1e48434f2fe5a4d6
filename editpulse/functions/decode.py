"""Reading JSON messages: exactly one object, and edits with their declared fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.schema import EDIT


def json_object(value: Column | str = "value") -> Column:
    """The value as a VARIANT if it is exactly one JSON object, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return _object_or_null(_parse_with_mark(v), v)


def parse_once(value: Column | str, build: Callable[[Column], Column]) -> Column:
    """``build(obj)`` with the value parsed a single time.

    The parsed VARIANT is bound to a lambda variable, so every field check
    and extraction in ``build`` reads it instead of parsing the text again.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.transform(F.array(_parse_with_mark(v)), lambda parsed: build(_object_or_null(parsed, v)))[0]


def _parse_with_mark(text: Column) -> Column:
    """Parse ``[text, its hash]``, which fails or changes shape if anything follows the first value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _one_object(parsed: Column, text: Column) -> Column:
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(
        parsed, "$[2]", "variant").isNull()
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & alone


def _object_or_null(parsed: Column, text: Column) -> Column:
    return F.when(_one_object(parsed, text), F.try_variant_get(parsed, "$[0]", "variant"))


def edits_from_json(messages: DataFrame) -> DataFrame:
    """Messages with a ``value`` as edits: the declared edit columns, ``value`` and ``readable``.

    A message is readable if it is one JSON object whose fields have their declared types;
    absent fields are null, and a number where text is declared is read as text.  Fields of
    other messages are null.
    """
    fields = T.StructType([*EDIT.fields, T.StructField("_unread", T.StringType())])
    parsed = F.struct(F.from_json("value", fields, {"columnNameOfCorruptRecord": "_unread"}).alias("e"),
                      F.transform(F.array(_parse_with_mark(F.col("value"))),
                                  lambda p: _one_object(p, F.col("value")))[0].alias("whole"))

    def edit(p: Column) -> Column:
        readable = F.coalesce(p["whole"] & p["e"]["_unread"].isNull(), F.lit(False))
        return F.struct(*[F.when(readable, p["e"][f.name]).alias(f.name) for f in EDIT.fields], readable.alias("readable"))

    # Filters on columns of a generator stay behind it; anywhere else, each field in them would parse the text again.
    edits = messages.select("value", F.inline_outer(F.transform(F.array(parsed), edit)))
    return edits.select(*[f"`{f.name}`" for f in EDIT.fields], "value", "readable")
