"""Column expressions.

All but ``fold_city`` are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_set(col: Column | str, element_type: T.DataType = T.StringType()) -> Column:
    """The set a keyed store keeps for an array column.

    Distinct elements sorted in binary (UTF-8 byte) order, NULL elements
    removed, and a NULL array turned into an empty one. Elements compare
    exactly: case, white space and Unicode form are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    empty = F.array().cast(T.ArrayType(element_type))
    return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(c))), empty)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one holding only white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_like(c, F.lit(r"^\s*$"))


def closes_array_early(line: Column) -> Column:
    """True when a ``]`` after an object would end the array that the line is wrapped in, before the line ends.

    Wrapped in an object instead, such a line is no valid JSON. Only lines
    that have a ``}`` and a ``]`` in a row are parsed for it.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"a":'), line, F.lit("}")))
    return F.when(F.regexp_like(line, F.lit(r"\}\s*\]")), inside.isNull()).otherwise(F.lit(False))


def is_single_json_object(line: Column | str) -> Column:
    """True when the line is exactly one JSON object, optionally padded by white space.

    Spark's JSON parsers stop after the first value and accept trailing text,
    so the line is wrapped in brackets: inside an array the parser is strict,
    and the wrapped text must hold exactly one element, which is an object.
    The closing brace must end the line, so nothing can follow the array.
    """
    c = F.col(line) if isinstance(line, str) else line
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return (
        F.regexp_like(c, F.lit(r"\}\s*$"))
        & ~closes_array_early(c)
        & F.coalesce(F.size(items) == 1, F.lit(False))
        & F.coalesce(F.schema_of_variant(F.element_at(items, 1)).startswith("OBJECT<"), F.lit(False))
    )


def month_of(date: Column | str) -> Column:
    """``yyyy-MM`` month of a ``yyyy-MM-dd`` date string."""
    c = F.col(date) if isinstance(date, str) else date
    return F.substring(c, 1, 7)


def fold_city(city: Column | str) -> Column:
    """City name trimmed of surrounding white space, in Unicode NFC and lower case.

    Only used to show spellings that the questions keep apart; the questions
    themselves compare city names exactly.
    """
    c = F.col(city) if isinstance(city, str) else city
    return _fold_text(c)


@F.pandas_udf(T.StringType())
def _fold_text(values: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation function; this runs on distinct
    # city values only, so the Python step stays small.
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())
