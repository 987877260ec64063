"""Typed reads of JSON text values (ANSI-safe: bad text gives null, never an error)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MAP = "map<string,string>"
MONEY = "decimal(16,2)"
MONEY_SUM = "decimal(26,2)"


def to_long(c: Column) -> Column:
    return c.try_cast("bigint")


def to_epoch(c: Column) -> Column:
    """A whole number from JSON text, also one written with an exponent (``1.7E12``)."""
    return F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,6)").try_cast("bigint"))


def to_money(c: Column) -> Column:
    return c.try_cast(MONEY)


def parsed_once(c: Column) -> Column:
    """``c``, for one ``select`` or ``withColumn``, computed once per row however often it is used later.

    Spark moves filters below a projection and copies the parsing into each of their
    conditions. It moves none below an ``explode``, here of an array of one.
    """
    return F.explode(F.array(c))


def json_map(c: Column) -> Column:
    """Parse JSON object text into a map of field -> value text (null if not an object)."""
    return F.from_json(c, TEXT_MAP)


def json_map_array(c: Column) -> Column:
    return F.from_json(c, f"array<{TEXT_MAP}>")


def is_object_text(c: Column) -> Column:
    """True when ``c`` holds the text of a JSON object."""
    return json_map(c).isNotNull()
