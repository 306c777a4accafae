"""Typing raw landed text by a declared schema.

Landed values arrive as text.  Each declared type accepts a strict text shape; text that does not
fit becomes NULL (and is then rescued by :mod:`strata.functions.rescue`).  All checks are JVM-side
column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes per type family.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BOOLEAN_TEXT = r"^(true|false)$"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)Z?$"


def parse_schema(ddl: str) -> T.StructType:
    """Parse a declared ``name: type, ...`` list (uneven spacing allowed) into a StructType.

    A bare ``decimal`` keeps Spark's meaning, ``decimal(10,0)``.
    """
    return T.StructType.fromDDL(ddl)


def typed(raw: Column, data_type: T.DataType) -> Column:
    """Type one raw text column; NULL when the text does not fit ``data_type``."""
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(raw.rlike(INTEGER_TEXT), F.trim(raw).try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        return F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(raw.rlike(DATE_TEXT), raw.try_cast(T.DateType()))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        # Read as UTC whatever the session zone: rebuild as `date T time Z`.
        day = F.regexp_extract(raw, TIMESTAMP_TEXT, 1)
        clock = F.regexp_extract(raw, TIMESTAMP_TEXT, 2)
        if isinstance(data_type, T.TimestampNTZType):
            text = F.concat(day, F.lit("T"), clock)
        else:
            text = F.concat(day, F.lit("T"), clock, F.lit("Z"))
        return F.when(raw.rlike(TIMESTAMP_TEXT), text.try_cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return F.when(raw.rlike(BOOLEAN_TEXT), raw.try_cast(T.BooleanType()))
    return raw.try_cast(data_type)
