"""Cleaning: exact-duplicate removal, column dropping and typed null filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row of each set of rows equal in every column, NULLs equal.

    The team column is one of the columns, so equal rows of different
    teams each stay. Partial deduplication runs before the shuffle.
    """
    return df.dropDuplicates()


def drop_if_present(df: DataFrame, name: str = "companyid") -> DataFrame:
    """The frame without column ``name`` (compared without case), if it has one."""
    keep = [c for c in df.columns if c.lower() != name.lower()]
    return df if len(keep) == len(df.columns) else df.select(*keep)


def fill_by_type(df: DataFrame, string_fill: str = "", skip: tuple[str, ...] = ()) -> DataFrame:
    """NULL integers become 0, fractions 0.0, decimals 0 and text ``string_fill``.

    Dates, timestamps and booleans stay NULL; non-NULL values, NaN
    included, are untouched.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType
        if field.name in skip:
            pass
        elif isinstance(kind, _INTEGRAL):
            c = F.coalesce(c, F.lit(0).cast(kind))
        elif isinstance(kind, _FRACTIONAL):
            c = F.coalesce(c, F.lit(0.0).cast(kind))
        elif isinstance(kind, DecimalType):
            c = F.coalesce(c, F.lit(0).cast(kind))
        elif isinstance(kind, StringType):
            c = F.coalesce(c, F.lit(string_fill))
        cols.append(c.alias(field.name))
    return df.select(*cols)
