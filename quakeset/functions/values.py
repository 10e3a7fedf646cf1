"""Missing-value handling and strict casts as native Spark column expressions.

Catalog columns arrive as text.  These helpers turn provider spellings of
"missing" into NULL and cast with the contract's rules, staying inside
whole-stage codegen (no Python on the executors).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that catalogs use for an empty cell, compared after trimming.
MISSING_TOKENS = ("NA", "N/A", "NaN", "null")

# Numeric sentinels that some providers write instead of leaving a cell empty.
SENTINELS = (-999.0, -999999.0)


# A decimal number between blanks; a cast alone also takes forms such as 12d or 0x1p3.
DECIMAL = r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trimmed text, NULL when blank or one of the missing-value tokens."""
    t = F.trim(col_(c))
    return F.when((t == "") | t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def present(c: str | Column) -> Column:
    """True when the text cell holds a usable value."""
    return clean_text(c).isNotNull()


def to_double(c: str | Column) -> Column:
    """Decimal text to DOUBLE; missing, unparseable and NaN become NULL.

    One expression that reads its column once, as catalogs convert dozens of
    columns in one projection.
    """
    return F.regexp_extract(col_(c), DECIMAL, 1).try_cast("double")


def double_or_null(c: str | Column) -> Column:
    """A DOUBLE column with NaN turned into NULL."""
    return F.nanvl(col_(c).cast("double"), F.lit(None).cast("double"))


def to_double_no_sentinel(c: str | Column) -> Column:
    """Text to DOUBLE where -999 and -999999 also mean missing."""
    d = to_double(c)
    return F.when(d.isin(*SENTINELS), F.lit(None).cast("double")).otherwise(d)


def to_whole(c: str | Column) -> Column:
    """Text to BIGINT accepting '4' and '4.0' but not '2.5'; NULL otherwise."""
    d = to_double(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < 9.0e18), d.cast("bigint"))


def to_bool(c: str | Column) -> Column:
    """Text to BOOLEAN: true/false in any case, or 1/0 (also 1.0/0.0)."""
    t = F.lower(clean_text(c))
    d = t.try_cast("double")
    return (F.when(t == "true", F.lit(True))
            .when(t == "false", F.lit(False))
            .when(d == 1.0, F.lit(True))
            .when(d == 0.0, F.lit(False)))


def null_if_sentinel(c: str | Column) -> Column:
    """NULL for NaN, -999 and -999999 in a numeric column."""
    d = double_or_null(c)
    return F.when(d.isin(*SENTINELS), F.lit(None).cast("double")).otherwise(d)


def is_real_value(c: Column, is_text: bool) -> Column:
    """True for a value that is not null, NaN, -999 or -999999 (number or trimmed text)."""
    if is_text:
        t = F.trim(c)
        d = t.try_cast("double")
        return c.isNotNull() & ~F.coalesce(d.isin(*SENTINELS), F.lit(False))
    d = c.cast("double")
    return c.isNotNull() & ~F.isnan(d) & ~d.isin(*SENTINELS)


def first_present(*pairs: tuple[Column, Column]) -> Column:
    """Struct of (value, tag) from the first pair whose value is not NULL."""
    return F.coalesce(*[F.when(v.isNotNull(), F.struct(v.alias("value"), t.alias("tag")))
                        for v, t in pairs])
