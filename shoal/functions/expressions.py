"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
the work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.schemas import FLOW_LABELS, NULL_TOKENS, QUALITY_LABELS, TRUSTED_FLAGS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL where the whole field equals one of ``tokens`` (case-sensitive), else the text."""
    c = _col(c)
    return F.when(~c.isin(*list(tokens)), c)


def number_or_null(c: str | Column) -> Column:
    """Text to double, NULL if it is not a number.

    A cast alone also reads the type suffixes of program source (``12d``, ``5f``).
    """
    c = _col(c)
    last = F.substring(F.rtrim(c, F.lit(" \t\r\n")), -1, 1)
    suffixed = last.isin("d", "D", "f", "F") & ~F.lower(c).contains("inf")
    return F.when(~suffixed, c.try_cast("double"))


def strict_double(c: str | Column, what: str = "VALUE") -> Column:
    """Text to double; text that is not a number fails the query, NULL stays NULL."""
    c = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c)).cast("double")
    return F.coalesce(number_or_null(c), F.when(c.isNotNull(), failure))


def strict_long(c: str | Column, what: str = "PERIOD") -> Column:
    """Text to bigint; text that is not a whole number fails the query, NULL stays NULL."""
    c = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), c)).cast("long")
    return F.coalesce(c.try_cast("long"), F.when(c.isNotNull(), failure))


def scale_to_usd(thousands: str | Column) -> Column:
    """Thousands of USD to USD."""
    return _col(thousands) * F.lit(1000.0)


def _label(code: Column, labels: Mapping[str, str], otherwise: Column) -> Column:
    out = None
    for k, v in labels.items():
        out = F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v))
    return out.otherwise(otherwise)


def quality_label(status: str | Column, labels: Mapping[str, str] = QUALITY_LABELS) -> Column:
    """A -> Official, E -> Estimated, anything else (NULL included) -> Other."""
    return _label(_col(status), labels, F.lit("Other"))


def flow_label(code: str | Column, labels: Mapping[str, str] = FLOW_LABELS) -> Column:
    """E -> Export, I -> Import, R -> Reexport, any other code stays itself."""
    code = _col(code)
    return _label(code, labels, code)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is zero."""
    return F.try_divide(_col(num), _col(den))


def unit_price(usd: str | Column, tonnes: str | Column) -> Column:
    """USD per tonne; NULL without a usable quantity."""
    return ratio(usd, tonnes)


def decade(year: str | Column) -> Column:
    """Year rounded down to a multiple of ten, as a double (NULL stays NULL)."""
    return (F.floor(_col(year) / F.lit(10)) * F.lit(10)).cast("double")


def species_match(name: str | Column, species: str) -> Column:
    """True when ``species`` is a literal, case-insensitive substring of the name.

    A NULL name gives NULL, which filters treat as no match.
    """
    return F.lower(_col(name)).contains(species.lower())


def trusted(flag: str | Column = "data_quality_flag", flags: Iterable[str] = TRUSTED_FLAGS) -> Column:
    """True for the official and estimated status flags."""
    return _col(flag).isin(*list(flags))
