"""Rounding and number formatting that agree with Python's, as Spark expressions.

Python rounds a float by its exact binary value: ``round(2.675, 2)`` is 2.67
because the double nearest 2.675 lies just below it, while ``round(0.125, 2)``
is 0.12 because 0.125 is exact and ties go to the even digit.  Spark's
``round``/``bround`` and ``format_number`` round the decimal text of the
double instead, which differs near ties.

``round_exact`` reproduces Python's result with JVM expressions only:

* whole units and the fraction ``f`` below one are split, which is exact, and
  each is read as a decimal (its shortest decimal text);
* if that text is not exactly halfway between two results, ordinary rounding
  is already right, because the exact binary value lies on the same side;
* at a textual tie, where ``f`` reads ``T / 10**(n+1)``, the sign of ``f * 10**(n+1) - T`` is
  found exactly with an error-free product (Veltkamp/Dekker ``TwoProduct``):
  ``p + e == f * c`` exactly, ``p - T`` is exact by Sterbenz's lemma, and the
  rounded sum ``(p - T) + e`` keeps the sign of the exact one.  An exact tie
  goes to the even neighbour, as in Python.

Doubles from 1e20 up are whole numbers, so rounding leaves them as they are.
Their text has the shortest digits that name the double, then zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles


def _split(v: float) -> tuple[float, float]:
    c = _SPLITTER * v
    hi = c - (c - v)
    return hi, v - hi


def _d(v: float) -> str:
    """A double literal in Spark SQL."""
    return f"{float(v)!r}D"


def round_exact_sql(x: str, places: int) -> str:
    """SQL text of ``round_exact``; ``x`` is a SQL expression of a double."""
    if places < 0 or places > 10:
        raise ValueError("places must be between 0 and 10")
    v = f"CAST(({x}) AS DOUBLE)"
    a = f"abs({v})"
    f = f"({a} % 1.0D)"
    d = f"(try_cast({a} - {f} AS DECIMAL(20,0)) + CAST({f} AS DECIMAL(17,17)))"
    scaled = f"({d} * CAST({10 ** places} AS DECIMAL(12,0)))"
    low = f"floor({scaled})"
    tie = f"(({scaled} - {low}) = CAST(0.5 AS DECIMAL(2,1)))"
    c = float(10 ** (places + 1))
    c_hi, c_lo = _split(c)
    cf = f"({f} * {_d(_SPLITTER)})"
    f_hi = f"({cf} - ({cf} - {f}))"
    f_lo = f"({f} - {f_hi})"
    prod = f"({f} * {_d(c)})"
    err = (f"((({f_hi} * {_d(c_hi)} - {prod}) + {f_hi} * {_d(c_lo)} + {f_lo} * {_d(c_hi)})"
           f" + {f_lo} * {_d(c_lo)})")
    diff = f"(({prod} - CAST({low} % {10 ** places} * 10 + 5 AS DOUBLE)) + {err})"
    down = f"({diff} < 0 OR ({diff} = 0 AND {low} % 2 = 0))"
    rounded = f"CASE WHEN {tie} AND {down} THEN {low} ELSE round({scaled}, 0) END"
    magnitude = (f"CAST(CAST({rounded} AS DECIMAL(38,{places})) / {10 ** places} "
                 f"AS DECIMAL(38,{places}))")
    finite = f"(NOT (isnan({v}) OR {a} = double('inf')) AND {d} IS NOT NULL)"
    return (f"CASE WHEN {finite} THEN CAST(CASE WHEN {v} < 0 THEN -{magnitude} ELSE {magnitude} END "
            f"AS DECIMAL(38,{places})) END")


def round_exact(x: str, places: int) -> Column:
    """Round a double (SQL expression ``x``) like Python's ``round``; returns decimal(38, places).

    NaN and infinities give null; callers decide how to show them.
    """
    return F.expr(round_exact_sql(x, places))


def round_double_sql(x: str, places: int) -> str:
    v = f"CAST(({x}) AS DOUBLE)"
    return (f"CASE WHEN isnan({v}) OR abs({v}) = double('inf') THEN {v} "
            f"ELSE coalesce(CAST({round_exact_sql(x, places)} AS DOUBLE), {v}) END")


def round_double(x: str, places: int) -> Column:
    """Python's ``round(x, places)`` for a double SQL expression, as a double (NaN stays NaN)."""
    return F.expr(round_double_sql(x, places))


def _special(v: str, body: str) -> str:
    """Python's spelling of NaN and infinities, and the sign of negative values (also -0.0)."""
    negative = f"({v} < 0 OR ({v} = 0 AND atan2({v}, -1.0D) < 0))"
    return (f"CASE WHEN isnan({v}) THEN 'nan' WHEN {v} = double('inf') THEN 'inf' "
            f"WHEN {v} = double('-inf') THEN '-inf' "
            f"WHEN {negative} THEN concat('-', {body}) ELSE {body} END")


def format_fixed(x: str, places: int) -> Column:
    """Python's ``f"{x:.{places}f}"`` for a double SQL expression: no grouping."""
    if places > 6:
        raise ValueError("at most 6 places")
    v = f"CAST(({x}) AS DOUBLE)"
    # Decimal text keeps exactly ``places`` digits (plain notation up to 6 places).
    body = f"coalesce(CAST(abs({round_exact_sql(x, places)}) AS STRING), format_string('%.{places}f', abs({v})))"
    return F.expr(_special(v, body))


def format_grouped(x: str, places: int = 0) -> Column:
    """Python's ``f"{x:,.{places}f}"`` for a double SQL expression: comma groups."""
    v = f"CAST(({x}) AS DOUBLE)"
    body = f"coalesce(format_number(abs({round_exact_sql(x, places)}), {places}), format_string('%,.{places}f', abs({v})))"
    return F.expr(_special(v, body))


def format_grouped_decimal(x: Column, places: int = 0) -> Column:
    """``f"{d:,.{places}f}"`` for a decimal column: comma groups, half-even rounding."""
    r = F.bround(x, places)
    body = F.format_number(F.abs(r), places)
    return F.when(r < 0, F.concat(F.lit("-"), body)).otherwise(body)
