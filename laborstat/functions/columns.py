"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal
from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occupation_code(c: str | Column = "grupo_ocupacion") -> Column:
    """The two-digit occupation group: the first two characters as stored."""
    return F.substring(col_of(c), 1, 2)


def strip_blanks(c: str | Column) -> Column:
    """Removes leading and trailing white space."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def percent(num: str | Column, den: str | Column) -> Column:
    """num * 100 / den as an unrounded double; NULL when den is 0 or NULL."""
    return F.try_divide(col_of(num) * F.lit(100), col_of(den))


def percent_half_up(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """num * 100 / den rounded half up (halves away from 0) to `digits` places, computed exactly.

    Both arguments must be whole numbers (counts or integer sums). The
    quotient is formed in decimal arithmetic, so no binary rounding can move
    a value across a rounding boundary. NULL when den is 0 or NULL.
    """
    scale = 10**digits
    n = col_of(num).cast("decimal(38,0)")
    d = col_of(den).cast("decimal(38,0)")
    # Half up, away from zero: floor((2 * |n| * 100 * scale + |d|) / (2 * |d|)) with the
    # quotient's sign. Subtracting the remainder first makes the decimal quotient whole.
    sign = F.signum(n) * F.signum(d)
    n, d = F.abs(n), F.abs(d)
    top = n * F.lit(200 * scale) + d
    bottom = d * F.lit(2)
    k = (top - top % bottom) / bottom
    return F.when(d != 0, sign * k.cast("double") / F.lit(float(scale)))


def keyed_constant(
    keys: Sequence[str | Column], table: Mapping, as_decimal: bool = True
) -> Column:
    """Looks up a constant by one or more key columns; NULL when no key matches.

    `table` maps a key value (or a tuple of values for several keys) to the
    constant. The lookup is a CASE expression, so a handful of constants
    costs no join.
    """
    key_cols = [col_of(k) for k in keys]
    expr = None
    for key, value in table.items():
        key_values = key if isinstance(key, tuple) else (key,)
        cond = None
        for kc, kv in zip(key_cols, key_values, strict=True):
            c = kc == F.lit(kv)
            cond = c if cond is None else cond & c
        lit = F.lit(Decimal(str(value))) if as_decimal else F.lit(value)
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr if expr is not None else F.lit(None)


def pivot_label(prefix: str, value) -> str:
    """Column name of a crosstab cell: `occ_01`, `y2015`, `canton_101`, `occ_null`.

    Dots and backticks, which would need quoting, become underscores.
    """
    if value is None:
        return f"{prefix}null" if prefix.endswith("_") else f"{prefix}_null"
    return re.sub(r"[.`]", "_", f"{prefix}{value}")


def distinct_labels(labels: Sequence[str]) -> list[str]:
    """The labels with a number added to each that repeats an earlier one, upper and lower case being equal."""
    taken: set[str] = set()
    out = []
    for label in labels:
        name, k = label, 1
        while name.lower() in taken:
            k += 1
            name = f"{label}_{k}"
        taken.add(name.lower())
        out.append(name)
    return out


def ascii_label(prefix: str, value) -> str:
    """`prefix` and the value in ASCII letters, digits and underscores: `rama_c_manufactura`."""
    plain = unicodedata.normalize("NFKD", "null" if value is None else str(value)).encode("ascii", "ignore").decode()
    return prefix + (re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_") or "blank")
