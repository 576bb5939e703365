"""Expressions for choice logic: membership, two-way and first-match choices, tertiary codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtab.functions.text import integer_tokens


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def membership(x, values) -> Column:
    """Set membership that is never missing: a missing value is not a member."""
    return F.coalesce(_col(x).isin(list(values)), F.lit(False))


def if_else(test: Column, yes, no) -> Column:
    """Two-way choice where a missing test gives a missing result."""
    yes = yes if isinstance(yes, Column) else F.lit(yes)
    no = no if isinstance(no, Column) else F.lit(no)
    return F.when(test, yes).when(~test, no)


def case_recode(x, keep, default: str = "Other") -> Column:
    """Keep listed values, send every other value to ``default``; missing also goes to default."""
    return F.when(membership(x, keep), _col(x)).otherwise(F.lit(default))


def residual_choice(packed, first, second, sep: str = " ") -> Column:
    """The smallest integer code of a packed answer that is neither ``first`` nor ``second``.

    Signs are kept and empty or non-integer tokens ignored; missing when no
    code remains or the answer is missing.
    """
    a, b = _col(first), _col(second)
    rest = F.filter(integer_tokens(packed, sep),
                    lambda v: ~(v.eqNullSafe(a) | v.eqNullSafe(b)))
    return F.array_min(rest)


def any_true(*conditions: Column) -> Column:
    """OR of conditions where a missing condition counts as false; never missing."""
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out
