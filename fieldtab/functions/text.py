"""String and array expressions for packed answers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal integer, sign allowed: the tokens a select-multiple answer may hold.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(s, sep: str = " ") -> Column:
    """Split on every single separator, keeping empty tokens (``'3  8'`` gives three)."""
    return F.split(_col(s), sep, -1)


def integer_tokens(s, sep: str = " ") -> Column:
    """The integer tokens of a packed answer as ints; empty and non-integer tokens dropped."""
    tokens = F.filter(split_tokens(s, sep), lambda t: t.rlike(INTEGER_TOKEN))
    return F.filter(F.transform(tokens, lambda t: lenient_cast(t, "int")), lambda v: v.isNotNull())


def sort_codes(s, sep: str = " ") -> Column:
    """Integer tokens sorted ascending, repeats kept; a missing answer gives an empty list."""
    return F.coalesce(F.sort_array(integer_tokens(s, sep)), F.array().cast("array<int>"))


def remove_tokens(s, pattern) -> Column:
    """Delete every match of a pattern (a literal regex or a per-row pattern column)."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.regexp_replace(_col(s), pat, F.lit(""))


def join_strings(values, sep: str = "") -> Column:
    """Concatenate columns, or collapse an array, printing a missing value as ``NA``."""
    if isinstance(values, (list, tuple)):
        return F.concat_ws(sep, *[F.coalesce(_col(v).cast("string"), F.lit("NA")) for v in values])
    return F.array_join(_col(values), sep, "NA")


def extract_pattern(s, pattern: str) -> Column:
    """The first match of a regex, or missing when there is none."""
    return F.regexp_substr(_col(s), F.lit(pattern))


def contains_pattern(s, pattern: str) -> Column:
    """Case-sensitive regex test; a missing string gives false."""
    return F.coalesce(_col(s).rlike(pattern), F.lit(False))


def replace_first(s, target: str, replacement: str = "") -> Column:
    """Replace only the first occurrence of a literal substring."""
    col = _col(s)
    pos = F.instr(col, target)
    return (F.when(col.isNull(), None)
            .when(pos == 0, col)
            .otherwise(F.concat(F.substring(col, F.lit(1), pos - 1), F.lit(replacement),
                                F.substring(col, pos + len(target), F.lit(1 << 30)))))


def lenient_cast(c, to: str) -> Column:
    """Cast where bad input becomes missing instead of failing the job."""
    return _col(c).try_cast(to)


def code_text(c) -> Column:
    """An integer code written in decimal, as choice lists store names."""
    return _col(c).cast("string")
