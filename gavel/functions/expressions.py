"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_id(c: str | Column) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks) and lower-case ASCII letters."""
    trimmed = F.regexp_replace(col_or(c), r"^\s+|\s+$", "")
    return F.translate(trimmed, UPPER, LOWER)


def changed(cur: str | Column, prev: str | Column, is_first: Column) -> Column:
    """True on a first row, or when the value differs from the previous one or either is null.

    Two nulls in a row count as a change, as unknown values never compare equal.
    """
    cur, prev = col_or(cur), col_or(prev)
    return is_first | cur.isNull() | prev.isNull() | (cur != prev)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the divisor is 0."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))


def entropy_from_counts(n_values: Column, total: Column, sum_n_log_n: Column) -> Column:
    """Shannon entropy in nats from value counts: ln(t) - sum(n ln n) / t.

    Exactly 0 when at most one distinct value occurs; never negative.
    """
    raw = F.log(total.cast("double")) - F.try_divide(sum_n_log_n, total.cast("double"))
    return F.when(n_values <= 1, F.lit(0.0)).otherwise(F.greatest(raw, F.lit(0.0)))


def sample_std_or_zero(c: str | Column) -> Column:
    """Sample standard deviation (divisor n-1), 0 when fewer than two values."""
    return F.coalesce(F.stddev_samp(col_or(c)), F.lit(0.0))


def as_label(c: str | Column) -> Column:
    """A 0/1 label column read as an integer (1.0 gives 1, 0.0 gives 0, anything else null)."""
    d = col_or(c).cast("double")
    return F.when(d == 1.0, F.lit(1)).when(d == 0.0, F.lit(0)).cast("int")


def label_text(c: str | Column) -> Column:
    """A label written as ``1``, ``0``, ``1.0`` or ``0.0`` as a double; anything else is null, never rounded."""
    text = col_or(c)
    return F.when(text.rlike(r"\A0*1(\.0*)?\z"), F.lit(1.0)).when(text.rlike(r"\A0+(\.0*)?\z"), F.lit(0.0))
