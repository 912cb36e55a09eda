"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anomaly codes with a known meaning: 32768 is a faulty meter not yet
# replaced, 163840 is two consecutive zero-consumption periods.
CODE_FAULTY_METER = 32768
CODE_TWO_ZERO_PERIODS = 163840
KNOWN_CODES = (CODE_FAULTY_METER, CODE_TWO_ZERO_PERIODS)

MICROS_PER_HOUR = 3_600_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Turn a floating NaN into NULL (NaN compares greater than any number)."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def try_double(c) -> Column:
    """Text or number to DOUBLE; unparseable text and NaN become NULL."""
    return nan_to_null(F.expr(f"try_cast({_sql(c)} AS DOUBLE)"))


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("expected a column name")


def hours_between(start, end) -> Column:
    """Fractional hours from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_HOUR)


def whole_days_between(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("DAY", col(start), col(end))


def null_false(cond: Column) -> Column:
    """A predicate where NULL operands give false instead of NULL."""
    return F.coalesce(cond, F.lit(False))


def known_code_label(code="codi_anomalia") -> Column:
    """1 for the two known anomaly codes, else 0 (NULL code gives 0)."""
    return null_false(col(code).isin(*KNOWN_CODES)).cast("int")


def any_code_label(code="codi_anomalia") -> Column:
    """1 for any non-NULL, non-zero code, else 0."""
    return null_false(col(code) != 0).cast("int")


def month_key(ts) -> Column:
    """Calendar month of a timestamp or date as 'YYYY-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def digamma(n) -> Column:
    """The logarithmic derivative of the gamma function for n of 1 and more."""
    n = col(n).cast("double")
    far = n + 6  # where the series below is good to about 1e-10
    series = F.log(far) - 1 / (2 * far) - 1 / (12 * far ** 2) + 1 / (120 * far ** 4) - 1 / (252 * far ** 6)
    return series - sum((1 / (n + i) for i in range(1, 6)), 1 / n)


def season_of_month(month) -> Column:
    """Meteorological season of a month number (northern hemisphere)."""
    m = col(month)
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .when(m.isin(9, 10, 11), "autumn"))


def md5_key(seed, *cols) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' + values joined by ':'``.

    A repeatable pseudo-random order that does not depend on partitioning.
    """
    parts = [F.lit(str(seed))] + [col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def row_digest(seed, cols) -> Column:
    """64-bit hash of a seed and a row's values, NULL-aware."""
    return F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])


def safe_corr(n, sxy, sxx, syy, min_n: int = 2) -> Column:
    """Pearson correlation from co-moments; NULL for a constant side or small n."""
    r = F.try_divide(col(sxy), F.sqrt(col(sxx) * col(syy)))
    return F.when(col(n) >= min_n, r)
