"""Cleaning flags, filters, de-duplication and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.columns import (
    CODE_FAULTY_METER, CODE_TWO_ZERO_PERIODS, any_code_label, known_code_label, null_false,
)
from meterlens.sources.schema import FLAG_COLUMNS, READING_COLUMNS


def flag_consumption(df: DataFrame, value: str = "consumption") -> DataFrame:
    """Add ``flag_negative_consumption`` and ``flag_zero_consumption``; NULL gives false."""
    if value not in df.columns:
        return df
    x = F.col(value)
    return df.withColumns({
        "flag_negative_consumption": null_false(x < 0),
        "flag_zero_consumption": null_false(x == 0),
    })


def flag_anomaly_codes(df: DataFrame, code: str = "codi_anomalia") -> DataFrame:
    """Add ``flag_anom_32768`` and ``flag_anom_163840``; NULL gives false."""
    if code not in df.columns:
        return df
    c = F.col(code)
    return df.withColumns({
        "flag_anom_32768": null_false(c == CODE_FAULTY_METER),
        "flag_anom_163840": null_false(c == CODE_TWO_ZERO_PERIODS),
    })


def negatives_to_null(df: DataFrame, value: str = "consumption") -> DataFrame:
    """Treat negative readings as missing; zero stays 0."""
    x = F.col(value)
    return df.withColumn(value, F.when(x < 0, F.lit(None).cast("double")).otherwise(x))


def filter_valid_years(df: DataFrame, date_col: str = "date", lo: int = 2000, hi: int = 2030) -> DataFrame:
    """Keep rows whose ``date_col`` year is in ``[lo, hi]``; NULL dates are dropped.

    A table without the column is returned unchanged.
    """
    if date_col not in df.columns:
        return df
    return df.filter(F.year(date_col).between(lo, hi))


def drop_exact_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per set of rows identical in ``cols`` (NULL matches NULL).

    Planned as a hash aggregate with a map-side partial step, so even a set
    of copies holding a large share of the rows is combined before the
    shuffle.
    """
    return df.dropDuplicates(list(cols) if cols else None)


def drop_missing_essentials(df: DataFrame, cols: Sequence[str] = ("codi_anomalia", "consumption")) -> DataFrame:
    """Drop rows in which every present essential column is NULL."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    return df.na.drop(how="all", subset=present)


def clean_readings(readings: DataFrame, date_col: str = "date") -> DataFrame:
    """Cleaned readings ("C"): four flags, year filter on ``date_col`` if present,
    then one row per distinct reading. Consumption itself is unchanged."""
    flagged = flag_anomaly_codes(flag_consumption(readings))
    filtered = filter_valid_years(flagged, date_col)
    return drop_exact_duplicates(filtered, [c for c in READING_COLUMNS if c in filtered.columns])


def clean_billing_rows(billing: DataFrame) -> DataFrame:
    """Typed billing rows plus the four flags, without rows missing both code and volume."""
    return drop_missing_essentials(flag_anomaly_codes(flag_consumption(billing)))


def billing_cleaning_audit(billing: DataFrame) -> DataFrame:
    """One row: true-flag counts (before the drop) and rows dropped."""
    flagged = flag_anomaly_codes(flag_consumption(billing))
    fully_missing = F.col("codi_anomalia").isNull() & F.col("consumption").isNull()
    return flagged.agg(
        F.count_if("flag_negative_consumption").alias("negative_consumption_count"),
        F.count_if("flag_zero_consumption").alias("zero_consumption_count"),
        F.count_if("flag_anom_32768").alias("anom_32768_count"),
        F.count_if("flag_anom_163840").alias("anom_163840_count"),
        F.count_if(fully_missing).alias("dropped_fully_missing_essential"),
    )


def label_known_codes(df: DataFrame, code: str = "codi_anomalia", out: str = "y_anom") -> DataFrame:
    """``y_anom`` = 1 for codes 32768 and 163840, else 0; NULL without a code column."""
    if code not in df.columns:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, known_code_label(code))


def label_any_code(df: DataFrame, code: str = "codi_anomalia", out: str = "y_anom") -> DataFrame:
    """``y_anom`` = 1 for any non-NULL, non-zero code; raises without a code column."""
    if code not in df.columns:
        candidates = [c for c in df.columns if "anom" in c.lower() and c not in FLAG_COLUMNS]
        if not candidates:
            raise ValueError("no anomaly code column to label from")
        code = candidates[0]
    return df.withColumn(out, any_code_label(code))


def reading_labels(clean: DataFrame, code: str = "codi_anomalia") -> DataFrame:
    """Both label rules per distinct code value (NULL is a value of its own)."""
    return (clean.groupBy(code).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(code, "n_rows", known_code_label(code).alias("y_known"), any_code_label(code).alias("y_any")))
