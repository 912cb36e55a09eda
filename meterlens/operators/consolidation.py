"""Bring deliveries together: one reading from several versions, and billing periods whose bounds were lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.columns import nan_to_null
from meterlens.operators.series import valid_years
from meterlens.sources.readers import canonicalize, parse_billing, parse_local_date
from meterlens.sources.schema import READING_COLUMNS

_FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def delivered(raw: DataFrame) -> DataFrame:
    """Readings of an export with canonical names and types, and ``_delivered``, their place in the order of delivery.

    That order is the files' names, then the rows' places in them. A time given as text has to read
    'YYYY-MM-DD HH:MM:SS'; anything else is NULL, as are columns that the export lacks.
    """
    named = canonicalize(raw.withColumn("_delivered", F.struct("_metadata.file_path", "_metadata.row_index")))
    types = dict(named.dtypes)
    time, code = F.col("datetime"), F.col("codi_anomalia")
    if types["datetime"] == "string":
        time = F.when(time.rlike(_FULL_TIME), time.try_cast("timestamp_ntz"))
    if types["codi_anomalia"] == "double":
        code = nan_to_null(code).try_cast("long")
    made = {"datetime": time, "codi_anomalia": code, "consumption": nan_to_null("consumption")}
    return named.select(*[made.get(c, F.col(c) if c in types else F.lit(None).cast("timestamp_ntz")).alias(c) for c in READING_COLUMNS], "_delivered")


def consolidate(telemetry: DataFrame, sample: DataFrame) -> DataFrame:
    """One row for each meter and time of two exports that ``delivered`` prepared.

    Telemetry rules wherever it has the meter's time at all. Among its rows, or
    else the sample's, a copy of an earlier row is ignored and the last one left wins whole, even
    without a value. ``n_versions`` counts the distinct rows it won against, itself included. Times
    outside the years 2000 to 2030 are left out.

    Copies are combined before rows move, so a set of copies of any size stays small.
    """
    both = telemetry.withColumn("_rules", F.lit(True)).union(sample.withColumn("_rules", F.lit(False)))
    versions = valid_years(both).groupBy(*READING_COLUMNS, "_rules").agg(F.min("_delivered").alias("_delivered"))
    key = ["num_serie_contador", "datetime"]
    others = [c for c in READING_COLUMNS if c not in key]
    best = versions.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct("_rules", "_delivered")).alias("_row"), F.bool_or("_rules").alias("_rules"),
                                      F.count_if(F.col("_rules")).alias("_ruling"), F.count(F.lit(1)).alias("_all"))
    return best.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in READING_COLUMNS],
                       F.when(F.col("_rules"), "telemetry").otherwise("sample").alias("source"),
                       F.when(F.col("_rules"), F.col("_ruling")).otherwise(F.col("_all")).alias("n_versions"))


def recover_bounds(billing_raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Each billing row with the bounds of its period, as far as they can be told, and where each comes from.

    A bound is read as an ISO time ('iso'), else as DD/MM/YYYY ('local'). If only the other bound is known then, it is
    taken from the meter's telemetry where all readings with that other bound agree on it ('telemetry').
    """
    kept = ["polissa_id", "num_serie_contador", "consumption", "codi_anomalia"]
    texts = canonicalize(billing_raw).withColumns({"_start": F.col("data_inici"), "_end": F.col("data_fi")})
    typed = parse_billing(texts, keep=["_start", "_end"])
    known = typed.select(*kept, F.col("data_inici").alias("iso_start"), F.col("data_fi").alias("iso_end"),
                         F.coalesce("data_inici", parse_local_date("_start")).alias("start"), F.coalesce("data_fi", parse_local_date("_end")).alias("end"))
    pairs = readings.select("num_serie_contador", F.col("data_inici").alias("start"), F.col("data_fi").alias("end")).dropna().distinct()

    def told_by(bound: str, sought: str) -> DataFrame:
        """The one ``sought`` bound that all of a meter's periods with this ``bound`` have."""
        return pairs.groupBy("num_serie_contador", F.col(bound).alias(f"by_{bound}")).agg(
            F.min(sought).alias(f"told_{sought}"), F.max(sought).alias("_other")).filter(F.col(f"told_{sought}") == F.col("_other")).drop("_other")

    asked = known.withColumns({"by_end": F.when(F.col("start").isNull(), F.col("end")), "by_start": F.when(F.col("end").isNull(), F.col("start"))})
    found = asked.join(told_by("end", "start"), ["num_serie_contador", "by_end"], "left").join(
        told_by("start", "end"), ["num_serie_contador", "by_start"], "left")

    def source(bound: str) -> Column:
        return F.when(F.col(f"iso_{bound}").isNotNull(), "iso").when(F.col(bound).isNotNull(), "local").when(
            F.col(f"told_{bound}").isNotNull(), "telemetry")

    return found.select("polissa_id", "num_serie_contador", F.coalesce("start", "told_start").alias("data_inici"), F.coalesce("end", "told_end").alias("data_fi"),
                        source("start").alias("start_source"), source("end").alias("end_source"), "consumption", "codi_anomalia")
