"""Readers: declared schemas, canonical names, typed parsing of text exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.columns import nan_to_null
from meterlens.sources.schema import (
    BILLING_COLUMNS, BILLING_SCHEMA, CODES_SCHEMA, RENAME_MAP, SAMPLE_SCHEMA, TELEMETRY_SCHEMA,
)

# How CSV deliveries are quoted: inner quotes are doubled, and quoted texts may hold line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}

REQUIRED_READING_COLUMNS = ("datetime", "consumption")
ID_COLUMNS = ("polissa_id", "num_serie_contador")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def canonical_name(raw: str) -> str:
    key = raw.strip().upper()
    return RENAME_MAP.get(key, raw)


def canonicalize(df: DataFrame) -> DataFrame:
    """Rename columns by their trimmed, upper-cased name; unknown names stay."""
    mapping = {c: canonical_name(c) for c in df.columns if canonical_name(c) != c}
    return df.withColumnsRenamed(mapping) if mapping else df


def require_reading_columns(columns: Iterable[str]) -> None:
    """Fail before any job starts if time, value or both ids are absent."""
    names = {canonical_name(c) for c in columns}
    missing = [c for c in REQUIRED_READING_COLUMNS if c not in names]
    if not any(c in names for c in ID_COLUMNS):
        missing.append(" or ".join(ID_COLUMNS))
    if missing:
        raise ValueError(f"readings input lacks required columns: {', '.join(missing)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  optional: Iterable[str] = ()) -> DataFrame:
    """Read with a declared schema (no inference), matching names case-insensitively.

    The file's own column names are checked first, so a missing declared
    column fails here instead of silently reading as NULL; only ``optional``
    ones may be absent. Columns that are not declared follow the declared ones
    with their own types.
    """
    options = CSV_OPTIONS if fmt == "csv" else {}
    own = spark.read.format(fmt).options(**options).load(path).schema
    by_key = {f.name.strip().upper(): f.name for f in own}
    filled = [f for f in schema.fields if f.name in optional and f.name.strip().upper() not in by_key]
    absent = [f.name for f in schema.fields if f not in filled and f.name.strip().upper() not in by_key]
    if absent:
        raise ValueError(f"{path} lacks declared columns: {', '.join(absent)}")
    types = {by_key[f.name.strip().upper()]: f.dataType for f in schema.fields if f not in filled}
    file_schema = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in own])  # CSV columns go by position
    df = spark.read.format(fmt).options(**options).schema(file_schema).load(path)
    return df.select(*types, *[c for c in df.columns if c not in types]).withColumns({f.name: F.lit(None).cast(f.dataType) for f in filled})


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a CSV delivery with a header under declared types; damaged records come with their text in ``damaged_record``.

    Quoted texts keep their quotes, commas and line breaks. A record with too few or too many
    fields, or with a value that its type can't hold, is damaged; ``damaged_record`` is NULL for all others.
    An empty text is NULL. Files are read in parallel, each whole, since only its beginning
    tells which line breaks are quoted. Write the table before asking for damaged records alone: Spark
    finds them only while it parses all columns.
    """
    declared = {f.name: f.dataType for f in schema}
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if absent := [name for name in declared if name not in names]:
        raise ValueError(f"{path} lacks declared columns: {', '.join(absent)}")
    fields = [T.StructField(name, declared.get(name, T.StringType())) for name in names]
    rows = spark.read.options(**CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="damaged_record").schema(
        T.StructType([*fields, T.StructField("damaged_record", T.StringType())])).csv(path)
    texts = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in fields if f.dataType == T.StringType()}
    return rows.withColumns(texts).select(*declared, *[n for n in names if n not in declared], "damaged_record")


def read_telemetry_raw(spark: SparkSession, path: str) -> DataFrame:
    """The hourly telemetry export under its declared raw schema; one of the two id columns may be absent."""
    require_reading_columns(spark.read.parquet(path).columns)
    ids = [f.name for f in TELEMETRY_SCHEMA.fields if canonical_name(f.name) in ID_COLUMNS]
    return read_declared(spark, path, TELEMETRY_SCHEMA, optional=ids)


def readings_from_raw(raw: DataFrame) -> DataFrame:
    """Canonical readings ("R"): renamed, NaN consumption as NULL, rows untouched."""
    require_reading_columns(raw.columns)
    df = canonicalize(raw)
    return df.withColumn("consumption", nan_to_null("consumption"))


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return readings_from_raw(read_telemetry_raw(spark, path))


def read_sample_raw(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SAMPLE_SCHEMA)


def read_billing_raw(spark: SparkSession, path: str) -> DataFrame:
    """The billing-anomaly text extract, as Parquet or, if the path ends in .csv, as CSV with a header: every column is text."""
    return read_declared(spark, path, BILLING_SCHEMA, "csv" if path.rstrip("/").endswith(".csv") else "parquet")


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CODES_SCHEMA)


_LOCAL_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^-?[0-9]+$"


def parse_timestamp_text(c) -> F.Column:
    """Trimmed 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a real time, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(_TS_TEXT), t.try_cast("timestamp_ntz"))


def parse_local_date(c) -> F.Column:
    """Trimmed 'DD/MM/YYYY' naming a real date, at midnight, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    iso = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    return F.when(t.rlike(_LOCAL_DATE), iso.try_cast("timestamp_ntz"))


def parse_decimal_text(c) -> F.Column:
    """Trimmed text with a decimal point and optional minus sign, else NULL."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(_DECIMAL_TEXT), F.expr(f"try_cast(trim(`{c}`) AS DOUBLE)"))


def parse_integer_text(c) -> F.Column:
    """Trimmed integer text, else NULL ('NaN' included)."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(_INTEGER_TEXT), F.expr(f"try_cast(trim(`{c}`) AS BIGINT)"))


PARSED_BILLING_COLUMNS = ("data_inici", "data_fi", "date", "consumption", "codi_anomalia")


def parse_billing(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed billing rows: renamed, dates and numbers parsed, ids and columns named in ``keep`` untouched.

    Adds one boolean ``_bad_<col>`` per parsed column marking non-NULL text
    that failed to parse; ``billing_parse_failures`` sums them and
    ``drop_parse_marks`` removes them.
    """
    df = canonicalize(raw)
    date_ts = parse_timestamp_text("date")
    typed = df.select(
        "*",
        parse_timestamp_text("data_inici").alias("_p_data_inici"),
        parse_timestamp_text("data_fi").alias("_p_data_fi"),
        date_ts.cast("date").alias("_p_date"),
        parse_decimal_text("consumption").alias("_p_consumption"),
        parse_integer_text("codi_anomalia").alias("_p_codi_anomalia"),
    )
    marks = [(F.col(c).isNotNull() & F.col(f"_p_{c}").isNull()).alias(f"_bad_{c}")
             for c in PARSED_BILLING_COLUMNS]
    out = typed.select(
        "polissa_id", "num_serie_contador",
        F.col("_p_data_inici").alias("data_inici"), F.col("_p_data_fi").alias("data_fi"),
        F.col("_p_date").alias("date"), F.col("_p_consumption").alias("consumption"),
        F.col("_p_codi_anomalia").alias("codi_anomalia"),
        "US", "MUNICIPI", "MARCA_COMPTADOR", "OBSERVACIONS",
        F.year("_p_date").alias("year"),
        *keep, *marks,
    )
    return out


def drop_parse_marks(df: DataFrame) -> DataFrame:
    return df.select(*BILLING_COLUMNS)


def billing_parse_failures(parsed: DataFrame) -> DataFrame:
    """One row per parsed column: how many non-NULL texts became NULL."""
    counts = parsed.agg(*[F.count_if(F.col(f"_bad_{c}")).alias(c) for c in PARSED_BILLING_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in PARSED_BILLING_COLUMNS)
    return counts.selectExpr(f"stack({len(PARSED_BILLING_COLUMNS)}, {stack}) AS (column, n_failed)")


def read_billing(spark: SparkSession, path: str) -> DataFrame:
    """Typed billing rows (without the parse marks)."""
    return drop_parse_marks(parse_billing(read_billing_raw(spark, path)))
