"""Raw export schemas and the canonical column names."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export column names (upper case) and the canonical names jobs use.
RENAME_MAP = {
    "POLIZA_SUMINISTRO": "polissa_id",
    "NUMEROSERIECONTADOR": "num_serie_contador",
    "CONSUMO_REAL": "consumption",
    "FECHA_HORA": "datetime",
    "CODI_ANOMALIA": "codi_anomalia",
    "DATA_INICI": "data_inici",
    "DATA_FI": "data_fi",
    "DATETIME": "datetime",
    "DATE": "date",
    "YEAR": "year",
}

READING_COLUMNS = ["polissa_id", "num_serie_contador", "consumption", "datetime",
                   "codi_anomalia", "data_inici", "data_fi"]

FLAG_COLUMNS = ["flag_negative_consumption", "flag_zero_consumption", "flag_anom_32768", "flag_anom_163840"]

CLEAN_COLUMNS = READING_COLUMNS + FLAG_COLUMNS

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("POLIZA_SUMINISTRO", T.StringType()),
    T.StructField("NUMEROSERIECONTADOR", T.StringType()),
    T.StructField("CONSUMO_REAL", T.DoubleType()),
    T.StructField("FECHA_HORA", T.TimestampNTZType()),
    T.StructField("CODI_ANOMALIA", T.LongType()),
    T.StructField("DATA_INICI", T.TimestampNTZType()),
    T.StructField("DATA_FI", T.TimestampNTZType()),
])

SAMPLE_SCHEMA = T.StructType([
    T.StructField("POLIZA_SUMINISTRO", T.StringType()),
    T.StructField("NUMEROSERIECONTADOR", T.StringType()),
    T.StructField("CONSUMO_REAL", T.DoubleType()),
    T.StructField("FECHA_HORA", T.StringType()),
    T.StructField("CODI_ANOMALIA", T.DoubleType()),
    T.StructField("DATA_INICI", T.TimestampNTZType()),
])

BILLING_TEXT_COLUMNS = ["POLIZA_SUMINISTRO", "NUMEROSERIECONTADOR", "DATA_INICI", "DATA_FI", "DATE",
                        "CONSUMO_REAL", "CODI_ANOMALIA", "US", "MUNICIPI", "MARCA_COMPTADOR", "OBSERVACIONS"]

BILLING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BILLING_TEXT_COLUMNS])

BILLING_COLUMNS = ["polissa_id", "num_serie_contador", "data_inici", "data_fi", "date", "consumption",
                   "codi_anomalia", "US", "MUNICIPI", "MARCA_COMPTADOR", "OBSERVACIONS", "year"]

CODES_SCHEMA = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("family", T.StringType()),
])

TABLES = {
    "telemetry_readings": TELEMETRY_SCHEMA,
    "sample_readings": SAMPLE_SCHEMA,
    "billing_anomalies": BILLING_SCHEMA,
    "anomaly_codes": CODES_SCHEMA,
}
