"""Readers and sinks on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.plans.ingest_jobs import run_consolidate_readings, run_ingest_telemetry, run_recover_billing_periods
from meterlens.sources.readers import parse_timestamp_text, read_billing_raw, read_declared, scan_csv
from meterlens.sources.writers import write_csv


def test_csv_gives_back_the_same_rows(spark, tmp_path):
    rows = [(" padded ", 'say "hi", ok'), ("back\\slash", "two\nlines"), ('"', "a,b"), (None, "x")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "t"))
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(tmp_path / "t"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_ingest_keeps_extra_columns_and_takes_one_id(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/telemetry_readings.parquet").limit(50)
    raw.drop("POLIZA_SUMINISTRO").withColumn("NOTE", F.lit("n")).write.parquet(str(tmp_path / "in"))
    out = run_ingest_telemetry(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert out.columns[-1] == "NOTE" and out.filter("polissa_id is null and NOTE = 'n'").count() == 50


def test_billing_times_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2024-03-31 02:30:00",), ("2024-02-31",), (" 2024-01-05 ",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        found = [r[0] for r in df.select(parse_timestamp_text("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == ["2024-03-31 02:30:00", None, "2024-01-05 00:00:00"]


def test_scanned_csv_sets_damaged_records_aside(spark, tmp_path):
    """Broken on purpose: one record lacks a field, one has too many, one holds a word where a number belongs."""
    (tmp_path / "in.csv").write_text('N,NOTE,EXTRA\n1,"say ""hi"",\nok",x\n2,short\n3," padded ",\n4,a,b,c\nfour,a,b\n5,"",é\n')
    scan_csv(spark, str(tmp_path / "in.csv"), T.StructType().add("NOTE", "string").add("N", "integer")).write.parquet(str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out"))
    assert rows.columns == ["NOTE", "N", "EXTRA", "damaged_record"]
    whole = rows.filter("damaged_record is null").collect()
    assert sorted((r.N, r.NOTE, r.EXTRA) for r in whole) == [(1, 'say "hi",\nok', "x"), (3, " padded ", None), (5, None, "é")]
    assert sorted(r.damaged_record.strip() for r in rows.filter("damaged_record is not null").collect()) == ["2,short", "4,a,b,c", "four,a,b"]
    with pytest.raises(ValueError):
        scan_csv(spark, str(tmp_path / "in.csv"), T.StructType().add("ABSENT", "integer"))


def test_csv_columns_are_read_by_name(spark, tmp_path):
    spark.createDataFrame([('say "hi"\nthere', 2)], "NOTE string, N int").write.options(header=True, escape='"').csv(str(tmp_path / "t.csv"))
    row = read_declared(spark, str(tmp_path / "t.csv"), T.StructType().add("N", "integer").add("NOTE", "string"), "csv").first()
    assert (row.N, row.NOTE) == (2, 'say "hi"\nthere')


def test_recovered_bounds_are_the_same_from_csv(spark, data_root, tmp_path):
    source, telemetry = f"{data_root}/odd/billing_anomalies.parquet", f"{data_root}/odd/telemetry_readings.parquet"
    write_csv(read_billing_raw(spark, source), str(tmp_path / "copy.csv"))
    found = [run_recover_billing_periods(spark, path, telemetry, str(tmp_path / str(i))) for i, path in enumerate([source, str(tmp_path / "copy.csv")])]
    assert sorted(map(str, found[0].collect())) == sorted(map(str, found[1].collect()))
    lost = spark.read.parquet(str(tmp_path / "0/periods_without_bounds.parquet"))
    assert lost.count() == found[0].filter("data_inici is null or data_fi is null").count() > 0


def test_last_delivery_wins(spark, tmp_path):
    """Deliveries made up for the test: a copy, a correction, a correction to no value, and times that telemetry lacks."""
    t = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    raw = [("P", "m", 1.0, t[0]), ("P", "m", 2.0, t[0]), ("P", "m", 1.0, t[0]), ("P", "m", 3.0, t[1]), ("P", "m", None, t[1]), ("P", "m", float("nan"), t[2]),
           ("P", "m", 9.0, dt.datetime(1999, 1, 1))]
    sample = [("P", "m", 7.0, "2024-01-01 00:00:00"), ("P", "m", 7.0, "2024-01-01 04:00:00"), ("P", "m", 8.0, "2024-01-01 04:00:00"), ("P", "m", 8.0, "soon")]
    columns = "POLIZA_SUMINISTRO string, NUMEROSERIECONTADOR string, CONSUMO_REAL double, FECHA_HORA {}, CODI_ANOMALIA {}, DATA_INICI timestamp_ntz"
    spark.createDataFrame([(*r, 0, t[0], t[5]) for r in raw], columns.format("timestamp_ntz", "long") + ", DATA_FI timestamp_ntz").coalesce(1).write.parquet(
        str(tmp_path / "telemetry"))
    spark.createDataFrame([(*r, 2.0, t[0]) for r in sample], columns.format("string", "double")).coalesce(1).write.parquet(str(tmp_path / "sample"))
    rows = run_consolidate_readings(spark, str(tmp_path / "telemetry"), str(tmp_path / "sample"), str(tmp_path / "out")).orderBy("datetime").collect()
    assert [(r.datetime, r.consumption, r.source, r.n_versions, r.codi_anomalia) for r in rows] == [
        (t[0], 2.0, "telemetry", 2, 0), (t[1], None, "telemetry", 2, 0), (t[2], None, "telemetry", 1, 0), (t[4], 8.0, "sample", 2, 2)]
