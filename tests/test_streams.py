"""Streams stopped and started again between deliveries give the batch result. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from meterlens.operators import cleaning, series
from meterlens.streaming import telemetry

RAW = ("POLIZA_SUMINISTRO string, NUMEROSERIECONTADOR string, CONSUMO_REAL double, FECHA_HORA timestamp_ntz, CODI_ANOMALIA long, "
       "DATA_INICI timestamp_ntz, DATA_FI timestamp_ntz")
START, END = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def deliveries() -> list[list[tuple]]:
    """Three files: later ones repeat rows, correct values and bring readings of earlier months."""
    rng = random.Random(9)
    rows = [("P", f"m{m}", rng.choice([None, 0.0, 0.0, 2.0, float("nan")]) if m else 0.0, START + dt.timedelta(hours=h), 0, START, END)
            for m in range(4) for h in range(0, 1600, 7)]
    rng.shuffle(rows)
    third = len(rows) // 3
    first, second, last = rows[:third], rows[third:2 * third], rows[2 * third:]
    corrected = [(*r[:2], 5.0, *r[3:]) for r in first[:20]]
    return [first + first[:10], second + first[10:30] + corrected, last + second[:25] + corrected[:5]]


@pytest.fixture
def run_in_turns(spark, deliveries, tmp_path):
    """Start a stream anew after each delivery; returns the cleaned readings of them all."""
    def run(start) -> None:
        for number, rows in enumerate(deliveries):
            spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
            start(str(tmp_path / "in"), number)
        return cleaning.clean_readings(telemetry.readings_from_raw(spark.read.parquet(str(tmp_path / "in"))))
    return run


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_distinct_readings(spark, run_in_turns, tmp_path):
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    clean = run_in_turns(lambda source, _: telemetry.ingest_distinct(spark, source, out, progress))
    found = telemetry.read_distinct(spark, out)
    assert _rows(found) == _rows(clean.select(found.columns))


def test_daily_totals_have_one_row_for_each_key(spark, run_in_turns, tmp_path):
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    clean = run_in_turns(lambda source, _: telemetry.daily_totals(spark, source, out, progress))
    clean.createOrReplaceTempView("clean_rows")
    assert _rows(telemetry.current_daily_totals(spark, out)) == _rows(
        spark.sql("SELECT num_serie_contador, date(datetime), count(*), sum(consumption) FROM clean_rows GROUP BY ALL"))


def test_zero_streaks_are_revised(spark, run_in_turns, tmp_path):
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    clean = run_in_turns(lambda source, _: telemetry.zero_streak_alerts(spark, source, out, progress, 5))
    assert _rows(telemetry.current_alerts(spark, out)) == _rows(series.zero_streaks(clean, 5))


def test_reconciliation_is_revised(spark, run_in_turns, tmp_path):
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    columns = "num_serie_contador string, data_inici timestamp_ntz, data_fi timestamp_ntz, consumption double"
    periods = [("m0", START, END, 7.0), ("m0", START, END, 9.0), ("m1", START, dt.datetime(2024, 2, 3, 5), None), ("m2", END, START, 1.0),
               ("gone", START, END, 3.0), ("m3", None, END, 4.0)]
    late = ("m3", dt.datetime(2024, 1, 31), END, 8.0)  # billed after the second delivery
    n_keys = []

    def start(source: str, number: int) -> None:
        billing = spark.createDataFrame(periods + [late] * (number == 2), columns)
        telemetry.billing_reconciliation(spark, source, billing, out, progress)
        n_keys.append(telemetry.current_reconciliation(spark, out).count())

    clean = run_in_turns(start)
    assert n_keys == [4, 4, 5]
    expected = series.reconcile_billing(spark.createDataFrame([*periods, late], columns), clean)
    assert _rows(telemetry.current_reconciliation(spark, out)) == _rows(expected)
