"""Histories of meters and contracts, worked out by hand. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlens.operators import cleaning, histories

READINGS = ("polissa_id string, num_serie_contador string, consumption double, datetime timestamp_ntz, "
            "codi_anomalia bigint, data_inici timestamp_ntz, data_fi timestamp_ntz")
DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def _clean(spark, rows):
    return cleaning.clean_readings(spark.createDataFrame(rows, READINGS))


def _period(start, end, code=0, values=(1.0,), meter="A"):
    return [("P", meter, v, start + i * HOUR, code, start, end) for i, v in enumerate(values)]


def test_an_hour_between_periods_splits_an_episode(spark):
    p = [T0 + 60 * i * DAY for i in range(6)]
    rows = (_period(p[0], p[1], 2) + _period(p[1], p[2], 2) + _period(p[2] + HOUR, p[3], 2) + _period(p[3], p[4], 7) + _period(p[4], p[5], None)
            + _period(p[0], p[1], 0, meter="B") + _period(p[1], p[2], 2, (1.0, 2.0), "B"))
    codes = spark.createDataFrame([(2, "worn", "device")], "code long, description string, family string")
    found = histories.anomaly_episodes(_clean(spark, rows), codes).orderBy("num_serie_contador", "episode_start").collect()
    assert [(r.num_serie_contador, r.episode_start, r.episode_end, r.codi_anomalia, r.family, r.n_periods, r.n_readings, r.is_open) for r in found] == [
        ("A", p[0], p[2], 2, "device", 2, 2, False), ("A", p[2] + HOUR, p[3], 2, "device", 1, 1, False), ("A", p[3], p[4], 7, None, 1, 1, False),
        ("B", p[1], p[2], 2, "device", 1, 2, True)]


def test_leaks_need_adjoining_periods(spark):
    p = [T0 + 60 * i * DAY for i in range(4)]
    flow = (2.0, 1.0, 3.0)
    rows = _period(p[0], p[1], values=flow) + _period(p[1], p[2], values=(*flow, 4.0)) + _period(p[2], p[3], values=(1.0, 0.0, 1.0, None, 1.0))
    rows += _period(p[0], p[1], values=flow, meter="B") + _period(p[2], p[3], values=flow, meter="B")  # a period apart
    found = histories.leak_alerts(_clean(spark, rows), 3).collect()
    assert [tuple(r) for r in found] == [("P", "A", 2, p[0], p[2], 4, 1.0)]


def test_days_are_judged_by_earlier_ones_alone(spark):
    use = [2.0] * 8 + [2.5, None, 2.0]
    rows = [("P", "A", v, T0 + i * DAY + h * HOUR, 0, T0, T0 + 60 * DAY) for i, v in enumerate(use) for h in range(3)]
    found = histories.daily_deviations(_clean(spark, rows)).orderBy("day").collect()
    assert [r.n_days for r in found] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert [r.is_alert for r in found] == [False] * 8 + [True, False]
    assert found[6].usual is None and (found[8].usual, found[8].spread) == (2.0, 0.0)
    again = histories.daily_deviations(_clean(spark, rows[:24])).orderBy("day").collect()
    assert again == found[:8]


def test_missing_hours_are_filled_from_the_same_hour(spark):
    values = {0: 4.0, 1: 6.0, 24: None, 25: -1.0, 27: 8.0, 49: 2.0}
    rows = [("P", "A", v, T0 + h * HOUR + dt.timedelta(minutes=5), 0, T0, T0 + 60 * DAY) for h, v in values.items()]
    found = {int((r.datetime - T0) / HOUR): r for r in histories.fill_missing(_clean(spark, rows + [("P", "B", None, T0, 0, T0, T0 + DAY)])).collect()
             if r.num_serie_contador == "A"}
    assert sorted(found) == list(range(50))
    assert [(found[h].consumption, found[h].source, found[h].gap_hours) for h in (0, 2, 24, 25, 27, 48)] == [
        (4.0, "read", 0), (5.0, "meter", 25), (4.0, "hour", 25), (4.0, "hour", 25), (8.0, "read", 0), (4.0, "hour", 21)]


def test_peers_share_a_use_class(spark):
    rows = [(f" p{i}", v, "domestic ", T0, T0 + 10 * DAY) for i, v in enumerate([10.0, 20.0, 30.0, 40.0, 500.0])]
    rows += [("P4", 500.0, "DOMESTIC", T0, T0 + 10 * DAY), ("P9", 5.0, None, T0, T0 + DAY), ("P8", -1.0, "X", T0, T0 + DAY), ("P7", 1.0, "X", T0, None)]
    billing = spark.createDataFrame(rows, "polissa_id string, consumption double, US string, data_inici timestamp_ntz, data_fi timestamp_ntz")
    found = {r.polissa_id: r for r in histories.peer_outliers(billing).collect()}
    assert sorted(found) == ["P0", "P1", "P2", "P3", "P4", "P9"]
    assert tuple(found["P4"])[1:] == ("DOMESTIC", pytest.approx(50.0), 5, pytest.approx(2.0), pytest.approx(3.0), pytest.approx(4.0), True)
    assert tuple(found["P9"])[1:] == (None, pytest.approx(5.0), 1, 5.0, 5.0, 5.0, False)


def test_worklist_counts_signs(spark):
    rows = [(c, m, 1.0, t, 0, T0, T0 + 60 * DAY) for c, m, t in [
        (" p1 ", "A", T0), (" p1 ", "A", dt.datetime(2090, 1, 1)), ("P2", "B", T0 + DAY), ("P3", "B", dt.datetime(1990, 1, 1)), ("P4", "C", T0), ("P5", "D", T0)]]
    leaks = spark.createDataFrame([("P2", "B", T0), ("P4", "X", T0)], "polissa_id string, num_serie_contador string, first_start timestamp_ntz")
    episodes = spark.createDataFrame([("B", T0 + DAY, 32768, True), ("C", T0, 32768, False), ("D", T0, 5, True)],
                                     "num_serie_contador string, episode_start timestamp_ntz, codi_anomalia long, is_open boolean")
    peers = spark.createDataFrame([("P1", True), ("P4", False)], "polissa_id string, is_high boolean")
    found = histories.inspection_worklist(_clean(spark, rows), leaks, episodes, peers).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("P2", "B", T0, T0 + DAY, False, 2, T0 + DAY, 1), (" p1 ", "A", None, None, True, 1, T0, 2),
                                         ("P3", "B", None, T0 + DAY, False, 1, None, 3)]
