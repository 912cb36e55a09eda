"""What becomes of meters and contracts over time: anomaly episodes, leak signs, health, and comparison with peers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import CODE_FAULTY_METER
from meterlens.functions.ordering import exact_quantiles, running_sums
from meterlens.operators.periods import PERIOD_KEY
from meterlens.operators.series import conflicting_repeats, late_arrivals, reading_gaps, valid_years


def anomaly_episodes(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Consecutive billing periods of a meter under one anomaly code, joined into episodes.

    A period goes by its readings' most frequent code (the smallest of equals). An
    episode goes on only if the next period begins exactly where the last one ended. It is open if the meter's
    last period belongs to it. Codes that ``codes`` does not list have no description.
    """
    periods = clean.groupBy(*PERIOD_KEY).agg(F.mode("codi_anomalia", True).alias("codi_anomalia"), F.count(F.lit(1)).alias("_readings"))
    order = Window.partitionBy("num_serie_contador").orderBy("data_inici", "data_fi")
    goes_on = (F.lag("codi_anomalia").over(order) == F.col("codi_anomalia")) & (F.lag("data_fi").over(order) == F.col("data_inici"))
    marked = periods.select("*", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1).alias("_new"),
                            F.lead("data_inici").over(order).isNull().alias("_last"))
    episodes = marked.withColumn("_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).filter(
        F.col("codi_anomalia") != 0).groupBy("num_serie_contador", "_episode", "codi_anomalia").agg(
        F.min("data_inici").alias("episode_start"), F.max_by("data_fi", F.struct("data_inici", "data_fi")).alias("episode_end"),
        F.count(F.lit(1)).alias("n_periods"), F.sum("_readings").alias("n_readings"), F.bool_or("_last").alias("is_open"))
    named = codes.select(F.col("code").alias("codi_anomalia"), "description", "family")
    return episodes.join(named, "codi_anomalia", "left").select(
        "num_serie_contador", "episode_start", "episode_end", "codi_anomalia", "description", "family", "n_periods", "n_readings", "is_open")


def leak_alerts(clean: DataFrame, min_length: int = 24) -> DataFrame:
    """Meters of a contract whose readings never fell to zero for ``min_length`` readings in each of two adjoining billing periods.

    Runs end at a zero, negative or missing reading and at the period's end, not at a gap in time.
    """
    key = ["polissa_id", *PERIOD_KEY]
    x = F.col("consumption")
    inside = clean.filter((F.col("datetime") >= F.col("data_inici")) & (F.col("datetime") < F.col("data_fi")))
    order = Window.partitionBy(*key).orderBy("datetime", x.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    breaks = F.count_if(~F.coalesce(x > 0, F.lit(False))).over(order)
    runs = (inside.select(*key, "datetime", "consumption").repartition("num_serie_contador").withColumn("_run", breaks).filter(x > 0)
            .groupBy(*key, "_run").agg(F.count(F.lit(1)).alias("_length"), F.min(x).alias("_least")).filter(F.col("_length") >= min_length))
    periods = runs.groupBy(*key).agg(F.max("_length").alias("_length"), F.min("_least").alias("_least"))
    # A neighbouring period is found by the bound it shares, since periods of a meter may overlap.
    meter = ["polissa_id", "num_serie_contador"]
    bound = F.explode(F.array(F.struct(F.col("data_inici").alias("at"), F.lit(True).alias("starts")), F.struct(F.col("data_fi").alias("at"), F.lit(False).alias("starts"))))
    meeting = Window.partitionBy(*meter, "_b.at")
    met = periods.withColumn("_b", bound).withColumn("_meets", F.bool_or(F.col("_b.starts")).over(meeting) & F.bool_or(~F.col("_b.starts")).over(meeting))
    counting = met.groupBy(*key).agg(F.bool_or("_meets").alias("_meets"), F.first("_length").alias("_length"), F.first("_least").alias("_least")).filter("_meets")
    return counting.groupBy(*meter).agg(
        F.count(F.lit(1)).alias("n_periods"), F.min("data_inici").alias("first_start"), F.max("data_fi").alias("last_end"),
        F.max("_length").alias("longest_run"), F.min("_least").alias("min_flow"))


def meter_health(raw_in_file_order: DataFrame, clean: DataFrame, as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """One row per meter: outages, late deliveries, conflicting repeats and clock errors, ranked by their share of its hours."""
    meter = "num_serie_contador"
    time = F.col("FECHA_HORA")
    wrong = (time < F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz")) | (time > F.lit(as_of).cast("timestamp_ntz"))
    counts = [raw_in_file_order.groupBy(F.col("NUMEROSERIECONTADOR").alias(meter)).agg(F.count_if(wrong).alias("n_clock_errors")),
              clean.select(meter, "datetime").distinct().groupBy(meter).agg(F.count("datetime").alias("n_hours")),
              reading_gaps(clean).groupBy(meter).agg(F.sum("missing_hours").alias("missing_hours")),
              late_arrivals(raw_in_file_order, as_of=as_of).select(meter, "n_late"),
              conflicting_repeats(clean).groupBy(meter).agg(F.count(F.lit(1)).alias("n_conflicts"))]
    joined = counts[0]
    for other in counts[1:]:
        joined = joined.join(other, meter, "left")
    names = ["n_hours", "missing_hours", "n_late", "n_conflicts", "n_clock_errors"]
    filled = joined.select(meter, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
    faults = sum((F.col(n) for n in names[2:]), F.col("missing_hours"))
    scored = filled.withColumn("severity", faults / (F.col("n_hours") + F.col("missing_hours")))
    ordered = scored.withColumns({"_order": F.struct(-F.col("severity"), F.col(meter)), "_ahead": F.lit(1)})
    ranked = running_sums(ordered, "_order", ["_ahead"], suffix="")
    return ranked.select(meter, *names, "severity", (F.col("_ahead") + 1).cast("int").alias("rank"))


def daily_deviations(clean: DataFrame, days: int = 28, least_days: int = 7) -> DataFrame:
    """Each meter's mean use of a day against its own preceding ``days`` calendar days, raising an alert if it is far off.

    A day's use is the mean over its reading times, so missing hours don't lower it. Nothing is
    judged before ``least_days`` earlier days have a value. A meter whose use never varied alerts at any change.
    """
    meter = "num_serie_contador"
    values = valid_years(clean).select(meter, "datetime", "consumption").repartition(meter).groupBy(meter, "datetime").agg(F.avg("consumption").alias("x"))
    use = values.filter(F.col("x").isNotNull()).groupBy(meter, F.to_date("datetime").alias("day")).agg(F.avg("x").alias("mean_use"))
    before = Window.partitionBy(meter).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    x = F.col("mean_use")
    known = use.select("*", F.count(x).over(before).alias("n_days"), F.avg(x).over(before).alias("_mean"), F.stddev_samp(x).over(before).alias("_std"),
                       F.min(x).over(before).alias("_min"), F.max(x).over(before).alias("_max"))
    enough, steady = F.col("n_days") >= least_days, F.col("_min") == F.col("_max")
    judged = known.select(meter, "day", "mean_use", "n_days", F.when(enough, F.when(steady, F.col("_min")).otherwise(F.col("_mean"))).alias("usual"),
                          F.when(enough, F.when(steady, 0.0).otherwise(F.col("_std"))).alias("spread"))
    return judged.withColumn("is_alert", F.coalesce(F.abs(x - F.col("usual")) > 5 * F.col("spread") + 0.00001, F.lit(False)))


def fill_missing(clean: DataFrame) -> DataFrame:
    """An unbroken hourly series per meter, with missing and negative readings replaced by the meter's usual use.

    A missing hour takes the median of the meter's readings at that hour of the day ('hour'), else of all its readings
    ('meter'), else stays NULL. ``gap_hours`` is the length of the gap that it lies in, 0 for an hour that was
    read. Readings are dealt out by meter once; every step works on that partitioning.
    """
    meter = "num_serie_contador"
    hour = F.expr("datetime - make_dt_interval(0, 0, minute(datetime), extract(SECOND FROM datetime))")
    read = valid_years(clean).select(meter, hour.alias("hour"), F.when(F.col("consumption") >= 0, F.col("consumption")).alias("x")).repartition(meter)
    hours = read.groupBy(meter, "hour").agg(F.avg("x").alias("x"))
    by_time = Window.partitionBy(meter).orderBy("hour")
    step = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.lead("hour").over(by_time) - step, F.col("hour"))
    series = hours.withColumn("_last", last).select(meter, "hour", "x", F.explode(F.sequence("hour", "_last", step)).alias("datetime")).select(
        meter, "datetime", F.when(F.col("datetime") == F.col("hour"), F.col("x")).alias("x"))
    usual = series.select("*", F.median("x").over(Window.partitionBy(meter, F.hour("datetime"))).alias("_hour"),
                          F.median("x").over(Window.partitionBy(meter)).alias("_meter"),
                          F.count("x").over(Window.partitionBy(meter).orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)).alias("_gap"))
    missing = F.count_if(F.col("x").isNull()).over(Window.partitionBy(meter, "_gap"))
    source = F.when(F.col("x").isNotNull(), "read").when(F.col("_hour").isNotNull(), "hour").when(F.col("_meter").isNotNull(), "meter")
    return usual.select(meter, "datetime", F.coalesce("x", "_hour", "_meter").alias("consumption"), source.alias("source"),
                        F.when(F.col("x").isNull(), missing).otherwise(0).alias("gap_hours"))


def peer_outliers(billing: DataFrame) -> DataFrame:
    """Contracts billed far more per day than the usual of their use class.

    Contract ids and classes are compared without regard to case and outer spaces, and rows that are
    then identical count once. ``daily_volume`` spreads the volume of all periods with known bounds over their days,
    so that long and short periods weigh by their length. ``is_high`` marks contracts more than one
    and a half quartile ranges above the third quartile of their class; contracts without a class are one another's peers.
    """
    rows = billing.withColumns({c: F.upper(F.trim(c)) for c in ("polissa_id", "US")}).distinct()
    days = F.timestamp_diff("SECOND", F.col("data_inici"), F.col("data_fi")) / 86400.0
    usable = F.coalesce((F.col("data_fi") > F.col("data_inici")) & (F.col("consumption") >= 0), F.lit(False))
    contracts = rows.groupBy("polissa_id").agg(
        F.mode("US", True).alias("use_class"), (F.sum(F.when(usable, F.col("consumption"))) / F.sum(F.when(usable, days))).alias("daily_volume")
    ).filter(F.col("daily_volume").isNotNull()).withColumn("_peers", F.concat(F.lit("="), F.coalesce("use_class", F.lit("")), F.col("use_class").isNull().cast("string")))
    quartiles = exact_quantiles(contracts.select("_peers", "daily_volume"), "daily_volume", [0.25, 0.5, 0.75], by=["_peers"])
    usual = quartiles.groupBy("_peers").agg(*[F.max(F.when(F.col("q") == q, F.col("daily_volume"))).alias(n) for q, n in (
        (0.25, "peer_q1"), (0.5, "peer_median"), (0.75, "peer_q3"))])
    sizes = contracts.groupBy("_peers").agg(F.count(F.lit(1)).alias("n_peers"))
    high = F.col("daily_volume") > F.col("peer_q3") + 1.5 * (F.col("peer_q3") - F.col("peer_q1"))
    return contracts.join(sizes.join(usual, "_peers"), "_peers").select(
        "polissa_id", "use_class", "daily_volume", "n_peers", "peer_q1", "peer_median", "peer_q3", high.alias("is_high"))


def inspection_worklist(clean: DataFrame, leaks: DataFrame, episodes: DataFrame, peers: DataFrame) -> DataFrame:
    """Meters worth a visit, those with most signs of trouble and the latest readings first.

    The signs are unbroken flow (``leak_alerts``), a meter fault that is still open (``anomaly_episodes``), under whichever
    contract it was read, and a contract billed far above its peers (``peer_outliers``, which gives ids trimmed and in upper case).
    ``last_reading`` leaves out readings dated outside the years 2000 to 2030.
    """
    pair = ["polissa_id", "num_serie_contador"]
    seen = clean.groupBy(*pair).agg(F.max(F.when(F.year("datetime").between(2000, 2030), F.col("datetime"))).alias("last_reading"))
    faults = episodes.filter(F.col("is_open") & (F.col("codi_anomalia") == CODE_FAULTY_METER)).select(
        "num_serie_contador", F.col("episode_start").alias("fault_since"))
    high = peers.filter("is_high").select(F.col("polissa_id").alias("_contract"), F.lit(True).alias("is_high_use"))
    joined = (seen.join(leaks.select(*pair, F.col("first_start").alias("leak_since")), pair, "left").join(faults, "num_serie_contador", "left")
              .join(high, F.upper(F.trim("polissa_id")) == F.col("_contract"), "left").withColumn("is_high_use", F.coalesce("is_high_use", F.lit(False))))
    signs = F.col("leak_since").isNotNull().cast("int") + F.col("fault_since").isNotNull().cast("int") + F.col("is_high_use").cast("int")
    listed = joined.withColumn("n_signs", signs).filter("n_signs > 0")
    age = F.timestamp_diff("MICROSECOND", F.col("last_reading"), F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz"))
    order = F.struct(-F.col("n_signs"), F.coalesce(age, F.lit(2**62)), *pair)
    ranked = running_sums(listed.withColumns({"_order": order, "_ahead": F.lit(1)}), "_order", ["_ahead"], suffix="")
    return ranked.select(*pair, "leak_since", "fault_since", "is_high_use", "n_signs", "last_reading", (F.col("_ahead") + 1).cast("int").alias("rank"))
