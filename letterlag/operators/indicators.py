"""Indicators over the cohort, the deliveries and the delay table.

Every figure is one grouped aggregate (partial aggregation before the
shuffle).  Shares divide by a one-row total joined back, medians are exact
(``median`` keeps one counter per distinct value, which is small for whole
days), and rankings that need a global order run over one row per service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.config import DEFAULT_RULES, Rules
from letterlag.functions.dates import WEEKDAY_NAMES, weekday_no
from letterlag.functions.text import percent, round1


# --- shares and counts -------------------------------------------------------

def share_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null ``key`` value and their share of rows with a key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(key, "n", percent("n", "_total").alias("pct"))


def count_by(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


# --- cohort ------------------------------------------------------------------

def letter_kpis(cohort: DataFrame) -> DataFrame:
    """Distinct stay numbers (letters matched by patient share 0 and count
    once), distinct patients, mean validation delay over rows."""
    return cohort.agg(F.count_distinct("stay_no").alias("stays"),
                      F.count_distinct("patient_no").alias("patients"),
                      F.avg("validation_delay").alias("mean_validation_delay"))


def letters_by_specialty(cohort: DataFrame) -> DataFrame:
    return share_by(cohort, "specialty")


def letters_by_month(cohort: DataFrame) -> DataFrame:
    """Rows per discharge month name, years pooled."""
    return count_by(cohort, "month")


# --- deliveries --------------------------------------------------------------

def delivery_kpis(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows, distinct stays, share of successful sends (a missing status
    stays in the denominator)."""
    agg = deliveries.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stay_no").alias("stays"),
        F.count_if(F.col("status") == rules.success_status).alias("_ok"))
    return agg.select("rows", "stays", percent("_ok", "rows").alias("success_pct"))


def stay_coverage(deliveries: DataFrame, cohort: DataFrame) -> DataFrame:
    """100 x distinct gateway stays / distinct cohort stays; can exceed 100."""
    gw = deliveries.agg(F.count_distinct("stay_no").alias("gateway_stays"))
    ehr = cohort.agg(F.count_distinct("stay_no").alias("cohort_stays"))
    return gw.crossJoin(ehr).select("gateway_stays", "cohort_stays",
                                    percent("gateway_stays", "cohort_stays").alias("coverage_pct"))


def deliveries_by_channel(deliveries: DataFrame) -> DataFrame:
    return share_by(deliveries, "channel")


def deliveries_by_status(deliveries: DataFrame) -> DataFrame:
    return share_by(deliveries, "status")


def deliveries_by_role(deliveries: DataFrame) -> DataFrame:
    return count_by(deliveries, "recipient_role")


def channel_by_specialty(deliveries: DataFrame, cohort: DataFrame, distinct: bool = False) -> DataFrame:
    """Deliveries per (specialty, channel), specialty attached from the
    cohort by stay number.

    By default a delivery counts once per matching cohort row, as the
    established report does; with ``distinct`` once per distinct specialty of its
    stay.  Both sides are pre-aggregated per stay before the join, so the
    join moves counts rather than rows and a stay with many rows on both
    sides costs one product, not a fan-out.
    """
    d = (deliveries.where(F.col("channel").isNotNull() & F.col("stay_no").isNotNull())
         .groupBy("stay_no", "channel").agg(F.count(F.lit(1)).alias("_dn")))
    c = cohort.where(F.col("specialty").isNotNull() & F.col("stay_no").isNotNull())
    if distinct:
        c = c.select("stay_no", "specialty").distinct().withColumn("_cn", F.lit(1).cast("long"))
    else:
        c = c.groupBy("stay_no", "specialty").agg(F.count(F.lit(1)).alias("_cn"))
    return (d.join(c, "stay_no").groupBy("specialty", "channel")
            .agg(F.sum(F.col("_dn") * F.col("_cn")).alias("n")))


def approx_stays_per_channel(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stays per channel (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return (deliveries.where(F.col("channel").isNotNull() & F.col("stay_no").isNotNull())
            .groupBy("channel").agg(F.approx_count_distinct("stay_no", rsd).alias("stays")))


# --- delay table -------------------------------------------------------------

def is_weekday(day: str = "validated_on") -> Column:
    return weekday_no(day) < 5


def same_day_rate(delays: DataFrame) -> DataFrame:
    agg = delays.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("validation_delay") == 0).alias("j0"))
    return agg.select("total", "j0", percent("j0", "total").alias("j0_pct"))


def source_share(delays: DataFrame) -> DataFrame:
    return share_by(delays, "source")


def exclude_weekend(delays: DataFrame) -> DataFrame:
    return delays.where(is_weekday())


def filter_min_delay(delays: DataFrame, column: str = "validation_to_send",
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    return delays.where(F.col(column) >= rules.min_delay_days)


def late_letters(delays: DataFrame, threshold: int | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    threshold = rules.late_threshold_days if threshold is None else threshold
    if not 0 <= threshold <= 100:
        raise ValueError("threshold must lie between 0 and 100 days")
    return delays.where(F.col("send_delay") > threshold)


def weekend_counts(delays: DataFrame) -> DataFrame:
    wd = weekday_no("validated_on")
    return delays.agg(F.count_if(wd >= 5).alias("weekend"), F.count_if(wd < 5).alias("weekday"))


def weekday_profile(delays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validations per weekday of weekday rows with a plausible
    validation-to-send delay; seven rows, a day without any has null."""
    rows = filter_min_delay(exclude_weekend(delays), rules=rules)
    counts = rows.groupBy(weekday_no("validated_on").alias("weekday_no")).agg(
        F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    days = delays.sparkSession.range(7).select(
        F.col("id").cast("int").alias("weekday_no"),
        F.element_at(names, F.col("id").cast("int") + 1).alias("weekday_name"))
    return days.join(counts, "weekday_no", "left").select("weekday_no", "weekday_name", "n")


def delay_indicators(delays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count, mean, exact median, min and max of three measures in one pass:
    send delay of all letters, of letters validated on discharge day, and
    validation-to-send delay of weekday validations."""
    j0 = F.col("validation_delay") == 0
    wk = is_weekday() & (F.col("validation_to_send") >= rules.min_delay_days)
    measures = {"send_all": F.col("send_delay"),
                "send_j0": F.when(j0, F.col("send_delay")),
                "validation_to_send": F.when(wk, F.col("validation_to_send"))}
    aggs = []
    for name, m in measures.items():
        aggs += [F.count(m).alias(f"{name}__n"), F.avg(m).alias(f"{name}__mean"),
                 F.median(m).alias(f"{name}__median"), F.min(m).alias(f"{name}__min"),
                 F.max(m).alias(f"{name}__max")]
    wide = delays.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("indicator"),
                        F.col(f"{name}__n").alias("n"),
                        F.col(f"{name}__mean").cast("double").alias("mean"),
                        F.col(f"{name}__median").cast("double").alias("median"),
                        F.col(f"{name}__min").cast("int").alias("min"),
                        F.col(f"{name}__max").cast("int").alias("max")) for name in measures]
    return wide.select(F.inline(F.array(*structs)))


def scorecard_aggregates(delays: DataFrame, keys: list[str], with_j0_delays: bool = True) -> DataFrame:
    """Per group of ``keys`` (non-null specialty): total, j0, share and send
    delay statistics, one decimal, halves to even."""
    j0 = F.col("validation_delay") == 0
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(j0).alias("j0"),
            F.avg("send_delay").alias("_mean"), F.median("send_delay").alias("_median")]
    if with_j0_delays:
        aggs += [F.avg(F.when(j0, F.col("send_delay"))).alias("_mean_j0"),
                 F.median(F.when(j0, F.col("send_delay"))).alias("_median_j0")]
    g = delays.where(F.col("specialty").isNotNull()).groupBy(*keys).agg(*aggs)
    out = [*keys, "total", "j0", percent("j0", "total").alias("j0_pct"),
           round1("_mean").alias("mean_send"), round1("_median").alias("median_send")]
    if with_j0_delays:
        out += [round1("_mean_j0").alias("mean_send_j0"), round1("_median_j0").alias("median_send_j0"),
                (F.col("j0") / F.col("total")).alias("_ratio")]
    return g.select(*out)


def service_scorecard(delays: DataFrame) -> DataFrame:
    """Per service: totals, same-day share, send delays overall and for
    same-day letters, and a rank by unrounded share (then name).

    The ranking window has no partition key, but it sees one row per
    service, a number bounded by the hospital's organisation.
    """
    card = scorecard_aggregates(delays, ["specialty"])
    rank = F.row_number().over(Window.orderBy(F.col("_ratio").desc(), F.col("specialty").asc()))
    return card.withColumn("rank", rank).drop("_ratio")


def scorecard_summary(card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    agg = card.agg(F.count(F.lit(1)).alias("services"),
                   F.avg("j0_pct").alias("mean_j0_pct"),
                   F.count_if(F.col("j0_pct") >= rules.target_pct).alias("at_target"))
    return agg.select("services", "mean_j0_pct", "at_target",
                      percent("at_target", "services").alias("at_target_pct"))


def service_delay_matrix(card: DataFrame) -> DataFrame:
    return card.select("specialty", "mean_send", "mean_send_j0").unpivot(
        ["specialty"], ["mean_send", "mean_send_j0"], "metric", "value").select(
        "metric", "specialty", "value")


def best_worst_service(card: DataFrame) -> DataFrame:
    """The rank-1 service and the last-ranked one (the same with one service)."""
    ends = card.agg(F.min("rank").alias("_best"), F.max("rank").alias("_worst"))
    picked = card.crossJoin(F.broadcast(ends))
    cols = ["specialty", "j0_pct", "total"]
    best = picked.where(F.col("rank") == F.col("_best")).select(F.lit("best").alias("position"), *cols)
    worst = picked.where(F.col("rank") == F.col("_worst")).select(F.lit("worst").alias("position"), *cols)
    return best.unionByName(worst)


def weak_services(card: DataFrame, below: float | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    below = rules.weak_pct if below is None else below
    return (card.where(F.col("j0_pct") < below).orderBy("rank")
            .select("specialty", "rank", "j0_pct", "j0", "total"))


def performance_band(card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    band = (F.when(F.col("j0_pct") >= rules.target_pct, "good")
            .when(F.col("j0_pct") < rules.weak_pct, "poor").otherwise("middling"))
    return card.select("specialty", "j0_pct", band.alias("band"))


def approx_send_delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of send delay per service; each
    value is an actual delay whose rank is within n/accuracy of the exact."""
    q = F.percentile_approx("send_delay", [0.5, 0.9], accuracy)
    return (delays.where(F.col("specialty").isNotNull()).groupBy("specialty")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("specialty", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


# --- histograms --------------------------------------------------------------

def histogram(values: DataFrame, max_bins: dict[str, int]) -> DataFrame:
    """Equal-width bins per measure over rows (measure, value).

    Width is ``ceil((max - min + 1) / max_bins)``, bins start at the minimum;
    one row per non-empty bin.  Extremes come from a grouped aggregate (one
    row per measure) joined back, so no measure is gathered in one task.
    """
    v = values.where(F.col("value").isNotNull())
    bins = F.create_map(*[x for k, n in max_bins.items() for x in (F.lit(k), F.lit(n))])
    stats = (v.groupBy("measure").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
             .withColumn("max_bins", F.element_at(bins, F.col("measure")))
             .withColumn("_width", F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.col("max_bins")).cast("int")))
    b = F.floor((F.col("value") - F.col("_lo")) / F.col("_width")).cast("int")
    return (v.join(F.broadcast(stats.select("measure", "_lo", "_width")), "measure")
            .withColumn("bin_lo", (F.col("_lo") + b * F.col("_width")).cast("int"))
            .withColumn("bin_hi", (F.col("bin_lo") + F.col("_width")).cast("int"))
            .groupBy("measure", "bin_lo", "bin_hi").agg(F.count(F.lit(1)).alias("n")))
