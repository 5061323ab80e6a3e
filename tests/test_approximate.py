"""Approximate reports against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from letterlag.plans import jobs


def test_stays_per_channel_within_five_percent(spark, sf_mid):
    approx = {r.channel: r.stays for r in jobs.approx_stays_per_channel(spark, sf_mid).collect()}
    d = spark.read.parquet(f"{sf_mid}/deliveries.parquet")
    exact = {r.channel: r.n for r in d.where(F.col("channel").isNotNull() & F.col("stay_no").isNotNull())
             .groupBy("channel").agg(F.count_distinct("stay_no").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for channel, n in exact.items():
        assert abs(approx[channel] - n) <= 0.05 * n, (channel, approx[channel], n)


def test_send_delay_quantiles_within_rank_tolerance(spark, sf_mid):
    quantiles = {r.specialty: r for r in jobs.approx_send_delay_quantiles(spark, sf_mid).collect()}
    delays = jobs.letter_delays(spark, sf_mid).where(F.col("specialty").isNotNull())
    values = {}
    for r in delays.select("specialty", "send_delay").collect():
        values.setdefault(r.specialty, []).append(r.send_delay)
    assert quantiles.keys() == values.keys()
    for specialty, vals in values.items():
        vals.sort()
        n = len(vals)
        row = quantiles[specialty]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (specialty, q, got)
