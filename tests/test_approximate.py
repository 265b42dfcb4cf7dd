"""Approximate reports against exact brute-force answers on the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventyard.plans import jobs


def test_latency_quantiles_are_observed_values_of_near_rank(spark, small_folder):
    approx = {(r["tenant_id"], r["type"]): r for r in jobs.run_approx_latency_quantiles(spark, small_folder).collect()}
    attempts = jobs._t(spark, small_folder, "attempts")
    events = jobs._t(spark, small_folder, "event_log").select("event_pk", "type")
    groups = (
        attempts.join(events, "event_pk", "left")
        .groupBy("tenant_id", "type")
        .agg(F.sort_array(F.collect_list(F.col("duration_ms").cast("double"))).alias("values"))
        .collect()
    )
    assert len(groups) == len(approx)
    for g in groups:
        values = g["values"]
        n = len(values)
        row = approx[(g["tenant_id"], g["type"])]
        assert row["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[column]]
            assert ranks, f"{column} is not an observed value"
            assert any(abs(r - target) <= slack for r in ranks)


def test_distinct_key_estimates_within_bounds(spark, small_folder):
    approx = {r["tenant_id"]: r for r in jobs.run_approx_ledger_keys_per_tenant(spark, small_folder).collect()}
    ledger = jobs._t(spark, small_folder, "key_ledger").select("tenant_id", "dedupe_key")
    arrivals = jobs._keyed_distinct(spark, small_folder).select("tenant_id", "dedupe_key")

    def exact(df):
        return {r[0]: r[1] for r in df.groupBy("tenant_id").agg(F.countDistinct("dedupe_key")).collect()}

    led, arr, both = exact(ledger), exact(arrivals), exact(ledger.unionByName(arrivals))
    assert set(approx) == set(both)
    for tenant, row in approx.items():
        for got, want in [(row["ledger_keys"], led.get(tenant, 0)), (row["arrival_keys"], arr.get(tenant, 0)),
                          (row["combined_keys"], both[tenant])]:
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
