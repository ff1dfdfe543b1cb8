"""Estimates within their bounds, and the replay of load requests."""

import os

from pyspark.sql import functions as F

from regspan.plans import jobs


def test_estimates_within_bounds(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = {(r["month"], r["cnae"]): r["ids"] for r in jobs.code_prevalence_by_month(spark, path).collect()}
    est = {(r["month"], r["cnae"]): r["ids_est"] for r in jobs.approx_ids_per_code_month(spark, path).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    counts = {r["month"]: r for r in jobs.snapshot_counts(spark, path).collect()}
    for r in jobs.approx_pair_counts_by_month(spark, path).collect():
        c = counts[r["month"]]
        assert abs(r["pairs_est"] - c["pairs"]) <= 0.03 * c["pairs"]
        assert abs(r["ids_est"] - c["ids"]) <= 0.03 * c["ids"]

    n = jobs.codes_per_id_month(spark, path)
    for q in jobs.approx_codes_per_id_quantiles(spark, path).collect():
        xs = sorted(r["n_codes"] for r in n.where(F.col("month") == q["month"]).collect())
        for val, p in ((q["p50"], 0.5), (q["p90"], 0.9), (q["p99"], 0.99)):
            lo = sum(x < val for x in xs)
            hi = sum(x <= val for x in xs)
            # Some position holding this value lies within 1% of N of q*N.
            assert lo - 0.01 * len(xs) <= p * len(xs) <= hi + 0.01 * len(xs)


def test_load_request_replay(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    got = {r["request_seq"]: (r["status"], r["last_applied"])
           for r in jobs.load_request_replay(spark, path).collect()}
    refused = {110, 150, 190, 210, 240, 320}
    assert {k for k, v in got.items() if v[0] == "refused"} == refused
    assert got[70] == ("noop", "2022-12")
    assert got[220] == ("applied", "2023-12")  # 2023-12 follows 2023-10: 2023-11 has no dump
    assert got[300][0] == "built" and got[310][0] == "built"
    assert got[290] == ("applied", "2024-06")
