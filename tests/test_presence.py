"""Intervals from bitmaps of months, against runs of months counted one by one."""

import random

from regspan.operators.intervals import backfill
from regspan.operators.presence import combine, interval_bits, runs_of_months
from regspan.sources.catalog import Calendar


def expected(held, months):
    out = []
    for pair, at in held.items():
        for i in sorted(at):
            if i - 1 not in at:
                end = next(j for j in range(i, len(months) + 1) if j + 1 not in at)
                out.append((*pair, months[i], None if end == len(months) - 1 else months[end]))
    return sorted(out, key=str)


def test_intervals_are_runs_of_bits(spark):
    every = [f"20{y}-{m:02d}" for y in range(10, 22) for m in range(1, 13) if m != 7]
    draw = random.Random(3)
    for months in (every, every[:63], every[:62], every[:1]):
        held = {(f"{i:014d}", f"{i % 3:07d}"): {k for k in range(len(months)) if draw.random() < i / 30} for i in range(31)}
        rows = [(months[k], *pair) for pair, at in held.items() for k in at]
        rows += [("1999-01", "0" * 14, "9" * 7)] + rows[:5]  # not a loaded month, and repeated rows
        cal = Calendar(tuple(months))
        got = backfill(spark, spark.createDataFrame(rows, "month string, cnpj string, cnae string"), cal)
        assert sorted(map(tuple, got.collect()), key=str) == expected(held, months)
        again = runs_of_months(combine(interval_bits(spark, got, cal), cal), cal)
        assert sorted(map(tuple, again.collect()), key=str) == expected(held, months)
