"""Properties of intervals, changes and as-of answers on random presence patterns."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regspan.operators import intervals as iv
from regspan.operators import lookup as lk
from regspan.operators import snapshots as sn
from regspan.sources.catalog import Calendar

# Loaded months with a gap: 2021-04 has no dump.
MONTHS = ("2021-01", "2021-02", "2021-03", "2021-05", "2021-06")
PAIRS = [("11111111000111", "1111111"), ("11111111000111", "2222222"), ("22222222000122", "3333333")]

presence = st.lists(st.lists(st.booleans(), min_size=len(MONTHS), max_size=len(MONTHS)),
                    min_size=len(PAIRS), max_size=len(PAIRS))


def brute_intervals(grid):
    out = []
    for (cnpj, cnae), row in zip(PAIRS, grid):
        start = None
        for i, held in enumerate(row):
            if held and start is None:
                start = i
            if start is not None and (not held or i == len(MONTHS) - 1):
                end = i if held else i - 1
                to = None if (held and i == len(MONTHS) - 1) else MONTHS[end]
                out.append((cnpj, cnae, MONTHS[start], to))
                start = None
    return sorted(out)


def snapshots(spark, grid):
    rows = [(m, c, a) for (c, a), row in zip(PAIRS, grid) for m, held in zip(MONTHS, row) if held]
    return spark.createDataFrame(rows, "month string, cnpj string, cnae string")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(grid=presence)
def test_backfill_changes_and_as_of(spark, grid):
    cal = Calendar(MONTHS)
    snaps = snapshots(spark, grid)
    ivs = iv.backfill(spark, snaps, cal)
    got = sorted(tuple(r) for r in ivs.collect())
    assert got == brute_intervals(grid)

    changes = sorted(tuple(r) for r in sn.month_diff(spark, snaps, cal).collect())
    want = []
    for (c, a), row in zip(PAIRS, grid):
        for i in range(1, len(MONTHS)):
            before, now = row[i - 1], row[i]
            if before or now:
                kind = "carried" if before and now else ("added" if now else "removed")
                want.append((MONTHS[i], MONTHS[i - 1], c, a, kind))
    assert changes == sorted(want)

    keys = spark.createDataFrame([(p[0],) for p in PAIRS], "cnpj string").distinct()
    for m, expect_row in (("2021-02", 1), ("2021-04", None)):
        got_m = {r["cnpj"]: r["cnaes"] for r in lk.lookup_as_of(keys, ivs, m).collect()}
        want_m = {}
        for (c, a), row in zip(PAIRS, grid):
            held = row[expect_row] if expect_row is not None else (row[2] and row[3])
            want_m.setdefault(c, [])
            if held:
                want_m[c].append(a)
        assert got_m == {k: sorted(v) for k, v in want_m.items()}
