"""Dump files that many tasks read, cut anywhere, against Python's CSV reader."""

import csv
import os
import random
import tempfile

import pytest

from regspan.sources.registry import registry_csv_scan
from regspan.sources.tables import REGISTRY_COLUMNS

VALUES = ['plain', '', 'two\nlines', 'semi;colon', 'a "quoted" word', '\n\n', '"', 'back\\slash\\', ' é  ', ';"\n";', 'x' * 90 + '\n' + 'y' * 90]


@pytest.fixture(params=[40, 700, 1 << 27])
def range_size(spark, request):
    """Bytes that a task reads of a file."""
    names = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def test_large_files_are_split(spark, range_size):
    root, draw, expected = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(4), []
    for month, n in {"2020-01": 40, "2020-02": 1, "2020-03": 0}.items():
        os.makedirs(f"{root}/{month}")
        for shard in ("A1.csv", "B2.csv"):
            rows = [[draw.choice(VALUES) for _ in REGISTRY_COLUMNS] for _ in range(n)]
            with open(f"{root}/{month}/{shard}", "w", encoding="utf-8", newline="") as f:
                csv.writer(f, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator="\r\n" if shard == "B2.csv" else "\n").writerows(rows)
            expected += [(month, f"{month}/{shard}", *(v or None for v in r)) for r in rows]
    with open(f"{root}/2020-03/C3.csv", "wb") as f:
        f.write(b'"bad \xff byte\nhere";' + b";" * 28 + b"\n\n")
    expected.append(("2020-03", "2020-03/C3.csv", "bad � byte\nhere", *[None] * 29))
    table = registry_csv_scan(spark, f"{root}/*/*")
    assert table.columns == ["month", "shard", *REGISTRY_COLUMNS]
    got = [tuple(v if v != "" else None for v in r) for r in table.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
