"""Key file parsing against a plain Python brute force, on made-up files and real ones."""

import csv
import io
import os
import re

import pytest

from regspan.sources import keyfiles, tables

# Made-up upload contents for the test.
FILES = [
    (1, "a.csv", None, None, None, "nome;doc;valor\r\nAna;12.345.678/0001-95;\"1,5\"\r\nBia;191000107;2\r\n"),
    (2, "b.csv", ",", "doc", "2020-01", "\ufeffdoc,x\n12345678000195,1\n,2\n12345678000195.0,3\n"),
    (3, "c.csv", None, "cpf", None, "doc;x\n12345678000195;1\n"),
    (4, "d.csv", None, None, None, "a,b\n1,12345678000195\n12345678000195,\n"),
    (5, "e.csv", None, None, None, "x,y\n"),
]


def brute(content, sep, key_column):
    text = content[1:] if content.startswith("\ufeff") else content
    recs = list(csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"'))
    header, data = recs[0], recs[1:]
    def field(row, i):
        return row[i] if i < len(row) else ""
    hits = [sum(len(re.sub("[^0-9]", "", field(r, i))) == 14 for r in data) for i in range(len(header))]
    if key_column is not None:
        if key_column not in header:
            return None, None, "bad_column", {}
        i, status = header.index(key_column), "named"
    else:
        i, status = max(range(len(header)), key=lambda j: (hits[j], -j)), "detected"
    keys = {}
    for n, r in enumerate(data, start=1):
        d = re.sub("[^0-9]", "", field(r, i))[-14:].rjust(14, "0")
        keys.setdefault(d, n)
    return header[i], hits[i], status, keys


def sniff(content):
    head = content[:4096]
    return ";" if head.count(";") > head.count(",") else ","


def check(spark, df):
    rows = df.collect()
    det = {r["file_id"]: r for r in keyfiles.detect_key_column(df).collect()}
    keys = {}
    for r in keyfiles.key_csv_scan(df).collect():
        keys.setdefault(r["file_id"], {})[r["cnpj"]] = r["first_row"]
    for r in rows:
        sep = r["sep"] or sniff(r["content"])
        chosen, hits, status, want_keys = brute(r["content"], sep, r["key_column"])
        got = det[r["file_id"]]
        assert (got["chosen"], got["hits"], got["status"]) == (chosen, hits, status), r["file_id"]
        assert keys.get(r["file_id"], {}) == want_keys, r["file_id"]


def test_made_up_files(spark):
    df = spark.createDataFrame(FILES, "file_id long, file_name string, sep string, key_column string, "
                                      "as_of string, content string")
    df = df.selectExpr("file_id", "file_name", "current_timestamp() as uploaded_at", "sep",
                       "key_column", "as_of", "content")
    check(spark, df)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_given_files(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    check(spark, tables.key_files(spark, path))
