"""Typing slips against a plain Python enumeration; the ids are made up."""

from regspan.operators.intervals import INTERVAL_SCHEMA
from regspan.operators.slips import suggest_ids

IDS = ["12345678000195", "00000191000107", "12345678000159", "11111111111111", "00000000000001", "00000000000000"]


def slip_between(typed, key):
    if any(typed[:i] + typed[i + 1:] == key for i in range(len(typed))):
        return "added"
    if any(key[:i] + key[i + 1:] == typed for i in range(len(key))):
        return "missing"
    if len(typed) == len(key):
        off = [i for i in range(len(key)) if typed[i] != key[i]]
        if len(off) == 1:
            return "changed"
        if len(off) == 2 and off[1] == off[0] + 1 and typed[off[0]] == key[off[1]] and typed[off[1]] == key[off[0]]:
            return "swapped"
    return None


def test_every_kind_of_slip(spark):
    tokens = ["12345678000195.0", "1234567800019", "12345678000194", "21345678000195", "191000170", "0191000017", "111111111111111",
              "1111111111111", "2", "10", "x", "00", "12345678000195", "9" * 40]
    texts = spark.createDataFrame([(1, " ".join(tokens)), (2, tokens[0]), (3, None)], "text_id long, body string")
    held = spark.createDataFrame([(i, "1111111", "2020-01", None if i[0] == "1" else "2020-02") for i in IDS], INTERVAL_SCHEMA)
    digits = {"".join(c for c in t if c.isdigit()) for t in tokens}
    typed = {d.lstrip("0") for d in digits if d.strip("0") and d[-14:].rjust(14, "0") not in IDS}
    expected = {(t, i, s, ("1111111",) if i[0] == "1" else ()) for t in typed for i in IDS if (s := slip_between(t, i.lstrip("0")))}
    got = suggest_ids(texts, held).collect()
    assert {(r["typed"], r["cnpj"], r["slip"], tuple(r["cnaes"])) for r in got} == expected
    assert len(got) == len(expected) and {e[2] for e in expected} == {"added", "missing", "changed", "swapped"}


def test_texts_around_the_keys_are_never_broadcast(spark, tmp_path):
    """Small files must not make Spark collect the many texts around each key on the driver."""
    spark.createDataFrame([(1, "12345678000194")], "text_id long, body string").write.parquet(f"{tmp_path}/texts")
    spark.createDataFrame([(IDS[0], "1111111", "2020-01", None)], INTERVAL_SCHEMA).write.parquet(f"{tmp_path}/held")
    got = suggest_ids(spark.read.parquet(f"{tmp_path}/texts"), spark.read.parquet(f"{tmp_path}/held"))
    assert [(r["typed"], r["slip"]) for r in got.collect()] == [("12345678000194", "changed")]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
