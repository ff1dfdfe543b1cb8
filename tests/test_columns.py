"""Golden cases of the cleaning rules on small rows built here (all values made up)."""


from regspan.functions.columns import (
    code_array,
    compose_key,
    key_tokens,
    month_class,
    normalize_key,
    split_codes,
    join_codes,
)


def test_compose_key(spark):
    rows = [
        ("11222333", "0001", "81", "11222333000181"),
        ("191", "1", "1", "00000191000101"),           # lost leading zeros
        ("11.222.333", "0001", "81", "11222333000181"),  # punctuation
        ("abc", "0001", "81", "00000000000181"),       # no digits becomes zeros
        (" ", "0001", "81", "00000000000181"),         # a blank is not empty
        ("112223334", "0001", "81", None),             # nine digits: too long
        (None, "0001", "81", None),
        ("", "0001", "81", None),
        ("11222333", "0001", None, None),
    ]
    df = spark.createDataFrame(rows, "b string, o string, d string, want string")
    got = df.select(compose_key("b", "o", "d").alias("k"), "want").collect()
    assert [r["k"] for r in got] == [r["want"] for r in got]


def test_code_array(spark):
    rows = [
        ("4711-3/01", None, ["4711301"]),
        ("4711301", "4711301,4721102,,", ["4711301", "4721102"]),
        (" 4711301 ", "4721102;4722901|4723700", ["4711301", "4721102", "4722901", "4723700"]),
        ("123", "0000000", ["0000123"]),
        ("47113011", "4721102 4722901", []),          # too long, and fused by a space
        (None, None, []),
        ("0000000", "", []),
        ("", ", 4721102", ["4721102"]),
    ]
    df = spark.createDataFrame(rows, "p string, s string, want array<string>")
    got = df.select(code_array("p", "s").alias("c"), "want").collect()
    assert [r["c"] for r in got] == [r["want"] for r in got]


def test_normalize_key(spark):
    rows = [
        ("12.345.678/0001-95", "12345678000195"),
        ("191000107", "00000191000107"),
        ("9912345678000195", "12345678000195"),
        ("12345678000195.0", "23456780001950"),
        ("CNPJ 12345678000195", "12345678000195"),
        ("１２３", "00000000000000"),  # full-width digits are not ASCII digits
        ("n/d", "00000000000000"),
        (None, "00000000000000"),
        ("", "00000000000000"),
    ]
    df = spark.createDataFrame(rows, "t string, want string")
    got = df.select(normalize_key("t").alias("k"), "want").collect()
    assert [r["k"] for r in got] == [r["want"] for r in got]


def test_tokens_and_months(spark):
    rows = [("lista: 1,2;3\t4 5\r\n6  ", ["lista:", "1", "2", "3", "4", "5", "6"]),
            ("   ", []), (None, [])]
    df = spark.createDataFrame(rows, "b string, want array<string>")
    got = df.select(key_tokens("b").alias("t"), "want").collect()
    assert [r["t"] for r in got] == [r["want"] for r in got]

    cases = [(None, "current", None), ("", "current", None), (" 2024-03 ", "month", "2024-03"),
             ("   ", "invalid", None), ("2024-3", "invalid", None), ("2023-13", "invalid", None),
             ("1999-12", "invalid", None), ("2024/03", "invalid", None), ("2024-00", "invalid", None),
             ("2024-03\n", "month", "2024-03")]
    df = spark.createDataFrame(cases, "a string, st string, m string")
    status, month = month_class("a")
    got = df.select(status.alias("s"), month.alias("mm"), "st", "m").collect()
    assert [(r["s"], r["mm"]) for r in got] == [(r["st"], r["m"]) for r in got]


def test_format_round_trip(spark):
    rows = [(["4711301", "4721102"],), ([],), (["0000123"],)]
    df = spark.createDataFrame(rows, "c array<string>")
    got = df.select("c", split_codes(join_codes("c")).alias("back")).collect()
    assert all(r["c"] == r["back"] for r in got)
