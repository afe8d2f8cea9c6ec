import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.functions.parsing import parse_liquidity, parse_money, parse_ratio
from loanbook.operators import catalog

HEADER = ["Make", "Model", "Liquidity", "LTV max", "Buyout base", "Comment"]
T0 = dt.datetime(2026, 9, 1, 6, 0)
T1 = dt.datetime(2026, 11, 2, 15, 40)


def parse(spark, fn, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    return {r["c"]: (r["v"]["value"], r["v"]["error"]) for r in df.select("c", fn(F.col("c")).alias("v")).collect()}


def test_ratio_cells(spark):
    got = parse(spark, parse_ratio, ["75%", "75", "0,75", "0.75", "-", "—", "0", "150", "abc", " 55 % "])
    assert got["75%"] == got["75"] == got["0,75"] == got["0.75"] == (Decimal("0.7500"), None)
    assert got["-"] == (None, None) and got["—"] == (None, None)
    assert got["0"] == (None, "out_of_range") and got["150"] == (None, "out_of_range")
    assert got["abc"] == (None, "not_a_number")
    assert got[" 55 % "] == (Decimal("0.5500"), None)


def test_money_cells(spark):
    got = parse(spark, parse_money, ["$18,000", "18 000", "18000,50", "18000.00", "twenty", "-5", "нет", "1,234,567", "1.234,56"])
    assert got["$18,000"] == got["18 000"] == (Decimal("18000.00"), None)
    assert got["18000,50"] == (Decimal("18000.50"), None)
    assert got["18000.00"] == (Decimal("18000.00"), None)
    assert got["twenty"] == (None, "not_a_number")
    assert got["-5"] == (None, "negative")
    assert got["нет"] == (None, None)
    assert got["1,234,567"] == (Decimal("1234567.00"), None)
    # With both separators, commas group thousands: the cell reads as 1.23456, rounded to cents.
    assert got["1.234,56"] == (Decimal("1.23"), None)


def test_liquidity_cells(spark):
    got = parse(spark, parse_liquidity, ["🟢", "Зелёный", "Yellow ", "средняя", "🔴", "стоп", "blue", ""])
    assert got["🟢"][0] == got["Зелёный"][0] == "green"
    assert got["Yellow "][0] == got["средняя"][0] == "yellow"
    assert got["🔴"][0] == got["стоп"][0] == "red"
    assert got["blue"] == (None, "unrecognised") and got[""] == (None, "unrecognised")


def sheet(spark, client_lines, header=HEADER):
    rows = [("base", "synthetic", T0, 1, HEADER),
            ("base", "synthetic", T0, 2, ["Volkar", "V2", "green", "0.75", "12700", ""]),
            ("base", "synthetic", T0, 3, ["Halden", "Terra", "red", "", "", ""]),
            ("up", "client", T1, 1, header)]
    rows += [("up", "client", T1, i + 2, cells) for i, cells in enumerate(client_lines)]
    return spark.createDataFrame(rows, "upload_id string, source string, uploaded_at timestamp, line_no bigint, cells array<string>")


def test_validation_overlay_and_law(spark):
    lines = [
        ["Volkar", "V2", "Green", "0,75", "$18,000", "checked"],  # replaces the base row
        ["Mirato", "Sella", "red", "", "", ""],  # red with blanks is accepted
        ["Tessaro", "Aurum", "blue", "75", "19 200", ""],  # unknown class
        ["Zemra", "Breeze", "green", "", "", ""],  # green needs LTV and price
        ["Lunor", "Orbit", "green", "0.60", "a lot", ""],  # price is not a number
        ["", "", "", "", "", ""],  # blank line, skipped
        ["volkar ", "v2", "yellow", "0.5", "1000", ""],  # same key, later line wins
        [" ", "Orbit"],  # short row, empty make
    ]
    sh = sheet(spark, lines)
    rejected = {r["line_no"]: r["reason"] for r in catalog.catalog_rejections(sh, "up").collect()}
    assert rejected == {4: "liquidity", 5: "incomplete", 6: "price", 9: "empty_make_model"}
    merged = {(r["make"], r["model"]): r for r in catalog.merge_catalog(sh, "up").collect()}
    assert set(merged) == {("volkar", "v2"), ("Halden", "Terra"), ("Mirato", "Sella")}
    assert merged[("volkar", "v2")]["price_source"] == "client" and merged[("volkar", "v2")]["source_row"] == 8
    assert merged[("Halden", "Terra")]["price_source"] == "synthetic"
    parsed = catalog.catalog_cell_parsing(sh).where(F.col("upload_id") == "up").count()
    accepted = 3  # lines 2, 3 and 8
    assert accepted + len(rejected) == parsed


def test_green_example_ceiling(spark):
    sh = sheet(spark, [["Corvana", "C3", "green", "0.75", "18000", ""]])
    row = [r for r in catalog.merge_catalog(sh, "up").collect() if r["model"] == "C3"][0]
    assert row["max_loan"] == Decimal("13500.00")


def test_header_mismatch_keeps_base(spark):
    swapped = ["Make", "Model", "LTV max", "Liquidity", "Buyout base", "Comment"]
    sh = sheet(spark, [["Corvana", "C3", "0.75", "green", "18000", ""]], header=swapped)
    rejected = catalog.catalog_rejections(sh, "up").collect()
    assert [(r["line_no"], r["reason"]) for r in rejected] == [(1, "header")]
    assert "LTV max, Liquidity" in rejected[0]["detail"]
    merged = catalog.merge_catalog(sh, "up").collect()
    assert {r["price_source"] for r in merged} == {"synthetic"} and len(merged) == 2


def test_bom_header_is_accepted(spark):
    bom = ["\ufeffMake", "Model", "Liquidity", " LTV max ", "Buyout base", "Comment"]
    sh = sheet(spark, [["Corvana", "C3", "green", "0.75", "18000", ""]], header=bom)
    assert catalog.catalog_rejections(sh, "up").count() == 0
