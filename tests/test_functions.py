"""Column expressions against the values the cleaning rules promise."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.functions import dates, names, numbers, text


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("o")).first()["o"]


def test_numeric_zero_for_placeholders(spark):
    for raw, want in [("123", Decimal("123")), ("1414", Decimal("1414")), ("--", Decimal(0)), (" ", Decimal(0)),
                      (None, Decimal(0)), ("X0.00", Decimal(0)), ("+1.50", Decimal("1.5")), ("-0.30", Decimal("-0.3"))]:
        assert one(spark, numbers.to_decimal_or_zero, raw) == want, raw


def test_decimal_rejects_double_only_forms(spark):
    for raw in ["1d", "NaN", "Infinity", "1e5", "--"]:
        assert one(spark, numbers.to_decimal, raw) is None, raw
    assert one(spark, numbers.to_decimal, " 1,234.5 ") == Decimal("1234.5")


def test_grouped_integers(spark):
    cases = {"123,412": 123412, "2,345,000": 2345000, "-5": 0, "--": 0, " 12": 0, "": 0, "1.5": None, None: None}
    for raw, want in cases.items():
        assert one(spark, numbers.grouped_integer, raw) == want, raw


def test_accounting_amounts(spark):
    assert one(spark, numbers.accounting_amount, "(1,234)") == Decimal(-1234)
    assert one(spark, numbers.accounting_amount, "2,055,196") == Decimal(2055196)
    assert one(spark, numbers.accounting_amount, "") is None
    assert one(spark, numbers.accounting_amount, "n/a") is None


def test_security_id_from_script_and_link(spark):
    # A script call inside an HTML comment, as the branch pages write it.
    script = "<!--\nGenLink2stk('AS1795','美時');\n//-->"
    df = spark.createDataFrame([(script, None), (None, "00878國泰永續高股息"), (None, "國泰"), ("noise()", None)],
                               "s string, l string")
    sid, sname = names.security_id_name(F.col("s"), F.col("l"))
    got = [tuple(r) for r in df.select(sid, sname).collect()]
    assert got == [("AS1795", "美時"), ("00878", "國泰永續高股息"), (None, None), (None, None)]


def test_shift_days_unpadded(spark):
    d = F.to_date(F.lit("2023-2-9"), "yyyy-M-d")
    row = spark.range(1).select(dates.format_unpadded(dates.shift_days(d)).alias("b"),
                                dates.format_unpadded(dates.shift_days(d, forward=True)).alias("f")).first()
    assert (row["b"], row["f"]) == ("2023-2-8", "2023-2-10")


def test_request_codes(spark):
    for raw, want in [("104D", "0031003000340044"), ("779J", "003700370039004a"), ("6160", "6160")]:
        assert one(spark, names.request_code, raw) == want


def test_file_name_values_keep_inner_dash(spark):
    path = "BrokerCode-1A00_BrokerName-元星證券_BranchName-臺銀-金山_BranchCode-1A01_BranchCode-1A02__B_20230103.txt"
    parts = names.name_parts(F.lit(path))
    row = spark.range(1).select(names.name_value(parts, "BranchName").alias("n"),
                                names.name_value(parts, "BranchCode").alias("c"),
                                names.name_value(parts, "Missing").alias("m")).first()
    assert (row["n"], row["c"], row["m"]) == ("臺銀-金山", "1A02", None)


def test_broker_name_aliases_are_idempotent(spark):
    cases = {"口袋 -營業部": "口袋證券-營業部", "口袋證券-營業部": "口袋證券-營業部", "犇-台北": "(牛牛牛)-台北",
             "聯邦-總公司": "聯邦商銀-總公司", "台灣匯立-營業部": "台灣匯立證券-營業部"}
    for raw, want in cases.items():
        assert one(spark, text.canonical_broker_name, raw) == want, raw


def test_unicode_white_space(spark):
    assert one(spark, text.remove_ws, " 00 50　") == "0050"
    assert one(spark, text.trim_ws, "　元大台灣50  ") == "元大台灣50"


def test_season_dates(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 9),), (dt.date(2023, 3, 31),), (dt.date(2023, 5, 14),),
                                (dt.date(2023, 12, 31),)], "d date")
    got = [r[0] for r in df.select(dates.season_date(F.col("d"))).collect()]
    assert got == [dt.date(2022, 11, 15), dt.date(2023, 3, 31), dt.date(2023, 3, 31), dt.date(2023, 11, 15)]


def test_strict_date_parsing(spark):
    assert one(spark, lambda c: dates.parse_date(c, dates.COMPACT), "20230105") == dt.date(2023, 1, 5)
    assert one(spark, lambda c: dates.parse_date(c, dates.COMPACT), "查無資料") is None
    assert one(spark, lambda c: dates.parse_date(c, dates.DASHED), "2023-2-9") == dt.date(2023, 2, 9)


def test_file_name_metadata_round_trip(spark):
    df = spark.createDataFrame([("1A01", "元星-松山", "E")], "code string, branch string, kind string")
    written = df.select(names.write_name([("BranchCode", F.col("code")), ("BranchName", F.col("branch"))],
                                         F.col("kind")).alias("path")).first()["path"]
    assert written == "BranchCode-1A01_BranchName-元星-松山__E"
    back = spark.createDataFrame([(written,)], "p string").select(
        names.name_value(names.name_parts(F.col("p")), "BranchCode").alias("c"),
        names.name_value(names.name_parts(F.col("p")), "BranchName").alias("n")).first()
    assert (back.c, back.n) == ("1A01", "元星-松山")


def test_dates_in_every_form_and_epoch(spark):
    for raw in ["20230209", "2023-2-9", "2023-02-09", "2023/2/9"]:
        assert one(spark, dates.parse_any_date, raw) == dt.date(2023, 2, 9), raw
    for raw in ["2023029", "2023-13-01", "x", None]:
        assert one(spark, dates.parse_any_date, raw) is None, raw
    assert one(spark, dates.epoch_seconds, dt.date(2023, 1, 1), "date") == 1672502400
    assert one(spark, dates.format_unpadded, dt.date(2023, 2, 9), "date") == "2023-2-9"


def test_text_modes(spark):
    raw = " 營業　收入：\n合計 \r"
    assert one(spark, lambda c: text.normalize_text(c, "all_ws"), raw) == "營業收入：合計"
    assert one(spark, lambda c: text.normalize_text(c, "space_crlf"), raw) == "營業　收入：合計"
    assert one(spark, lambda c: text.normalize_text(c, "report"), raw) == "營業收入合計\r"
    assert one(spark, lambda c: text.normalize_text(c, "subject"), "  Total Assets　") == "total assets"
