"""Quarterly financial statements: landed ZIP archives to statement items,
their heading paths, one nested record per filing and a ledger of every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.dates import quarter_label_date
from marketframe.functions.numbers import accounting_amount
from marketframe.functions.text import count_char, trim_ws
from marketframe.sources.archives import list_members, read_members, unreadable_archives
from marketframe.sources.pages import STATEMENT_FIELDS, select_step, spread_for_parsing, statement_layout
from marketframe.sources.tables import read_table
from marketframe.operators.upsert import pick_per_key

IDEOGRAPHIC_SPACE = "　"
# English statement titles and the statement each names, in table order.
STATEMENT_TITLES = (
    ("Balance Sheet", "balance_sheet"),
    ("Statement of Comprehensive Income", "income_statement"),
    ("Statements of Cash Flows", "cash_flows"),
)
FILING_KEYS = ["stock_id", "year", "quarter"]
ITEM_KEYS = ["stock_id", "year", "quarter", "statement", "row_no"]
# Rows at the end of every statement table that are footers, not items.
SKIP_TAIL = 2


def archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filing_archives", ["archive_id", "path", "landed_at", "content"])


def latest_members(listed: DataFrame) -> DataFrame:
    """One member per base name: the archive landed last wins, then the larger
    archive id, then the later position in the archive."""
    return pick_per_key(listed, ["member_name"], ["landed_at", "archive_id", "pos"], last=True,
                        columns=["archive_id", "archive_path", "pos", "size", "landed_at"])


def zip_expand_members(archive_rows: DataFrame, ending: str = "") -> DataFrame:
    """The latest member of each name that has this ``ending``, with its content. Winners are picked from the archives'
    directories, so only their bytes are unpacked and none are shuffled to find them."""
    archive_rows = spread_for_parsing(archive_rows, "archive_id")
    return read_members(archive_rows, latest_members(list_members(archive_rows)).filter(F.col("member_name").endswith(ending)))


def zip_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed archive expanded into its member files, one per base name."""
    return zip_expand_members(archives(spark, folder)).select("member_name", "archive_path", "size", "content")


def zip_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Archives that could not be read."""
    return unreadable_archives(archives(spark, folder))


def has_period(member_name: Column) -> Column:
    """Whether a file name ends in a stock and a period, as in ``...-2330-2023Q3.html``."""
    parts = F.split(F.regexp_replace(member_name, r"\.html$", ""), "-", -1)
    return (F.size(parts) >= 2) & F.try_element_at(parts, F.lit(-1)).rlike(r"^[0-9]{4}Q[1-4]$")


def name_keys() -> list[Column]:
    """Stock, year, quarter, type and label date of a filing, and whether its name gives them, all from ``member_name``."""
    parts = F.split(F.regexp_replace("member_name", r"\.html$", ""), "-", -1)
    last = F.try_element_at(parts, F.lit(-1))
    valid = has_period(F.col("member_name"))
    year, quarter = F.when(valid, F.substring(last, 1, 4).cast("int")), F.when(valid, F.substring(last, 5, 2))
    return [F.when(F.size(parts) >= 2, F.try_element_at(parts, F.lit(-2))).alias("stock_id"), year.alias("year"), quarter.alias("quarter"),
            F.lit("TW").alias("type"), quarter_label_date(year, quarter).alias("date"), valid.alias("valid")]


def filing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """File-name keys of every expanded filing; ``valid`` false for bad names."""
    names = list_members(archives(spark, folder)).filter(F.col("member_name").endswith(".html")).select("member_name").distinct()
    return names.select("member_name", *name_keys())


def parse_members(members: DataFrame) -> DataFrame:
    """Select step over ``.html`` members: their tables as raw cells."""
    html = members.filter(F.col("member_name").endswith(".html"))
    return select_step(html, statement_layout, STATEMENT_FIELDS, keep=["member_name"], body_col="content",
                       spread=False)


def parse_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed filing, parsed once; all filing jobs start from these rows."""
    return parse_members(zip_expand_members(archives(spark, folder), ".html"))


def _title_of(table: Column) -> Column:
    first_row = F.try_element_at(table, F.lit(1))
    ths = F.filter(first_row, lambda c: c["tag"] == "th")
    return trim_ws(F.try_element_at(ths, F.lit(1))["en"])


def classify_tables(parsed: DataFrame) -> DataFrame:
    """The first three tables of each decoded member, named by English title."""
    return _labelled(parsed.filter("parsed").select("member_name", F.posexplode(F.slice("tables", 1, 3)).alias("table_no", "rows")))


def _labelled(tables: DataFrame, *keep: str) -> DataFrame:
    title = _title_of(F.col("rows"))
    by_title = F.create_map(*[F.lit(x) for pair in STATEMENT_TITLES for x in pair])
    by_pos = F.create_map(*[F.lit(x) for i, (_, name) in enumerate(STATEMENT_TITLES) for x in (i, name)])
    named = F.try_element_at(by_title, title)
    return tables.select(
        "member_name", F.col("table_no").cast("int").alias("table_no"), title.alias("title"),
        F.coalesce(named, F.try_element_at(by_pos, F.col("table_no"))).alias("statement"),
        named.isNotNull().alias("known"), "rows", *keep)


def statement_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the first three tables of every filing, ``known`` false for a
    missing or unknown title."""
    return classify_tables(parse_filings(spark, folder)).drop("rows")


def _row_struct(rows: Column) -> Column:
    """Rows of a statement table, each reduced to the fields the rules use."""
    def one(row, i):
        tds = F.filter(row, lambda c: c["tag"] == "td")
        ens = F.filter(row, lambda c: c["en"].isNotNull())
        zhs = F.filter(row, lambda c: c["zh"].isNotNull())
        amts = F.filter(row, lambda c: c["amt"])
        code_raw = F.try_element_at(tds, F.lit(1))["text"]
        return F.struct(
            i.cast("int").alias("row_no"),
            code_raw.alias("code_raw"),
            F.try_element_at(ens, F.lit(1))["en"].alias("en_raw"),
            F.try_element_at(zhs, F.lit(1))["zh"].alias("zh_raw"),
            F.try_element_at(amts, F.lit(1))["text"].alias("amt_raw"),
            F.try_element_at(amts, F.lit(2))["text"].alias("amt_before_raw"))
    return F.transform(rows, one)


def statement_rows(classified: DataFrame) -> DataFrame:
    """Known statements with their row facts, next-row facts and period.

    One row per statement table; ``body`` holds rows 2 to n-3 with the code and
    English label of the row after each, which the heading rules look at."""
    return _with_bodies(classified.filter("known")).select("member_name", "statement", "period", "body")


def _with_bodies(tables: DataFrame) -> DataFrame:
    rows = _row_struct(F.col("rows"))
    n = F.size(rows)
    body_idx = F.when(n - SKIP_TAIL > 2, F.sequence(F.lit(2), n - SKIP_TAIL - 1)).otherwise(F.array())
    period_cells = F.filter(F.try_element_at(F.col("rows"), F.lit(2)), lambda c: c["tag"] == "th")

    def fact(i):
        r = F.element_at(F.col("__rows"), i + 1)
        nx = F.element_at(F.col("__rows"), i + 2)
        code = trim_ws(r["code_raw"])
        heading = F.coalesce(code == "", F.lit(True)) | (
            count_char(F.coalesce(r["code_raw"], F.lit("")), IDEOGRAPHIC_SPACE)
            < count_char(F.coalesce(nx["code_raw"], F.lit("")), IDEOGRAPHIC_SPACE))
        return F.struct(
            r["row_no"].alias("row_no"), code.alias("code"), heading.alias("heading"),
            F.lower(trim_ws(r["en_raw"])).alias("subject_en"), trim_ws(r["zh_raw"]).alias("subject_zh"),
            trim_ws(r["amt_raw"]).alias("amount_raw"), trim_ws(r["amt_before_raw"]).alias("amount_before_raw"),
            F.coalesce(nx["code_raw"] == "", F.lit(False)).alias("next_code_empty"),
            F.coalesce(F.instr(nx["en_raw"], IDEOGRAPHIC_SPACE) > 0, F.lit(False)).alias("next_en_indented"))

    with_rows = tables.select("*", rows.alias("__rows"), body_idx.alias("__idx"),
                              trim_ws(F.try_element_at(period_cells, F.lit(3))["en"]).alias("period"))
    return with_rows.withColumn("body", F.transform("__idx", fact)).drop("__rows", "__idx")


def items_of(stmts: DataFrame) -> DataFrame:
    """One row per item row of each known statement."""
    items = stmts.select("member_name", "statement", "period", F.explode("body").alias("r")).filter(
        ~F.col("r.heading"))
    return items.select(
        "member_name", "statement", "period", F.col("r.row_no").alias("row_no"), F.col("r.code").alias("code"),
        F.col("r.subject_en").alias("subject_en"), F.col("r.subject_zh").alias("subject_zh"),
        F.col("r.amount_raw").alias("amount_raw"), accounting_amount(F.col("r.amount_raw")).alias("amount"),
        accounting_amount(F.col("r.amount_before_raw")).alias("amount_before"))


def with_keys(rows: DataFrame) -> DataFrame:
    """``rows`` of files with a valid name, with the keys it gives."""
    return rows.select("*", *name_keys()).filter("valid")


def keyed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the landed filings, with its file, its keys and ``amount_before``, the amount of the year before."""
    return with_keys(items_of(statement_rows(classify_tables(parse_filings(spark, folder)))))


def statement_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every filing's statements flattened to one row per item and period."""
    return keyed_items(spark, folder).select("stock_id", "year", "quarter", "statement", "period", "row_no", "code", "subject_en",
                                             "subject_zh", "amount_raw", "amount")


SUBJECT = T.StructType([T.StructField("en", T.StringType()), T.StructField("zh", T.StringType())])
_PENDING = T.StructType([T.StructField("row_no", T.IntegerType()), T.StructField("en", T.StringType()),
                         T.StructField("zh", T.StringType())])
_FILED = T.StructType([T.StructField("row_no", T.IntegerType()),
                       T.StructField("path", T.ArrayType(SUBJECT))])


def _file_group(stack: Column, pending: Column, out: Column) -> tuple[Column, Column]:
    """File ``pending`` under ``stack`` (or under the first item's own subject
    when the stack is empty); returns (new out, stack after popping one level)."""
    first = F.try_element_at(pending, F.lit(1))
    path = F.when(F.size(stack) == 0, F.array(F.struct(first["en"].alias("en"), first["zh"].alias("zh")))) \
        .otherwise(stack)
    filed = F.transform(pending, lambda p: F.struct(p["row_no"].alias("row_no"), path.alias("path")))
    popped = F.when(F.size(stack) == 0, stack).otherwise(F.slice(stack, 1, F.size(stack) - 1))
    return F.concat(out, filed), popped


def _filed_paths() -> Column:
    """Heading path of every item of the ``body`` column, by the stack rules of
    the statement tables, as an array of (row_no, path).

    A heading row is pushed. An item waits in the pending group. When the next
    row's code cell is empty the group is filed under the stack and one level
    is popped; if that next row's English label is not indented the stack is
    cleared. A group filed on an empty stack takes its first item's subject as
    heading, and a group still pending at the end is filed too. A code cell with
    nothing but white space makes its row a heading, as an empty one does, but
    doesn't close the group before it. The rules run
    as a native fold over each table's rows, so the work grows with the number
    of filings and no table leaves its task.
    """
    empty_stack = F.array().cast(T.ArrayType(SUBJECT))
    init = F.struct(empty_stack.alias("stack"), F.array().cast(T.ArrayType(_PENDING)).alias("pending"),
                    F.array().cast(T.ArrayType(_FILED)).alias("out"))

    def step(acc, r):
        subject = F.struct(r["subject_en"].alias("en"), r["subject_zh"].alias("zh"))
        stack = F.when(r["heading"], F.concat(acc["stack"], F.array(subject))).otherwise(acc["stack"])
        pend = F.when(r["heading"], acc["pending"]).otherwise(F.concat(
            acc["pending"], F.array(F.struct(r["row_no"].alias("row_no"), r["subject_en"].alias("en"),
                                             r["subject_zh"].alias("zh")))))
        file_now = r["next_code_empty"] & (F.size(pend) > 0)
        filed_out, popped = _file_group(stack, pend, acc["out"])
        after = F.when(r["next_en_indented"], popped).otherwise(empty_stack)
        return F.struct(
            F.when(file_now, after).otherwise(stack).alias("stack"),
            F.when(file_now, F.array().cast(T.ArrayType(_PENDING))).otherwise(pend).alias("pending"),
            F.when(file_now, filed_out).otherwise(acc["out"]).alias("out"))

    def finish(acc):
        filed_out, _ = _file_group(acc["stack"], acc["pending"], acc["out"])
        return F.when(F.size(acc["pending"]) > 0, filed_out).otherwise(acc["out"])

    return F.aggregate("body", init, step, finish)


def items_with_paths(stmts: DataFrame) -> DataFrame:
    """``stmts`` with ``items``, its item rows in order, each with its heading path.

    The fold files items in row order, so paths and items are paired by place. In a lookup by row number, Spark would run the
    whole fold again for every item."""
    item = lambda r, filed: F.struct(r["row_no"].alias("row_no"), r["code"].alias("code"), filed["path"].alias("path"),
                                     r["subject_en"].alias("subject_en"), r["subject_zh"].alias("subject_zh"),
                                     r["amount_raw"].alias("amount_raw"), accounting_amount(r["amount_raw"]).alias("amount"))
    return stmts.withColumn("items", F.zip_with(F.filter("body", lambda r: ~r["heading"]), _filed_paths(), item))


def statement_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Every statement item with its heading path (outermost heading first)."""
    stmts = items_with_paths(statement_rows(classify_tables(parse_filings(spark, folder))))
    # A plain inline would have Spark work out all items once more beforehand, to leave out tables without any.
    return with_keys(stmts.select("member_name", "statement", F.inline_outer("items")).filter("row_no is not null")).select(
        "stock_id", "year", "quarter", "statement", "row_no", "code", "subject_en", "subject_zh", "path", "amount")


def filing_records(parsed: DataFrame) -> DataFrame:
    """One row per parsed member: its keys, ledger entry (status, reason, items) and statements.

    ``statements`` holds the known statements that have items, each with its period and its items in row order; null for
    a bad name or if there are none. A problem file still counts its good statements.
    """
    tables = _labelled(parsed.select("member_name", "parsed", F.posexplode_outer(F.slice("tables", 1, 3)).alias("table_no", "rows")), "parsed")
    rows = items_with_paths(_with_bodies(tables))
    good = F.col("known") & (F.size("items") > 0)
    per_file = rows.groupBy("member_name").agg(
        F.bool_and("parsed").alias("parsed"), F.count("table_no").alias("tables"), F.bool_and("known").alias("known"),
        F.coalesce(F.sum(F.when(good, F.size("items"))), F.lit(0)).cast("bigint").alias("found"),
        F.array_sort(F.collect_list(F.when(good, F.struct("statement", "period", "items")))).alias("gathered"))
    reason = (F.when(~F.col("valid"), F.lit("bad_name"))
              .when(F.col("parsed") & ((F.col("tables") < 3) | ~F.col("known")), F.lit("bad_title"))
              .when(~F.col("parsed"), F.lit("parse_error")))
    return per_file.select("*", *name_keys()).select(
        "member_name", "stock_id", "year", "quarter", "type", "date",
        F.when(reason.isNull(), F.lit("completed")).otherwise(F.lit("problem")).alias("status"), reason.alias("reason"),
        F.when(F.col("valid"), F.col("found")).otherwise(F.lit(0)).cast("bigint").alias("items"),
        F.when(F.col("valid") & (F.size("gathered") > 0), F.col("gathered")).alias("statements"))


def filing_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per filing with its three statements."""
    return filing_records(parse_filings(spark, folder)).filter(F.col("statements").isNotNull()).select(
        "stock_id", "year", "quarter", "type", "date", "member_name", "statements")


def problems_of(archive_rows: DataFrame) -> DataFrame:
    """Unreadable archives, and members with a bad name, encoding, title or number of tables.

    ``archive_rows`` carries ``inbox``, the table each archive came in. Every member is parsed once, and all its
    problems are read off that one row.
    """
    inboxes = archive_rows.select("archive_id", "inbox").distinct()
    archives_gone = unreadable_archives(archive_rows).select(
        "archive_id", "archive_path", F.lit(None).cast("string").alias("member_name"), F.lit("unreadable_archive").alias("problem"),
        F.lit(None).cast("int").alias("table_no"), F.lit(None).cast("string").alias("title"))
    members = zip_expand_members(archive_rows, ".html")
    parsed = select_step(members, statement_layout, STATEMENT_FIELDS, keep=["member_name", "archive_id", "archive_path"],
                         body_col="content", spread=False)

    def problem(name: str, table_no=None, title=None) -> Column:
        return F.struct(F.lit(name).alias("problem"), F.lit(table_no).cast("int").alias("table_no"), F.lit(title).cast("string").alias("title"))

    def of_table(number: Column) -> Column:
        title = _title_of(F.get("tables", number))
        known = F.coalesce(title.isin(*[t for t, _ in STATEMENT_TITLES]), F.lit(False))
        return (F.when(number >= F.size("tables"), problem("missing_table", number))
                .when(~known, problem("bad_title", number, title)))

    found = F.concat(F.array(F.when(~has_period(F.col("member_name")), problem("bad_name")), F.when(~F.col("parsed"), problem("undecodable"))),
                     F.when(F.col("parsed"), F.array(*[of_table(F.lit(n)) for n in range(3)])).otherwise(F.array()))
    listed = parsed.select("archive_id", "archive_path", "member_name", F.explode(F.filter(found, lambda p: p.isNotNull())).alias("p"))
    return (listed.select("archive_id", "archive_path", "member_name", "p.*").unionByName(archives_gone).join(inboxes, "archive_id")
            .select("inbox", "archive_id", "archive_path", "member_name", "problem", "table_no", "title"))


def filing_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Everything to fetch again among the filing archives and those sent again."""
    rows = [read_table(spark, folder, name, ["archive_id", "path", "landed_at", "content"]).withColumn("inbox", F.lit(name))
            for name in ("filing_archives", "filing_resends")]
    return problems_of(rows[0].unionByName(rows[1]))


def revisions_of(archive_rows: DataFrame) -> DataFrame:
    """What changed from one version of a statement to the next, for archives that carry ``inbox_no``.

    Each file with items for a statement is a version of it, in order of landing. The items of a version are one map, so
    that neighbouring versions are compared within a row.
    """
    archive_rows = spread_for_parsing(archive_rows, "archive_id")
    listed = list_members(archive_rows).filter(F.col("member_name").endswith(".html") & has_period(F.col("member_name")))
    file = ["member_name", "archive_id", "pos"]
    parsed = select_step(read_members(archive_rows, listed), statement_layout, STATEMENT_FIELDS, keep=file, body_col="content", spread=False)
    tables = _labelled(parsed.filter("parsed").select(*file, F.posexplode(F.slice("tables", 1, 3)).alias("table_no", "rows")), "archive_id", "pos")
    items = F.transform(F.filter("body", lambda r: ~r["heading"]), lambda r: F.struct(r["code"].alias("code"), accounting_amount(r["amount_raw"]).alias("amount")))
    gathered = (_with_bodies(tables.filter("known")).select(*file, "statement", "table_no", items.alias("items")).filter(F.size("items") > 0)
                .groupBy(*file, "statement").agg(F.flatten(F.array_sort(F.collect_list(F.struct("table_no", "items")))["items"]).alias("items")))

    def numbered(item: Column, i: Column) -> Column:
        """An item under its code and the number of items with that code up to it."""
        earlier = F.filter(F.slice("items", F.lit(1), i + 1), lambda other: other["code"] == item["code"])
        return F.struct(F.struct(item["code"].alias("code"), F.size(earlier).alias("occurrence")), item["amount"])

    landed = archive_rows.select("archive_id", "landed_at", "inbox_no")
    key = ["stock_id", "year", "quarter", "statement"]
    order = Window.partitionBy(*key).orderBy("landed_at", "inbox_no", "archive_id", "pos")
    versions = (with_keys(gathered.withColumn("new", F.map_from_entries(F.transform("items", numbered)))).join(landed, "archive_id")
                .select(*key, "landed_at", "new", F.row_number().over(order).alias("version"), F.lag("new").over(order).alias("old")).filter("old is not null"))
    both = versions.select("*", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("item"))
    old, new = F.try_element_at("old", F.col("item")), F.try_element_at("new", F.col("item"))
    change = (F.when(~F.map_contains_key("old", F.col("item")), F.lit("added")).when(~F.map_contains_key("new", F.col("item")), F.lit("removed"))
              .when(~old.eqNullSafe(new), F.lit("changed")))
    return both.select(*key, "version", "item.code", "item.occurrence", "landed_at", change.alias("change"), old.alias("old_amount"),
                       new.alias("new_amount")).filter("change is not null")


def filing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount that a company changed, added or dropped when it sent a financial statement again."""
    rows = [read_table(spark, folder, name, ["archive_id", "path", "landed_at", "content"]).withColumn("inbox_no", F.lit(n))
            for n, name in enumerate(("filing_archives", "filing_resends"))]
    return revisions_of(rows[0].unionByName(rows[1]))


def filing_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Completed or problem, with the reason and item count, per filing file."""
    return filing_records(parse_filings(spark, folder)).select("member_name", "status", "reason", "items")


def filing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole filing job as one frame: one record per filing file with its ledger status, reason and statements."""
    return filing_records(parse_filings(spark, folder))
