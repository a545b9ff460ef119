"""Incremental loads on Structured Streaming.

Each job reads a landing folder of Parquet files with ``readStream``, handles
every micro-batch in ``foreachBatch`` and keeps its results as partitioned
tables under a state folder, next to the stream's checkpoint. A batch
rewrites only the partitions it touches (dates, filing periods or hash
buckets of a key), so its cost follows the batch, not the stored history.
Progress is checkpointed, so a restarted job resumes after the last
committed batch. Every merge picks winners by an explicit order carried in
the rows (seq or landing time), never by arrival, so a replayed batch or
batches arriving out of order give the same final tables.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.store import PartitionedTable, fs_exists, last_per_key, remove_own_folder
from marketframe.operators.upsert import pick_per_key

# Columns of the landed tables that the streams read.
PAGES = "page_id long, url string, path string, source string, status int, fetched_at timestamp_ntz, seq long, body binary"
QUOTE_LINES = ("feed string, file_name string, feed_date string, landed_at timestamp_ntz, line_no int, stock_code string, stock_name string, "
               "trade_volume string, transactions string, trade_value string, open string, high string, low string, close string, change string")
ARCHIVES = "archive_id long, path string, landed_at timestamp_ntz, content binary"

def _run(spark: SparkSession, landing: str, state: str, handle, files_per_batch: int | None = None, schema: str = PAGES) -> None:
    """Drain ``landing`` into ``handle(batch_df, batch_id)``; resumes from the checkpoint.

    A batch takes all files that have landed, or at most ``files_per_batch``. ``schema`` is that of a landing folder
    without files. If nothing has landed yet, one empty batch sets up the tables."""
    try:
        found = spark.read.parquet(landing).schema
    except AnalysisException:
        found = spark.createDataFrame([], schema).schema
    reader = spark.readStream.schema(found)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        handle(batch, epoch)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not fs_exists(spark, os.path.join(state, "tables")):
        handle(spark.createDataFrame([], found), 0)


# --------------------------------------------------------------------------
# Quote feed
# --------------------------------------------------------------------------

QUOTE_STORE = "daily_quotes"
# Partition column of the date-keyed stored tables: the date as text, or
# "none" for rows without a date, so every row has a partition.
PART = "part"


def _date_part(col: str = "date"):
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM-dd"), F.lit("none"))


def _table(spark: SparkSession, state: str, name: str) -> PartitionedTable:
    return PartitionedTable(spark, os.path.join(state, "tables", name), PART)


def _staging(state: str, name: str, epoch: int) -> str:
    return os.path.join(state, "staging", f"{name}-{epoch}-{uuid.uuid4().hex[:12]}")


def quote_feed_stream(spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the stored daily quotes current as quote feed files land.

    The stored quotes are partitioned by date. Each batch's lines are cleaned
    and merged into the partitions of the dates they carry; per (stock_id,
    date) the line of the latest landing wins, then the larger line number,
    also when a corrected file lands in a later batch.
    """
    from marketframe.plans.exchange import QUOTE_COLUMNS, QUOTE_KEYS, clean_quote_lines

    order = ["landed_at", "line_no", "file_name"]
    table = _table(spark, state, QUOTE_STORE)

    def handle(batch: DataFrame, epoch: int) -> None:
        lines = clean_quote_lines(batch.filter(F.col("feed").isin("listed", "otc")))
        rows = lines.select(*QUOTE_COLUMNS, *order).withColumn(PART, _date_part())
        table.merge(rows, last_per_key(QUOTE_KEYS, order, last=True), _staging(state, QUOTE_STORE, epoch))

    _run(spark, landing, state, handle, files_per_batch, QUOTE_LINES)
    return table.read().select("stock_id", "date", "close", "high", "change", "trade_volume")


# --------------------------------------------------------------------------
# Broker pages
# --------------------------------------------------------------------------

TRADE_STORE, PAGE_LEDGER = "broker_trades", "broker_page_ledger"


def broker_pages_stream(spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest broker pages as they land, each page once.

    Stored trades are partitioned by date, and each batch is merged into the
    dates it carries: per key the page with the smallest seq wins, so a page
    of an already stored key that arrives late with a smaller seq replaces the
    stored row and the final table equals the batch ingest of all pages. The
    page ledger is partitioned by batch, so a replayed batch rewrites its own
    ledger rows.
    """
    from marketframe.plans.brokers import TRADE_COLUMNS, TRADE_KEYS, parse_broker_pages, trade_rows

    trades_table = _table(spark, state, TRADE_STORE)
    ledger_table = PartitionedTable(spark, os.path.join(state, "tables", PAGE_LEDGER), "batch")
    order = ["seq", "table_no", "row_no"]

    def handle(batch: DataFrame, epoch: int) -> None:
        pages = batch.filter(F.col("source") == "broker").persist()
        good = pages.filter((F.col("status") == 200) & F.col("body").isNotNull())
        parsed = parse_broker_pages(good).persist()
        rows = trade_rows(parsed).select(*TRADE_COLUMNS, *order).withColumn(PART, _date_part())
        trades_table.merge(rows, last_per_key(TRADE_KEYS, order, last=False), _staging(state, TRADE_STORE, epoch))
        n_rows = F.when(F.col("date").isNull(), F.lit(0)).otherwise(
            F.aggregate("trade_tables", F.lit(0), lambda acc, t: acc + F.greatest(F.size(t) - 2, F.lit(0))))
        ok = F.col("parsed") & F.col("has_main") & F.col("t11").isNotNull()
        done = parsed.select("page_id", "path", F.when(ok, F.lit("completed")).otherwise(F.lit("problem"))
                             .alias("status"), F.when(ok, n_rows).otherwise(F.lit(0)).cast("bigint").alias("rows"))
        skipped = pages.filter(~((F.col("status") == 200) & F.col("body").isNotNull())).select(
            "page_id", "path", F.lit("skipped").alias("status"), F.lit(0).cast("bigint").alias("rows"))
        ledger = done.unionByName(skipped).withColumn("batch", F.lit(str(epoch)))
        ledger_table.merge(ledger, last_per_key(["page_id"], ["status", "rows", "path"]),
                           _staging(state, PAGE_LEDGER, epoch), parts=[str(epoch)])
        parsed.unpersist()
        pages.unpersist()

    _run(spark, landing, state, handle, files_per_batch)
    return trades_table.read().select(
        "broker_code", "branch_code", "date", "transaction_type", "stock_id", "stock_name", "buy", "sell")


def broker_page_ledger_of(spark: SparkSession, state: str) -> DataFrame | None:
    """The page ledger a broker stream keeps under ``state``: one row per page,
    from the first batch that carried it (a replayed file lands its pages again)."""
    ledger = PartitionedTable(spark, os.path.join(state, "tables", PAGE_LEDGER), "batch").read()
    if ledger is None:
        return None
    first = pick_per_key(ledger, ["page_id"], [F.col("batch").cast("long")], last=False,
                         columns=["path", "status", "rows"])
    return first.select("page_id", "path", "status", "rows")


# --------------------------------------------------------------------------
# Filing archives
# --------------------------------------------------------------------------

MEMBER_STORE, ITEM_STORE, FILING_LEDGER = "filing_members", "statement_items", "filing_ledger"


def _period_part(col: str = "member_name"):
    """Partition of a filing member: its period (``2023Q3``) from the file
    name, or "none" when the name carries none."""
    period = F.regexp_extract(F.col(col), r"-([0-9]{4}Q[1-4])\.html$", 1)
    return F.when(period != "", period).otherwise(F.lit("none"))


def filing_inbox_stream(spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Process filing archives as they land, each once.

    Members, statement items and the ledger are partitioned by the period in
    the member's file name, so a batch of one quarter's archives rewrites only
    that quarter. Of each base name it is kept which archive holds the latest
    member, but not its content. Only the members a batch changes are unpacked
    and parsed; their items and ledger rows replace the stored ones, and the
    ledger is written after the data.
    """
    from marketframe.plans import statements as st

    members_table = _table(spark, state, MEMBER_STORE)
    items_table = _table(spark, state, ITEM_STORE)
    ledger_table = _table(spark, state, FILING_LEDGER)
    member_keys = ["member_name", "archive_id", "pos"]

    def handle(batch: DataFrame, epoch: int) -> None:
        listed = st.list_members(batch).drop("member_path").withColumn(PART, _period_part()).persist()
        touched = members_table.merge(listed, last_per_key(["member_name"], ["landed_at", "archive_id", "pos"]),
                                      _staging(state, MEMBER_STORE, epoch))
        # The members of this batch that won their name are the ones to unpack and parse.
        changed = (members_table.read(touched).filter(F.col("member_name").endswith(".html"))
                   .join(listed.select(*member_keys).distinct(), member_keys, "left_semi").persist())
        parsed = st.parse_members(st.read_members(batch, changed)).persist()
        items = st.with_keys(st.items_of(st.statement_rows(st.classify_tables(parsed)))).select(
            "member_name", "stock_id", "year", "quarter", "statement", "period", "row_no", "code",
            "subject_en", "subject_zh", "amount_raw", "amount").withColumn(PART, _period_part())
        ledger = st.filing_records(parsed).select("member_name", "status", "reason", "items").withColumn(PART, _period_part())
        names = changed.select("member_name")

        def replace_changed(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(names, "member_name", "left_anti").unionByName(new)

        # Items and ledger rows sit in their member's period, one of the periods touched.
        items_table.merge(items, replace_changed, _staging(state, ITEM_STORE, epoch), parts=touched)
        ledger_table.merge(ledger, replace_changed, _staging(state, FILING_LEDGER, epoch), parts=touched)
        for frame in (parsed, changed, listed):
            frame.unpersist()

    _run(spark, landing, state, handle, files_per_batch, ARCHIVES)
    items = items_table.read()
    return items.select("stock_id", "year", "quarter", "statement", "row_no", "code", "amount")


def filing_ledger_of(spark: SparkSession, state: str) -> DataFrame | None:
    """The filing ledger a filing stream keeps under ``state``."""
    ledger = _table(spark, state, FILING_LEDGER).read()
    return None if ledger is None else ledger.drop(PART)


# --------------------------------------------------------------------------
# Company profiles
# --------------------------------------------------------------------------

ARTICLE_STORE, MENTION_STORE, PROFILE_STORE = "news_articles", "company_mentions", "company_profiles"
# Hash buckets of the article and company tables. A batch rewrites only the buckets of what it changes.
BUCKETS = 32


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("string")


def _follow_mentions(spark: SparkSession, landing: str, state: str, names: DataFrame, files_per_batch: int | None,
                     after: Callable[[DataFrame, list[str]], None] | None = None) -> PartitionedTable:
    """Keep the stored company mentions current as articles land; returns their table.

    An article is known by its headline, and its latest fetch holds. The article table remembers which fetch that is and
    which companies it names, so a batch finds what it changes by headline, and the rows to replace by company. Mentions
    that the new fetch lacks go too, even if none is left. The article table is written last: a batch that broke off is
    found changed again and repeats its writes.

    ``after`` is called with the companies (bucket, name) whose mentions a batch changed, and their buckets.
    """
    from marketframe.plans.news import article_mentions, articles_of, company_mentions_of, company_names

    known = company_names(names)
    articles, mentions = (PartitionedTable(spark, os.path.join(state, "tables", name), "bucket") for name in (ARTICLE_STORE, MENTION_STORE))

    def handle(batch: DataFrame, epoch: int) -> None:
        pages = batch.filter((F.col("source") == "news_article") & (F.col("status") == 200) & F.col("body").isNotNull())
        latest = pick_per_key(articles_of(pages.select("page_id", "url", "seq", "body")), ["headline"], ["seq"], columns=["date", "tags", "seq"])
        path = _staging(state, "articles", epoch)
        article_mentions(latest, known).select("*", _bucket("headline").alias("bucket"), F.array_distinct(F.col("companies")["name"]).alias("names")).write.parquet(path)
        fresh = spark.read.parquet(path)
        stored = fresh.select("bucket", "headline", "seq", "names").limit(0)
        if articles.exists():
            stored = articles.read([r[0] for r in fresh.select("bucket").distinct().collect()])
        stored = stored.select("headline", F.col("seq").alias("stored_seq"), F.col("names").alias("stored_names"))
        changed = fresh.join(stored, "headline", "left").filter(F.col("stored_seq").isNull() | (F.col("seq") > F.col("stored_seq"))).persist()

        touched = changed.select(F.explode(F.array_union("names", F.coalesce("stored_names", F.array().cast("array<string>")))).alias("name"))
        companies = touched.distinct().withColumn("bucket", _bucket("name")).persist()
        buckets = [r[0] for r in companies.select("bucket").distinct().collect()]
        headlines = changed.select("headline")
        rows = company_mentions_of(changed).withColumn("bucket", _bucket("name"))
        mentions.merge(rows, lambda old, new: old.join(headlines, "headline", "left_anti").unionByName(new),
                       _staging(state, MENTION_STORE, epoch), parts=buckets)
        if after is not None:
            after(companies, buckets)
        articles.merge(changed.select("bucket", "headline", "seq", "names"), last_per_key(["headline"], ["seq"]),
                       _staging(state, ARTICLE_STORE, epoch))
        companies.unpersist()
        changed.unpersist()
        remove_own_folder(spark, path)

    _run(spark, landing, state, handle, files_per_batch)
    return mentions


def company_mentions_stream(spark: SparkSession, landing: str, state: str, names: DataFrame,
                            files_per_batch: int | None = None) -> DataFrame:
    """Every mention of a company in the news: headline, pos of the tag, name, date, and the article's topics and advisors.

    ``names`` lists the known companies. Landed again, an article's latest fetch replaces all its mentions.
    """
    stored = _follow_mentions(spark, landing, state, names, files_per_batch).read()
    return stored.select("headline", "pos", "name", "date", F.array_distinct("topics").alias("topics"), F.array_distinct("advisors").alias("advisors"))


def company_profile_stream(spark: SparkSession, landing: str, state: str, base_profiles: DataFrame,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep company profiles current as articles land.

    A profile follows from ``base_profiles`` and the stored mentions of its company. Each batch works out anew the profiles
    of the companies whose mentions it changed, and reads and writes only their buckets. A replayed batch writes the same rows.
    """
    from marketframe.plans.news import profile_updates

    base = base_profiles.select("name", "tags", "advisors", "advised_times")
    profiles = PartitionedTable(spark, os.path.join(state, "tables", PROFILE_STORE), "bucket")
    mentions = PartitionedTable(spark, os.path.join(state, "tables", MENTION_STORE), "bucket")

    def update(companies: DataFrame, buckets: list[str]) -> None:
        names = companies.select("name")
        theirs = mentions.read(buckets).join(names, "name", "left_semi")
        updated = profile_updates(theirs, base.join(names, "name", "left_semi")).withColumn("bucket", _bucket("name"))
        profiles.merge(updated, lambda old, new: old.join(names, "name", "left_anti").unionByName(new),
                       _staging(state, PROFILE_STORE, 0), parts=buckets)

    _follow_mentions(spark, landing, state, base, files_per_batch, update)
    updated = profiles.read().drop("bucket")
    return base.join(updated.select("name"), "name", "left_anti").unionByName(updated)
