"""The exchanges' daily quote files, from raw CSV bytes to stored quotes and a ledger of files."""

from __future__ import annotations

import csv
import os
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.store import PartitionedTable
from marketframe.operators.upsert import pick_per_key
from marketframe.plans.exchange import QUOTE_COLUMNS, QUOTE_KEYS, clean_quote_lines
from marketframe.plans.loads import PART, upsert_by_date
from marketframe.session import ensure_importable, run_folder
from marketframe.sources.pages import decode_body
from marketframe.sources.tables import read_table

FIELDS = ("stock_code", "stock_name", "trade_volume", "transactions", "trade_value", "open", "high", "low", "close", "change")
# The headers of those fields in the files of each market.
HEADERS = {
    "listed": ("證券代號", "證券名稱", "成交股數", "成交筆數", "成交金額", "開盤價", "最高價", "最低價", "收盤價", "漲跌價差"),
    "otc": ("代號", "名稱", "成交股數", "成交筆數", "成交金額", "開盤", "最高", "最低", "收盤", "漲跌"),
}


def file_lines(content: bytes, feed: str) -> list[tuple] | None:
    """(line number, fields in the order of ``FIELDS``) of a file; None when it can't be read or lacks a column.

    Lines with more fields than the header are left out, missing fields are None.
    """
    _, text = decode_body(content)
    if text is None or feed not in HEADERS:
        return None
    lines = [next(csv.reader([line]), []) for line in re.split(r"\r\n|\r|\n", text.removeprefix("\ufeff"))]
    header = [h.strip() for h in lines[0]]
    if not set(HEADERS[feed]) <= set(header):
        return None
    places = [header.index(h) for h in HEADERS[feed]]
    return [(n, [line[p] if p < len(line) else None for p in places]) for n, line in enumerate(lines[1:], 2) if len(line) <= len(header)]


def feed_lines(files: DataFrame) -> DataFrame:
    """The lines of all files as text columns; besides, each file has a line 0, ``readable`` or not."""
    ensure_importable(files.sparkSession)
    schema = pa.schema([("file_id", pa.int64()), ("line_no", pa.int32()), ("readable", pa.bool_()), *[(f, pa.string()) for f in FIELDS]])

    def read(batches):
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for file_id, feed, content in zip(*(batch.column(c) for c in ("file_id", "feed", "content"))):
                lines = file_lines(content.as_py(), feed.as_py())
                rows = [(0, [None] * len(FIELDS)), *(lines or ())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id.as_py()] * len(rows), pa.int64()), pa.array([n for n, _ in rows], pa.int32()),
                     pa.array([lines is not None] * len(rows)), *[pa.array(c, pa.string()) for c in zip(*(r for _, r in rows))]], schema=schema)

    types = "file_id long, line_no int, readable boolean, " + ", ".join(f"{f} string" for f in FIELDS)
    about = files.select("file_id", "feed", "file_name", "feed_date", "landed_at")
    return files.select("file_id", "feed", "content").mapInArrow(read, types).join(about, "file_id")


def load_feed_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Merge the landed files into the quotes stored under ``root``, beside the ledger, and return the stored quotes.

    Per stock and date the file landed last wins, then the larger file id, then the later line.
    """
    lines = feed_lines(read_table(spark, folder, "feed_files")).persist()
    try:
        rows = clean_quote_lines(lines, keep=("landed_at", "file_id", "line_no"))
        latest = pick_per_key(rows, QUOTE_KEYS, ["landed_at", "file_id", "line_no"], columns=[c for c in QUOTE_COLUMNS if c not in QUOTE_KEYS])
        quotes = PartitionedTable(spark, os.path.join(root, "quotes"), PART)
        upsert_by_date(quotes, latest, QUOTE_KEYS, os.path.join(root, "_staging", uuid.uuid4().hex))
        given = rows.groupBy("file_id").agg(F.count("*").alias("rows"))
        status = F.when(F.col("readable"), F.lit("completed")).otherwise(F.lit("problem")).alias("status")
        (lines.filter("line_no = 0").join(given, "file_id", "left")
         .select("file_id", "file_name", status, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
         .write.mode("overwrite").parquet(os.path.join(root, "ledger")))
    finally:
        lines.unpersist()
    return quotes.read().select(*QUOTE_KEYS, *[c for c in QUOTE_COLUMNS if c not in QUOTE_KEYS])


def feed_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`load_feed_files` into a new store in the session's shared folder."""
    return load_feed_files(spark, folder, run_folder(spark, "feed-quotes"))
