"""Builders for small landed tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

PAGE_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("path", pa.string()), ("source", pa.string()),
    ("status", pa.int32()), ("fetched_at", pa.timestamp("us")), ("seq", pa.int64()), ("body", pa.binary()),
])
FEED_SCHEMA = pa.schema([
    ("feed", pa.string()), ("file_name", pa.string()), ("feed_date", pa.string()), ("landed_at", pa.timestamp("us")),
    ("line_no", pa.int32()), ("stock_code", pa.string()), ("stock_name", pa.string()), ("trade_volume", pa.string()),
    ("transactions", pa.string()), ("trade_value", pa.string()), ("open", pa.string()), ("high", pa.string()),
    ("low", pa.string()), ("close", pa.string()), ("change", pa.string()),
])
FRAGMENT_SCHEMA = pa.schema([
    ("doc_id", pa.string()), ("page", pa.int32()), ("seq", pa.int64()), ("x", pa.float64()), ("y", pa.float64()),
    ("text", pa.string()),
])
ARCHIVE_SCHEMA = pa.schema([
    ("archive_id", pa.int64()), ("path", pa.string()), ("landed_at", pa.timestamp("us")), ("content", pa.binary()),
])
PROFILE_SCHEMA = pa.schema([
    ("name", pa.string()), ("tags", pa.list_(pa.string())), ("advisors", pa.list_(pa.string())),
    ("advised_times", pa.list_(pa.date32())),
])
BRANCH_SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])


def write(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def page(page_id: int, source: str, body: str | bytes | None, url: str = "https://site.example/x",
         path: str | None = None, status: int = 200, seq: int | None = None, charset: str = "utf-8") -> dict:
    data = body.encode(charset) if isinstance(body, str) else body
    return {"page_id": page_id, "url": url, "path": path, "source": source, "status": status,
            "fetched_at": dt.datetime(2023, 2, 10, 9, 0) + dt.timedelta(minutes=page_id),
            "seq": page_id if seq is None else seq, "body": data}


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, content in members.items():
            zf.writestr(name, content)
    return buf.getvalue()
