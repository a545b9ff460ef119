"""Landed ZIP archives and their member files.

Archives are opened in ``mapInArrow`` next to the scan, in two steps. ``list_members`` gives the directory of every archive
that can be read whole, without any content, so that callers pick the members they want from small rows. ``read_members``
then unpacks just those, one Arrow batch per archive.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.session import ensure_importable, ensure_small_batches

LISTED = "archive_id long, archive_path string, landed_at timestamp_ntz, pos int, member_path string, member_name string, size long, error string"
# What a cut-off, damaged or encrypted archive raises while it is read, whatever its compression.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError, TypeError)
CHUNK = 1 << 20


def _files(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [info for info in archive.infolist() if not info.is_dir()]


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of ``batch`` one by one, so that no more than one archive is copied at a time."""
    return (batch.slice(n, 1).to_pylist()[0] for n in range(batch.num_rows))


def _listed(content: bytes | None) -> list[dict]:
    """The files of an archive, each read through once, since a damaged one shows only then."""
    found = []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for pos, info in enumerate(_files(archive)):
            with archive.open(info) as member:
                size = 0
                while chunk := member.read(CHUNK):
                    size += len(chunk)
            found.append({"pos": pos, "member_path": info.filename, "member_name": info.filename.rsplit("/", 1)[-1], "size": size})
    return found


def _directory(archives: DataFrame) -> DataFrame:
    ensure_importable(archives.sparkSession)
    ensure_small_batches(archives.sparkSession)
    schema = archives.sparkSession.createDataFrame([], LISTED).schema
    arrow = to_arrow_schema(schema, timestamp_utc=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                own = {"archive_id": row["archive_id"], "archive_path": row["path"], "landed_at": row["landed_at"]}
                try:
                    found = [own | member for member in _listed(row["content"])]
                except UNREADABLE as exc:
                    found = [own | {"error": f"{type(exc).__name__}: {exc}"}]
                yield pa.RecordBatch.from_pylist(found, schema=arrow)

    return archives.select("archive_id", "path", "landed_at", "content").mapInArrow(run, schema)


def list_members(archives: DataFrame) -> DataFrame:
    """One row per file in every archive that can be read whole: archive_id, archive_path, landed_at, pos (from 0),
    member_path, member_name (the part after the last ``/``) and size in bytes."""
    return _directory(archives).filter(F.col("error").isNull()).drop("error")


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives of which at least one file can't be read, with the error."""
    return _directory(archives).filter(F.col("error").isNotNull()).select("archive_id", "archive_path", "error")


def read_members(archives: DataFrame, picked: DataFrame) -> DataFrame:
    """``content`` of the members ``picked`` (archive_id, pos, member_name), beside those columns, archive_path and size."""
    ensure_importable(archives.sparkSession)
    ensure_small_batches(archives.sparkSession)
    wanted = picked.groupBy("archive_id").agg(F.collect_list(F.struct("pos", "member_name")).alias("wanted"))
    schema = archives.sparkSession.createDataFrame([], "archive_id long, archive_path string, pos int, member_name string, size long, content binary").schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                    files = _files(archive)
                    for member in row["wanted"]:
                        body = archive.read(files[member["pos"]])
                        yield pa.RecordBatch.from_pylist([member | {"archive_id": row["archive_id"], "archive_path": row["path"],
                                                                    "size": len(body), "content": body}], schema=arrow)

    return archives.select("archive_id", "path", "content").join(wanted, "archive_id").mapInArrow(run, schema)
