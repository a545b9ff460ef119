"""The select step on batches of many large pages."""

import weakref

import pyarrow as pa
from pyspark.sql import types as T

from marketframe.session import BATCH_SETTING, ensure_small_batches
from marketframe.sources.pages import decoded_pages, select_step


def test_extracted_strings_are_handed_on_before_the_batch_is_read_through(spark):
    held = []

    class Cells(list):
        """A list that tells when it is let go."""

    def layout(text: str) -> dict:
        cells = Cells([text[:3]])
        held.append(weakref.ref(cells))
        return {"cells": cells, "held": sum(ref() is not None for ref in held)}

    pages = [(n, bytearray(b"%03d" % n + b"." * 400_000)) for n in range(40)]
    df = spark.createDataFrame(pages, "page_id long, body binary").coalesce(1)
    fields = T.StructType([T.StructField("cells", T.ArrayType(T.StringType())), T.StructField("held", T.IntegerType())])
    rows = select_step(df, layout, fields, keep=["page_id"], spread=False).collect()
    assert [(r.page_id, r.cells, r.parsed) for r in rows] == [(n, [f"{n:03d}"], True) for n in range(40)]
    assert max(r.held for r in rows) <= 5


def test_workers_get_pages_in_small_batches(spark):
    pages = spark.range(0, 60, numPartitions=1).selectExpr("id AS page_id", "cast(repeat('.', 500000) AS binary) AS body")
    decoded_pages(pages, ["page_id"])

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r.size for r in pages.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 9_000_000


def test_a_batch_size_of_the_session_is_kept(spark):
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        spark.conf.set(BATCH_SETTING, "2m")
        ensure_small_batches(spark)
        assert spark.conf.get(BATCH_SETTING) == "2m"
    finally:
        spark.conf.set(BATCH_SETTING, before) if before else spark.conf.unset(BATCH_SETTING)
