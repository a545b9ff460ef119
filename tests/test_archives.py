"""Archives in one Arrow batch."""

import tracemalloc

import pyarrow as pa

from marketframe.sources.archives import _rows


def test_one_archive_is_copied_at_a_time():
    batch = pa.RecordBatch.from_pylist([{"archive_id": n, "content": bytes(1 << 20)} for n in range(20)])
    tracemalloc.start()
    try:
        assert [(row["archive_id"], len(row["content"])) for row in _rows(batch)] == [(n, 1 << 20) for n in range(20)]
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()
