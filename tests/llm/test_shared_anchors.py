"""Anchors that several texts have are found however their sorted rows are cut into batches."""

import pyarrow as pa
import pytest

from marketframe.llm.repeated_bytes import ALONE, MORE, SHARED, shared_anchors


@pytest.mark.parametrize("width", [1, 2, 3, 20])
def test_shared_anchors_across_batches(width):
    rows = [(1, 10, ALONE), (2, 10, ALONE), (2, 11, ALONE), (2, 12, ALONE), (3, 10, SHARED), (4, 10, MORE), (5, 11, ALONE), (6, 10, ALONE), (6, 12, SHARED)]
    table = pa.table({"anchor": pa.array([r[0] for r in rows], pa.int64()), "doc_id": pa.array([r[1] for r in rows], pa.int64()),
                      "known": pa.array([r[2] for r in rows], pa.int8())})
    found = [tuple(r.values()) for batch in shared_anchors(iter(table.to_batches(max_chunksize=width))) for r in batch.to_pylist()]
    assert found == [(2, 10), (2, 11), (2, 12), (3, 10), (4, 10), (6, 10), (6, 12)]


def test_no_rows():
    nothing = pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.int8())], names=["anchor", "doc_id", "known"])
    assert list(shared_anchors(iter([]))) == list(shared_anchors(iter([nothing]))) == []
