"""Tests that Arrow batches and slices respect their size limits without dropping rows."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    slice_bounds,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.integers(0, 5_000)))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes):
    bounds = slice_bounds(pa.array(sizes, pa.int32()), limit=3_000)
    chunks = [sizes[start : start + length] for start, length in bounds]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(filter(None, chunk[:-1])) < 3_000 for chunk in chunks)


def test_limits_batch_bytes_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(300, numPartitions=1).selectExpr("repeat('x', 50000) AS text")
    (max_bytes,) = (
        texts.mapInArrow(get_batch_sizes, "n_bytes bigint").groupBy().max().first()
    )
    assert max_bytes < BATCH_BYTES + 60_000

    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1g")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1g"
