"""Deduplication of redelivered rows in a stream."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import unique_column_name


def drop_redeliveries(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row no matter how late duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state.
    Each Arrow batch is therefore deduplicated before the shuffle, so a row delivered millions of
    times cannot overload that task. This step shares a Python round trip with any scoring UDFs
    immediately upstream.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(keys).append_column(
            "_row", [np.arange(len(keys))]
        )
        first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("_row", "min")]
        )
        is_first = np.zeros(len(keys), bool)
        is_first[first_rows["_row_min"].to_numpy()] = True
        return pa.array(is_first)

    # The result depends on batch boundaries, so the UDF is marked nondeterministic. This also
    # prevents the filter from being pushed down below the scoring step.
    flag_col = unique_column_name("is_first")
    flagged_df = rows.withColumn(
        flag_col, is_first_in_batch.asNondeterministic()(F.struct(*key))
    )
    return flagged_df.where(flag_col).drop(flag_col).dropDuplicates(key)
