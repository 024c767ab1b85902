"""A Bloom filter of built-in functions, which keeps rows without a partner out of a shuffle.

All bits of a key lie in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007), so building it is one aggregate and a probe is one array access.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import unique_column_name
from oddsmith.storage import MaterializeFn

# With these, about one stranger in two hundred passes.
BITS_PER_KEY = 16
NUM_HASHES = 5

# The filter goes to every task, so it never exceeds 32 MiB. More keys only let more strangers pass.
MAX_WORDS = 2**22

_PAGE_WORDS = 2**12


class BloomFilter:
    """The values in the ``key`` column of a stored table."""

    def __init__(self, table: DataFrame, keep: MaterializeFn) -> None:
        self._key_type = table.schema["key"].dataType
        self._n_words = min(
            MAX_WORDS, math.ceil((table.count() + 1) * BITS_PER_KEY / 64)
        )
        hashed = F.xxhash64("key")
        blank = table.sparkSession.range(self._n_words).withColumn(
            "bits", F.lit(0).cast("bigint")
        )
        marked = blank.union(table.select(self._word(hashed), _bit_mask(hashed)))
        words = marked.groupBy("id").agg(F.bit_or("bits").alias("bits"))
        in_order = F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"]
        pages = (
            words.groupBy(F.floor(F.col("id") / _PAGE_WORDS))
            .agg(in_order)
            .toDF("id", "bits")
        )
        self._words = keep(pages.agg(F.flatten(in_order).alias("words")))

    def sift(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the table, and those whose key is not."""
        name = unique_column_name("hash")
        # No filter is pushed below a generator, so the key is computed once and not once per bit.
        hashed = rows.withColumn(
            name, F.explode(F.array(F.xxhash64(key.try_cast(self._key_type))))
        )
        bits = _bit_mask(F.col(name))
        passes = (
            F.get(self._words.scalar(), self._word(F.col(name))).bitwiseAND(bits)
            == bits
        )
        return hashed.where(passes).drop(name), hashed.where(~passes).drop(name)

    def _word(self, hashed: Column) -> Column:
        return (F.shiftrightunsigned(hashed, 6 * NUM_HASHES) % self._n_words).cast(
            "int"
        )


def _bit_mask(hashed: Column) -> Column:
    places = [
        F.shiftright(hashed, 6 * each).bitwiseAND(63).cast("int")
        for each in range(NUM_HASHES)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places
    ]
    return reduce(lambda some, more: some.bitwiseOR(more), bits)
