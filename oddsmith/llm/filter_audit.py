"""Count the documents each filter removes, for every possible filter order.

A document's outcome under any order is determined by its *mask*, the bitmask of filters it fails.
Each mask maps to a big integer of packed counters, with one field per order, step and outcome that
indicates whether the document counts there. Summing these integers updates all counters at once
(600 steps for five filters). Fields are 64 bits wide and no table has 2**63 rows, so a sum never
overflows into the next field.

Documents are pre-aggregated by mask before the shuffle, so each partition's task adds one product
per mask regardless of how many documents the partition contains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import quote_identifier

# Every task receives the packed counters for all masks, which would be 170 MiB with seven filters.
MAX_FILTERS = 6

OUTCOMES = ("kept", "removed", "redundant", "unique_fails")

_COUNTER_DTYPE = np.dtype("<i8")


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    partition_col: Column,
    groups: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count documents per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``partition_col`` supplies the ``part`` column. ``fail_conditions`` maps each single-character
    filter name to its failure condition; an order is the concatenation of those names. ``groups``
    maps names to conditions that select documents whose removal should be tracked.

    - ``kept``: documents remaining after the step, and ``removed``: documents the step removes.
    - ``redundant``: documents that fail the step's filter but were removed earlier.
    - ``unique_fails``: documents that fail only the step's filter.
    - ``<group>_lost``: members of the group that the step removes.
    - ``shapley``: the filter's ``removed`` summed over all orders. Divide by the number of orders
      to get the filter's Shapley share of all removals.

    Null conditions are treated as false, and a null ``part`` as the empty string. Duplicate rows
    are all counted. Other columns are ignored, and empty input produces no rows.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS or any(
        len(name) != 1 for name in fail_conditions
    ):
        raise ValueError(
            f"Need 1 to {MAX_FILTERS} filters, each named by one character."
        )
    group_conditions = {
        f"{name}_lost": is_member for name, is_member in (groups or {}).items()
    }
    counters = PackedCounters(list(fail_conditions), list(group_conditions))
    mask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(fail_conditions.values())
    )
    mask_counts = docs.groupBy(
        F.coalesce(partition_col.cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
    ).agg(
        F.array(F.count("*"), *map(F.count_if, group_conditions.values())).alias(
            "counts"
        )
    )

    def audit_partition(table: pa.Table) -> pa.Table:
        pairs = zip(table["mask"].to_pylist(), table["counts"].to_pylist())
        step_counts = counters.unpack(
            sum(counters.pack(mask, *counts) for mask, counts in pairs)
        )
        return step_counts.add_column(
            0, "part", pa.repeat(table["part"][0], len(step_counts))
        )

    count_fields = ", ".join(
        f"{quote_identifier(name)} bigint"
        for name in [*OUTCOMES, *group_conditions, "shapley"]
    )
    schema = f"part string, filter_order string, step int, {count_fields}"
    return mask_counts.groupBy("part").applyInArrow(audit_partition, schema)


class PackedCounters:
    """Counters packed into a big integer: one *plane* per outcome, one field per order and step.

    The ``OUTCOMES`` planes occupy the lowest bits, followed by the planes for ``group_cols``.
    """

    def __init__(self, filter_names: Sequence[str], group_cols: Sequence[str]) -> None:
        self._filters = filter_names
        self._planes = [*OUTCOMES, *group_cols]
        self._orders = np.array(list(permutations(range(len(filter_names)))))
        self._plane_bytes = self._orders.size * _COUNTER_DTYPE.itemsize
        self._outcomes, self._removals = zip(
            *map(self._integers, range(2 ** len(filter_names)))
        )

    def pack(self, mask: int, n_documents: int, *group_counts: int) -> int:
        """Pack the counters for documents with the same mask, given the count in each group."""
        packed = n_documents * self._outcomes[mask]
        for plane, n in enumerate(group_counts, len(OUTCOMES)):
            packed += n * self._removals[mask] << 8 * self._plane_bytes * plane
        return packed

    def unpack(self, packed: int) -> pa.Table:
        """Unpack summed counters into a table with one row per order and step."""
        buffer = packed.to_bytes(self._plane_bytes * len(self._planes), "little")
        planes = np.frombuffer(buffer, _COUNTER_DTYPE).reshape(len(self._planes), -1)
        counts = dict(zip(self._planes, planes))
        filter_indices = self._orders.ravel()
        n_orders, n_steps = self._orders.shape
        # Sum as Python ints so that int64 overflow raises an error instead of wrapping around.
        shapley = [
            sum(counts["removed"][filter_indices == i].tolist()) for i in range(n_steps)
        ]
        order_labels = [
            "".join(self._filters[i] for i in order) for order in self._orders
        ]
        return pa.table(
            {
                "filter_order": np.repeat(order_labels, n_steps),
                "step": np.tile(np.arange(1, n_steps + 1, dtype=np.int32), n_orders),
                **counts,
                "shapley": pa.array(shapley, pa.int64()).take(filter_indices),
            }
        )

    def _integers(self, mask: int) -> tuple[int, int]:
        """Return one document's packed outcome planes and, separately, its removal plane."""
        failed = (mask >> self._orders & 1).astype(bool)
        n_failed = failed.cumsum(axis=1)
        removed = failed & (n_failed == 1)
        planes = [
            n_failed == 0,
            removed,
            failed & ~removed,
            failed & (mask.bit_count() == 1),
        ]
        return _pack_counters(np.stack(planes)), _pack_counters(removed)


def _pack_counters(counts: np.ndarray) -> int:
    return int.from_bytes(counts.astype(_COUNTER_DTYPE).tobytes(), "little")
