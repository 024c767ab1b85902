"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import unique_column_name
from oddsmith.llm.bloom import BloomFilter
from oddsmith.operators import joins
from oddsmith.storage import MaterializeFn, materialize


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def row_key(id_column: str = "doc_id", content: Column | None = None) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids. Sorts by id, nulls last."""
    numeric_id = F.col(id_column).cast("bigint")
    return F.struct(
        numeric_id.isNull().alias("lacks_id"),
        F.coalesce(numeric_id, F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty() if content is None else content).alias("content"),
    )


def id_from_row_key(key: Column) -> Column:
    """Extract the original id from a ``row_key``."""
    return F.when(~key["lacks_id"], key["id"])


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline the expression into a lambda, where it is re-evaluated for
    every element.
    """
    return F.get(F.transform(F.array(value), func), 0)


class LookupTable:
    """A materialized table with a size estimate and one row per ``key``, for skew-tolerant joins.

    Small tables are broadcast. Larger ones use a shuffle join with hot keys salted, and a Bloom
    filter on the keys excludes most unmatched rows from the shuffle.
    """

    def __init__(self, table: DataFrame, keep: MaterializeFn = materialize) -> None:
        self.table, self._keep = keep(table), keep
        entry_bytes = (
            F.octet_length(F.to_json(F.struct("*"))).cast("bigint") + joins.ENTRY_BYTES
        )
        self.n_bytes = self.table.agg(F.sum(entry_bytes)).first()[0] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    def extend(
        self,
        df: DataFrame,
        key: Column,
        build_columns: Callable[[Column], Mapping[str, Column]],
        few_match: bool = False,
    ) -> DataFrame:
        """Left join and add columns derived from each row's entry (a struct, or null if unmatched).

        Set ``few_match`` when scanning ``df`` twice is cheaper than shuffling all of it.
        """
        joined, entry_col = (
            self._join_few(df, key) if few_match else self._join(df, key)
        )
        return joined.withColumns(dict(build_columns(F.col(entry_col)))).drop(entry_col)

    def matching(self, df: DataFrame, key: Column, *fields: str) -> DataFrame:
        """Return the rows with a matching entry (inner join), adding its ``fields`` as columns."""
        joined, entry_col = self._join(
            self._filter.sift(df, key)[0] if self._filter else df, key
        )
        matched = joined.where(F.col(entry_col).isNotNull())
        return matched.withColumns(
            {name: F.col(entry_col)[name] for name in fields}
        ).drop(entry_col)

    def missing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows with no matching entry (anti join)."""
        joined, entry_col = self._join_few(df, key)
        return joined.where(F.col(entry_col).isNull()).drop(entry_col)

    @cached_property
    def _filter(self) -> BloomFilter | None:
        return (
            BloomFilter(self.table, self._keep)
            if self.n_bytes > joins.BROADCAST_BYTES
            else None
        )

    def _join_few(self, df: DataFrame, key: Column) -> tuple[DataFrame, str]:
        if not self._filter:
            return self._join(df, key)
        candidates, unmatched = self._filter.sift(df, key)
        joined, entry_col = self._join(candidates, key)
        return joined.union(unmatched.withColumn(entry_col, F.lit(None))), entry_col

    def _join(self, df: DataFrame, key: Column) -> tuple[DataFrame, str]:
        join_key = unique_column_name("key")
        entry_col = unique_column_name("entry")
        entries = self.table.select(
            F.col("key").alias(join_key), F.struct("*").alias(entry_col)
        )
        joined = joins.join_lookup(
            df.withColumn(join_key, key), entries, join_key, self.n_bytes
        )
        return joined.drop(join_key), entry_col


def deduplicate_by_row_key(
    df: DataFrame, id_column: str = "doc_id", content: Column | None = None
) -> DataFrame:
    """Keep one row per ``row_key``.

    Only rows with duplicate ids are shuffled. If there are none, the only cost is a scan of the ids.
    """
    id_key = F.struct(F.col(id_column).alias("id"))
    duplicate_ids = df.groupBy(id_key.alias("key")).count().where(F.col("count") > 1)
    if duplicate_ids.count() == 0:
        return df
    duplicates = LookupTable(duplicate_ids)
    key_col = unique_column_name("row")
    candidates = duplicates.matching(df, id_key).withColumn(
        key_col, row_key(id_column, content)
    )
    return duplicates.missing(df, id_key).unionByName(
        candidates.dropDuplicates([key_col]).drop(key_col)
    )
