"""Test that both lookup join strategies agree and the Bloom filter has no false negatives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddsmith.llm import queries
from oddsmith.llm.bloom import BloomFilter
from oddsmith.llm.frames import LookupTable
from oddsmith.storage import ScratchScope, materialize
from tests.llm.corpora import row_counts, with_conflicting_columns
from tests.support import get_physical_plan, list_scratch_entries


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    bloom_filter = BloomFilter(
        materialize(spark.range(0, 300_000, 10).toDF("key")), materialize
    )
    candidates, rejected = bloom_filter.sift(
        spark.range(300_000), F.col("id").cast("int")
    )
    assert (
        rejected.where("id % 10 = 0").isEmpty()
        and candidates.count() + rejected.count() == 300_000
    )
    assert candidates.where("id % 10 > 0").count() < 0.007 * 270_000
    assert "Exchange" not in get_physical_plan(candidates)


@pytest.mark.usefixtures("either_join")
def test_lookup_handles_null_and_skewed_keys(spark):
    ids = [None, None, *range(40), *[7] * 60]
    df = with_conflicting_columns(
        spark.createDataFrame([(i,) for i in ids], "id bigint")
    )
    lookup = LookupTable(spark.range(0, 30, 7).selectExpr("id AS key", "-id AS own"))
    join_key = F.col("id")
    values = {i: -i for i in range(0, 30, 7)}
    for is_selective in (False, True):
        enriched = lookup.extend(
            df, join_key, lambda entry: {"own": entry["own"]}, is_selective
        )
        assert enriched.columns == [*df.columns, "own"]
        assert row_counts(enriched, "id", "own") == Counter(
            (i, values.get(i)) for i in ids
        )
    assert row_counts(lookup.matching(df, join_key), "id") == Counter(
        (i,) for i in ids if i in values
    )
    assert row_counts(lookup.missing(df, join_key), "id") == Counter(
        (i,) for i in ids if i not in values
    )


@pytest.mark.parametrize(
    "query", [queries.near_copy_groups, queries.nearest_embeddings]
)
def test_scratch_scope_releases_intermediate_tables(spark, small_dir, query):
    entries_before = list_scratch_entries(spark)
    with ScratchScope(spark) as scope:
        assert query(spark, small_dir).count() and scope.stored_bytes()
    assert list_scratch_entries(spark) == entries_before
