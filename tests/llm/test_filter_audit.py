"""Tests for the filter order audit against a reference that applies the filters sequentially."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from oddsmith.llm import queries, queries_sql
from oddsmith.llm.filter_audit import PackedCounters, audit_filters
from oddsmith.llm.text_filters import FLAG_COLUMNS, flag_documents
from tests.llm.corpora import (
    row_counts,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

DISTINCT_WORDS = [f"w{index}" for index in range(200)]

# Synthetic texts on both sides of each threshold, mapped to the filters that they fail.
BOUNDARY_CASES = {
    " ".join(DISTINCT_WORDS): "",
    "\t".join(DISTINCT_WORDS[1:]) + "\xa0x ": "A",
    "\x0b".join(DISTINCT_WORDS[:100] * 2): "",
    " ".join(DISTINCT_WORDS[:100] * 2 + ["w0"]): "B",
    "a A a A": "AC",
    "ABC" + "🙂" * 97: "A",
    "ABC" + "É" * 96: "AC",
    "| | |": "ABD",
}


def reference_failed_filters(documents: list) -> list[str]:
    def get_failed_filters(doc_id: int | None, text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same_text_ids = [
            other_id
            for other_id, other_text in documents
            if (other_text or "") == text and other_id is not None
        ]
        conditions = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
        )
        return "".join(
            filter_id for filter_id, fails in zip("ABCDE", conditions) if fails
        )

    return [get_failed_filters(doc_id, text or "") for doc_id, text in documents]


def reference_filter_audit(
    group: str, documents: list[tuple[str, bool, bool]]
) -> list[tuple]:
    rows, shapley = [], Counter()
    for order in map("".join, permutations("ABCDE")):
        remaining, already_removed = documents, []
        for step, filter_id in enumerate(order, 1):
            removed = [doc for doc in remaining if filter_id in doc[0]]
            remaining = [doc for doc in remaining if filter_id not in doc[0]]
            n_redundant = sum(filter_id in doc[0] for doc in already_removed)
            n_unique = sum(doc[0] == filter_id for doc in documents)
            lost_per_label = (sum(doc[index] for doc in removed) for index in (1, 2))
            rows.append(
                (
                    group,
                    order,
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *lost_per_label,
                )
            )
            already_removed, shapley[filter_id] = already_removed + removed, shapley[
                filter_id
            ] + len(removed)
    return [(*row, shapley[row[1][row[2] - 1]]) for row in rows]


def test_filters_trigger_at_exact_thresholds(spark):
    rows = sorted(
        flag_documents(make_corpus(spark, enumerate(BOUNDARY_CASES))).collect()
    )
    actual = [
        "".join(
            filter_id for filter_id, flag in zip("ABCDE", FLAG_COLUMNS) if row[flag]
        )
        for row in rows
    ]
    assert actual == list(BOUNDARY_CASES.values())


def test_two_filter_audit_matches_hand_computed_result(spark):
    rows = [(None, True, True)] * 2 + [
        ("", True, None),
        ("", False, True),
        ("", None, False),
    ]
    docs = spark.createDataFrame(rows, "mask string, part boolean, counts boolean")
    fail_conditions = {"x": F.col("part"), "y": F.col("counts")}
    actual = audit_filters(
        docs, fail_conditions, F.col("mask"), {"un named": F.col("mask").isNull()}
    )
    assert actual.columns[-2:] == ["un named_lost", "shapley"]
    assert sorted(map(tuple, actual.collect())) == [
        ("", "xy", 1, 2, 3, 0, 1, 2, 4),
        ("", "xy", 2, 1, 1, 2, 1, 0, 4),
        ("", "yx", 1, 2, 3, 0, 1, 2, 4),
        ("", "yx", 2, 1, 1, 2, 1, 0, 4),
    ]


def test_packed_counters_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters("ABCDE", ["good_lost"])
    large_count = 2**55
    total = counters.pack(0, 2**63 - 1 - large_count, 0) + counters.pack(
        0b10000, large_count, large_count - 1
    )
    *_, fourth_step, fifth_step = counters.unpack(total).slice(0, 5).to_pylist()
    assert [*fourth_step.values()] == ["ABCDE", 4, 2**63 - 1, 0, 0, 0, 0, 0]
    assert [*fifth_step.values()] == [
        "ABCDE",
        5,
        2**63 - 1 - large_count,
        large_count,
        0,
        large_count,
        large_count - 1,
        120 * large_count,
    ]
    with pytest.raises(OverflowError):
        counters.unpack(counters.pack(1, 2**62, 0))


@pytest.mark.usefixtures("either_join")
def test_audit_matches_sequential_filtering_on_edge_cases(spark, tmp_path):
    documents = [*make_edge_case_documents(), *enumerate([*BOUNDARY_CASES] * 2, 20)]
    docs = with_conflicting_columns(make_corpus(spark, documents))
    lang = F.when(F.col("doc_id") % 3 == 0, "de").when(F.col("doc_id") % 3 == 1, "")
    docs.withColumn("lang", lang).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(1, 1, None), (1, 1, 0), (7, None, 1), (8, 1, 1), (28, 1, 0)]
    labels += [(None, 1, 1), (99, 1, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    with_conflicting_columns(labels_df).write.parquet(str(tmp_path / "labels.parquet"))

    groups = {"de": [], "": []}
    for (doc_id, _), failed_filters in zip(
        documents, reference_failed_filters(documents)
    ):
        group = "de" if doc_id is not None and doc_id % 3 == 0 else ""
        groups[group].append((failed_filters, doc_id in (1, 8, 28), doc_id in (7, 8)))
    expected = Counter(
        row
        for group, group_docs in groups.items()
        for row in reference_filter_audit(group, group_docs)
    )
    actual = queries.filter_interactions(spark, str(tmp_path))
    assert row_counts(actual, "*") == expected
    assert_matches_sql(actual, str(tmp_path), queries_sql.FILTER_INTERACTIONS)


def test_empty_corpus_returns_no_rows(spark):
    flags = flag_documents(make_edge_case_corpus(spark).limit(0), ["key"])
    assert audit_filters(flags, {"A": F.col("is_copy")}, F.col("key")).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.filter_interactions(spark, medium_dir)
    assert_matches_sql(actual, medium_dir, queries_sql.FILTER_INTERACTIONS)
