"""Tests for template-based line deduplication, using examples and a reference implementation."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from oddsmith.llm import queries
from oddsmith.llm.line_dedup import _count_fields_per_block, drop_recurring_lines
from oddsmith.sources.tables import read_table
from tests.llm.corpora import (
    row_counts,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_documents,
    generate_text,
)


def reference_line_dedup(documents: list, min_documents: int) -> Counter:
    def parse_line(line: str) -> tuple[tuple, list[str]]:
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked_tokens = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        if not any(char.isalpha() for char in "".join(masked_tokens)):
            return tuple(tokens), tokens
        return (len(tokens), *masked_tokens[:2]), masked_tokens

    lines = [
        (document, line_no, *parse_line(line))
        for document in map(tuple, documents)
        for line_no, line in enumerate((document[1] or "").split("\n"))
    ]
    support = Counter(
        (leaf, *field) for *_, leaf, tokens in lines for field in enumerate(tokens)
    )
    template_occurrences = defaultdict(lambda: defaultdict(set))
    for document, line_no, leaf, tokens in (line for line in lines if line[3]):
        token_support = [support[leaf, *field] for field in enumerate(tokens)]
        threshold = sorted(token_support, reverse=True)[
            math.ceil(7 * len(token_support) / 10) - 1
        ]
        template = tuple(
            token if 2 * n > threshold else "<*>"
            for token, n in zip(tokens, token_support)
        )
        template_occurrences[leaf, template][document].add(line_no)

    dropped_by_doc = defaultdict(set)
    for occurrences in template_occurrences.values():
        if len({text for _, text in occurrences}) >= min_documents:
            for document, line_nos in occurrences.items():
                dropped_by_doc[document] |= line_nos
    result = Counter()
    for doc_id, text in documents:
        dropped = dropped_by_doc[doc_id, text]
        kept_lines = [
            line
            for index, line in enumerate((text or "").split("\n"))
            if index not in dropped
        ]
        result[doc_id, "\n".join(kept_lines) if dropped else text, len(dropped)] += 1
    return result


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("max_block_bytes", [100, 2**23])
def test_drops_templated_lines_with_variable_fields(
    spark, monkeypatch, max_block_bytes
):
    monkeypatch.setattr("oddsmith.llm.line_dedup.MAX_BLOCK_BYTES", max_block_bytes)
    authors = "ada bo cy di ed flo gus hal".split()
    bodies = [
        f"{generate_text(doc_id, 20)}\n\n{doc_id} {doc_id + 1}" for doc_id in range(8)
    ]
    documents = [
        (
            doc_id,
            f"Posted by {author} in the {author}ish section of this fine site\n{bodies[doc_id]}\n"
            f"{2000 + doc_id} All rights reserved,  see https://example.org/{author}\r",
        )
        for doc_id, author in enumerate(authors)
    ]
    # This line has the same leaf (token count and prefix) as the byline, but its other tokens differ.
    same_leaf_doc = (8, "Posted by mistake, so please pay no heed to these words")
    repeated_line_doc = (9, "Again and again\n" * 9)
    actual = drop_recurring_lines(
        make_corpus(spark, [*documents, same_leaf_doc, repeated_line_doc])
    )
    expected = [(doc_id, text, 2) for doc_id, text in enumerate(bodies)]
    expected += [(*same_leaf_doc, 0), (*repeated_line_doc, 0)]
    assert row_counts(actual, "doc_id", "text", "n_dropped_lines") == Counter(expected)


def test_near_duplicate_block_yields_one_row_per_distinct_field(spark):
    rows = [(7, n % 2, 1 + n, f"é b é c {'xyz'[n % 3]}") for n in range(30)]
    blocks = spark.createDataFrame(
        rows, "leaf bigint, block bigint, n_lines bigint, form string"
    )
    expected = Counter()
    for leaf, block, n_lines, form in rows:
        expected.update(
            {(leaf, block, *field): n_lines for field in enumerate(form.split())}
        )
    counts = _count_fields_per_block(blocks)
    assert sorted(counts.collect()) == sorted(
        (*field, n) for field, n in expected.items()
    )
    assert "Generate" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_numeric_lines_require_exact_match_and_duplicate_documents_keep_lines(spark):
    numeric_docs = [(n, f"2024 1 1 0 0 0 0 10{n}\n| 7 | 8 | {n} |") for n in range(6)]
    duplicate_docs = [(n, generate_text(0, 30)) for n in range(10, 20)]
    docs_with_footer = [(doc_id, f"{text}\n- 1 -") for doc_id, text in numeric_docs]
    actual = drop_recurring_lines(make_corpus(spark, docs_with_footer + duplicate_docs))
    assert row_counts(actual, "doc_id", "text") == Counter(
        numeric_docs + duplicate_docs
    )


def test_saturated_bloom_filter_does_not_change_result(spark, small_dir, monkeypatch):
    monkeypatch.setattr("oddsmith.llm.bloom.MAX_WORDS", 1)
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    assert row_counts(drop_recurring_lines(docs, 2), "*") == reference_line_dedup(
        docs.collect(), 2
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    actual = drop_recurring_lines(make_edge_case_corpus(spark), min_documents=2)
    assert row_counts(
        actual, "doc_id", "text", "n_dropped_lines"
    ) == reference_line_dedup(make_edge_case_documents(), 2)
    assert actual.columns == make_edge_case_corpus(spark).columns
    assert set(row_counts(actual, "key", "tokens", "line")) == {("theirs",) * 3}


def test_empty_corpus_returns_no_rows(spark):
    assert drop_recurring_lines(make_edge_case_corpus(spark).limit(0)).count() == 0


@pytest.mark.parametrize("max_block_bytes", [100, 2**23])
def test_query_matches_reference_implementation(
    spark, medium_dir, monkeypatch, max_block_bytes
):
    monkeypatch.setattr("oddsmith.llm.line_dedup.MAX_BLOCK_BYTES", max_block_bytes)
    documents = (
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    actual = row_counts(queries.texts_without_boilerplate(spark, medium_dir), "*")
    assert actual == reference_line_dedup(documents, 5)
    assert any(n_dropped for _, _, n_dropped in actual)
