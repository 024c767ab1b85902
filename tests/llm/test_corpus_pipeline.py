"""Tests for the five corpus pipeline stages, individually and end to end."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from oddsmith.sources.tables import read_table
from oddsmith.storage import materialize
from tests.llm.corpora import (
    row_counts,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
    word_tokenizer_file,
)


def test_each_stage_processes_injected_documents(spark, small_dir, tmp_path):
    source_docs = read_table(spark, small_dir, "documents")
    labels = read_table(spark, small_dir, "labels")
    quality_docs = source_docs.join(labels.where("quality = 1"), "doc_id").where(
        ~F.col("text").rlike(r"\d")
    )
    longest_text, *_, short_text = (
        row.text for row in quality_docs.orderBy(F.desc("n_chars")).limit(20).collect()
    )
    # Synthetic low-quality text, duplicates and PII.
    injected_texts = {
        9001: " ".join(f"{word.upper()}!!" for word in short_text.split()),
        9002: short_text.replace(" ", "  "),
        9003: longest_text.replace(" the ", " The ", 1) + " ",
        9004: f"{short_text[:900]} kim@example.org {longest_text[-900:]}",
    }
    injected_docs = make_corpus(spark, injected_texts.items()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs = materialize(source_docs.unionByName(injected_docs, allowMissingColumns=True))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == source_docs.dtypes
        remaining_ids.append(
            {row.doc_id for row in docs.where("doc_id > 9000").collect()}
        )
    assert remaining_ids == [{9002, 9003, 9004}, {9003, 9004}, {9004}, {9004}]
    rows = docs.collect()
    assert all("kim@" not in row.text and row.n_chars == len(row.text) for row in rows)

    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        assert zlib.crc32(segment.ids) == segment.ids_crc32
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        for row in rows
    }


def test_every_stage_handles_edge_cases_and_empty_input(spark, tmp_path):
    labels = spark.createDataFrame([(6, 1), (None, None)], "doc_id bigint, quality int")
    with_conflicting_columns(labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs = make_edge_case_corpus(spark).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    for df in (docs.limit(0), docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            df = materialize(stage(spark, df, str(tmp_path)))
            assert df.dtypes == docs.dtypes
            assert set(row_counts(df, "score", "kept", "n_entities")) <= {
                ("theirs",) * 3
            }
        segments = corpus_pipeline.pack_sequences(spark, df, str(tmp_path))
        assert row_counts(segments.where("start = 0"), "doc_id") == row_counts(
            df, "doc_id"
        )
    expected_ids = [-(2**63), 4, 5, 6, 8, 9, 9, None]
    assert row_counts(df, "doc_id") == Counter((doc_id,) for doc_id in expected_ids)


def test_quality_filter_drops_blank_texts_regardless_of_model_bias(spark, tmp_path):
    # Synthetic texts. Each class is the majority class in one run, which shifts the model's bias.
    texts = [
        generate_text(n, 40).upper() if n < 4 else generate_text(n, 40)
        for n in range(60)
    ]
    docs = make_corpus(spark, [*enumerate(texts), (-1, None), (-2, ""), (-3, " \n")])
    for minority_label in (0, 1):
        quality = F.when(F.col("doc_id") < 4, minority_label).otherwise(
            1 - minority_label
        )
        labels = spark.range(60).toDF("doc_id").withColumn("quality", quality)
        labels.write.parquet(str(tmp_path / f"{minority_label}/labels.parquet"))
        rows = corpus_pipeline.filter_quality(
            spark, docs, str(tmp_path / str(minority_label))
        ).collect()
        assert rows and all(row.doc_id >= 0 for row in rows)


def test_downstream_stages_handle_blank_texts(spark, tmp_path):
    blank_docs = make_corpus(spark, [(1, None), (2, ""), (3, " \n")])
    outputs = [
        stage(spark, blank_docs, str(tmp_path))
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    remaining_ids = [sorted(row.doc_id for row in df.collect()) for df in outputs]
    assert remaining_ids == [[1, 3], [1], [1, 2, 3], [1, 2, 3]]
