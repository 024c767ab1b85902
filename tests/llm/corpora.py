"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.llm.tokens import resolve_tokenizer_path

Document = tuple[int | None, str | None]

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key entry count score predicted kept keep_id group_size fingerprint component_id block ids "
    "length offset start tokens line leaf n_dropped_lines n_entities names found rank payload _salt"
).split()


def word_tokenizer_file() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé wö".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null and empty values, very long texts, and duplicate texts, ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text(4, 60_000)),
        (5, "x" * 70_000),
        (6, generate_text(6, 40)),
        (7, generate_text(6, 40)),
        (8, generate_text(8, 30)),
        (8, generate_text(8, 30)),
        (9, generate_text(9, 30)),
        (9, generate_text(10, 30)),
        (None, generate_text(11, 30)),
        (None, None),
        (-(2**63), "Ünḯcode text 漢字 🙂 ▁ ΣΑΣ \x00 <|endoftext|> it's\x1f"),
    ]


def make_corpus(
    spark: SparkSession, documents: Iterable[Document], n_tasks: int = 3
) -> DataFrame:
    return create_local_dataframe(
        spark, documents, "doc_id bigint, text string"
    ).coalesce(n_tasks)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.b": F.lit(None).cast("map<string, int>")})


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_corpus(spark, make_edge_case_documents()))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))
