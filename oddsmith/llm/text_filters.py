"""Five common filters on whole texts, as flags on each document, in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, unique_column_name
from oddsmith.llm.frames import LookupTable, bind_once, doc_id, text_or_empty
from oddsmith.storage import MaterializeFn, materialize

FLAG_COLUMNS = ("is_short", "is_repetitive", "is_shouted", "has_symbols", "is_copy")

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def flag_documents(
    docs: DataFrame,
    carry: Sequence[str] = (),
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capitals_percent: int = 3,
    symbols: str = "[#$%&*|]",
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Return each row's ``doc_id``, the columns named in ``carry``, and the five ``FLAGS``.

    A text is short or repetitive if it has too few words, or too few distinct ones among them;
    words lie between ASCII white space, and case counts. It is shouted if too many of its code
    points are A to Z. It is a copy if a row with a smaller id has the very same text, as told by
    SHA-256. Texts are read once, whatever their length, and never shuffled.

    A null text is empty, and so short but neither repetitive nor shouted. A null id comes after all
    others, and rows with the same id are not copies of each other. An empty corpus gives no rows.
    """
    text = text_or_empty()
    flags = unique_column_name("flags")
    digest = unique_column_name("digest")
    carried = [column(name) for name in carry if name not in ("doc_id", *FLAG_COLUMNS)]

    def own_flags(words: Column) -> Column:
        n_words = F.size(words)
        n_capitals = F.regexp_count(text, F.lit("[A-Z]"))
        conditions = (
            n_words < min_words,
            _scale_count(F.size(F.array_distinct(words)))
            < _scale_count(n_words, min_distinct_percent),
            _scale_count(n_capitals)
            > _scale_count(F.length(text), max_capitals_percent),
            text.rlike(symbols),
        )
        return F.struct(
            *[
                condition.alias(name)
                for name, condition in zip(FLAG_COLUMNS, conditions)
            ]
        )

    measured = docs.select(
        doc_id(),
        *carried,
        bind_once(
            F.array_remove(F.split(text, _WHITESPACE_PATTERN), ""), own_flags
        ).alias(flags),
        F.unhex(F.sha2(text, 256)).alias(digest),
    )
    measured = keep(measured)
    groups = measured.groupBy(F.col(digest).alias("key")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    originals = LookupTable(
        groups.where(F.col("n_rows") > 1).drop("n_rows").dropna(), keep
    )
    flagged = originals.extend(
        measured,
        F.col(digest),
        lambda entry: {
            "is_copy": entry.isNotNull() & ~entry["first_id"].eqNullSafe(doc_id())
        },
    )
    return flagged.select("doc_id", *carried, f"{flags}.*", "is_copy")


def _scale_count(count: Column, factor: int = 100) -> Column:
    return count.cast("bigint") * factor
