"""Replace PII with realistic surrogates, entirely within the JVM.

Masks such as ``[EMAIL]`` teach a model to generate masks and make entities indistinguishable.
Surrogates preserve the original format: a female Cyrillic given name maps to another one, a card
number keeps its digit grouping and passes the Luhn check, and a phone number keeps its country code
and punctuation. The mapping is one-to-one across the corpus: all mentions of an entity get the same
surrogate, and no two entities share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.entities import (
    find_pii_matches,
    build_match_pattern,
    explode_match_parts,
)
from oddsmith.llm.frames import LookupTable, row_key
from oddsmith.llm.surrogates import assign_surrogates, render_surrogate
from oddsmith.storage import scratch_tables


def pseudonymise_pii(docs: DataFrame, secret: bytes) -> DataFrame:
    """Pseudonymise PII in ``text`` and add ``n_entities``, the number of mentions replaced.

    Detects email and IP addresses, phone and social security numbers, and card and account numbers
    with valid checksums. Credentials of any length are replaced in full: labelled values, keys
    with a known prefix, web tokens and private keys. Names in Latin, Cyrillic, Greek or Chinese
    script are detected by a preceding title or a common given name.

    Surrogates are deterministic for a given ``secret``, except where they collide within a corpus.
    The secret is passed to tasks as data, so it never appears in query plans or event logs.

    All rows and other columns are preserved. Texts without PII, including null and empty ones, are
    unchanged. Duplicate rows and rows with a null id are processed like any other. An empty corpus
    returns no rows.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    entity_key = F.struct("kind", "entity")
    with scratch_tables(docs.sparkSession, "personal-data") as materialize_temp:
        matches = materialize_temp(find_pii_matches(docs))
        parts = materialize_temp(explode_match_parts(matches))
        assignments = assign_surrogates(parts, secret, materialize_temp)
        surrogates = LookupTable(
            assignments.select(entity_key.alias("key"), "surrogate"), materialize_temp
        )
        rendered = surrogates.extend(
            parts, entity_key, lambda entry: {"value": _render_part(entry)}
        )
        replacements = _collect_replacements(rendered).join(
            matches.drop("matches"), "key"
        )
        replacement_lookup = LookupTable(replacements.where(F.col("n_entities") > 0))

    def apply_replacements(entry: Column) -> dict[str, Column]:
        gaps = F.split("text", build_match_pattern(entry["names"]))
        segments = F.zip_with(
            gaps, entry["replacements"], lambda gap, repl: F.concat_ws("", gap, repl)
        )
        return {
            "text": F.when(entry.isNull(), F.col("text")).otherwise(
                F.array_join(segments, "")
            ),
            "n_entities": F.coalesce(entry["n_entities"], F.lit(0)),
        }

    return replacement_lookup.extend(
        docs, row_key(), apply_replacements, few_match=True
    )


def _render_part(entry: Column) -> Column:
    """Return the formatted surrogate for a match part, or its original value if it is not PII."""
    kind, value = F.col("kind"), F.col("value")
    return F.when(kind.isNull(), value).otherwise(
        render_surrogate(kind, value, entry["surrogate"])
    )


def _collect_replacements(parts: DataFrame) -> DataFrame:
    """Aggregate parts into each document's ``replacements``, one per match, in match order."""

    def collect_ordered_values(order_col: str) -> Column:
        return F.array_sort(F.collect_list(F.struct(order_col, "value")))["value"]

    matches = parts.groupBy("key", "match_no").agg(
        F.array_join(collect_ordered_values("part_no"), "").alias("value"),
        F.count("kind").alias("n_entities"),
    )
    return matches.groupBy("key").agg(
        collect_ordered_values("match_no").alias("replacements"),
        F.sum("n_entities").alias("n_entities"),
    )
