"""Boilerplate removal: drop lines whose template recurs across documents.

Lines are parsed like log messages, using the fixed-depth tree of He et al., "Drain" (2017). The
tree routes each line to a leaf by its token count and its leading tokens. Tokens containing a
digit, an ``@`` or a URL scheme are masked as variables up front.

Further variable fields are inferred within each leaf. A field's *support* is the number of lines in
the leaf with the same token at the same position. A line retains its highest-support fields, at
least a ``similarity`` fraction of them, plus any field with more than half the minimum support
among those. The rest become wildcards. Unlike Drain's sequential merging, counting is
order-independent, so a skewed leaf is salted into blocks that exchange only their counts. A single
leaf can therefore hold any fraction of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.execution import BLOCKS_PER_TASK
from oddsmith.llm.bloom import BloomFilter
from oddsmith.llm.frames import LookupTable, bind_once, row_key, text_or_empty
from oddsmith.storage import MaterializeFn, scratch_tables

WILDCARD = "<*>"

# Leaves are split into blocks of distinct lines. The block size is chosen so that each task gets
# several blocks, then clamped to these bounds.
MIN_BLOCK_BYTES, MAX_BLOCK_BYTES = 2**12, 2**23

_COUNTS_TYPE = "array<struct<place int, n_lines bigint>>"

_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
_CONSTANT_WORD_PATTERN = r"(?<!\S)(?=\S*?\p{L})(?:(?!://)[^\s0-9@])++(?!\S)"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_documents`` distinct texts.

    Returns all rows and columns, with the cleaned ``text`` and ``n_dropped_lines``. Lines are split
    on line feeds, and blank lines are never removed. A line with no constant word, such as a row of
    numbers, only matches verbatim. Exact duplicates of a text count once, so duplication alone does
    not remove their lines; near-duplicates count separately, so deduplicate those first.

    Null and empty texts are unchanged. Duplicate rows and rows with a null id are processed like
    any other row. An empty corpus returns no rows.
    """
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "Need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1."
        )
    lines = _route_lines_to_leaves(docs, leading_tokens)
    with scratch_tables(docs.sparkSession, "line-templates") as keep:
        # A template never spans leaves, so lines in infrequent leaves need no parsing. Bloom filter
        # false positives pass as whole leaves, and the exact count below filters them out.
        frequent_leaves = BloomFilter(
            keep(_find_frequent_values(lines, "leaf", min_documents)), keep
        )
        candidates, _ = frequent_leaves.sift(lines, F.col("leaf"))
        masked = keep(
            candidates.select(
                "document", "line_no", "leaf", _masked_line().alias("form")
            )
        )
        templates = LookupTable(_assign_templates(masked, similarity, keep), keep)
        parsed = templates.matching(masked, _line_digest(F.col("form")), "template_id")
        parsed = keep(parsed.drop("form", "leaf"))
        recurring = LookupTable(
            _find_frequent_values(parsed, "template_id", min_documents), keep
        )
        dropped_lines = recurring.matching(parsed, F.col("template_id"))
        dropped_by_document = LookupTable(
            dropped_lines.groupBy(F.col("document").alias("key")).agg(
                F.collect_set("line_no").alias("line_nos")
            )
        )

    def build_output_columns(entry: Column) -> dict[str, Column]:
        line_nos = entry["line_nos"]
        return {
            "text": F.when(entry.isNull(), F.col("text")).otherwise(
                _remove_lines(line_nos)
            ),
            "n_dropped_lines": F.coalesce(F.array_size(line_nos), F.lit(0)),
        }

    return dropped_by_document.extend(
        docs, row_key(), build_output_columns, few_match=True
    )


def _route_lines_to_leaves(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its tokens and its parse tree leaf."""
    lines = docs.select(row_key().alias("document"), "text").select(
        "document",
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line"),
    )
    tokens = F.regexp_extract_all("line", F.lit(r"\S+"), 0).alias("tokens")
    has_word = F.col("line").rlike(_CONSTANT_WORD_PATTERN).alias("has_word")
    parsed = lines.where(F.col("line").rlike(r"\S")).select(
        "document", "line_no", tokens, has_word
    )
    prefix = [
        _mask_variable_token(F.get("tokens", pos)) for pos in range(leading_tokens)
    ]
    # A line with no constant word gets its own leaf, so none of its tokens become wildcards.
    path_hash = F.xxhash64(F.size("tokens"), *prefix)
    verbatim_hash = F.xxhash64("tokens")
    return parsed.withColumn(
        "leaf", F.when(F.col("has_word"), path_hash).otherwise(verbatim_hash)
    )


def _mask_variable_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _masked_line() -> Column:
    """Mask a line's variable tokens and return a string, which is much smaller than an array."""
    masked = F.when(F.col("has_word"), F.transform("tokens", _mask_variable_token))
    return F.array_join(F.coalesce(masked, "tokens"), " ")


def _line_digest(line: Column) -> Column:
    """Return a 128-bit hash of the line, since 64-bit hashes can collide on a large corpus."""
    return F.unhex(F.md5(line))


def _find_frequent_values(lines: DataFrame, column: str, min_texts: int) -> DataFrame:
    """Return, as ``key``, the ``column`` values found in at least ``min_texts`` distinct texts."""
    occurrences = lines.select(
        F.col(column).alias("key"), "document.content"
    ).distinct()
    return (
        occurrences.groupBy("key")
        .count()
        .where(F.col("count") >= min_texts)
        .select("key")
    )


def _assign_templates(
    lines: DataFrame, similarity: float, keep: MaterializeFn
) -> DataFrame:
    """Return the ``template_id`` of each distinct masked line, with its digest as ``key``."""
    forms = keep(lines.groupBy("leaf", "form").agg(F.count("*").alias("n_lines")))
    n_fixed = F.ceil(F.size("fields") * F.lit(similarity).cast("decimal(7,6)")).cast(
        "int"
    )
    min_support = F.element_at(
        F.sort_array("fields.support", asc=False), F.greatest(n_fixed, F.lit(1))
    )
    template = bind_once(
        min_support,
        lambda threshold: F.transform(
            "fields",
            lambda f: F.when(2 * f["support"] > threshold, f["token"]).otherwise(
                WILDCARD
            ),
        ),
    )
    template_id = _line_digest(F.array_join(template, " ")).alias("template_id")
    return _count_field_support(forms, keep).select("key", template_id)


def _count_field_support(forms: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Return each masked line's ``key`` and ``fields``, counting support in its block's partition.

    Counts from the leaf's other blocks are supplied by one extra row, in the ``elsewhere`` column.
    """
    n_bytes = F.sum(F.octet_length("form"))
    n_tasks = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_bytes = (forms.agg(n_bytes).first()[0] or 0) // (n_tasks * BLOCKS_PER_TASK)
    n_blocks = F.ceil(
        n_bytes / min(MAX_BLOCK_BYTES, max(MIN_BLOCK_BYTES, target_bytes))
    )
    leaf_sizes = forms.groupBy(F.col("leaf").alias("key")).agg(
        n_blocks.alias("n_blocks")
    )
    skewed_leaves = LookupTable(leaf_sizes.where(F.col("n_blocks") > 1), keep)
    blocks = skewed_leaves.extend(
        forms.withColumn("elsewhere", F.lit(None).cast(_COUNTS_TYPE)),
        F.col("leaf"),
        lambda entry: {"block": F.pmod(F.xxhash64("form"), entry["n_blocks"])},
    )
    if not skewed_leaves.is_empty:
        cross_block_counts = _count_cross_block_fields(
            blocks.dropna(subset="block"), keep
        )
        blocks = blocks.unionByName(cross_block_counts, allowMissingColumns=True)

    field_window = Window.partitionBy("leaf", "block", "place", "token")
    fields = _explode_fields(blocks).withColumn(
        "support", F.sum("n_lines").over(field_window)
    )
    sorted_fields = F.array_sort(F.collect_list(F.struct("place", "token", "support")))
    return (
        fields.dropna(subset="key")
        .groupBy("leaf", "block", "key")
        .agg(sorted_fields.alias("fields"))
    )


def _count_cross_block_fields(blocks: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Return one row per block describing the fields it shares with other blocks.

    ``form`` holds the tokens; ``elsewhere`` holds their positions and counts in the other blocks.
    """
    block_counts = keep(_count_fields_per_block(blocks))
    field_key = F.xxhash64("leaf", "place", "token")
    totals = block_counts.groupBy(field_key.alias("key")).agg(
        F.sum("n_lines").alias("total"), F.count("*").alias("n_blocks")
    )
    shared_fields = LookupTable(
        totals.where(F.col("n_blocks") > 1).drop("n_blocks"), keep
    )
    counts = F.struct(
        "place", (F.col("total") - F.col("n_lines")).alias("n_lines")
    ).alias("counts")
    grouped = shared_fields.matching(block_counts, field_key, "total").groupBy(
        "leaf", "block"
    )
    return grouped.agg(
        F.collect_list(F.struct("token", counts)).alias("shared")
    ).select(
        "leaf",
        "block",
        F.array_join("shared.token", " ").alias("form"),
        F.col("shared.counts").alias("elsewhere"),
    )


def _count_fields_per_block(blocks: DataFrame) -> DataFrame:
    """Return one row per block and distinct field, with its ``n_lines``.

    Most fields repeat across the lines of a skewed leaf, so they are aggregated in Arrow instead of
    being exploded into Spark rows first.
    """

    def count_fields(block: pa.Table) -> pa.Table:
        forms = pc.split_pattern(block["form"].combine_chunks(), " ")
        line_idx = pc.list_parent_indices(forms).to_numpy()
        positions = (
            np.arange(len(line_idx)) - forms.offsets.to_numpy()[line_idx]
        ).astype(np.int32)
        fields = block.select(["leaf", "block", "n_lines"]).take(line_idx)
        fields = fields.append_column("place", [positions]).append_column(
            "token", forms.flatten()
        )
        by_field = fields.group_by(
            ["leaf", "block", "place", "token"], use_threads=False
        )
        return by_field.aggregate([("n_lines", "sum")]).rename_columns(
            {"n_lines_sum": "n_lines"}
        )

    schema = "leaf bigint, block bigint, place int, token binary, n_lines bigint"
    forms = blocks.select("leaf", "block", "n_lines", F.col("form").cast("binary"))
    counts = forms.groupBy("leaf", "block").applyInArrow(count_fields, schema)
    return counts.withColumn("token", F.col("token").cast("string"))


def _explode_fields(blocks: DataFrame) -> DataFrame:
    """Repartition by block, then explode masked lines into one row per field after the shuffle."""
    key = F.when(F.col("elsewhere").isNull(), _line_digest(F.col("form")))
    partitioned = blocks.repartition("leaf", "block").withColumns(
        {
            "key": key,
            "token": F.split("form", " "),
            "given": F.coalesce("elsewhere", F.array()),
        }
    )
    exploded = F.posexplode(F.arrays_zip("token", "given")).alias("place", "field")
    return partitioned.select("*", exploded).select(
        *("leaf", "block", "key", "field.token"),
        *[
            F.coalesce(f"field.given.{name}", name).alias(name)
            for name in ("place", "n_lines")
        ],
    )


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos)
        return F.array_join(
            F.transform(remaining, lambda line_no: F.get(lines, line_no)), "\n"
        )

    return bind_once(F.split("text", "\n"), join_remaining_lines)
