"""Test the conversation trie against a dictionary-based reference. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.llm.list_ranking import rank_list
from oddsmith.llm.prefix_trie import build_trie, add_ending_digests
from oddsmith.storage import materialize
from tests.llm.corpora import row_counts, generate_text, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(turns: list[tuple], empty_conv_ids: tuple = ()) -> Counter:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    turns_by_conv.pop(None, None)
    ids_by_prefix = defaultdict(list)
    ids_by_full_path = defaultdict(list)
    for conv_id in sorted(turns_by_conv):
        path = tuple(turn[2:] for turn in sorted(turns_by_conv[conv_id]))
        ids_by_full_path[path].append(conv_id)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_leaves, saved_chars = Counter(), Counter()
    for path, conv_ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            n_leaves[path[:depth]] += not n_children[path]
            saved_chars[path[:depth]] += (
                (len(conv_ids) - 1) * len(path[-1][1]) if path else 0
            )
    return Counter(
        (
            *(
                conv_ids[0],
                len(path),
                ids_by_prefix[path[:-1]][0] if path else None,
                len(conv_ids),
            ),
            *(n_children[path], n_leaves[path], saved_chars[path]),
            hashlib.sha256(
                ",".join(map(str, ids_by_full_path[path])).encode()
            ).hexdigest(),
        )
        for path, conv_ids in ids_by_prefix.items()
    )


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_small_trie_matches_hand_computed_result(spark):
    turns = [(conv_id, 0, "user", "hi there") for conv_id in (3, 5, 8)]
    turns += [(5, 1, "bot", "yes"), (8, 1, "bot", "no"), (9, 0, "bot", "hi there")]
    trie = build_trie(
        create_local_dataframe(spark, turns, SCHEMA),
        size=lambda t: F.size(F.split(t, " ")),
    )
    assert sorted(map(tuple, trie.nodes.drop("node").collect())) == [
        (3, 0, None, 4, 2, 3, 4),
        (3, 1, 3, 3, 2, 2, 4),
        (5, 2, 3, 1, 0, 1, 0),
        (8, 2, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    depths = trie.endings.join(trie.nodes.drop("conv_id"), "node").select(
        "conv_id", "depth"
    )
    assert dict(depths.collect()) == {3: 1, 5: 2, 8: 2, 9: 1}


def test_edge_case_turns_match_reference_trie(spark):
    long_text = generate_text(0, 60_000)
    turns = [
        *[(conv_id, 5, "user", long_text) for conv_id in (1, 2, -(2**63))],
        (3, 5, "user", long_text + "."),
        *[(2, None, None, None), (10, 0, "", ""), (10, 7, "user", long_text)],
        *[
            (11, 0, "a", "b:🙂"),
            (12, 0, "a:b", "🙂"),
            (13, 0, "a", "b:🙂"),
            (13, 0, "a", "b:🙂"),
        ],
        *[(14, 1, "b", "x"), (14, 1, "a", "z"), (14, 1, "a", "y"), (15, -4, "a", "y")],
        *[(16, 0, "a", "z"), (16, 1, "a", "y"), (None, 0, "user", "nobody's")],
    ]
    turns_df = with_conflicting_columns(create_local_dataframe(spark, turns, SCHEMA))
    turns_df = turns_df.withColumns(
        dict.fromkeys(["depth", "node", "tie", "size", "place"], F.lit(7))
    )
    conversations_df = create_local_dataframe(
        spark, [(100,), (20,), (20,), (1,), (None,)], "conv_id int"
    )
    actual = add_ending_digests(build_trie(turns_df, conversations_df)).drop("node")
    assert row_counts(actual, "*") == reference_trie(turns, (20, 100))


@pytest.mark.usefixtures("many_partitions")
def test_skewed_prefixes_and_long_conversations_match_reference_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("oddsmith.execution.MIN_TASK_ROWS", 100)
    monkeypatch.setattr("oddsmith.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("oddsmith.llm.euler_tour.MAX_BROOD", 2)
    monkeypatch.setattr("oddsmith.llm.prefix_trie.IDS_PER_LIST", 4)
    rng = random.Random(0)
    turns = [
        (conv_id, turn, "user", "ab"[turn % 2])
        for conv_id in (7, 8)
        for turn in range(250)
    ]
    turns += [(conv_id, 0, "user", "the same") for conv_id in range(-60, 0)]
    for conv_id in range(10, 160):
        texts = [
            str(rng.randrange(n_texts))
            for n_texts in (30, 2, 3, 2)[: rng.randint(1, 4)]
        ]
        turns += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    rng.shuffle(turns)
    actual = add_ending_digests(
        build_trie(create_local_dataframe(spark, turns, SCHEMA))
    )
    assert row_counts(actual.drop("node"), "*") == reference_trie(turns)


def test_empty_input_returns_no_nodes(spark):
    assert (
        add_ending_digests(
            build_trie(create_local_dataframe(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_rank_list_contracts_shuffled_list_at_each_level(spark, monkeypatch):
    monkeypatch.setattr("oddsmith.execution.MIN_TASK_ROWS", 200)
    elements = random.Random(1).sample(range(10**9), 3_000)
    links = create_local_dataframe(
        spark, zip(elements, [*elements[1:], None]), "element bigint, successor bigint"
    )
    materialized = []
    ranked = rank_list(
        links, lambda df: materialized.append(materialize(df)) or materialized[-1]
    )
    assert [row.element for row in ranked.orderBy("position").collect()] == elements
    assert sorted(row_counts(ranked, "position")) == [
        (position,) for position in range(len(elements))
    ]
    level_sizes = [df.count() for df in materialized if "head" in df.columns]
    assert len(level_sizes) > 3 and sum(level_sizes) < 3.2 * len(elements)


def test_rank_list_raises_on_cycle(spark):
    links = create_local_dataframe(
        spark, [(1, 2), (2, 1)], "element int, successor int"
    )
    with pytest.raises(PythonException, match="cycle"):
        rank_list(links, lambda df: df).collect()
