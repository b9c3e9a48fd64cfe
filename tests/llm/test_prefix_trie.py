"""Tests for the conversation prefix trie. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import jobs
from claimloom.llm.double_array import NO_NODE, ROOT, DoubleArrayTrie
from claimloom.llm.prefix_trie import build_prefix_trie
from claimloom.llm.segments import bounds_from_lengths
from claimloom.llm.statements import render_statement
from tests import oracle
from tests.builders import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    run_sql,
    sample_dir,
    table,
    add_conflicting_columns,
    words_of,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SEQUENCES = st.lists(
    st.lists(st.sampled_from([0, 1, 2, 3, 90, 200]), max_size=5), max_size=40
)


def to_turn_rows(paths: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, position, *turn)
        for conv_id, path in paths.items()
        for position, turn in enumerate(path)
    ]


def reference_trie_nodes(paths: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    child_counts = {
        node: sum(len(other) > 0 and other[:-1] == node for other in members)
        for node in members
    }
    rows = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        n_leaves = sum(child_counts[other] == 0 for other in subtree)
        saved_tokens = sum(
            (len(members[other]) - 1) * len(words_of(other[-1][1]))
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(paths[conv_id]) == len(node)
        )
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                child_counts[node],
                n_leaves,
                saved_tokens,
                digest,
            )
        )
    return sorted(rows, key=repr)


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), bounds_from_lengths(
        [len(sequence) for sequence in sequences]
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_double_array_has_one_slot_per_prefix_and_rejects_unknown_prefixes(
    stored, queries
):
    def list_prefixes(sequences: list[list[int]]) -> list[tuple]:
        return [
            tuple(sequence[: i + 1])
            for sequence in sequences
            for i in range(len(sequence))
        ]

    trie = DoubleArrayTrie(*flatten_sequences(stored))
    slots = {
        (): ROOT,
        **dict(zip(list_prefixes(stored), trie.walk(*flatten_sequences(stored)))),
    }
    assert sorted(slots.values()) == sorted(set(np.concatenate(trie.levels)))
    for prefix in list_prefixes(stored):
        parent = slots[prefix[:-1]]
        assert (
            trie.base[parent] + prefix[-1] == slots[prefix]
            and trie.check[slots[prefix]] == parent
        )
    assert trie.walk(*flatten_sequences(queries)).tolist() == [
        slots.get(prefix, NO_NODE) for prefix in list_prefixes(queries)
    ]


def test_small_trie_matches_hand_computed_result(spark):
    hello = ("user", "hello there")
    answer = ("assistant", "one two three")
    other = ("user", "one two three")
    paths = {
        7: [hello, answer],
        3: [hello, answer],
        5: [hello],
        9: [hello, other],
        2: [answer],
    }
    trie = build_prefix_trie(table(spark, to_turn_rows(paths), TURNS_SCHEMA))
    assert (
        trie.nodes.columns
        == "conv_id depth parent_conv_id n_words n_convs n_children n_leaves saved_tokens".split()
    )
    assert to_sorted_rows(trie.nodes) == [
        (2, 0, None, 0, 5, 2, 3, 9),
        (2, 1, 2, 3, 1, 0, 1, 0),
        (3, 1, 2, 2, 4, 2, 2, 9),
        (3, 2, 3, 3, 2, 0, 1, 3),
        (9, 2, 3, 3, 1, 0, 1, 0),
    ]
    endings = trie.endings.selectExpr("explode(members)", "conv_id", "depth")
    assert to_sorted_rows(endings) == [
        (2, 2, 1),
        (3, 3, 2),
        (5, 3, 1),
        (7, 3, 2),
        (9, 9, 2),
    ]


@pytest.mark.parametrize("shard_turns", [1, 25, 10_000])
def test_skewed_prefixes_match_brute_force_at_any_shard_size(spark, shard_turns):
    rng = random.Random(3)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "a b c"), ("use", "rhi")]
    ids = rng.sample(range(-50, 2000), 450)
    paths = {
        conv_id: rng.choices(turns, [5, 2, 1, 1], k=rng.randint(0, 6))
        for conv_id in ids[:300]
    }
    paths |= dict.fromkeys(ids[300:], [turns[0], turns[2]])
    conv_ids_df = table(spark, [(conv_id,) for conv_id in ids], "conv_id long")
    trie = build_prefix_trie(
        table(spark, to_turn_rows(paths), TURNS_SCHEMA), conv_ids_df, shard_turns
    )
    assert to_sorted_rows(jobs.build_trie_report(trie)) == reference_trie_nodes(paths)
    assert trie.endings.filter(f"size(members) > {shard_turns}").isEmpty()


def test_segmented_conversations_match_brute_force(spark):
    rng = random.Random(5)
    turns = [("user", "go on"), ("assistant", "a b c"), ("user", "")]
    ids = rng.sample(range(-50, 2000), 120)
    paths = {
        conv_id: rng.choices(turns, [12, 2, 1], k=rng.randint(0, 13)) for conv_id in ids
    }
    paths |= {
        -60: [turns[0]] * 3,
        -55: [turns[0]] * 6,
        ids[0]: [turns[0]] * 8 + rng.choices(turns, k=400),
    }
    rows = to_turn_rows(paths) + [(3000, None, *turns[0])] * 50
    paths[3000] = [turns[0]] * 50
    conv_ids_df = table(spark, [(conv_id,) for conv_id in paths], "conv_id long")
    trie = build_prefix_trie(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        conv_ids_df,
        25,
        segment_turns=3,
    )
    assert to_sorted_rows(jobs.build_trie_report(trie)) == reference_trie_nodes(paths)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = generate_prose(1, 200_000)
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 0, "user", "b"),
        (None, 0, "user", "b"),
    ]
    rows += [(3, 0, "user", long_text)] * 2 + [(4, 0, "user", long_text)]
    rows += [(10 + i, 0, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    paths = {
        1: [("", ""), ("user", "b")],
        2: [("", ""), ("user", "b")],
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
    }
    paths |= {10 + i: [("odd", text or "")] for i, text in enumerate(EDGE_CASE_TEXTS)}
    rows += [
        (5, 0, "tied", "x"),
        (5, 0, "tied", "y"),
        (6, 1, "tied", "y"),
        (6, 1, "tied", "x"),
    ]
    paths |= dict.fromkeys((5, 6), [("tied", "x"), ("tied", "y")])
    trie = build_prefix_trie(
        add_conflicting_columns(
            table(spark, rows, TURNS_SCHEMA),
            "path words turns depth prefix shard members",
        )
    )
    assert to_sorted_rows(jobs.build_trie_report(trie)) == reference_trie_nodes(paths)


def test_handles_very_long_conversations_and_empty_input(spark):
    paths = {1: [("user", "go on")] * 20_000, 2: [("user", "go on")] * 15_000}
    nodes = build_prefix_trie(table(spark, to_turn_rows(paths), TURNS_SCHEMA)).nodes
    assert nodes.count() == 20_001 and to_sorted_rows(nodes.filter("depth = 0")) == [
        (1, 0, None, 0, 2, 1, 1, 30_000)
    ]
    assert jobs.build_trie_report(
        build_prefix_trie(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_job_matches_reference_sql(spark):
    sql = render_statement(
        "conversation_prefixes", paths=render_statement("conversation_paths")
    )
    expected = run_sql(sql, sample_dir(), "conversations")
    oracle.assert_same_table(jobs.conversation_prefixes(spark, sample_dir()), expected)
