"""Tests for source mixing: per-source targets, sampling, and packing text into blocks."""

from collections import Counter

import numpy as np
import pytest

from claimloom.llm import jobs
from claimloom.llm.draws import permute, sample_shard_counts
from claimloom.llm.mixing import mix_sources
from claimloom.llm.source_shares import (
    assign_cyclic_weights,
    source_key,
    compute_source_targets,
)
from tests.builders import as_dict, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    sample_dir,
    table,
    add_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_numbered_documents(
    sizes_by_source: dict[str | None, list[int]],
) -> list[tuple]:
    """Build documents in which each word encodes its document ID and position."""
    documents = enumerate(
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return [
        (doc_id, " ".join(f"{doc_id}:{position}" for position in range(size)), source)
        for doc_id, (source, size) in documents
    ]


def reference_targets(
    sizes: list[int], weights: list[int], total: int, max_epochs: int
) -> list[float]:
    targets, capped = [0.0] * len(sizes), set()
    while (excess := total - sum(targets)) > 1e-6:
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        for source in set(range(len(sizes))) - capped:
            targets[source] += excess * weights[source] / uncapped_weight
            if targets[source] >= max_epochs * sizes[source]:
                targets[source] = max_epochs * sizes[source]
                capped.add(source)
    return targets


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "targets"),
    [
        ([10, 100, 890, 0], [3, 2, 1, 5], 1, [30, 300, 670, 0]),
        ([10, 10], [1, 0], 5, [30, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, sizes, weights, budget, targets
):
    sizes_df = table(spark, zip("abcd", sizes), "source string, size long").select(
        source_key(), "size"
    )
    targets_df = compute_source_targets(
        sizes_df, dict(zip("abcd", weights)), budget, max_epochs=3
    )
    assert to_sorted_rows(targets_df, "stream", "target") == list(enumerate(targets))


def test_grouped_sampling_of_many_sources_matches_reference(spark, monkeypatch):
    monkeypatch.setattr("claimloom.llm.mixing.MIN_GROUP_SOURCES", 16)
    sizes_by_source = {f"host{i:03}": [i % 7, i * i % 23] for i in range(200)} | {
        "hot": [50] * 40
    }
    documents_df = table(
        spark, make_numbered_documents(sizes_by_source), DOCUMENTS_SCHEMA
    )
    mixture = mix_sources(
        documents_df,
        assign_cyclic_weights(documents_df, (1, 2, 3)),
        block_size=4,
        shard_blocks=64,
    )
    usage = mixture.usage().collect()
    members = mixture.members.collect()
    slots = sorted(mixture.slots.collect())

    source_sizes = list(map(sum, sizes_by_source.values()))
    targets = dict(
        zip(
            sizes_by_source,
            reference_targets(
                source_sizes, [1 + i % 3 for i in range(201)], sum(source_sizes), 3
            ),
        )
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert [(slot.shard, slot.slot) for slot in slots] == [
        divmod(i, 64) for i in range(len(slots))
    ]

    doc_ids_by_stream = {}
    sampled_counts = Counter()
    draws_by_stream = {}
    for member in sorted(members, key=lambda member: member.start):
        doc_ids_by_stream.setdefault(member.stream, []).extend(
            [member.doc_id] * member.size
        )
    for slot in slots:
        sampled_counts.update(
            doc_ids_by_stream[slot.stream][4 * slot.block :][: slot.length]
        )
        draws_by_stream.setdefault(slot.stream, []).append((slot.shard, slot.epoch))
    assert sampled_counts == Counter({row.doc_id: row.taken for row in usage})
    assert all(
        sum(row.taken for row in usage if row.source == source) == round(target)
        for source, target in targets.items()
    )
    assert all(
        sorted(draws) == sorted(draws, key=lambda draw: draw[::-1])
        for draws in draws_by_stream.values()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_returns_valid_permutation_per_key(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 900)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 64 or sorted(permutations[0]) != permutations[0] != permutations[1]


def test_shard_counts_vary_and_sum_to_quotas():
    quotas = np.array([6000, 0, 3000, 1, 1049])
    offsets, counts = map(
        np.array,
        zip(*(sample_shard_counts(quotas, 100, shard, seed=0) for shard in range(101))),
    )
    assert (counts.sum(axis=0) == quotas).all() and counts.sum(axis=1).tolist() == [
        100
    ] * 100 + [50]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:-1, 0].std() == pytest.approx((100 * 0.6 * 0.4) ** 0.5, rel=0.5)


def test_blocks_passages_and_usage_are_consistent(spark):
    rows = make_numbered_documents(
        {"big": [37, 500, 3, 90] * 8, "small": [11, 0, 40], None: [64] * 40 + [102]}
    )
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = assign_cyclic_weights(documents_df, (1, 2, 3))
    mixture = mix_sources(documents_df, weights_df, block_size=16, shard_blocks=50)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    passages = mixture.passages().collect()

    targets = {"big": 1900, "small": 153, None: 5700}
    assert as_dict(weights_df, "source", "weight") == {"big": 1, "small": 2, None: 3}
    assert {row.source: row.target for row in usage} == targets
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == target
    word_counts = Counter(word for block in blocks for word in words_of(block.text))
    assert word_counts == Counter(
        word for passage in passages for word in words_of(passage.text)
    )
    assert {row.doc_id: row.taken for row in usage} == {
        row[0]: sum(word_counts[w] for w in words_of(row[1])) for row in rows
    }
    for source, expected_counts in {"big": {0, 1}, "small": {3}, None: {2, 3}}.items():
        assert {
            word_counts[word]
            for row in rows
            if row[2] == source
            for word in words_of(row[1])
        } == expected_counts
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    short_blocks = Counter(
        block.source for block in blocks if len(words_of(block.text)) != 16
    )
    assert short_blocks == {
        "big": 1,
        "small": 3,
        None: 3,
    }, "only the last block of each pass is short"
    assert all(passage.text in rows[passage.doc_id][1] for passage in passages)


def test_mixture_depends_on_seed_but_not_row_order(spark):
    rows = make_numbered_documents({"a": [30] * 40, "b": [20] * 20})

    def collect_usage(documents: list[tuple], seed: int) -> list[tuple]:
        return to_sorted_rows(
            mix_sources(
                table(spark, documents, DOCUMENTS_SCHEMA),
                {"a": 1, "b": 1},
                block_size=8,
                seed=seed,
            ).usage()
        )

    assert (
        collect_usage(rows[::-1], 0) == collect_usage(rows, 0) != collect_usage(rows, 1)
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 50_000)])
    ]
    rows += [rows[3], (None, "no id", "a"), (3, "same id", "a")]
    documents_df = table(spark, [*rows, (50, "left out", "unlisted")], DOCUMENTS_SCHEMA)
    documents_df = add_conflicting_columns(
        documents_df, "fingerprint stream size start name row span passage target"
    )
    mixture = mix_sources(documents_df, {"a": 1, "absent": 5}, budget=5, max_epochs=2)
    expected_usage = [
        (doc_id, len(words_of(text)), 2 * len(words_of(text)))
        for doc_id, text, _ in rows
    ] + [(50, 2, 0)]
    assert to_sorted_rows(mixture.usage(), "doc_id", "size", "taken") == sorted(
        expected_usage, key=repr
    )
    expected_passages = [(*row, *["extra"] * 9) for row in rows if words_of(row[1])] * 2
    assert to_sorted_rows(mixture.passages()) == sorted(expected_passages, key=repr)


def test_empty_input_returns_empty_mixture(spark):
    mixture = jobs.build_weighted_mixture(table(spark, [], DOCUMENTS_SCHEMA))
    assert mixture.usage().isEmpty() and mixture.blocks().isEmpty()


def test_job_meets_source_targets_within_rounding(spark):
    usage_pdf = jobs.source_mix(spark, sample_dir()).toPandas()
    source_stats = usage_pdf.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "max", "source_size": "max"}
    )
    assert len(usage_pdf) == 200 and (usage_pdf["taken"] <= 3 * usage_pdf["size"]).all()
    assert ((source_stats["taken"] - source_stats["target"]).abs() <= 0.5).all()
    assert source_stats["size"].equals(source_stats["source_size"])
    assert source_stats["target"].sum() == pytest.approx(usage_pdf["size"].sum())
