"""Tests for chunking and sequence packing: token preservation, capacity limits and bin exchanges."""

import random
import zlib
from collections import defaultdict
from itertools import chain, combinations, permutations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import jobs
from claimloom.llm.bin_search import best_fit_decreasing, improve_by_exchanges
from claimloom.llm.encoder import resolve_tokenizer_path
from claimloom.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from tests.builders import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    sample_dir,
    table,
    add_conflicting_columns,
)

TOKENIZER = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_sequence_lengths(chunks: list) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)))
def test_exchanges_preserve_items_and_never_decrease_squared_load(sizes):
    before = best_fit_decreasing(sizes, 40)
    after = improve_by_exchanges(before, 40)
    assert sorted(chain(*after)) == sorted(sizes) and all(
        0 < sum(items) <= 40 for items in after
    )
    assert sum(sum(items) ** 2 for items in after) >= sum(
        sum(items) ** 2 for items in before
    )


def brute_force_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins by trying every item in every bin."""
    if not sizes:
        return len(loads)
    candidates = {
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    }
    return min(
        brute_force_min_bins(sizes[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=25))
def test_exchanges_reach_local_optimum(sizes):
    bins = improve_by_exchanges(best_fit_decreasing(sizes, 60), 60)
    for (receiver, donor), (n_received, n_returned) in product(
        permutations(bins, 2), [(1, 0), (1, 1), (2, 1), (1, 2)]
    ):
        for received, returned in product(
            combinations(donor, n_received), combinations(receiver, n_returned)
        ):
            assert (
                not sum(donor)
                < sum(receiver)
                < sum(receiver) + sum(received) - sum(returned)
                <= 60
            )


def test_exchanges_reach_optimum_more_often_than_best_fit_on_small_inputs():
    cases = [random.Random(seed).choices(range(22, 50), k=9) for seed in range(60)]
    best_fits = [best_fit_decreasing(sizes, 100) for sizes in cases]
    optima = np.array([brute_force_min_bins(sizes, 100) for sizes in cases])
    extra_bins = [len(improve_by_exchanges(bins, 100)) for bins in best_fits] - optima
    assert (
        set(extra_bins) <= {0, 1}
        and extra_bins.sum() <= 0.5 * (list(map(len, best_fits)) - optima).sum()
    )


def test_applies_each_exchange_type():
    def run_exchanges(*bins: list[int]) -> list[list[int]]:
        return sorted(map(sorted, improve_by_exchanges(list(bins), 10)))

    assert run_exchanges([6], [4]) == [[4, 6]]
    assert run_exchanges([5, 4], [6]) == [[4, 6], [5]]
    assert run_exchanges([4, 4], [3, 3]) == [[3, 3, 4], [4]]


def test_exchanges_with_full_bin_to_eliminate_another_bin():
    assert sorted(
        map(sorted, improve_by_exchanges([[4, 3, 3], [7], [7], [6]], 10))
    ) == [[3, 7], [3, 7], [4, 6]]


def test_exchanges_use_fewer_bins_than_best_fit():
    sizes = [random.Random(seed).randint(250, 500) for seed in range(900)]
    initial_bins = best_fit_decreasing(sizes, 1024)
    assert len(improve_by_exchanges(initial_bins, 1024)) <= 0.98 * len(initial_bins)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                " a" * 127,
                generate_prose(1, 30_000),
            ]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    documents = add_conflicting_columns(table(spark, rows), "piece start length ids")
    chunks = add_conflicting_columns(
        tokenize_into_chunks(documents, TOKENIZER, end_id=2, capacity=64),
        "row group tie sequence_id offset",
    )
    packed = pack_chunks(chunks, capacity=64, group_pieces=100)
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    packed_rows = packed.collect()
    expected = []
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        expected += [
            (doc_id, i, max(stop - 64, 0), ids[max(stop - 64, 0) : stop])
            for i, stop in enumerate(stops)
        ]
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in packed_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(get_sequence_lengths(packed_rows)) <= 64 and {
        chunk.group for chunk in packed_rows
    } == {"extra"}


def test_grouped_packing_is_deterministic_and_close_to_global_packing(spark):
    lengths = [
        300 if seed % 3 == 0 else random.Random(seed).randint(1, 700)
        for seed in range(6000)
    ]
    chunks = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packed, repacked = (
        pack_chunks(df, group_pieces=1000).collect()
        for df in (chunks, chunks.repartition(5))
    )
    assert sorted(packed) == sorted(repacked)
    assert len({chunk.sequence_id >> 32 for chunk in packed}) == 6
    assert len(get_sequence_lengths(packed)) <= 1.005 * len(
        improve_by_exchanges(best_fit_decreasing(lengths, 1024), 1024)
    )


def test_invalid_chunks_get_null_offsets_and_empty_input_returns_no_rows(spark):
    packed = pack_chunks(
        table(
            spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, None, 10)], PIECES_SCHEMA
        ),
        capacity=10,
    )
    assert to_sorted_rows(packed, "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    ]
    assert pack_chunks(
        tokenize_into_chunks(table(spark, []), TOKENIZER, end_id=2)
    ).isEmpty()


def test_packing_job_sequence_count_is_near_lower_bound(spark):
    chunks = jobs.packing_plan(spark, sample_dir("sf0.01")).collect()
    sizes = get_sequence_lengths(chunks)
    assert max(sizes) <= 1024 and len(sizes) <= 1.005 * sum(sizes) / 1024
    text = (
        spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
        .filter("doc_id = 2")
        .first()
        .text
    )
    ids = np.array(
        [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 2],
        "<u4",
    )
    doc_chunks = [chunk for chunk in chunks if chunk.doc_id == 2]
    assert sum(chunk.length for chunk in doc_chunks) == len(ids)
    assert all(
        chunk.ids_crc32 == zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
        for chunk in doc_chunks
    )
