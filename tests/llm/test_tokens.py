"""Tests that the cached encoder, token trees and token files match full-text tokenization."""

import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from claimloom.llm import encoder, jobs
from claimloom.llm.encoder import Encoder, get_cached_encoder, resolve_tokenizer_path
from claimloom.llm.token_files import read_token_files, write_token_files
from claimloom.llm.token_trees import (
    SegmentTree,
    apply_edits,
    attach_edits,
    build_token_trees,
)
from claimloom.operators.staging import stage
from tests import oracle
from tests.builders import as_dict, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    sample_dir,
    table,
    add_conflicting_columns,
)

BYTES = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
EDITS_SCHEMA = "doc_id long, start long, length long, replacement string"
FRAGMENTS = [
    *"a Z.,'!7\n\t\r",
    "'s",
    "ll",
    "  ",
    "é",
    "́",
    "Σ",
    " ",
    " ",
    "\x85",
    "\x1c",
    "<|endoftext|>",
]

load = cache(Tokenizer.from_file)


def ids_of(text: str | None, path: str = BYTES) -> list[int]:
    return load(path).encode(text or "", add_special_tokens=False).ids


def encode_texts(cached_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = cached_encoder.encode(pa.array(texts, pa.string()))
    return pa.ListArray.from_arrays(offsets, ids).to_pylist()


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_pre_tokenization_preserves_token_ids(path, texts):
    assert get_cached_encoder(path).cuts
    assert encode_texts(get_cached_encoder(path), texts) == [
        ids_of(text, path) for text in texts
    ]


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
@examples(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)),
    st.integers(3, 12),
)
def test_batched_encoding_preserves_token_ids(path, texts, batch_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoder, "_RUN_BYTES", batch_bytes)
        assert encode_texts(get_cached_encoder(path), texts) == [
            ids_of(text, path) for text in texts
        ]


def test_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoder, "_CACHE_BYTES", 2000)
    cached_encoder = Encoder(BYTES)
    for text in (generate_prose(seed, 300) for seed in range(5)):
        assert encode_texts(cached_encoder, [text]) == [ids_of(text)]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(BYTES)
    path = str(tmp_path / "spaced.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    texts = [generate_prose(1, 50), "", "a.b"]
    assert not Encoder(path).cuts and encode_texts(Encoder(path), texts) == [
        ids_of(text, path) for text in texts
    ]


def test_segment_tree_finds_leaves_and_maintains_sums_when_resized():
    tree = SegmentTree.over(np.array([[4, 1], [6, 2], [5, 3]]))
    assert [tree.find(position) for position in (0, 4, 9, 14)] == [
        (0, 0, 4),
        (1, 4, 10),
        (1, 4, 10),
        (2, 10, 15),
    ]
    tree.replace(0, 2, np.array([[3, 1]]))
    assert tree.nodes[1].tolist() == [8, 4] and tree.find(3) == (2, 3, 8)
    tree.replace(0, 1, np.array([[1, 1]] * 9))
    assert tree.nodes[1].tolist() == [14, 12] and tree.find(9) == (9, 9, 14)


def test_incremental_token_counts_match_full_retokenization(spark):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_prose(seed, 20 * seed) for seed in range(40))]
        )
    )
    trees = build_token_trees(
        add_conflicting_columns(
            table(spark, texts.items()), "tree n_tokens edits reencoded_chars"
        ),
        BYTES,
    )
    assert as_dict(trees, "doc_id", "n_tokens") == {
        doc_id: len(ids_of(text)) for doc_id, text in texts.items()
    }
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            text = text or ""
            end = len(text)
            for start in sorted(
                set(rng.choices(range(end + 1), k=rng.randrange(8))), reverse=True
            ):
                length = min(rng.choice([0, 1, 3, 400]), end - start)
                replacement = rng.choice(
                    [*FRAGMENTS, "", "", generate_prose(start, 150)]
                )
                edits.append((doc_id, start, length, replacement))
                text, end = text[:start] + replacement + text[start + length :], start
            texts[doc_id] = text
        trees = stage(
            apply_edits(attach_edits(trees, table(spark, edits, EDITS_SCHEMA)), BYTES)
        )
        expected = {doc_id: (text, len(ids_of(text))) for doc_id, text in texts.items()}
        assert as_dict(trees, "doc_id", "text", "n_tokens") == expected


def test_edit_in_long_text_reencodes_only_local_context(spark):
    text = generate_prose(1, 100_000)
    trees = build_token_trees(table(spark, [(1, text), (2, "untouched")]), BYTES)
    edited = apply_edits(
        attach_edits(trees, table(spark, [(1, 300_000, 5, "new")], EDITS_SCHEMA)), BYTES
    )
    actual = as_dict(edited, "doc_id", "n_tokens", "reencoded_chars")
    assert actual[1][0] == len(ids_of(text[:300_000] + "new" + text[300_005:]))
    assert 0 < actual[1][1] < 400 and actual[2][1] == 0


def test_edge_case_edits_have_well_defined_results(spark):
    edits = [
        (1, 2, 4, "X"),
        (1, 2, 4, "X"),
        (1, 4, 4, "Y"),
        (2, -5, 6, None),
        (2, 99, None, "!"),
        (2, None, 3, "lost"),
        (3, 1, 0, "b"),
        (3, 1, 0, "a"),
        (None, 0, 1, "lost"),
        (9, 0, 1, "lost"),
    ]
    documents = table(spark, [(doc_id, "0123456789") for doc_id in (1, 1, 2, 3, None)])
    edited = apply_edits(
        attach_edits(
            build_token_trees(documents, BYTES), table(spark, edits, EDITS_SCHEMA)
        ),
        BYTES,
    )
    expected_texts = [
        (1, "01XY89"),
        (1, "01XY89"),
        (2, "123456789!"),
        (3, "0ab123456789"),
        (None, "0123456789"),
    ]
    assert to_sorted_rows(edited, "doc_id", "text", "n_tokens") == [
        (*row, len(ids_of(row[1]))) for row in expected_texts
    ]
    empty_df = attach_edits(
        build_token_trees(table(spark, []), BYTES), table(spark, [], EDITS_SCHEMA)
    )
    assert apply_edits(empty_df, BYTES).isEmpty()


def test_rebuilds_missing_tree(spark):
    trees = table(
        spark, [(1, "some words here", None)], "doc_id long, text string, tree binary"
    )
    edited = apply_edits(
        attach_edits(trees, table(spark, [(1, 0, 4, "more")], EDITS_SCHEMA)), BYTES
    )
    assert to_sorted_rows(edited, "text", "n_tokens", "reencoded_chars") == [
        ("more words here", 3, 15)
    ]


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        (-3, generate_prose(1, 100_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
    ]
    documents = add_conflicting_columns(
        table(spark, reversed(rows)), "tie shard offset ids start n_tokens"
    )
    write_token_files(documents, str(tmp_path), WORDS, end_id=1, shards=3)
    token_ids = [[*ids_of(text, WORDS), 1] for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert list(map(tuple, actual)) == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]


def test_point_lookup_scans_one_row_group_in_multi_stripe_files(
    spark, tmp_path, settings
):
    documents = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "repeat(hex(xxhash64(id)) || ' ', 9) AS text"
    )
    write_token_files(
        documents, str(tmp_path), WORDS, end_id=1, shards=2, stripe_bytes=1 << 16
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(0, 12_000, 2))
    assert "EqualTo(doc_id,700)" in oracle.executed_plan(
        read_token_files(spark, str(tmp_path)).filter("doc_id = 700")
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    settings({"spark.sql.adaptive.enabled": "false"})
    # All doc IDs are even, so only the Bloom filter, not min/max statistics, can rule out 701.
    assert 0 < count_scanned_rows(700) <= 1000 and count_scanned_rows(701) == 0


def test_empty_input_round_trips_through_token_files(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), WORDS, end_id=1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_export_job_reports_checksums_of_written_tokens(spark):
    documents = (
        pq.read_table(f"{sample_dir()}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    token_ids = [
        np.array([*ids_of(text, WORDS), 1], "<u4") for text in documents["text"]
    ]
    expected = zip(
        documents["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert to_sorted_rows(jobs.token_export(spark, sample_dir())) == sorted(
        expected, key=repr
    )
