"""Tests for line-level deduplication, which removes lines that appear in many documents."""

import random
from collections import defaultdict

import pytest

from claimloom.llm import jobs
from claimloom.llm.line_dedup import drop_common_lines
from claimloom.llm.statements import render_statement
from tests import oracle
from tests.builders import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_sql,
    sample_dir,
    table,
    add_conflicting_columns,
)


def reference_line_dedup(
    rows: list[tuple], min_documents: int, min_length: int = 1
) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(text if doc_id is None else doc_id)
    cleaned_rows = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(docs_by_line[normalize(line)]) < min_documents
        ]
        cleaned_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(cleaned_rows, key=repr)


def test_drops_lines_at_threshold_ignoring_case_and_surrounding_whitespace(spark):
    rows = [
        (1, "Menu\nfirst\n\n menu\r\ntwice"),
        (2, "\tMENU\x0b\n\ntwice\ntwice"),
        (3, "menu"),
        (4, "me nu\n"),
    ]
    assert to_sorted_rows(drop_common_lines(table(spark, rows), min_documents=3)) == [
        (1, "first\n\ntwice", 5, 2),
        (2, "\ntwice\ntwice", 4, 1),
        (3, "", 1, 1),
        (4, "me nu\n", 2, 0),
    ]


@pytest.mark.parametrize(
    "max_broadcast_entries", [0, 1000], ids=["shuffled", "broadcast"]
)
def test_edge_case_rows_match_reference(spark, settings, max_broadcast_entries):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "a",
        "A ",
        "É x",
        "é X",
        "é x",
        " a",
        "K",
        "k",
        "\x1fa",
        *map(str, range(60)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(50)]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS * 4])]
    rows += (
        [(900, "one id")] * 4
        + [(None, "no id")] * 4
        + [(None, f"shared\n{n}th") for n in range(4)]
        + [(0, "a\nb")]
    )
    cleaned_df = drop_common_lines(
        table(spark, rows), 4, max_broadcast_entries=max_broadcast_entries
    )
    assert to_sorted_rows(cleaned_df) == reference_line_dedup(rows, 4)
    assert ("BroadcastHashJoin" in oracle.executed_plan(cleaned_df)) == bool(
        max_broadcast_entries
    )


def test_keeps_lines_shorter_than_min_length(spark):
    rows = [(doc_id, "}\néé\nend") for doc_id in range(3)]
    assert (
        to_sorted_rows(drop_common_lines(table(spark, rows), 3, min_length=3), "text")
        == [("}\néé",)] * 3
    )


def test_handles_many_lines_and_very_long_lines(spark):
    many_lines = "\n".join(f"footer\nline {i}" for i in range(200_000))
    long_line = "wörd " * 1_000_000
    rows = [
        (1, many_lines),
        (2, f"footer\n{long_line}"),
        (3, f"{long_line.upper()}\n{long_line}"),
    ]
    assert to_sorted_rows(
        drop_common_lines(table(spark, rows), 2)
    ) == reference_line_dedup(rows, 2)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    extra_columns = "row lines dropped key position text_hash cut_id"
    cleaned_df = drop_common_lines(
        add_conflicting_columns(
            table(spark, [(1, "a\nb"), (2, "a")]), f"{extra_columns} n_lines"
        ),
        2,
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *extra_columns.split(),
        "n_lines",
        "n_dropped",
    ]
    assert to_sorted_rows(cleaned_df) == [
        (1, "b", *["extra"] * 7, 2, 1),
        (2, "", *["extra"] * 7, 1, 1),
    ]
    assert drop_common_lines(table(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, written_plans):
    written_plans.clear()
    result_df = jobs.common_line_removal(spark, sample_dir("sf0.01"))
    oracle.assert_same_table(
        result_df,
        run_sql(
            render_statement("common_line_removal"), sample_dir("sf0.01"), "documents"
        ),
    )
    plans = " ".join(
        [oracle.executed_plan(result_df), *sum(written_plans.values(), [])]
    )
    assert not result_df.where("n_dropped > 0").isEmpty() and "Generate" in plans
    assert not any(operator in plans for operator in ("Python", "Arrow", "Pandas"))
