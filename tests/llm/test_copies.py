"""Tests for grouping exact and near-duplicate documents."""

from claimloom.llm.copies import group_near_duplicates, text_digest
from tests.builders import to_sorted_rows
from tests.llm.corpus import mutate_text, generate_prose, table


def test_keeps_one_row_per_group_and_does_not_merge_on_shared_header(
    spark, settings, monkeypatch
):
    original = generate_prose(0, 300)
    header = generate_prose(1, 20)
    rows = [
        ("near", mutate_text(original, seed % 4, seed), "en") for seed in range(400)
    ]
    rows += [("other language", original, "de"), ("no language", original, None)]
    rows += [("exact", "two words", "en")] * 3 + [
        ("blank", text, "en") for text in (None, "", " \n")
    ]
    rows += [
        (f"own {seed}", f"{header}\n{generate_prose(seed, 100)}", "en")
        for seed in range(2, 200)
    ]
    documents_df = table(spark, rows, "name string, text string, lang string").select(
        "*", text_digest()
    )
    groups = group_near_duplicates(documents_df)
    broadcast_result = to_sorted_rows(groups.one_of_each(documents_df))
    assert sorted(name for name, *_ in broadcast_result) == sorted(
        {name for name, *_ in rows}
    )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("claimloom.llm.copies._MAX_BROADCAST_DIGESTS", 0)
    assert to_sorted_rows(groups.one_of_each(documents_df)) == broadcast_result
