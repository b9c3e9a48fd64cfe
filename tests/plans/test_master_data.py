"""Tests for public records, organization hierarchies, rosters and survey sheets."""

import json
from random import Random

from claimloom.plans.providers import jobs as providers
from claimloom.plans.providers.public_records import is_json_object
from claimloom.plans.statements import load_statement
from claimloom.plans.surveys import jobs as surveys
from tests import oracle
from tests.brute_force import add_typos
from tests.builders import (
    as_dict,
    make_clinician,
    code_lists,
    parse_timestamp,
    to_sorted_rows,
    make_medical_event,
)

JSON_DOCUMENT = '{"basic": {"first_name": "Ana\\u00e9\\n"}, "n": [1, -2.5e3, true, null], "addresses": [{"city": "X"}, {}]}'


def test_is_json_object_accepts_only_complete_well_formed_objects(spark):
    def parses_as_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = Random(2)
    # Deliberately corrupted documents.
    texts = {
        add_typos(JSON_DOCUMENT, rng.randint(1, 2), rng, alphabet="{}[],:\"' \n\\0")
        for _ in range(3000)
    }
    texts |= {
        "{}",
        "{},{}",
        "{}]",
        '{},{"_seal":1}',
        '{"a":1,"a":2}',
        '{"a":NaN}',
        "{'a':1}",
        '{"_seal":"x"}',
        "[]",
        "1",
        "",
    }
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert as_dict(
        df.withColumn("parsed", is_json_object("text")), "text", "parsed"
    ) == {text: parses_as_object(text) for text in texts}


def test_type_mismatch_in_one_field_does_not_affect_other_fields(spark, tables, store):
    location = {"address_purpose": "location", "address_1": "1 Oak"}
    record = json.dumps(
        {"basic": "none", "taxonomies": [{"code": 7}], "addresses": [location, None]}
    )
    flattened_df = providers.flatten_public_records(
        spark,
        tables(providers=[make_clinician("1", public_record=record)] * 2),
        store.root,
    )
    assert to_sorted_rows(flattened_df) == [
        ("1", True, None, None, None, "1 Oak", None, "7", 2, 1, 0)
    ]
    assert to_sorted_rows(
        store.read("public_record_addresses"), "position", "address_1"
    ) == [(0, "1 Oak"), (1, None)]
    assert store.exists("public_records.csv") and store.exists("public_records.json")


def test_parent_npi_uses_first_parent_with_npi_and_optionally_falls_back_to_self(
    spark, tables
):
    entities = [
        {
            "entity_id": "A",
            "npi": "1",
            "top_parent_id": "B",
            "immediate_parent_id": "gone",
            "hospital_parent_id": "C",
        },
        {"entity_id": "B"},
        {"entity_id": "C", "npi": "3"},
    ]
    folder = tables(
        registry_entities=[entity | {"entity_type": "HCO"} for entity in entities]
    )
    for self_as_parent, expected_npi in ((False, None), (True, "3")):
        master_df = providers.organization_master(spark, folder, self_as_parent)
        assert as_dict(master_df, "entity_id", "parent_npi") == {
            "A": "3",
            "B": None,
            "C": expected_npi,
        }


def test_rollup_handles_deep_hierarchies_cycles_and_shared_npis(spark, tables):
    rng = Random(8)
    parents = {site: site - 1 for site in range(120)} | {
        site: 120 + (site + 1) % 10 for site in range(120, 130)
    }
    parents |= {site: rng.randrange(100, site) for site in range(130, 300)}
    entities = [
        {
            "entity_id": str(site),
            "entity_type": "HCO",
            "npi": str(site % 3 and site),
            "immediate_parent_id": str(parent),
        }
        for site, parent in parents.items()
    ]
    billing_npis = [str(i % 3 and rng.randrange(300)) for i in range(1500)]
    medical = [
        make_medical_event(rng.randrange(700), None, billing_npi=npi)
        for npi in billing_npis
    ]
    folder = tables(registry_entities=entities, medical_events=medical)
    expected = oracle.run_duckdb_query(load_statement("org_hierarchy_rollup"), folder)
    oracle.assert_same_table(providers.org_hierarchy_rollup(spark, folder), expected)


def test_rollup_handles_100_000_levels_and_a_long_cycle(spark, tables):
    parents = {f"C{level}": f"C{level - 1}" for level in range(100_000)}
    parents |= {f"L{i}": f"L{(i + 1) % 20_000}" for i in range(20_000)}
    entities = [
        {
            "entity_id": site,
            "entity_type": "HCO",
            "npi": site,
            "immediate_parent_id": parent,
        }
        for site, parent in parents.items()
    ]
    patient_npi_pairs = [
        (1, "C99999"),
        (1, "C50000"),
        (2, "C50000"),
        (3, "C0"),
        (1, "L7"),
        (4, "L19000"),
    ]
    folder = tables(
        registry_entities=entities,
        medical_events=[
            make_medical_event(patient_id, None, billing_npi=npi)
            for patient_id, npi in patient_npi_pairs
        ],
    )
    expected = {
        "C0": (99_999, 99_999, 3),
        "C50000": (49_999, 49_999, 2),
        "C50001": (49_998, 49_998, 1),
        "L0": (19_999, 19_999, 2),
        "L12345": (19_999, 19_999, 2),
    }
    rollup_df = providers.org_hierarchy_rollup(spark, folder)
    assert (
        as_dict(
            rollup_df.filter(rollup_df["entity_id"].isin(*expected)), *rollup_df.columns
        )
        == expected
    )


def test_roster_and_coverage_tables_are_stored_by_run_id(spark, tables, store):
    entities = [
        {
            "entity_id": f"V{n}",
            "entity_type": "HCP",
            "npi": str(n),
            "specialty_code": "G",
        }
        for n in (1, 2)
    ]
    folder = tables(
        registry_entities=entities,
        providers=[make_clinician("1", hco_primary_npi="9")],
        code_lists=code_lists(("specialty_code", "G", "TEXT", "Clinical Genetics")),
    )
    providers.specialty_roster(
        spark, folder, store.root, keyword="GENETIC", run_id="r1"
    )
    assert as_dict(store.read("specialty_roster_r1"), "npi", "hco_npi") == {
        "1": "9",
        "2": None,
    }
    assert as_dict(
        store.read("specialty_roster_coverage_r1"), "source", "specialists"
    ) == {"CLAIMS": 1, None: 1}


def test_survey_matrix_round_trips_all_answers(spark, input_dir, store):
    sections = oracle.run_duckdb_query(
        load_statement("survey_sections"), input_dir
    ).to_pylist()
    answers = {
        (f"{row['account_id']}:{row['target_id']}", row["question_id"]): row["answer"]
        for row in sections
    }
    sheet_rows = surveys.survey_matrix(spark, input_dir, store.root, width=7).collect()
    headers = {
        (row.survey_name, row.sheet): row[-7:]
        for row in sheet_rows
        if row.position == 0
    }
    cells = {
        (respondent, row.question_id): answer
        for row in sheet_rows
        for respondent, answer in zip(headers[row.survey_name, row.sheet], row[-7:])
        if row.position > 0 and answer is not None
    }
    assert cells == {
        key: answer for key, answer in answers.items() if answer is not None
    }
    assert sorted(
        name for names in headers.values() for name in names if name
    ) == sorted({name for name, _ in answers})
    assert store.exists("survey_matrix.csv")


def test_survey_matrix_preserves_question_order_when_questions_are_skipped(
    spark, tables
):
    version = {"target_id": "T", "modified_at": parse_timestamp("2026-01-01T08:00")}
    question_order = {"Z": 1, "M": 2, "A": 3}
    accounts = [
        {
            "account_id": account_id,
            "account_type": "HCP",
            "survey_targets": [version],
            "survey_answers": [
                version
                | {
                    "question_id": question_id,
                    "question_order": question_order[question_id],
                }
                for question_id in answered_ids
            ],
        }
        for account_id, answered_ids in enumerate(["ZMA", "A", "A"])
    ]
    sheet_df = surveys.survey_matrix(spark, tables(crm_accounts=accounts))
    assert to_sorted_rows(sheet_df, "position", "question_id") == [
        (0, "RESPONDENT"),
        (1, "Z"),
        (2, "M"),
        (3, "A"),
    ]
