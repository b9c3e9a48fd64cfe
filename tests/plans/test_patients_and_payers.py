"""Hand-worked cases of attribution, the patient tables and the payer tables."""

from claimloom.plans.attribution import jobs as attribution
from claimloom.plans.patients import jobs as patients
from claimloom.plans.payers import jobs as payers
from claimloom.plans.statements import load_statement
from tests import oracle
from tests.builders import (
    LEGACY_NDC,
    NEW_NDC,
    as_dict,
    make_clinician,
    code_lists,
    parse_date,
    make_cutoff_event,
    make_pharmacy_event,
    to_sorted_rows,
    make_medical_event,
)


def make_treatment_events(npi: str | None, *days: int, patient: int = 1) -> list[dict]:
    return [
        make_medical_event(patient, f"2024-01-{number:02d}", proc="J1743", npi=npi)
        for number in days
    ]


def test_specialty_beats_visits_which_beat_recency_which_beats_the_npi(spark, tables):
    visits = {
        "P": range(1, 10),
        "G1": (3, 4),
        "G2": (3, 4),
        "G3": (1, 2),
        "G4": (9,),
        "X": range(1, 20),
    }
    medical = [
        claim
        for npi, days in visits.items()
        for claim in make_treatment_events(npi, *days)
    ]
    providers = [
        make_clinician("P"),
        make_clinician("X", None),
        *[make_clinician(f"G{n}", "Medical Genetics") for n in range(1, 5)],
    ]
    ranking = attribution.attribution_ranking(
        spark,
        tables(medical_events=[*medical, make_cutoff_event()], providers=providers),
    )
    assert to_sorted_rows(ranking, "rank", "npi", "reason") == [
        (1, "G1", "selected"),
        (2, "G2", "npi"),
        (3, "G3", "recency"),
        (4, "G4", "visits"),
        (5, "P", "specialty"),
    ]


def test_roles_break_ties_differently_and_are_stored_long_and_wide(
    spark, tables, store
):
    medical = [
        *make_treatment_events("A", 5),
        *make_treatment_events("B", 5),
        *make_treatment_events(None, 5),
        make_cutoff_event(),
    ]
    folder = tables(
        medical_events=medical,
        providers=[
            make_clinician("A", last_name="Lee"),
            make_clinician("B", last_name=" - "),
        ],
    )
    roles = attribution.patient_provider_roles(spark, folder, store.root)
    assert as_dict(roles, "role", "npi", "provider_name", "visits") == {
        "first_tx": ("A", "Lee", 1),
        "latest_claim": (None, "Unknown", 0),
        "latest_tx": (None, "Unknown", 0),
        "recent_treater": ("B", "Unknown", 1),
        "most_seen_1": ("A", "Lee", 1),
        "most_seen_2": ("B", "Unknown", 1),
    }
    assert to_sorted_rows(
        store.read("patient_provider_roles_wide"),
        "first_dx_npi",
        "first_tx_npi",
        "most_seen_2_npi",
    ) == [(None, "A", "B")]


def test_the_new_drug_wins_a_tie_but_a_proxy_code_proves_no_switch(spark, tables):
    medical = [
        make_medical_event(1, "2026-05-01", proc="J1743"),
        make_medical_event(2, "2026-05-02", proc="J1743"),
        make_medical_event(3, "2026-05-01", proc="J3490"),
    ]
    pharmacy = [
        make_pharmacy_event(1, "2026-05-01", NEW_NDC),
        make_pharmacy_event(2, "2026-05-01", NEW_NDC),
        make_pharmacy_event(0, "2026-09-10"),
    ]
    status = patients.therapy_status(
        spark,
        tables(
            medical_events=[*medical, make_cutoff_event()], pharmacy_events=pharmacy
        ),
    )
    assert as_dict(status, "patient_id", "latest_therapy", "switch_status") == {
        1: ("new", "Switched"),
        2: ("legacy", "Switched"),
        3: ("new", None),
    }


def test_two_severity_codes_on_one_day_are_not_severe(spark, tables):
    lists = code_lists(
        ("severity", "G1", "DX", "severe"), ("severity", "G2", "DX", "severe")
    )
    medical = [
        make_medical_event(1, "2024-01-01", dx="G1|G2"),
        make_medical_event(2, "2024-01-01", dx="G1"),
        make_medical_event(2, "2024-01-02", dx="G1"),
    ]
    profile = patients.comorbidity_profile(
        spark, tables(medical_events=[*medical, make_cutoff_event()], code_lists=lists)
    )
    assert as_dict(profile, "patient_id", "severity") == {
        0: "Attenuated",
        1: "Attenuated",
        2: "Severe",
    }


def test_the_master_drops_only_known_females_on_support_alone(spark, tables, store):
    supported = [
        make_medical_event(patient, on, dx="E761", proc="96365")
        for patient in (1, 2, 3)
        for on in ("2024-01-01", "2024-02-01")
    ]
    people = [
        {"patient_id": 1, "patient_gender": " f"},
        {
            "patient_id": 3,
            "patient_gender": "F",
            "patient_yob": parse_date("2020-01-01"),
        },
    ]
    folder = tables(
        medical_events=[
            *supported,
            make_medical_event(3, "2024-02-01", ndc11=LEGACY_NDC),
            make_cutoff_event(),
        ],
        patients=people,
    )
    patients.patient_360(spark, folder, store.root)
    assert as_dict(
        store.read("patient_360"), "patient_id", "age_band", "specialty"
    ) == {
        2: (None, "NA"),
        3: ("5-10", "NA"),
    }


def test_the_master_scans_each_feed_twice_and_pushes_the_window_into_the_second(
    spark, tables, written_plans, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    late = [make_medical_event(1, "2026-09-05", proc="J1743"), make_cutoff_event()]
    table = patients.patient_360(spark, tables(medical_events=late))
    assert to_sorted_rows(table, "patient_id", "severity", "primary_payer") == [
        (1, "Attenuated", None)
    ]
    scans = [
        line
        for plan in written_plans[None]
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    for feed, window in {
        "medical": "service_date,2020-08-01",
        "pharmacy": "fill_date,2023-08-01",
    }.items():
        pushed = [
            f"GreaterThanOrEqual({window})" in scan
            for scan in scans
            if f"{feed}_events" in scan
        ]
        assert pushed == [False, True]


def test_a_patient_under_two_payers_counts_once_nationally(spark, tables):
    medical = [
        make_medical_event(1, "2024-01-01", plan_id=1),
        make_medical_event(1, "2024-01-01", plan_id=2),
    ]
    folder = tables(
        medical_events=medical,
        plans=[{"plan_id": 1, "payer_name": "A"}, {"plan_id": 2, "payer_name": "B"}],
    )
    assert as_dict(
        payers.covered_lives(spark, folder).filter("territory_id = 'ALL'"),
        "payer",
        "lives",
    ) == {"A": 1, "B": 1, "ALL": 1}


def test_estimated_lives_stay_close_to_the_exact_ones(spark, input_dir):
    exact = {
        tuple(row.values())[:3]: row["lives"]
        for row in oracle.run_duckdb_query(
            load_statement("covered_lives"), input_dir
        ).to_pylist()
    }
    estimates = {
        tuple(row[:3]): row.lives
        for row in payers.approx_covered_lives(spark, input_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[cell] - lives) <= 0.03 * lives for cell, lives in exact.items()
    )
