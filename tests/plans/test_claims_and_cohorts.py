"""Edge-case tests for the claim and cohort rules, with hand-computed expected values."""

from dataclasses import replace

from claimloom.plans.claims import jobs as claims
from claimloom.plans.cohorts import jobs as cohorts
from claimloom.study import DEFAULT_STUDY
from tests.builders import (
    LEGACY_NDC,
    parse_date,
    make_cutoff_event,
    make_pharmacy_event,
    to_sorted_rows,
    make_medical_event,
)
from tests.oracle import executed_plan


def test_cutoff_is_last_complete_month_in_both_feeds(spark, tables):
    both_dated_dir = tables(
        medical_events=[make_medical_event(1, "2024-03-15")],
        pharmacy_events=[make_pharmacy_event(1, "2024-04-02")],
    )
    pharmacy_dated_dir = tables(
        medical_events=[make_medical_event(1, None)],
        pharmacy_events=[make_pharmacy_event(1, "2024-04-02")],
    )
    cutoffs = [
        claims.data_cutoff(spark, folder).first().cutoff
        for folder in (both_dated_dir, pharmacy_dated_dir, tables())
    ]
    assert cutoffs == [parse_date("2024-02-29"), parse_date("2024-03-31"), None]


def test_referring_npi_is_fallback_for_diagnoses_but_not_procedures(spark, tables):
    claim = make_medical_event(
        1, "2024-01-05", dx="|e76.1|E761|", proc="j1743", referring_npi="R"
    )
    folder = tables(
        medical_events=[
            claim,
            claim,
            make_medical_event(2, "2024-01-05", dx="|E7611|"),
            make_cutoff_event(),
        ]
    )
    assert to_sorted_rows(claims.study_claims(spark, folder), "label", "npi") == [
        ("legacy", None),
        ("specific", "R"),
    ]


def test_proxy_codes_apply_from_study_launch_date(spark, tables):
    folder = tables(
        medical_events=[
            make_medical_event(1, "2026-03-31", proc="J3490"),
            make_medical_event(2, "2026-04-01", proc="J3490"),
        ]
    )
    study = replace(DEFAULT_STUDY, launch_date=parse_date("2026-04-01"))
    assert to_sorted_rows(
        claims.study_claims(spark, folder, study=study), "patient_id", "label", "by_ndc"
    ) == [(2, "new", False)]


def test_current_cohort_requires_two_diagnosis_days_or_paid_legacy_drug(spark, tables):
    medical = [
        *[
            make_medical_event(1, "2021-01-01", dx="E761"),
            make_medical_event(1, "2021-01-01", dx="E761"),
            make_medical_event(1, "2024-01-01", proc="96365"),
        ],
        *[
            make_medical_event(2, "2021-01-01", dx="E761"),
            make_medical_event(2, "2021-01-02", dx="E761"),
            make_medical_event(2, "2023-08-01", proc="96365"),
        ],
        make_medical_event(5, "2023-07-31", proc="J1743"),
    ]
    pharmacy = [
        make_pharmacy_event(3, "2024-01-01", LEGACY_NDC, "REJECTED"),
        make_pharmacy_event(4, "2030-01-01", LEGACY_NDC, " paid"),
    ]
    cohort_df = cohorts.cohort_current(
        spark, tables(medical_events=medical, pharmacy_events=pharmacy)
    )
    assert to_sorted_rows(cohort_df) == [
        (2, 2, False, parse_date("2023-08-01")),
        (4, 0, True, parse_date("2030-01-01")),
    ]


def test_cohort_selection_prunes_provider_and_plan_columns(spark, input_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = executed_plan(cohorts.cohort_current(spark, input_dir))
    assert "Join" not in plan and "_npi" not in plan and "plan_id:" not in plan


def test_merges_nested_and_adjacent_enrollment_spans(spark, tables):
    def make_enrolled_patient(patient_id: int, *spans: tuple) -> dict:
        enrollment = [
            {
                "start_date": parse_date(f"2024-{start}"),
                "end_date": parse_date(end and f"2024-{end}"),
            }
            for start, end in spans
        ]
        return {"patient_id": patient_id, "enrollment": enrollment}

    patients = [
        make_enrolled_patient(
            1,
            ("01-01", "12-31"),
            ("02-01", "02-10"),
            ("03-01", "03-10"),
            ("03-01", "03-10"),
        ),
        make_enrolled_patient(2, ("01-01", "01-31")),
        make_enrolled_patient(2, ("02-01", "02-05")),
        make_enrolled_patient(
            3,
            ("01-01", "01-31"),
            ("02-02", "02-05"),
            ("02-01", None),
            ("02-03", "01-30"),
        ),
    ]
    assert to_sorted_rows(
        cohorts.enrollment_blocks(spark, tables(patients=patients))
    ) == [
        (1, parse_date("2024-01-01"), parse_date("2024-12-31"), 3),
        (2, parse_date("2024-01-01"), parse_date("2024-02-05"), 2),
        (3, parse_date("2024-01-01"), parse_date("2024-01-31"), 1),
        (3, parse_date("2024-02-02"), parse_date("2024-02-05"), 1),
    ]


def test_diagnosis_is_confirmed_at_90_days_but_not_91(spark, tables):
    medical = [
        make_medical_event(patient_id, "2023-12-31", proc="J1743")
        for patient_id in (1, 2, 3)
    ]
    medical += [
        make_medical_event(1, "2023-01-01", dx="E761"),
        make_medical_event(1, "2023-04-01", dx="E761"),
    ]
    medical += [
        make_medical_event(2, "2022-12-31", dx="E761"),
        make_medical_event(2, "2023-04-01", dx="E761"),
        make_medical_event(3, "2022-12-30", dx="E761"),
    ]
    funnel_df = cohorts.cohort_funnel(spark, tables(medical_events=medical))
    assert to_sorted_rows(funnel_df) == [
        (1, "treated", 3, 100.0),
        (2, "diagnosed", 2, 66.7),
        (3, "confirmed", 1, 33.3),
        (4, "male", 0, 0.0),
    ]


def test_fixed_size_reports_keep_row_counts_on_empty_feeds(spark, tables):
    folder = tables()
    expected_counts = {
        claims.feed_census: 3,
        claims.source_overlap: 3,
        claims.feed_reference_checks: 8,
        claims.site_procedure_crosstab: 1,
        cohorts.cohort_sensitivity: 16,
        cohorts.cohort_funnel: 4,
    }
    assert {
        job: len(job(spark, folder).collect()) for job in expected_counts
    } == expected_counts
