"""Test reuse of published tables by downstream jobs, and the optional claim rules."""

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from claimloom.plans.claims import jobs as claims
from claimloom.plans.conditions import jobs as conditions
from claimloom.plans.patients import jobs as patients
from claimloom.plans.run import Run
from claimloom.study import DEFAULT_STUDY
from tests.builders import (
    LEGACY_NDC,
    code_lists,
    parse_date,
    make_cutoff_event,
    make_pharmacy_event,
    to_sorted_rows,
    make_medical_event,
    write_rows,
)

CONDITION_LISTS = code_lists(("condition", "F41", "DX", "anxiety", "neurological"))


def reads_medical_events(rows: DataFrame) -> bool:
    return any("medical_events" in file for file in rows.inputFiles())


def test_downstream_jobs_reuse_published_tables_until_input_changes(spark, tables):
    def build_reports() -> list[DataFrame]:
        milestones_df = patients.treatment_milestones(spark, input_dir).select(
            "patient_id", "latest_tx_date"
        )
        return [milestones_df, Run(spark, input_dir).conditions.select("patient_id")]

    input_dir = tables(
        medical_events=[
            make_medical_event(1, "2024-01-01", "F41", "J1743"),
            make_cutoff_event(),
        ],
        code_lists=CONDITION_LISTS,
    )
    for job in (
        claims.data_cutoff,
        claims.unify_claims,
        claims.study_claims,
        conditions.patient_conditions,
    ):
        job(spark, input_dir, output_dir=input_dir)
    assert list(map(to_sorted_rows, build_reports())) == [
        [(1, parse_date("2024-01-01"))],
        [(1,)],
    ]
    assert not any(map(reads_medical_events, build_reports()))

    new_events = [
        make_medical_event(2, "2021-01-01", "F41", "J1743"),
        make_medical_event(0, "2021-02-01"),
    ]
    write_rows(Path(input_dir) / "medical_events.parquet", "medical_events", new_events)
    assert list(map(to_sorted_rows, build_reports())) == [
        [(2, parse_date("2021-01-01"))],
        [(2,)],
    ]


def test_published_evidence_is_invalidated_by_launch_date_or_code_list_change(
    spark, tables
):
    input_dir = tables(
        medical_events=[
            make_medical_event(1, "2026-02-01", proc="J3490"),
            make_medical_event(2, "2026-02-01", proc="X1"),
        ]
    )
    claims.study_claims(spark, input_dir, output_dir=input_dir)
    unaffected_run = Run(
        spark,
        input_dir,
        study=replace(DEFAULT_STUDY, report_date=parse_date("2027-01-01")),
    )
    assert unaffected_run.evidence.isEmpty() and not reads_medical_events(
        unaffected_run.evidence
    )

    earlier_launch_run = Run(
        spark,
        input_dir,
        study=replace(DEFAULT_STUDY, launch_date=parse_date("2026-01-01")),
    )
    assert to_sorted_rows(earlier_launch_run.evidence, "patient_id", "label") == [
        (1, "new")
    ]
    write_rows(
        Path(input_dir) / "code_lists.parquet",
        "code_lists",
        code_lists(("study", "X1", "PROC", "legacy")),
    )
    assert to_sorted_rows(Run(spark, input_dir).evidence, "patient_id", "label") == [
        (2, "legacy")
    ]


def test_published_code_family_matches_are_not_reused_for_exact_matching(spark, tables):
    input_dir = tables(
        medical_events=[make_medical_event(1, "2024-01-01", "F41.1")],
        code_lists=CONDITION_LISTS,
    )
    assert (
        conditions.patient_conditions(
            spark, input_dir, output_dir=input_dir, families=True
        ).count()
        == 1
    )
    assert Run(spark, input_dir).conditions.isEmpty()


def test_code_family_matching_is_opt_in(spark, tables):
    medical_events = [
        make_medical_event(patient_id, "2024-01-01", dx)
        for patient_id, dx in enumerate(["F41", "F41.1", "F4", "XF41"])
    ]
    input_dir = tables(medical_events=medical_events, code_lists=CONDITION_LISTS)
    assert to_sorted_rows(
        conditions.patient_conditions(spark, input_dir), "patient_id"
    ) == [(0,)]
    assert to_sorted_rows(
        conditions.patient_conditions(spark, input_dir, families=True), "patient_id"
    ) == [(0,), (1,)]


def test_final_fills_only_excludes_interim_and_null_statuses(spark, tables):
    fills = [
        make_pharmacy_event(
            patient_id, "2024-01-01", LEGACY_NDC, transaction_status=status
        )
        for patient_id, status in enumerate(["final", "INTERIM", None])
    ]
    evidence_df = claims.study_claims(
        spark,
        tables(pharmacy_events=fills),
        study=replace(DEFAULT_STUDY, final_fills_only=True),
    )
    assert to_sorted_rows(evidence_df, "patient_id") == [(0,)]
