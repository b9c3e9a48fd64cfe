"""Field survey jobs."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.providers.accounts import build_account_engagement
from claimloom.plans.run import Run
from claimloom.plans.surveys import layout, responses
from claimloom.study import DEFAULT_STUDY, Study


def survey_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten and store the current answers of all versioned field surveys."""
    run = Run(spark, input_dir, output_dir)
    return run.store.replace("survey_responses", _load_current_answers(run))


def survey_sections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each respondent's questions to the preceding section heading and renumber them."""
    return layout.assign_sections(_load_current_answers(Run(spark, input_dir))).drop(
        "survey_name", "question_order"
    )


def survey_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    width: int = layout.SHEET_WIDTH,
) -> DataFrame:
    """Store and export all answers as sheets with a row per question and a column per respondent."""
    run = Run(spark, input_dir, output_dir)
    sheets = run.store.replace(
        "survey_matrix",
        layout.pivot_answer_sheets(
            layout.assign_sections(_load_current_answers(run)), width
        ),
    )
    sorted_sheets = sheets.repartition(*layout.SHEET_KEY).sortWithinPartitions(
        *layout.SHEET_KEY, "position"
    )
    run.store.export("survey_matrix", sorted_sheets, "csv")
    return sheets


def survey_patient_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the patient counts reported by an organisation and by its providers."""
    run = Run(spark, input_dir)
    return responses.reconcile_counts(
        _load_current_answers(run), run.raw["crm_accounts"]
    )


def survey_accounts(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List each surveyed account's latest survey with its parent organisation, ZIP and territory."""
    run = Run(spark, input_dir, study=study)
    accounts = run.raw["crm_accounts"]
    engagement = build_account_engagement(
        accounts, run.raw["providers"], run.territories, study
    )
    return responses.summarise_latest_surveys(
        _load_current_answers(run), engagement, accounts, run.provider_reference
    )


def _load_current_answers(run: Run) -> DataFrame:
    return responses.get_latest_answers(run.raw["crm_accounts"])
