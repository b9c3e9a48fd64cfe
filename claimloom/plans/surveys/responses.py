"""Current survey answers and the patient counts reported in them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    nvl2,
    struct,
    when,
)

from claimloom.functions.aggregates import max_if, sum_if
from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.labels import case_when
from claimloom.functions.text import blank_to_null, format_plain_decimal, parse_integer
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key, first_with_ties

RESPONDENT = ["account_id", "target_id"]
PATIENT_COUNT_QUESTION = "Q_PATIENTS"


def get_latest_answers(accounts: DataFrame) -> DataFrame:
    """Return the latest version of each answer with the latest name of its survey. Ties are kept."""
    target_versions = accounts.select("account_id", inline("survey_targets")).dropna(
        subset=["target_id", "modified_at"]
    )
    targets = first_per_key(
        target_versions,
        RESPONDENT,
        [desc("modified_at"), asc_nulls_last("survey_name")],
    )
    answers = (
        accounts.select("account_id", inline("survey_answers"))
        .filter(
            "target_id IS NOT NULL AND question_id IS NOT NULL AND modified_at IS NOT NULL"
        )
        .select(
            *RESPONDENT,
            "question_id",
            "question_order",
            "question_text",
            *alias_columns(
                answer=coalesce(
                    "response", format_plain_decimal("number_value"), "text_value"
                ),
                answered_at="modified_at",
            ),
        )
        # The ranking, distinct and join all reuse this partitioning. A respondent's answers come from one input row.
        .repartition(*RESPONDENT)
    )
    latest_answers = first_with_ties(
        answers, [*RESPONDENT, "question_id"], [desc("answered_at")]
    ).distinct()
    return targets.select(*RESPONDENT, "survey_name").join(latest_answers, RESPONDENT)


def reconcile_counts(answers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the greater of each organisation's own latest patient count and the sum of its providers' counts.

    The two overlap, so adding them would double-count patients.
    """
    latest_counts = (
        answers.filter(col("question_id") == PATIENT_COUNT_QUESTION)
        .withColumn("patients", parse_integer("answer").cast("bigint"))
        .filter("patients IS NOT NULL")
        .groupBy("account_id")
        .agg(F.max(struct("answered_at", "patients")).alias("report"))
    )
    is_hcp = col("account_type") == "HCP"
    hco_npi = blank_to_null(when(is_hcp, col("hco_npi")).otherwise(col("npi")))
    hcp_sum = col("hcp_sum")
    own_count = col("own_count")
    source_rules = [
        (hcp_sum > own_count, "HCP_SUM"),
        (own_count > hcp_sum, "HCO_SURVEY"),
        (hcp_sum > 0, "EQUAL"),
    ]
    return (
        accounts.select("account_id", "account_type", hco_npi.alias("hco_npi"))
        .filter("hco_npi IS NOT NULL")
        .join(latest_counts, "account_id")
        .groupBy("hco_npi")
        .agg(
            *alias_columns(
                hcp_sum=sum_if("report.patients", is_hcp),
                hcps=count_if(is_hcp),
                own_count=fill_null(max_if("report", ~is_hcp)["patients"], 0),
            )
        )
        .withColumns(
            {
                "final_count": greatest(hcp_sum, own_count),
                "source": case_when(source_rules, "NO_DATA"),
            }
        )
    )


def summarise_latest_surveys(
    answers: DataFrame,
    engagement: DataFrame,
    accounts: DataFrame,
    affiliations: DataFrame,
) -> DataFrame:
    """Return each surveyed account's ZIP, territory, parent and number of questions answered in its latest survey.

    The parent organisation comes from the CRM, falling back to `affiliations` (npi, hco_npi, hco_name).
    """
    latest_surveys = engagement.filter("latest_target_id IS NOT NULL").select(
        "account_id",
        "npi",
        "zip",
        "territory_id",
        col("latest_target_id").alias("target_id"),
        "surveyed_at",
    )
    answer_counts = (
        answers.filter("answer IS NOT NULL")
        .groupBy(*RESPONDENT)
        .agg(count_distinct("question_id").alias("answered"))
    )
    crm_parents = accounts.select(
        "account_id",
        "account_type",
        *alias_columns(
            crm_npi=blank_to_null("hco_npi"), crm_name=blank_to_null("hco_name")
        ),
    )
    respondents = latest_surveys.join(answer_counts, RESPONDENT, "left").join(
        crm_parents, "account_id"
    )
    return join_dimension(
        respondents, affiliations.select("npi", "hco_npi", "hco_name"), "npi"
    ).select(
        "account_id",
        "account_type",
        "target_id",
        "surveyed_at",
        *alias_columns(
            answered=fill_null("answered", 0),
            parent_npi=coalesce("crm_npi", "hco_npi"),
            parent_name=nvl2("crm_npi", "crm_name", "hco_name"),
        ),
        "zip",
        "territory_id",
    )
