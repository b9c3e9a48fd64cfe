"""The patient spine, which assigns each patient one territory and payer, and the aggregates built on it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    expr,
    isnotnull,
    lit,
    when,
)

from claimloom.functions.aggregates import total
from claimloom.functions.columns import is_true, alias_columns, fill_null
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import UNKNOWN, in_band, fill_unknown
from claimloom.functions.numbers import percent
from claimloom.operators.joins import left_join_all, join_dimension
from claimloom.operators.shaping import explode_combinations, unpivot, union_all
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import (
    TREATMENT_LABELS,
    StudyCodes,
    has_kind,
    has_label,
)
from claimloom.plans.claims.feeds import CLAIM_KEY, is_medical
from claimloom.plans.patients.profile import AGE_BANDS, NEW_DRUG_AGE_LIMIT
from claimloom.plans.payers.levels import (
    ACCOUNT_CELL_KEY,
    CELL_KEY,
    FINEST,
    explode_account_levels,
    explode_levels,
    distinct_member_cells,
)

STANDARD_INSURANCE_GROUPS = ("MEDICARE", "MEDICAID", "COMMERCIAL")
DRUGS = ("legacy", "new")
FILL_RESULTS = ("PAID", "REJECTED", "REVERSED")
AGE_COLUMNS = ("aged_under_5", "aged_5_10", "aged_11_16", "aged_17_plus")
NO_OWNER = "-"


def build_spine(
    patients: DataFrame,
    care_claims: DataFrame,
    plan_payers: DataFrame,
    cutoff: date | None,
) -> DataFrame:
    """Build one row per patient with provider, territory, latest plan and new-patient flags."""
    activity = care_claims.groupBy("patient_id").agg(
        *alias_columns(
            claims=count_distinct(*CLAIM_KEY), first_event_date=F.min("claim_date")
        )
    )
    with_activity = left_join_all(
        patients.withColumnRenamed("latest_plan_id", "plan_id"), "patient_id", activity
    )
    first_seen = col("first_event_date")
    end_date = lit(cutoff).cast("date")
    return join_dimension(
        with_activity,
        plan_payers.select("plan_id", "payer", "insurance_group"),
        "plan_id",
    ).select(
        "patient_id",
        "primary_npi",
        "hco_npi",
        *alias_columns(
            territory_id=fill_unknown("territory_id"),
            plan_id="plan_id",
            payer=fill_unknown("payer"),
            insurance_group=fill_unknown("insurance_group"),
            age="age",
            latest_therapy="latest_therapy",
            claims=fill_null("claims", 0),
            first_event_date=first_seen,
            new_1m=is_true(first_seen >= add_months(end_date, -1)),
            new_3m=is_true(first_seen >= add_months(end_date, -3)),
        ),
    )


def build_payer_master(
    spine: DataFrame, lives: DataFrame, owners: DataFrame
) -> DataFrame:
    """Compute patient and provider counts, lives, market share and rank for every cell with at least one patient."""
    cell_metrics = (
        explode_levels(spine)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("patients"),
            *[
                count_if(col("insurance_group") == group).alias(group.lower())
                for group in STANDARD_INSURANCE_GROUPS
            ],
            *alias_columns(
                under_17=count_if(col("age") < NEW_DRUG_AGE_LIMIT),
                on_new=count_if(col("latest_therapy") == "new"),
                new_1m=count_if("new_1m"),
                new_3m=count_if("new_3m"),
                hcps=count_distinct("primary_npi"),
                hcos=count_distinct("hco_npi"),
            ),
        )
        .join(lives, list(CELL_KEY), "left")
        .fillna(0, ["lives"])
    )
    market_keys = ["level", when(col("level") == FINEST, col("territory_id"))]
    is_known_payer = col("payer") != UNKNOWN
    market_window = Window.partitionBy(*market_keys)
    # 'Unknown' is not a real payer: it sorts last, and its rank is the number of known payers.
    rank = F.rank().over(market_window.orderBy(is_known_payer.desc(), desc("patients")))
    return cell_metrics.join(owners, "payer", "left").select(
        *cell_metrics.columns,
        *alias_columns(
            share_pct=percent("lives", F.sum("lives").over(market_window)),
            payer_rank=when(is_known_payer, rank)
            .otherwise(count_if(is_known_payer).over(market_window))
            .cast("int"),
            owner=fill_null("owner", NO_OWNER),
        ),
    )


def rank_payers_by_territory(payer_master: DataFrame) -> DataFrame:
    """Compute each payer's patient share and dense rank by lives within each territory."""
    territory_window = Window.partitionBy("territory_id")
    return payer_master.filter(col("level") == FINEST).select(
        "territory_id",
        "payer",
        "patients",
        "lives",
        *alias_columns(
            patient_share_pct=percent(
                "patients", F.sum("patients").over(territory_window), 2
            ),
            lives_rank=dense_rank().over(territory_window.orderBy(desc("lives"))),
        ),
    )


def count_uptake(spine: DataFrame, evidence: DataFrame, window: DateRange) -> DataFrame:
    """Count patients per cell by age band and therapy, plus recent new-drug starts under the age limit."""
    start_dates = (
        evidence.filter(has_kind("NEW") & window.holds())
        .groupBy("patient_id")
        .agg(F.min("claim_date").alias("started"))
    )
    is_under_age_limit = col("age") < NEW_DRUG_AGE_LIMIT
    end_date = lit(window.end).cast("date")
    conditions = {
        **{
            column: in_band("age", *bounds)
            for column, bounds in zip(AGE_COLUMNS, AGE_BANDS.values(), strict=True)
        },
        "on_legacy": col("latest_therapy").isin(*TREATMENT_LABELS),
        "started_new": isnotnull("started"),
        **{
            f"young_starts_{months}m": is_under_age_limit
            & (col("started") >= add_months(end_date, -months))
            for months in (1, 3)
        },
    }
    return (
        explode_levels(left_join_all(spine, "patient_id", start_dates))
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("patients"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def compute_patient_metrics(
    spine: DataFrame,
    evidence: DataFrame,
    claims: DataFrame,
    codes: StudyCodes,
    window: DateRange,
) -> DataFrame:
    """Compute each spine patient's treatment claim count, last treatment date, rejected study fills and denial rate."""
    treatment_stats = (
        evidence.filter(has_kind("TX", "NEW") & window.holds())
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                claims=count_distinct(*CLAIM_KEY), last_tx_date=F.max("claim_date")
            )
        )
    )
    denial_counts = (
        codes.mark(claims)
        .filter(
            window.holds() & (col("result") == "REJECTED") & codes.carries(by=["NDC"])
        )
        .groupBy("patient_id")
        .agg(count_distinct("claim_id").alias("denials"))
    )
    patients = spine.select(
        "patient_id", "territory_id", "payer", "primary_npi", "hco_npi"
    )
    return _with_denial_rate(
        left_join_all(patients, "patient_id", treatment_stats, denial_counts).fillna(
            0, ["claims", "denials"]
        )
    )


def build_drill_down(patient_metrics: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_patient_metrics` by cell and primary provider or organisation."""
    return _with_denial_rate(
        explode_account_levels(patient_metrics, "primary_npi", "hco_npi")
        .groupBy(*ACCOUNT_CELL_KEY)
        .agg(
            *alias_columns(
                patients=count("*"),
                claims=F.sum("claims"),
                last_tx_date=F.max("last_tx_date"),
                denials=F.sum("denials"),
            )
        )
    )


def _with_denial_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "denial_rate", fill_null(percent("denials", expr("claims + denials"), 2), 0.0)
    )


def compute_adjudication_rates(
    spine: DataFrame,
    evidence: DataFrame,
    claims: DataFrame,
    codes: StudyCodes,
    window: DateRange,
) -> DataFrame:
    """Compute approval, rejection, reversal and denial rates per cell and drug, from summed patient counts."""
    fills = codes.mark(claims).filter(
        ~is_medical() & window.holds() & codes.carries(*DRUGS, by=["NDC"])
    )
    fills_by_drug = (
        unpivot(
            fills,
            "drug",
            "carried",
            {drug: codes.carries(drug, by=["NDC"]) for drug in DRUGS},
        )
        .filter("carried")
        .select("patient_id", "drug", *CLAIM_KEY, "result")
    )
    medical_claims = evidence.filter(
        is_medical() & has_label(*DRUGS) & window.holds()
    ).selectExpr("patient_id", "label AS drug", *CLAIM_KEY)
    conditions = {
        "fills": ~is_medical(),
        "medical_claims": is_medical(),
        **{result.lower(): col("result") == result for result in FILL_RESULTS},
    }
    patient_counts = (
        union_all([fills_by_drug, medical_claims])
        .distinct()
        .groupBy("patient_id", "drug")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    patient_drugs = explode_combinations(
        spine.select("patient_id", "territory_id", "payer"), drug=DRUGS
    )
    rates = {
        "approval_rate": percent("paid", "fills", 2),
        "rejection_rate": percent("rejected", "fills", 2),
        "reversal_rate": percent("reversed", "fills", 2),
        "denial_rate": percent("rejected", expr("fills + medical_claims"), 2),
    }
    return (
        explode_levels(
            left_join_all(patient_drugs, ["patient_id", "drug"], patient_counts)
        )
        .groupBy(*CELL_KEY, "drug")
        .agg(*[total(name).alias(name) for name in conditions])
        .select(
            *CELL_KEY,
            "drug",
            "fills",
            "medical_claims",
            *[fill_null(rate, 0.0).alias(name) for name, rate in rates.items()],
        )
    )


def count_provider_universe(spine: DataFrame, care_claims: DataFrame) -> DataFrame:
    """Count the distinct providers and billing organisations that each cell's patients saw for the disease."""
    patient_providers = care_claims.groupingSets(
        [["patient_id", "npi"], ["patient_id", "org_npi"]],
        "patient_id",
        "npi",
        "org_npi",
    ).count()
    patient_cells = stage(spine.select("patient_id", "territory_id", "payer"))
    provider_cells = union_all(
        [
            patient_cells,
            join_dimension(patient_providers, patient_cells, "patient_id", "inner"),
        ]
    )
    return (
        distinct_member_cells(provider_cells, "npi", "org_npi")
        .groupBy(*CELL_KEY)
        .agg(*alias_columns(hcps=count("npi"), hcos=count("org_npi")))
    )
