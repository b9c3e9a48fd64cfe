"""The payer dimension: one row per plan, with payer names mapped to canonical payer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, substring, trim, upper

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.labels import case_when
from claimloom.operators.joins import join_dimension, with_group_aggregates
from claimloom.operators.patterns import find_first_matching_rule
from claimloom.operators.ranking import with_row_number
from claimloom.operators.staging import stage
from claimloom.sources.code_lists import CodeList

FIRST_PAYER_KEY = 1001

# (regex, payer group) pairs for upper-cased payer names, applied before and after the keyword rules respectively.
LEADING_PATTERNS = (
    ("(^| )RX$", "Pharmacy Benefit"),
    ("COMMUNITY.* OF ", "State Plans"),
)
TRAILING_PATTERNS = (("^[A-Z]+ (MUTUAL|BENEFITS|ASSURANCE)$", "Regional Plans"),)


def canonicalize_payer_names(
    df: DataFrame, name_column: str, rules: CodeList
) -> DataFrame:
    """Add `payer`: the group of the first rule whose keyword is in the upper-cased name, or else the original name."""
    return rules.label_by_keyword(df, "payer", upper(name_column)).withColumn(
        "payer", coalesce("payer", name_column)
    )


def plan_payers(plans: DataFrame, rules: CodeList) -> DataFrame:
    """Return one row per plan with its payer, resolving conflicts by the maximum name and insurance group."""
    aggregates = alias_columns(
        source_name=F.max("payer_name"), insurance_group=F.max("insurance_group")
    )
    return canonicalize_payer_names(
        plans.groupBy("plan_id").agg(*aggregates), "source_name", rules
    )


def with_payer_keys(payers: DataFrame) -> DataFrame:
    """Add a surrogate `payer_key` in name order. Keys shift when a name is added, so they are valid for one run only."""
    names = payers.select("payer").filter("payer IS NOT NULL").distinct()
    numbered = with_row_number(names, substring("payer", 1, 2), ["payer"], "position")
    return join_dimension(
        payers,
        numbered.select(
            "payer", (col("position") + (FIRST_PAYER_KEY - 1)).alias("payer_key")
        ),
        "payer",
    )


def get_account_owners(managed_accounts: DataFrame, rules: CodeList) -> DataFrame:
    """Return the director who owns each payer on the managed-account list."""
    return (
        canonicalize_payer_names(managed_accounts, "code", rules)
        .groupBy("payer")
        .agg(F.max("label").alias("owner"))
    )


def reconcile_payers(payers: DataFrame, owners: DataFrame) -> DataFrame:
    """Report whether each payer appears in the plan table, on the managed-account list, or both."""
    plan_counts = (
        payers.filter("payer IS NOT NULL")
        .groupBy("payer")
        .agg(count("*").alias("plans"))
    )
    presence = case_when(
        [(isnull("owner"), "plans_only"), (isnull("plans"), "accounts_only")], "both"
    )
    return plan_counts.join(owners, "payer", "full").select(
        "payer", *alias_columns(presence=presence, plans=fill_null("plans", 0)), "owner"
    )


def group_by_patterns(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each distinct (source, name) to a `payer` by the first matching rule, falling back to the name.

    `matching_rules` above 1 indicates overlapping rules; `in_both` flags payers that also occur in another source.
    """
    distinct_names = stage(names.dropna().distinct().withColumn("text", upper("name")))
    mapped = join_dimension(
        distinct_names, find_first_matching_rule(distinct_names, rules), "text"
    ).withColumn("payer", coalesce("label", "name"))
    normalised = stage(
        mapped.withColumn("compared", upper(trim("payer"))).fillna(
            0, ["matching_rules"]
        )
    )
    flagged = with_group_aggregates(
        normalised, "compared", (F.min("source") != F.max("source")).alias("in_both")
    )
    return flagged.select(
        "source", "name", "payer", "rule_no", "matching_rules", "in_both"
    )
