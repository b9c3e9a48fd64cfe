"""Diagnosis and treatment evidence: paid claims that match a study code."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from claimloom.functions.codes import contains_any_code, split_codes
from claimloom.functions.columns import as_column, any_of, is_true
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import case_when
from claimloom.operators.joins import join_dimension
from claimloom.plans.claims.feeds import CLAIM_KEY, is_paid
from claimloom.sources.code_lists import CodeList
from claimloom.study import Study

LABEL_TO_KIND = {
    "specific": "DX",
    "unspecific": "DX",
    "legacy": "TX",
    "support": "TX",
    "new": "NEW",
}
TREATMENT_LABELS = ("legacy", "support")
CODE_COLUMNS = {"PROC": "procedure_code", "NDC": "ndc", "DX": "dx_codes"}
CODE_TYPES = tuple(CODE_COLUMNS)
VISIT_COLUMNS = ("patient_id", "npi", "claim_date", "label", "kind")
"""The evidence columns required for cohort selection and provider attribution."""


@dataclass(frozen=True)
class Windows:
    """The long and short study windows of a run, both ending at its data cutoff."""

    long: DateRange
    short: DateRange

    @classmethod
    def ending(cls, study: Study, cutoff: date | None) -> "Windows":
        return cls(
            DateRange(study.diagnosis_start, cutoff),
            DateRange(study.treatment_start, cutoff),
        )


@dataclass(frozen=True)
class StudyCodes:
    """Predicates that match claims against the study's code sets. Apply `mark` to the claims first."""

    codes: CodeList
    launch_date: date

    def mark(self, claims: DataFrame) -> DataFrame:
        """Join code labels onto each claim, unless the code list is small enough to inline as literals."""
        if self.codes.entries is not None:
            return claims
        labelled = claims
        for code_type, column in CODE_COLUMNS.items():
            lookup = self.codes.table.filter(F.col("code_type") == code_type).select(
                "code", "label"
            )
            if code_type == "DX":
                diagnoses = claims.select(
                    column, explode(split_codes(column)).alias("code")
                )
                lookup = join_dimension(diagnoses, lookup.distinct(), "code", "inner")
            else:
                lookup = lookup.withColumnRenamed("code", column)
            labelled = join_dimension(
                labelled,
                lookup.groupBy(column).agg(collect_set("label").alias(f"_{code_type}")),
                column,
            )
        return labelled

    def carries(self, *labels: str, by: Sequence[str] = CODE_TYPES) -> Column:
        """Match claims that have a code of a type in `by` with one of `labels`, or any label if none is given."""
        if self.codes.entries is None:
            label_cols = [F.col(f"_{code_type}") for code_type in by]
            return any_of(
                arrays_overlap(col, lit(list(labels))) if labels else col.isNotNull()
                for col in label_cols
            )
        conditions = []
        for code_type in by:
            codes = sorted(
                {
                    e.code
                    for e in self.codes.entries
                    if e.code_type == code_type and (not labels or e.label in labels)
                }
            )
            if codes:
                column = CODE_COLUMNS[code_type]
                conditions.append(
                    contains_any_code(column, codes)
                    if code_type == "DX"
                    else as_column(column).isin(codes)
                )
        return any_of(conditions)

    def gives(self, *labels: str, by: Sequence[str] = CODE_TYPES) -> Column:
        """Match like `carries`, but also treat 'proxy' codes as the new drug on or after the launch date."""
        condition = self.carries(*labels, by=by)
        if "new" in labels:
            condition |= expr(
                f"claim_date >= DATE '{self.launch_date}'"
            ) & self.carries("proxy", by=by)
        return condition

    def is_evidence(self, *labels: str) -> Column:
        """Match paid claims that have a code mapped to one of `labels`."""
        return is_paid() & self.gives(*labels)


def extract_study_evidence(claims: DataFrame, codes: StudyCodes) -> DataFrame:
    """Return one row per paid claim row and matching study label. Duplicates are kept to avoid a shuffle.

    A procedure code identifies the rendering provider, not the ordering one, so labels matched only
    by a procedure code are attributed to `rendering_npi` with no fallback.
    """

    def is_matched_by(code_type: str) -> Column:
        return is_true(
            case_when(
                (has_label(label), codes.gives(label, by=[code_type]))
                for label in LABEL_TO_KIND
            )
        )

    labels = array(*[when(codes.gives(label), label) for label in LABEL_TO_KIND])
    kind_cases = " ".join(
        f"WHEN '{label}' THEN '{kind}'" for label, kind in LABEL_TO_KIND.items()
    )
    return (
        codes.mark(claims)
        .filter(is_paid() & codes.carries())
        .withColumn("label", explode(labels))
        .filter("label IS NOT NULL")
        .withColumns({"by_ndc": is_matched_by("NDC"), "by_dx": is_matched_by("DX")})
        .selectExpr(
            *CLAIM_KEY,
            "label",
            f"CASE label {kind_cases} END AS kind",
            "patient_id",
            "claim_date",
            "IF(by_ndc OR by_dx, npi, rendering_npi) AS npi",
            "org_npi",
            "plan_id",
            "place",
            "by_ndc",
        )
    )


def build_evidence_table(evidence: DataFrame, windows: Windows) -> DataFrame:
    """Deduplicate evidence for storage, one row per claim and label, and add a flag for each study window."""
    return evidence.distinct().withColumns(
        {"in_long": windows.long.holds(), "in_short": windows.short.holds()}
    )


def has_label(*labels: str) -> Column:
    return _is_in("label", labels)


def has_kind(*kinds: str) -> Column:
    return _is_in("kind", kinds)


def _is_in(column: str, words: Sequence[str]) -> Column:
    return expr(f"{column} IN ({', '.join(map(repr, words))})")


def relabel_new_drug_as_treatment(evidence: DataFrame) -> DataFrame:
    """Drop established treatments and relabel the new drug as 'TX', so that a report can be rerun for it."""
    return evidence.filter(has_kind("DX", "NEW")).withColumn(
        "kind", when(has_kind("NEW"), "TX").otherwise("DX")
    )


def filter_disease_care(evidence: DataFrame, window: DateRange) -> DataFrame:
    """Filter evidence to diagnoses and established treatments within `window`."""
    return evidence.filter(has_kind("DX", "TX") & window.holds())
