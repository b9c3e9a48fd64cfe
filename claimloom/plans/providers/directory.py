"""The claims feed's provider directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, contains, lit, when

from claimloom.functions.columns import any_of, alias_columns
from claimloom.functions.labels import case_when
from claimloom.functions.text import normalise_zip5
from claimloom.operators.joins import join_dimension
from claimloom.plans.providers.territories import with_territory
from claimloom.sources.code_lists import CodeList


class SpecialtyRule(NamedTuple):
    """A specialty group and the phrases to match against a provider's primary or secondary specialty."""

    priority: int
    group: str
    primary: tuple[str, ...]
    secondary: tuple[str, ...] = ()

    def fits(self) -> Column:
        phrases = {
            "primary_specialty": self.primary,
            "secondary_specialty": self.secondary,
        }
        return any_of(
            contains(column, lit(phrase))
            for column in phrases
            for phrase in phrases[column]
        )


# Specialty groups. A lower priority number means the group is more relevant to the disease.
GENETICS = SpecialtyRule(1, "Geneticist", ("Genetic",), ("Genetic",))
NEUROLOGY = SpecialtyRule(
    2,
    "Psychiatry & Neurology",
    ("Psychiatry & Neurology", "Neurological Surgery"),
    ("Neurodevelopmental Disabilities",),
)
PEDIATRICS = SpecialtyRule(3, "Pediatrician", ("Pediatrics",))
PRIMARY_CARE = SpecialtyRule(
    4,
    "PCP",
    ("Internal Medicine", "Family Medicine"),
    ("Internal Medicine", "Family Medicine"),
)
ADVANCED_PRACTICE = SpecialtyRule(
    5, "NPPA", ("Nurse Practitioner", "Physician Assistant")
)
OTHER_SPECIALTY = SpecialtyRule(6, "Others", ())

# Order matters: a provider is assigned to the first matching group.
SPECIALTY_RULES = (GENETICS, NEUROLOGY, PEDIATRICS, PRIMARY_CARE, ADVANCED_PRACTICE)
EARLIER_SPECIALTY_RULES = (
    GENETICS,
    PEDIATRICS,
    NEUROLOGY,
    ADVANCED_PRACTICE,
    PRIMARY_CARE,
)


def filter_individuals(providers: DataFrame) -> DataFrame:
    return providers.filter("provider_type = 'INDIVIDUAL'")


def organizations(providers: DataFrame) -> DataFrame:
    return providers.filter("provider_type = 'ORGANIZATION'")


def classify_clinicians(
    providers: DataFrame,
    denylist: CodeList,
    allowlist: CodeList,
    rules: Sequence[SpecialtyRule] = SPECIALTY_RULES,
) -> DataFrame:
    """Return one row per individual provider with specialty group, priority and eligibility for attribution.

    The denylist excludes primary specialties with only incidental patient contact; an allowlisted secondary overrides it.
    """
    matches = {rule: rule.fits() for rule in rules}
    flagged = denylist.flag(
        filter_individuals(providers), "denied", "primary_specialty"
    )
    has_name = coalesce("first_name", "last_name").isNotNull()
    return (
        allowlist.flag(flagged, "allowed", "secondary_specialty")
        .select(
            alias_columns(
                npi="npi",
                name=when(has_name, concat_ws(" ", "first_name", "last_name")),
                priority=case_when(
                    ((matches[rule], rule.priority) for rule in rules),
                    OTHER_SPECIALTY.priority,
                ),
                specialty=case_when(
                    ((matches[rule], rule.group) for rule in rules),
                    OTHER_SPECIALTY.group,
                ),
                eligible="primary_specialty IS NOT NULL AND NOT denied OR allowed",
                hco_npi="hco_primary_npi",
                zip=normalise_zip5("zip"),
            )
        )
        .distinct()
    )


def assign_clinician_territories(
    clinicians: DataFrame, providers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Replace each clinician's ZIP with a territory, looked up by their employer's ZIP or, if null, their own."""
    employer_zips = providers.select(
        alias_columns(hco_npi="npi", hco_zip=normalise_zip5("zip"))
    ).distinct()
    with_employer_zip = join_dimension(clinicians, employer_zips, "hco_npi")
    return with_territory(
        with_employer_zip, coalesce("hco_zip", "zip"), territories
    ).drop("hco_zip", "zip")
