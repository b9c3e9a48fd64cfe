"""The dates and billing codes that define a study."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Study:
    """Parameters shared by all jobs. No job computes a metric from the system clock.

    Code *sets* (diagnoses, drugs, conditions, routing rules) are stored in the `code_lists` table.
    """

    report_date: date = date(2026, 9, 16)
    """Reference date for ages, data freshness and order windows."""

    diagnosis_start: date = date(2020, 8, 1)
    """Start date of the long lookback window, which ends at the data cutoff."""

    treatment_start: date = date(2023, 8, 1)
    """Start date of the short lookback window, which ends at the data cutoff."""

    ranking_start: date = date(2022, 8, 1)
    """Visits on or after this date are used to rank a patient's most-visited providers."""

    launch_date: date = date(2026, 3, 1)
    """On or after this date, unclassified-drug procedures are a proxy for the new drug."""

    prior_cutoff: date = date(2025, 7, 31)
    """End date of the previous study year."""

    extract_start: date = date(2023, 1, 1)
    """Start date of the treatment claim extract."""

    interim_cutoff: date = date(2025, 11, 30)
    """End date of the interim analyses: cohort sensitivity and treating organisations."""

    payer_mix_end: date = date(2025, 12, 31)
    """End date of the payer mix analysis."""

    engagement_start: date = date(2025, 7, 1)
    engagement_end: date = date(2025, 12, 31)
    """An account is engaged if it has a call in this date range."""

    call_audit_start: date = date(2026, 3, 1)
    call_audit_end: date = date(2026, 4, 30)
    """Calls in this date range are validated against the provider directory."""

    specific_code: str = "E761"
    unspecific_code: str = "E763"
    related_code: str = "E7622"
    """Diagnosis codes for the disease, its unspecified category and a related disease."""

    legacy_procedure: str = "J1743"
    """Procedure code for an injection of the legacy drug."""

    new_drug_ndc: str = "99002000101"
    """NDC of the new drug in the distribution feeds."""

    final_fills_only: bool = False
    """Whether to exclude pharmacy transactions that are not yet final."""

    @property
    def run_month(self) -> str:
        return f"{self.report_date:%Y-%m}"


DEFAULT_STUDY = Study()
