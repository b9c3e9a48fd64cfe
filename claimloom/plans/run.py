"""Run context for a job: its inputs, its outputs, and the datasets shared across domains."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from claimloom.functions.dates import DateRange, get_to_date_periods
from claimloom.operators.joins import semi_join, semi_join_aggregate
from claimloom.operators.shaping import build_grid, unpivot
from claimloom.operators.staging import stage, run_concurrently
from claimloom.plans.attribution import contacts
from claimloom.plans.claims import evidence, feeds, loading
from claimloom.plans.cohorts import index_study, selection
from claimloom.plans.commercial import channel
from claimloom.plans.conditions import findings
from claimloom.plans.patients import insurance, journey, master, profile
from claimloom.plans.payers import names
from claimloom.plans.providers import directory, mastering, registry, territories
from claimloom.sources.code_lists import CodeLists
from claimloom.sources.filesystem import exists, generate_unique_path
from claimloom.sources.raw import RawTables
from claimloom.sources.store import TableStore
from claimloom.study import DEFAULT_STUDY, Study

THERAPY_DETAIL_COLUMNS = ("by_ndc",)
INSURANCE_DETAIL_COLUMNS = (*THERAPY_DETAIL_COLUMNS, *feeds.CLAIM_KEY, "plan_id")
"""Detail columns of the staged evidence required by `Run.patients` and `Run.insured_patients`."""

_FEED_TABLES = feeds.FEED_TABLES
# Maps each publishable table to the raw tables and study settings it depends on.
_TABLE_DEPENDENCIES = {
    "data_cutoff": (_FEED_TABLES, ()),
    "unify_claims": (_FEED_TABLES, ("final_fills_only",)),
    "study_claims": (
        (*_FEED_TABLES, "code_lists"),
        ("final_fills_only", "launch_date", "diagnosis_start", "treatment_start"),
    ),
    "patient_conditions": ((*_FEED_TABLES, "code_lists"), ("final_fills_only",)),
}

_log = logging.getLogger("claimloom")


class Run:
    """Wires the domain packages together. Each dataset is built lazily and then reused.

    Assigning to a dataset, for example to substitute its stored copy, affects all datasets built afterwards.
    Without `output_dir`, tables are written to a new directory under `spark.checkpoint.dir`.

    Four expensive tables can be *published* by running their job with the input directory as its output:
    `data_cutoff`, `unify_claims`, `study_claims` and `patient_conditions`. Later runs on that directory
    read them instead of the feeds, as long as the input files and study settings are unchanged.
    The claims table is still reused when new feed files arrive: only the new files are read and unioned with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        study: Study = DEFAULT_STUDY,
    ):
        self.spark = spark
        self.study = study
        self.raw = RawTables(spark, input_dir)
        self._output_dir = output_dir
        self._earlier = TableStore(spark, input_dir)
        self._published: dict[str, DataFrame] = {}
        self._directory_is_shared = False

    # Outputs

    @cached_property
    def store(self) -> TableStore:
        store_dir = self._output_dir or generate_unique_path(self.spark, "tables")
        _log.debug("storing tables under %s", store_dir)
        return TableStore(self.spark, store_dir)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.store.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def store_split(
        self, name: str, df: DataFrame, column: str, tables_by_value: Mapping[str, str]
    ) -> DataFrame:
        """Store `df` as one table, then split it into a table per value of `column` in `tables_by_value`."""
        stored_df = self.store.replace(name, df)
        self.store_all(
            {
                table: stored_df.filter(col(column) == value)
                for value, table in tables_by_value.items()
            }
        )
        return stored_df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Store a table for reuse by this run and later jobs.

        If it is stored alongside the raw tables, tag it with its dependency fingerprint.
        """
        return self.announce(name, self.store.replace(name, df))

    def announce(self, name: str, stored_df: DataFrame) -> DataFrame:
        """Register an already stored table as published. See `publish`."""
        self._published[name] = stored_df
        if exists(self.spark, f"{self.store.root}/{_FEED_TABLES[0]}.parquet"):
            self.store.tag(name, self._basis(name))
        return self._published[name]

    def _published_or(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table published by this run or, if up to date, in the input directory; otherwise build it."""
        if name not in self._published and self._earlier.exists(name):
            if self._earlier.has_tag(name, self._basis(name)):
                _log.info("starting from the published table %s", name)
                self._published[name] = self._earlier.read(name)
            else:
                _log.warning(
                    "the published table %s is out of date: it has other inputs or settings",
                    name,
                )
        return self._published[name] if name in self._published else build()

    def _basis(self, name: str) -> str:
        """Return a fingerprint of the input files and study settings that the table depends on in this run."""
        tables, settings = _TABLE_DEPENDENCIES[name]
        hash_inputs = [
            self.raw.fingerprint(*tables),
            *(getattr(self.study, setting) for setting in settings),
        ]
        return hashlib.sha256(" ".join(map(str, hash_inputs)).encode()).hexdigest()

    def report(self, subject: str, **counts: int) -> None:
        """Log a step's row counts (read, kept or dropped) and append them to the `load_reports` table."""
        _log.info(
            "%s: %s",
            subject,
            ", ".join(f"{name}={count}" for name, count in counts.items()),
        )
        metrics = {name: lit(count).cast("bigint") for name, count in counts.items()}
        report_df = unpivot(
            build_grid(self.spark, subject=[subject]), "measure", "rows", metrics
        )
        self.store.append(
            "load_reports", report_df.withColumn("reported_at", current_timestamp())
        )

    # Settings

    @cached_property
    def lists(self) -> CodeLists:
        return CodeLists(self.raw["code_lists"])

    @cached_property
    def study_codes(self) -> evidence.StudyCodes:
        return evidence.StudyCodes(self.lists["study"], self.study.launch_date)

    def find_coverage(self) -> DataFrame:
        return feeds.compute_feed_coverage(
            self.raw["medical_events"], self.raw["pharmacy_events"]
        )

    @cached_property
    def cutoff(self) -> date | None:
        """The data cutoff date, collected once so all steps use the same value and can push it down to their scans."""
        return (
            self._published_or("data_cutoff", self.find_coverage)
            .select("cutoff")
            .first()["cutoff"]
        )

    @cached_property
    def windows(self) -> evidence.Windows:
        return evidence.Windows.ending(self.study, self.cutoff)

    @cached_property
    def periods(self) -> dict[str, DateRange]:
        return get_to_date_periods(self.cutoff, self.study.launch_date)

    # Claims

    @cached_property
    def events(self) -> DataFrame:
        return self.events_of(self.raw["medical_events"], self.raw["pharmacy_events"])

    def events_of(self, medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
        return feeds.claim_events(
            medical,
            (
                feeds.filter_final_fills(pharmacy)
                if self.study.final_fills_only
                else pharmacy
            ),
        )

    @cached_property
    def claims(self) -> DataFrame:
        return self._published_or("unify_claims", self._claims_beyond_published)

    def _claims_beyond_published(self) -> DataFrame:
        new_claims = self.unloaded_claims(self._earlier)
        if new_claims is None:
            return feeds.filter_dated_claims(self.events)
        _log.info(
            "reading the published table unify_claims together with the raw files that it lacks"
        )
        return self._earlier.read("unify_claims").unionByName(
            loading.prepare_for_storage(new_claims)
        )

    @cached_property
    def feed_files(self) -> DataFrame:
        """The files of both feeds, with `final_fills_only`, the only setting that affects which claims they produce."""
        return self.raw.files(*_FEED_TABLES).withColumn(
            "final_fills_only", lit(self.study.final_fills_only)
        )

    def unloaded_claims(self, store: TableStore) -> DataFrame | None:
        """Return claims from raw files not yet in the store's `unify_claims`, or None if it needs a full load."""
        files = (
            loading.find_unloaded_files(store, "unify_claims", self.feed_files)
            if store.exists("unify_claims")
            else None
        )
        if files is None:
            return None
        return feeds.filter_dated_claims(
            self.events_of(*(self.raw.only_files(feed, files) for feed in _FEED_TABLES))
        )

    def find_evidence(self) -> DataFrame:
        return evidence.extract_study_evidence(self.claims, self.study_codes)

    @cached_property
    def evidence(self) -> DataFrame:
        return self._published_or("study_claims", self.find_evidence)

    def share_evidence(self, *detail_columns: str) -> "Run":
        """Stage the evidence so that jobs reading it several times scan the feeds only once.

        Only the visit columns and `detail_columns` are kept. The cutoff is read concurrently.
        """
        evidence_df = self.evidence
        if "study_claims" not in self._published:
            projected_df = evidence_df.select(*evidence.VISIT_COLUMNS, *detail_columns)
            staged_df, _ = run_concurrently(
                self.spark, lambda: stage(projected_df), lambda: self.cutoff
            )
            self.evidence = self._published["study_claims"] = staged_df
        return self

    @cached_property
    def care(self) -> DataFrame:
        return evidence.filter_disease_care(self.evidence, self.windows.long)

    # Providers and payers

    @cached_property
    def territories(self) -> DataFrame:
        return territories.build_zip_territory_lookup(self.raw["zip_territory"])

    @cached_property
    def territory_ids(self) -> DataFrame:
        return self.territories.select("territory_id").distinct()

    @cached_property
    def places(self) -> DataFrame:
        return stage(territories.build_territory_dimension(self.raw["zip_territory"]))

    def with_regions(self) -> "Run":
        """Add `region_id` alongside the territory of providers, patients and channel records. Call this first."""
        self.territories = stage(
            territories.build_zip_region_lookup(self.raw["zip_territory"])
        )
        return self

    def classify_clinicians(
        self, rules: Sequence[directory.SpecialtyRule]
    ) -> DataFrame:
        denied = self.lists["denied_specialty"]
        allowed = self.lists["allowed_specialty"]
        return directory.classify_clinicians(
            self.raw["providers"], denied, allowed, rules
        )

    @cached_property
    def clinicians(self) -> DataFrame:
        return self.classify_clinicians(directory.SPECIALTY_RULES)

    def build_directory(self) -> DataFrame:
        return directory.assign_clinician_territories(
            self.clinicians, self.raw["providers"], self.territories
        )

    @cached_property
    def directory(self) -> DataFrame:
        return self.raw.broadcast_if_small(self.build_directory(), "providers")

    def share_attribution_inputs(self, *detail_columns: str) -> "Run":
        """Run `share_evidence` and concurrently stage the provider directory, which attribution also reuses."""
        if not self._directory_is_shared:
            staged_df, _ = run_concurrently(
                self.spark,
                lambda: stage(self.build_directory()),
                lambda: self.share_evidence(*detail_columns),
            )
            self.directory = self.clinicians = staged_df
            self._directory_is_shared = True
        return self

    @cached_property
    def registry_organizations(self) -> DataFrame:
        org_types = self.lists.dictionary("org_type", "code", "org_type")
        return registry.build_organization_master(
            self.raw["registry_entities"], org_types
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        overrides = self.lists.dictionary("npi_override", "npi", "replacement")
        return registry.build_crosswalk(self.raw["registry_entities"], overrides)

    @cached_property
    def provider_reference(self) -> DataFrame:
        sources = (
            self.raw["providers"],
            self.raw["registry_entities"],
            self.raw["crm_accounts"],
        )
        return mastering.build_provider_reference(
            *sources, self.crosswalk, self.territories
        )

    @cached_property
    def plan_payers(self) -> DataFrame:
        return names.plan_payers(self.raw["plans"], self.lists["payer_rule"])

    # Patients

    @cached_property
    def profiles(self) -> DataFrame:
        return profile.build_profiles(
            self.raw["patients"], self.study.report_date, self.lists["screening_state"]
        )

    @cached_property
    def cohort(self) -> DataFrame:
        return selection.select_current_cohort(
            self.evidence, self.study.treatment_start
        )

    @cached_property
    def cohort_ids(self) -> DataFrame:
        # Spark infers this filter for only some joins; applying it explicitly lets them all reuse one shuffle.
        return self.cohort.select("patient_id").filter("patient_id IS NOT NULL")

    def share_cohort(self) -> "Run":
        """Materialize the cohort IDs. Once its size is known, a small cohort can filter the feeds at scan time."""
        self.cohort_ids = stage(self.cohort_ids)
        return self

    @cached_property
    def cohort_claims(self) -> DataFrame:
        return semi_join(self.claims, self.cohort_ids, "patient_id")

    @cached_property
    def index_cohort(self) -> DataFrame:
        return index_study.index_cohort(
            self.evidence, self.profiles, self.raw["patients"]
        )

    @cached_property
    def contacts(self) -> DataFrame:
        all_contacts = contacts.summarise_contacts(self.care, self.study.ranking_start)
        return semi_join(all_contacts, self.cohort_ids, "patient_id")

    @cached_property
    def candidates(self) -> DataFrame:
        return contacts.filter_eligible_contacts(self.contacts, self.clinicians)

    @cached_property
    def attribution(self) -> DataFrame:
        return contacts.attribute_patients(
            self.cohort_ids, self.candidates, self.directory
        )

    @cached_property
    def milestones(self) -> DataFrame:
        return journey.find_milestones(self.evidence, self.windows, self.lists["place"])

    @cached_property
    def therapies(self) -> DataFrame:
        return journey.classify_therapy_status(self.evidence, self.windows)

    @cached_property
    def patients(self) -> DataFrame:
        """The patient master rows, without the columns that require another scan of the feeds."""
        profiles = semi_join_aggregate(self.profiles, self.cohort_ids, "patient_id")
        return master.get_reportable_patients(
            self.attribution, profiles, self.therapies
        )

    @cached_property
    def insured_patients(self) -> DataFrame:
        return insurance.with_latest_plan(self.patients, self.care, self.plan_payers)

    # Conditions

    @cached_property
    def condition_matches(self) -> DataFrame:
        return findings.match_conditions(self.claims, self.lists.table("condition"))

    @cached_property
    def conditions(self) -> DataFrame:
        return self._published_or(
            "patient_conditions",
            lambda: findings.summarise_conditions(self.condition_matches),
        )

    # Distribution of the new drug

    @cached_property
    def channel_versions(self) -> DataFrame:
        return channel.get_latest_versions(
            channel.filter_product_records(
                self.raw["channel_feed"], self.study.new_drug_ndc
            )
        )

    @cached_property
    def channel_records(self) -> DataFrame:
        return channel.enrich_records(
            self.channel_versions, self.raw["crm_accounts"], self.territories
        )
