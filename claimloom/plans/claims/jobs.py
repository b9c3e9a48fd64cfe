"""Jobs that load, audit and report on the claim feeds."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.operators.shaping import build_grid
from claimloom.operators.staging import stage, run_concurrently
from claimloom.plans.claims import census, extracts, feeds, loading
from claimloom.plans.claims.evidence import build_evidence_table
from claimloom.plans.cohorts.selection import assign_patient_tiers
from claimloom.plans.run import Run
from claimloom.study import DEFAULT_STUDY, Study

CLAIMS = "unify_claims"
LOADED_CLAIMS = "loaded_claims"
DELIVERIES = "claim_deliveries"
MAX_LOADS_PER_MONTH = 32

Delivery = tuple[date | None, date | None]
"""An inclusive range of ingestion dates; None leaves that end unbounded."""

BACKFILL_DELIVERIES: tuple[Delivery, ...] = (
    (None, date(2025, 12, 31)),
    (date(2025, 12, 1), date(2026, 6, 30)),
    (date(2026, 6, 1), None),
    (date(2026, 6, 1), None),
)
"""The historical load, two deliveries that each overlap the previous one by a month, and a replay of the last."""


def unify_claims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Load both feeds into one deduplicated table of dated claims with normalised codes.

    If the only change since the last run is new files, only those are read. Otherwise the table is rebuilt.
    """
    return store_claims(Run(spark, input_dir, output_dir, study)).drop(
        *feeds.FEED_DETAIL_COLUMNS, loading.MONTH_COLUMN
    )


def claims_incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: Sequence[Delivery] = BACKFILL_DELIVERIES,
) -> DataFrame:
    """Incrementally load deliveries (ingestion date ranges) into a claims table, one numbered run per delivery.

    Late-arriving claims are added to their month's partition and duplicates are dropped. `claim_deliveries` logs every run.
    Deliveries already logged for the same raw files are skipped, so an interrupted job is safe to rerun.
    """
    run = Run(spark, input_dir, output_dir)
    delivery_log = run.store.read_if_exists(DELIVERIES)
    logged_counts = (
        Counter()
        if delivery_log is None
        else Counter(row.delivery for row in delivery_log.collect())
    )
    fingerprint = f"{run.raw.fingerprint(*feeds.FEED_TABLES) % 2**64:016x}"
    for first, last in deliveries:
        name = f"{first or ''}..{last or ''} of {fingerprint}"
        logged_counts[name] -= 1
        if logged_counts[name] < 0:
            load_delivery(
                run,
                name,
                *(
                    _filter_by_ingestion_date(run.raw[feed], first, last)
                    for feed in feeds.FEED_TABLES
                ),
            )
    stored_claims = run.store.read(LOADED_CLAIMS).drop(*feeds.FEED_DETAIL_COLUMNS)
    return stored_claims.select(*stored_claims.drop("run").columns, "run")


def data_cutoff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cutoff for all report windows: the end of the last complete month that both feeds cover."""
    return store_cutoff(Run(spark, input_dir, output_dir))


def study_claims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Store diagnosis and treatment evidence from paid claims that match the study's code sets."""
    return store_evidence(Run(spark, input_dir, output_dir, study))


def claim_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Store and export every treatment claim of the two-tier cohort with patient and site details."""
    run = Run(spark, input_dir, output_dir, study)
    enriched = extracts.enrich_claims(
        _get_treatment_claims(run), run.profiles, run.clinicians, run.raw["providers"]
    )
    extract = run.store.replace("claim_extract", enriched)
    run.store.export("claim_extract", extract, "csv")
    return extract


def site_procedure_crosstab(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the extract's claims by site of care and procedure, with row and column totals."""
    return extracts.build_site_crosstab(
        _get_treatment_claims(Run(spark, input_dir, study=study))
    )


def claim_audit(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report which evidence rows the date and provider filters exclude, and flag future dates."""
    run = Run(spark, input_dir, study=study)
    return extracts.audit_evidence(
        run.evidence, run.clinicians, run.windows.long, study.report_date
    )


def feed_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct patients, providers and organisations per feed and across both feeds."""
    run = Run(spark, input_dir)
    return census.count_distinct_entities(run.events, run.raw["providers"])


def source_overlap(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report how many legacy-drug patients would be missed by using only one of the feeds."""
    run = Run(spark, input_dir, study=study)
    return census.compute_feed_overlap(run.evidence, run.windows.long)


def feed_reference_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count claims whose patient, provider, plan or payer is missing from the dimension tables."""
    run = Run(spark, input_dir)
    return census.check_referential_integrity(
        run.events, run.raw["patients"], run.raw["providers"], run.raw["plans"]
    )


def billing_organizations(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the organisations that billed the legacy drug, per patient, with billing confidence and territory."""
    run = Run(spark, input_dir, study=study)
    window = DateRange(study.diagnosis_start, study.prior_cutoff)
    return extracts.get_legacy_drug_billers(
        run.claims, run.study_codes, window, run.raw["providers"], run.territories
    )


def treating_organizations(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the sites that billed or dispensed an established treatment in the interim analysis window.

    That window runs from `study.treatment_start` through `study.interim_cutoff`.
    """
    run = Run(spark, input_dir, study=study)
    window = DateRange(study.treatment_start, study.interim_cutoff)
    return extracts.get_treating_sites(run.evidence, window, run.raw["providers"])


def store_cutoff(run: Run) -> DataFrame:
    return run.publish("data_cutoff", run.find_coverage())


def store_claims(run: Run) -> DataFrame:
    """Sync the claims table with the feeds, loading only new files when possible.

    The table is also rebuilt once the feeds need more than twice its bucket count, to keep bucket sizes bounded.
    """
    new_claims = run.unloaded_claims(run.store)
    buckets = _get_bucket_count(run)
    if new_claims is None or buckets > 2 * run.store.version(CLAIMS).layout.buckets:
        stored_claims = loading.rebuild_table(
            run.store, CLAIMS, feeds.filter_dated_claims(run.events), buckets
        )
    else:
        loading.add_delivery(run.store, CLAIMS, new_claims, buckets)
        stored_claims = loading.compact_partitions(
            run.store, CLAIMS, MAX_LOADS_PER_MONTH
        )
    loading.write_manifest(run.store, CLAIMS, run.feed_files)
    return run.announce(CLAIMS, stored_claims)


def load_delivery(run: Run, name: str, medical: DataFrame, pharmacy: DataFrame) -> None:
    """Load one delivery's raw rows under the next run number, then log and report its row counts."""
    run_number = len(run.store.batches(DELIVERIES)) + 1
    events = run.events_of(medical, pharmacy)
    claims = feeds.filter_dated_claims(events).withColumn("run", lit(run_number))
    stored_claims = loading.add_delivery(
        run.store, LOADED_CLAIMS, claims, _get_bucket_count(run)
    )
    num_received, num_added = run_concurrently(
        run.spark, events.count, stored_claims.filter(col("run") == run_number).count
    )
    counts = alias_columns(received=f"{num_received}L", added=f"{num_added}L")
    run.store.append(
        DELIVERIES,
        build_grid(run.spark, run=[run_number], delivery=[name]).select("*", *counts),
        f"run-{run_number}",
    )
    run.report(
        f"{LOADED_CLAIMS} run {run_number}", received=num_received, added=num_added
    )
    loading.compact_partitions(run.store, LOADED_CLAIMS, MAX_LOADS_PER_MONTH)


def store_evidence(run: Run) -> DataFrame:
    return run.publish(
        "study_claims", build_evidence_table(run.find_evidence(), run.windows)
    )


def _get_bucket_count(run: Run) -> int:
    return loading.bucket_count(run.raw.size_in_bytes(*feeds.FEED_TABLES))


def _filter_by_ingestion_date(
    feed: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    ingestion_date = col("ingestion_date")
    return feed.filter(ingestion_date >= first if first else "true").filter(
        ingestion_date <= last if last else "true"
    )


def _get_treatment_claims(run: Run) -> DataFrame:
    cohort = stage(assign_patient_tiers(run.evidence, run.windows))
    window = DateRange(run.study.extract_start, run.cutoff)
    claims = loading.filter_to_window(run.claims, window)
    return extracts.extract_treatment_claims(
        claims, cohort, run.study_codes, window, run.lists["place"]
    )
