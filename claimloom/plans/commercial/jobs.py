"""Jobs that build the launch dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import left_join_all, semi_join
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage, run_concurrently
from claimloom.plans.attribution.jobs import get_cohort_roles
from claimloom.plans.commercial import channel, kpis, linking, web
from claimloom.plans.patients.comorbidities import classify_severity
from claimloom.plans.providers.territories import explode_sales_areas
from claimloom.plans.run import INSURANCE_DETAIL_COLUMNS, THERAPY_DETAIL_COLUMNS, Run
from claimloom.study import DEFAULT_STUDY, Study


def channel_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Upsert a feed delivery into the current channel records table and assign territories.

    Newer versions replace stored ones, and reloading the same delivery is idempotent.
    """
    run = Run(spark, input_dir, output_dir, study)
    versions = channel.filter_product_records(
        run.raw["channel_feed"], study.new_drug_ndc
    )
    if run.store.exists("channel_current"):
        versions = versions.unionByName(run.store.read("channel_current"))
    run.channel_versions = run.store.replace(
        "channel_current", channel.get_latest_versions(versions)
    )
    return run.channel_records


def channel_patients(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count new-drug patients per day, territory and source (claims, dispenses, hub and field reports)."""
    run = Run(spark, input_dir, study=study).share_attribution_inputs()
    return kpis.count_daily_patients(
        _get_patient_observations(run), run.channel_records
    )


def active_prescribers(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the days on which each provider in the directory prescribed or administered the new drug, with their territory."""
    run = Run(spark, input_dir, study=study)
    return kpis.get_prescriber_observations(run.evidence, run.directory).selectExpr(
        "day", "subject AS npi", "territory_id"
    )


def channel_volume(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report daily shipped units by channel and the number of hospital accounts placing their first order."""
    return channel.compute_daily_volume(
        Run(spark, input_dir, study=study).channel_records
    )


def dispense_patient_link(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Link channel patients to claims patients by nearest fill date, since the sources share no patient ID."""
    run = Run(spark, input_dir, study=study)
    return channel.link_dispenses(
        run.raw["channel_feed"], run.raw["pharmacy_events"], study.new_drug_ndc
    )


def channel_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Attribute channel patients to providers, organisations and territories by the nearest fill of each drug.

    Also write counts of linked patients under 17 per drug and provider, and per drug and organisation.
    """
    run = Run(spark, input_dir, output_dir, study)

    def stage_current_providers() -> DataFrame:
        run.share_attribution_inputs(*THERAPY_DETAIL_COLUMNS)
        roles = get_cohort_roles(run)
        return stage(
            linking.get_current_providers(
                run.patients, run.evidence, run.windows, run.clinicians, roles
            )
        )

    staged_inputs = run_concurrently(
        spark,
        lambda: stage(linking.link_by_drug(run.raw["channel_feed"], run.claims)),
        stage_current_providers,
        lambda: stage(run.provider_reference.select("npi", "hco_npi", "territory_id")),
    )
    attributed_links = run.store.replace(
        "channel_attribution",
        linking.attribute_links(*staged_inputs, run.channel_records),
    )
    counts_by_level = {
        level: linking.count_young_patients(attributed_links, f"{level}_npi")
        for level in ("hcp", "hco")
    }
    run.store_all(
        {
            f"{level}_channel_patients": counts
            for level, counts in counts_by_level.items()
        }
    )
    return attributed_links


def account_volume_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the table of units per account in to-date and rolling windows as of `study.report_date`."""
    return store_volume_windows(Run(spark, input_dir, output_dir, study))


def launch_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the daily launch fact tables, then overwrite the to-date KPIs per territory and metric."""
    run = Run(spark, input_dir, output_dir, study).share_attribution_inputs()
    volume = channel.compute_daily_volume(run.channel_records)
    daily_facts = run.store_all(
        {"daily_sightings": all_sightings(run), "daily_volume": volume}
    )
    return store_launch_kpis(run, *daily_facts.values())


def regional_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the to-date launch KPIs by named territory, region and nation, deduplicating subjects in each area.

    A fact's region comes from the ZIP code that determined its territory, so a territory may appear in two regions.
    """
    run = (
        Run(spark, input_dir, output_dir, study)
        .with_regions()
        .share_attribution_inputs()
    )
    return store_regional_kpis(
        run, all_sightings(run), channel.compute_daily_volume(run.channel_records)
    )


def launch_demand(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute demand (hospital shipments plus pharmacy dispenses) per territory and to-date period."""
    run = Run(spark, input_dir, study=study)
    return kpis.compute_period_demand(
        run.channel_records, run.territory_ids, run.periods
    )


def launch_patient_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the breakdown of new-drug patients by insurance, age and severity per territory and period."""
    return store_patient_splits(Run(spark, input_dir, output_dir, study))


def trend_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the gap-filled time series of monthly treatment starts and weekly units per territory."""
    run = Run(spark, input_dir, output_dir, study)
    return store_trends(run, channel.compute_daily_volume(run.channel_records))


def territory_overview(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the overview (one row per territory plus a national total) and append it to the KPI history."""
    run = Run(spark, input_dir, output_dir, study)
    return store_overview(run, *_build_overview_facts(run))


def regional_overview(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one overview row for each named territory, each region and the nation."""
    run = Run(spark, input_dir, study=study).with_regions()
    overview = kpis.build_area_overview(
        *_build_overview_facts(run), explode_sales_areas(run.places)
    )
    return overview.select("area.*", *overview.columns[1:])


def web_daily_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the web dashboard table and return its daily metrics, excluding the raw readings."""
    run = Run(spark, input_dir, output_dir)
    dashboard = run.store.replace(
        "web_dashboard",
        web.build_dashboard_rows(web.clean_readings(run.raw["web_snapshots"])),
    )
    return dashboard.filter("NOT is_reading").drop("is_reading")


def all_sightings(run: Run) -> DataFrame:
    return union_all(
        [
            _get_patient_observations(run),
            kpis.get_prescriber_observations(run.evidence, run.directory),
        ]
    )


def store_launch_kpis(
    run: Run, observations: DataFrame, volume: DataFrame
) -> DataFrame:
    return run.store.replace(
        "launch_kpis",
        kpis.compute_period_metrics(
            observations, volume, run.territory_ids, run.periods
        ),
    )


def store_regional_kpis(
    run: Run, observations: DataFrame, volume: DataFrame
) -> DataFrame:
    metrics = kpis.compute_area_metrics(
        observations, volume, explode_sales_areas(run.places), run.periods
    )
    return run.store.replace("regional_kpis", metrics)


def store_volume_windows(run: Run) -> DataFrame:
    study = run.study
    orders = channel.filter_shipments(run.raw["channel_feed"], study.new_drug_ndc)
    volumes = channel.compute_volume_windows(
        orders, run.raw["crm_accounts"], study.report_date, study.launch_date
    )
    return run.store.replace("account_volume_windows", volumes)


def store_patient_splits(run: Run) -> DataFrame:
    run.share_attribution_inputs(*INSURANCE_DETAIL_COLUMNS)
    new_drug_patients = stage(kpis.get_last_new_drug_claims(run.evidence, run.periods))
    claims = semi_join(run.claims, new_drug_patients, "patient_id")
    severities = classify_severity(claims, run.lists["severity"], run.windows.long)
    patients = left_join_all(
        run.insured_patients.join(new_drug_patients, "patient_id"),
        "patient_id",
        severities,
    )
    return run.store.replace(
        "launch_patient_splits",
        kpis.count_patients_by_segment(patients, run.territory_ids, run.periods),
    )


def store_trends(run: Run, volume: DataFrame) -> DataFrame:
    run.share_attribution_inputs(*THERAPY_DETAIL_COLUMNS, "place")
    with_milestones = left_join_all(run.patients, "patient_id", run.milestones)
    patients = stage(
        with_milestones.select("territory_id", "age", "first_tx_date", "switch_date")
    )
    series = kpis.build_trends(
        patients, volume, run.study.treatment_start, run.study.report_date
    )
    return run.store.replace("trend_series", series)


def store_overview(
    run: Run, observations: DataFrame, records: DataFrame, volume: DataFrame
) -> DataFrame:
    report_date = run.study.report_date
    overview = run.store.replace(
        "territory_overview",
        kpis.build_overview(observations, records, volume, run.territory_ids),
    )
    run.store.append(
        "territory_kpi_history",
        kpis.unpivot_overview(overview, report_date),
        batch=str(report_date),
    )
    return overview


def _build_overview_facts(run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    records = stage(run.channel_records)
    observations = union_all(
        [
            kpis.get_channel_observations(records),
            kpis.get_prescriber_observations(run.evidence, run.directory),
        ]
    )
    return observations, records, channel.compute_daily_volume(records)


def _get_patient_observations(run: Run) -> DataFrame:
    return union_all(
        [
            kpis.get_claim_observations(run.evidence, run.attribution),
            kpis.get_channel_observations(run.channel_records),
        ]
    )
