"""Streaming jobs. Each processes the new Parquet files in its landing directory and then stops.

Checkpoints are stored under the output directory, so a rerun resumes where the job left off. To
run continuously, start this package's stream writers with your own trigger and use
`STATE_STORE_PROVIDER` as the state store provider.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimloom.session import temporary_default_setting
from claimloom.sources.schemas import RAW_SCHEMAS
from claimloom.sources.store import TableStore
from claimloom.streaming import diagnoses, requests
from claimloom.streaming.keyed_table import KeyedTable
from claimloom.streaming.volume import WeeklyVolume
from claimloom.study import DEFAULT_STUDY, Study

FILES_PER_BATCH = 1000
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
"""Without a watermark, state is never evicted. RocksDB keeps it on disk, whereas Spark's default uses the heap."""


def stream_request_control(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the current state of each change request. Versions may arrive out of order."""
    state_table = requests.get_request_state_table(TableStore(spark, output_dir))
    _run_available_now(
        requests.track_requests(
            read_raw_stream(spark, "change_requests", input_dir, files_per_batch),
            state_table,
        ),
        state_table,
    )
    return state_table.read()


def stream_weekly_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain weekly shipped units per account, handling late and corrected invoices."""
    volume = WeeklyVolume(TableStore(spark, output_dir))
    _run_available_now(
        volume.track(
            read_raw_stream(spark, "channel_feed", input_dir, files_per_batch),
            study.new_drug_ndc,
        ),
        volume.weeks,
    )
    return volume.read()


def stream_diagnosis_confirmation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the table of patients with two diagnoses within 90 days as medical claims arrive."""
    confirmed_table = diagnoses.get_confirmed_patients_table(
        TableStore(spark, output_dir)
    )
    medical_df = read_raw_stream(spark, "medical_events", input_dir, files_per_batch)
    _run_available_now(
        diagnoses.track_confirmations(medical_df, study.specific_code, confirmed_table),
        confirmed_table,
    )
    return confirmed_table.read()


def read_raw_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table's files as a stream, using its declared schema."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(landing_dir))
    )


def _run_available_now(writer: DataStreamWriter, target: KeyedTable) -> None:
    checkpoint_dir = f"{target.store.root}/_progress/{target.name}"
    with temporary_default_setting(
        target.store.spark,
        "spark.sql.streaming.stateStore.providerClass",
        STATE_STORE_PROVIDER,
    ):
        writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
