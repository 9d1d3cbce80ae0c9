"""Queries that validate, clean, export and update raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline

from kitchenwatch.functions.text import strip
from kitchenwatch.jobs import ingest
from kitchenwatch.jobs.updates import HistoryTable, RecordTable
from kitchenwatch.operators.latest import last_per_key
from kitchenwatch.plans import quality, scores
from kitchenwatch.plans.records import dated
from kitchenwatch.plans.updates import merged_records
from kitchenwatch.queries.inputs import load_raw_records
from kitchenwatch.runtime import new_scratch_path
from kitchenwatch.schema import TIME_ORDER
from kitchenwatch.sources.csv_folder import read_csv, write_csv
from kitchenwatch.sources.ordered_export import export_ordered
from kitchenwatch.sources.tables import load


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in each record, including the invalid value."""
    invalid_df = ingest.validate(
        load_raw_records(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return invalid_df.select("row_id", inline("problems"))


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value statistics and the fill value for each column."""
    return quality.compute_imputation_statistics(load_raw_records(spark, data_dir))


def grade_band_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well grades match the published score bands, which imputation relies on."""
    return quality.grade_band_agreement(load_raw_records(spark, data_dir))


def band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median score overall and per grade band."""
    return scores.compute_band_medians(load_raw_records(spark, data_dir))


def impute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's numeric score, imputed from its grade if missing."""
    return scores.impute_scores(load_raw_records(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, stripped and typed records used by the feature jobs."""
    return ingest.clean(
        load_raw_records(spark, data_dir), new_scratch_path(spark, "cleaning")
    )


def latest_per_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the record count for each establishment."""
    records = dated(load_raw_records(spark, data_dir), "camis").select(
        "camis",
        "row_id",
        "inspection_date",
        "dba",
        "violation_code",
        "critical_flag",
        "grade",
    )
    return last_per_key(records, ["camis"], TIME_ORDER, count("*").alias("num_records"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records to CSV and read them back. The round trip is lossless."""
    raw_df = load_raw_records(spark, data_dir)
    folder = new_scratch_path(spark, "csv")
    write_csv(raw_df, folder)
    return read_csv(spark, folder, raw_df.schema)


def _export_by(spark: SparkSession, data_dir: str, *texts: str) -> DataFrame:
    sort_keys = [*[strip(name).asc_nulls_last() for name in texts], "row_id"]
    exported_df = export_ordered(
        load_raw_records(spark, data_dir), sort_keys, new_scratch_path(spark, "export")
    )
    return exported_df.withColumns({name: strip(name) for name in texts})


def export_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records in chronological order and return their sort positions."""
    exported_df = _export_by(spark, data_dir, "inspection_date")
    return exported_df.select("row_id", "sort_position", "inspection_date", "camis")


def export_by_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records sorted by establishment, then date, and return their sort positions."""
    exported_df = _export_by(spark, data_dir, "camis", "inspection_date")
    return exported_df.select("row_id", "sort_position", "camis", "inspection_date")


def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update batch into the record table and return the result."""
    table = RecordTable(spark, new_scratch_path(spark, "records"))
    table.load(load_raw_records(spark, data_dir))
    table.merge(load(spark, data_dir, "inspection_updates"))
    return table.read()


def incremental_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after recomputing only the establishments affected by updates."""
    raw_df = load_raw_records(spark, data_dir)
    updates_df = load(spark, data_dir, "inspection_updates")
    table = HistoryTable(spark, new_scratch_path(spark, "history"))
    table.rebuild(raw_df)
    table.catch_up(merged_records(raw_df, updates_df), updates_df)
    return table.read()
