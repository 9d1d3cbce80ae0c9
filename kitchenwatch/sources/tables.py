"""Read named input tables and write job outputs in Parquet format."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kitchenwatch.schema import TABLE_SCHEMAS
from kitchenwatch.sources import files

logger = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 50


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` and conform it to the schema of input table ``name``.

    Columns missing from the files are omitted. Enforcing the schema would silently null-fill them.
    """
    df = spark.read.parquet(path)
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return df.to(
        StructType([field for field in expected_schema if field.name in df.columns])
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``<data_dir>/<name>.parquet``."""
    return read_input(spark, table_path(data_dir, name), name)


def overwrite(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write run metrics to ``<output_dir>/reports/<name>`` and log the first rows."""
    report_df = overwrite(df, files.join(output_dir, "reports", name))
    if logger.isEnabledFor(logging.INFO):
        for row in report_df.take(LOGGED_REPORT_ROWS):
            logger.info("%s: %s", name, row.asDict())
    return report_df


def write_quarantine(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a job's rejected rows to ``<output_dir>/quarantine/<name>``."""
    return overwrite(df, files.join(output_dir, "quarantine", name))
