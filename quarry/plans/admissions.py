"""Hospital admissions: read an exported CSV, draw a repeatable random sample
and write it back out as CSV; count patients per day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.sampling import sample_n
from quarry.operators.stays import daily_census, readmission_rates
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.tables import load_table

SAMPLE_SIZE = 200
SEED = 42


@dataclass
class SampleExport:
    sample: DataFrame
    rows_written: int


def sample_export(spark: SparkSession, csv_in: str, csv_out: str, n: int = SAMPLE_SIZE, seed: int = SEED) -> SampleExport:
    """Sample ``n`` rows of the CSV at ``csv_in`` and write them (without the
    sample index) as one CSV file at ``csv_out``."""
    sample = sample_n(read_csv(spark, csv_in), n, seed).cache()
    written = write_csv(sample.orderBy("sample_index").drop("sample_index"), csv_out, single_file=True)
    return SampleExport(sample, written)


def admissions_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable uniform sample of 200 admissions from the Parquet table."""
    return sample_n(load_table(spark, folder, "admissions"), SAMPLE_SIZE, SEED)


def daily_inpatient_census(spark: SparkSession, folder: str) -> DataFrame:
    """Patients in hospital per day and medical condition."""
    return daily_census(load_table(spark, folder, "admissions"))


def patient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of discharges followed by a readmission, per condition."""
    return readmission_rates(load_table(spark, folder, "admissions"))
