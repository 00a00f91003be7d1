"""Patients per day against counting every stay on every day, and readmissions
against looking at every pair of stays."""

import datetime as dt

import pytest

from quarry.operators.stays import DAILY_CENSUS_SQL, READMISSION_RATES_SQL, daily_census, readmission_rates
from quarry.plans.admissions import daily_inpatient_census, patient_readmissions

from .conftest import assert_same_rows, data_dir, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_census_matches_reference_sql(spark, scale):
    assert_same_rows(rows_of(daily_inpatient_census(spark, data_dir(scale))), duck_rows(DAILY_CENSUS_SQL, scale), ordered=False)


def test_census_of_a_few_stays(spark):
    def day(n):
        return dt.date(2024, 2, 27) + dt.timedelta(days=n)

    # A stay exported twice, a stay within one day, one that ends before it begins.
    stays = [("flu", 0, 3, 1), ("flu", 0, 3, 1), ("flu", 2, 2, 2), ("gout", 1, 2, 3), ("gout", 9, 1, 4), ("burn", 5, 4, 5)]
    rows = [(what, day(a), day(b), room) for what, a, b, room in stays]
    schema = "medical_condition string, date_of_admission date, discharge_date date, room_number int"
    got = daily_census(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.medical_condition, (r.day - day(0)).days, r.admitted, r.discharged, r.inpatients) for r in got) == [
        ("flu", 0, 1, 0, 1), ("flu", 1, 0, 0, 1), ("flu", 2, 1, 1, 1), ("flu", 3, 0, 1, 0),
        ("gout", 0, 0, 0, 0), ("gout", 1, 1, 0, 1), ("gout", 2, 0, 1, 0), ("gout", 3, 0, 0, 0),
    ]
    assert daily_census(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_readmissions_match_reference_sql(spark, scale):
    assert_same_rows(rows_of(patient_readmissions(spark, data_dir(scale))), duck_rows(READMISSION_RATES_SQL, scale), ordered=False)


def test_readmissions_of_a_few_patients(spark):
    # Made-up patients: (name, condition, admitted, discharged) in days.
    stays = [
        ("Ann Lee", "flu", 0, 5), (" ANN  lee ", "gout", 35, 36), ("Ann Lee", "flu", 36, 40),  # 30 days later; next day's doesn't count twice
        ("Bo", "flu", 0, 5), ("Bo", "flu", 5, 6), ("Bo", "flu", 37, 38),  # same day: no; 31 days: no
        ("Cy", "gout", 0, 90), ("Cy", "gout", 10, 11), ("Cy", "gout", 80, 81),
    ]
    first = dt.date(2024, 1, 1)
    rows = [(name, "x", "0+", what, first + dt.timedelta(a), first + dt.timedelta(b)) for name, what, a, b in stays]
    schema = "patient_name string, gender string, blood_type string, medical_condition string, date_of_admission date, discharge_date date"
    got = readmission_rates(spark.createDataFrame(rows, schema)).collect()
    # The last admission is on day 80, so discharges up to day 50 count.
    assert {r.medical_condition: (r.discharges, r.readmitted) for r in got} == {"flu": (5, 1), "gout": (2, 0)}
