"""Deliveries of postings (made up for the test) loaded into the star schema."""

import datetime as dt
from uuid import uuid4

from quarry.sources.postings_store import ensure_postings_store, load_delivery, stored_postings

COLUMNS = (
    "job_id long, company_name string, job_title_short string, job_title string, job_location string, job_schedule_type string, "
    "job_work_from_home boolean, job_posted_date timestamp, job_country string, salary_year_avg double, skills array<string>"
)


def posting(job_id, company, month, salary, skills):
    posted = month and dt.datetime(2023, month, 5, 12)
    return (job_id, company, "Analyst", "Analyst II", None, "Full-time", True, posted, "NO", salary, skills)


def test_deliveries_replace_postings_and_keep_keys(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    store = f"store_{uuid4().hex}"
    ensure_postings_store(spark, store, scratch)

    def load(*rows):
        load_delivery(spark, store, spark.createDataFrame(list(rows), COLUMNS))
        return {row["job_id"]: row for row in stored_postings(spark, store).collect()}

    assert load() == {}
    first = load(
        posting(1, "Acme", 1, None, ["sql", "r", "sql"]),
        posting(2, "acme", 1, 9.0, []),
        posting(3, None, None, None, None),
        posting(4, "Acme", 2, 7.0, ["r"]),
    )
    assert {i: row["skills"] for i, row in first.items()} == {1: ["r", "sql"], 2: [], 3: [], 4: ["r"]}
    assert first[1]["company_id"] == first[4]["company_id"] != first[2]["company_id"]
    assert first[3]["company_id"] is None

    # Posting 1 moves to another month, posting 3 gets one; 5 comes twice.
    second = [
        posting(1, "Acme", 3, 5.0, ["go"]),
        posting(3, "Zeta", 2, 1.0, ["r"]),
        posting(5, "Zeta", 2, 1.0, ["r"]),
        posting(5, "Zeta", 3, 2.0, ["sql"]),
    ]
    then = load(*second)
    assert {i: (row["company_name"], row["salary_year_avg"], row["skills"]) for i, row in then.items()} == {
        1: ("Acme", 5.0, ["go"]),
        2: ("acme", 9.0, []),
        3: ("Zeta", 1.0, ["r"]),
        4: ("Acme", 7.0, ["r"]),
        5: ("Zeta", 2.0, ["sql"]),
    }
    assert then[1]["company_id"] == first[1]["company_id"]
    assert (then[2], then[4]) == (first[2], first[4])
    assert load(*second) == then
    assert spark.table(f"{store}_postings").count() == 5 and spark.table(f"{store}_job_skills").count() == 4
