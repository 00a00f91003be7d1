"""quarry: analyst workloads expressed as Spark DataFrame jobs.

The package is organised by role:

* ``quarry.sources``   - reading and writing tables (Parquet, CSV, JDBC) and
  the managed weather readings table;
* ``quarry.functions`` - reusable column expressions (exact rounding, JSON
  field extraction, size labels);
* ``quarry.operators`` - DataFrame-to-DataFrame building blocks for job
  postings, weather readings, table profiling, sampling and classification;
* ``quarry.plans``     - end-to-end jobs that read whole tables from a folder
  and return report DataFrames;
* ``quarry.streaming`` - Structured Streaming jobs over landed weather API
  responses.
"""

__version__ = "0.1.0"
