"""clinicflow: clinical operations analytics on Spark DataFrames.

The library loads raw clinic batches (departments, doctors, patients,
appointments, bills and a change feed), gives them keys and defaults,
checks their integrity, applies or previews changes, and produces the
reports a clinic runs on schedules, workload, patients and revenue.

Every job is a function of DataFrames or of a base directory holding the
tables as Parquet; all heavy work runs as Spark jobs.
"""

__version__ = "0.1.0"
