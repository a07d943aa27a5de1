"""Every job and report by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans import (approx, bill_upkeep, billing, change_feed, closing, dependents, episodes, erasure,
                              ingest, maintenance, models, patients, profile, quality, records, revenue, row_loads,
                              scheduling, staffing, views, workload)
from clinicflow.streaming import appointments as streams
from clinicflow.streaming import violations

_MODULES = (views, workload, billing, revenue, scheduling, patients, records, quality, ingest, row_loads,
            bill_upkeep, maintenance, change_feed, dependents, approx, models, streams, violations, episodes,
            closing, erasure, staffing, profile)

# Public functions of these modules that take (spark, base_dir, ...) but are
# helpers rather than jobs.
_NOT_JOBS = {"register_views", "reload_tables", "ingest_violations", "apply_change_feed",
             "fill_appointment_fields", "run_appointment_ingest", "run_change_requests",
             "run_appointment_violations", "run_dedupe_appointments", "run_doctor_daily_bookings"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Name -> job function taking ``(spark, base_dir, **params)``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and code is not None and not name.startswith("_")
                    and name not in _NOT_JOBS
                    and getattr(fn, "__module__", None) == module.__name__
                    and code.co_varnames[:2] == ("spark", "base_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, name: str, base_dir: str, **params) -> DataFrame:
    try:
        job = jobs()[name]
    except KeyError as exc:
        raise ValueError(f"unknown job {name!r}") from exc
    return job(spark, base_dir, **params)
