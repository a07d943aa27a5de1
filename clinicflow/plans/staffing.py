"""Sharing out work: patients of doctors who leave, and visits booked into the same slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.time import visit_time
from clinicflow.operators.sequence import number_rows
from clinicflow.plans.common import current_appointments, current_doctors, current_patients, lookup
from clinicflow.session import materialize, run_folder
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables

#: A doctor's day: slots of a quarter of an hour from eight o'clock.
OPENS, SLOT, SLOTS = 8 * 3600, 900, 40
#: Numbers made from one row at a time, so that a long range never stands in one array.
STRETCH = 10_000


def hand_over_patients(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A new doctor of the same department for every patient whose doctor leaves.

    Doctors leave if a delete was requested for them. Patients are numbered by department
    and key and dealt out in turn, so the shares of a department's doctors differ by one at
    most, and a rerun deals alike. Without a doctor to take over, the new one is null.
    ``root`` (default: a fresh folder) gets the table ``patient`` with the new doctors.
    """
    t = Tables(spark, base_dir)
    leaving = t.change_request.filter(
        (F.lower(F.trim("target_table")) == "doctor") & (F.lower(F.trim("action")) == "delete")) \
        .select(F.col("target_id").alias("doctor_id")).dropna().distinct()
    leaving = lookup(leaving, "leaving_doctors")
    doctors = lookup(current_doctors(t).select("doctor_id", "dept_id"), "doctor_departments")
    staying = number_rows(doctors.filter("dept_id is not null").join(leaving, "doctor_id", "left_anti"),
                          ["dept_id", "doctor_id"], 0, "place")
    shares = lookup(staying.groupBy("dept_id").agg(F.min("place").alias("first"), F.count("*").alias("doctors")),
                    "department_sizes")
    homeless = (current_patients(t).select("patient_id", "doctor_id").join(leaving, "doctor_id", "left_semi")
                .join(doctors, "doctor_id", "left"))
    # neighbours in the order get neighbouring doctors, department by department
    turn = number_rows(homeless, ["dept_id", "patient_id"], 0, "turn").join(shares, "dept_id", "left").withColumn(
        "place", F.col("first") + F.col("turn") % F.col("doctors"))
    handed = materialize(turn.join(staying.select("place", F.col("doctor_id").alias("new_doctor_id")), "place", "left")
                         .select("patient_id", F.col("doctor_id").alias("old_doctor_id"), "dept_id", "new_doctor_id"),
                         "handed_over")
    store = TableStore(spark, root or run_folder(spark, "hand_over_patients"))
    change = handed.select("patient_id", F.col("old_doctor_id").alias("doctor_id"), "new_doctor_id",
                           F.lit(True).alias("handed"))
    moved = F.when(F.col("handed"), F.col("new_doctor_id")).otherwise(F.col("doctor_id"))
    store.replace("patient", t.patient.join(change, ["patient_id", "doctor_id"], "left")
                  .withColumn("doctor_id", moved).select(t.patient.columns))
    return handed


def _numbers(low: str, high: str) -> tuple[Column, Column]:
    """Two steps to explode all numbers from ``low`` to before ``high``: stretches, then those of each."""
    last = F.col(high) - 1
    start = F.col("stretch") * STRETCH
    return (F.explode(F.sequence(F.floor(F.col(low) / STRETCH), F.floor(last / STRETCH))),
            F.explode(F.sequence(F.greatest(F.col(low), start), F.least(last, start + STRETCH - 1))))


def free_slots(wishes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where waiting visits go, from ``wishes``: doctor_id, wish (a slot) and n, its visits.

    The free slots of a doctor, those that nobody wishes for, are numbered by time. Visits
    wait in one line, and each takes the next free slot after its wish and after the visit
    before it. So the number it takes is its place in line plus the largest lead, up to here,
    of a wish's first free number over its place in line.

    Returns the wishes with ``first``, the number that their first waiting visit takes, and
    all numbers taken with their slot. The windows over a doctor see a row for each slot wished
    for, so they are as long as the calendar at most.
    """
    line = Window.partitionBy("doctor_id").orderBy("wish")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    placed = (wishes.withColumn("earlier", F.row_number().over(line) - 1)
              .withColumn("ahead", F.coalesce(F.sum(F.col("n") - 1).over(before), F.lit(0)))
              .withColumn("free", F.col("wish") - F.col("earlier")))
    placed = materialize(placed.withColumn("first", F.col("ahead") + F.max(F.col("free") - F.col("ahead")).over(line)),
                         "waiting_lines")
    # the slot of a free number is that number plus the wishes before it; find where either changes
    nothing = F.lit(None).cast("long")
    starts = placed.select("doctor_id", F.col("free").alias("low"), (F.col("earlier") + 1).cast("long").alias("passed"),
                           nothing.alias("end"))
    starts = starts.union(placed.filter("n > 1").select("doctor_id", "first", nothing,
                                                        F.col("first") + F.col("n") - 1))
    starts = starts.groupBy("doctor_id", "low").agg(F.max("passed").alias("passed"), F.max("end").alias("end"))
    by_number = Window.partitionBy("doctor_id").orderBy("low")
    ranges = starts.select("doctor_id", "low", F.max("passed").over(by_number).alias("passed"), F.least(
        F.max("end").over(by_number), F.lead("low").over(by_number)).alias("high"),
        F.max("end").over(by_number).alias("end")).filter("low < high and low < end")
    stretches, numbers = _numbers("low", "high")
    taken = ranges.withColumn("stretch", stretches).withColumn("number", numbers).select(
        "doctor_id", "number", (F.col("number") + F.col("passed")).alias("slot"))
    return placed.select("doctor_id", "wish", "first"), taken


def reschedule_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits that get another date or time so that no two of a doctor share a slot.

    A scheduled visit wishes for the first slot at or after its time. The visit entered first
    gets it; the others wait for the next slots that nobody wishes for. No doctor's visits
    ever stand in one task.
    """
    time = visit_time("app_time")
    seconds = (F.substring("old_time", 1, 2).cast("int") * 3600 + F.substring("old_time", 4, 2).cast("int") * 60
               + F.substring("old_time", 7, 2).cast("int"))
    slot = F.least(F.greatest(F.ceil((seconds - OPENS) / SLOT), F.lit(0)), F.lit(SLOTS))
    visits = (current_appointments(Tables(spark, base_dir))
              .filter((F.col("status") == "Scheduled") & F.col("doctor_id").isNotNull() & F.col("app_date").isNotNull())
              .select("app_id", "doctor_id", F.col("app_date").alias("old_date"), time.alias("old_time"), "entered_at")
              .filter("old_time is not null")
              .withColumn("wish", F.unix_date("old_date").cast("long") * SLOTS + slot))
    line = number_rows(visits, ["doctor_id", "wish", "entered_at", "app_id"], 0, "place")
    wishes = materialize(line.groupBy("doctor_id", "wish").agg(
        F.count("*").alias("n"), F.min("place").alias("winner")), "wishes")
    first, taken = free_slots(wishes.drop("winner"))
    waited = F.col("place") - F.col("winner")
    asked = (line.join(wishes.join(first, ["doctor_id", "wish"]), ["doctor_id", "wish"])
             .withColumn("number", F.when(waited > 0, F.col("first") + waited - 1)))
    got = asked.filter("number is null").withColumn("slot", F.col("wish")).unionByName(
        asked.filter("number is not null").join(taken, ["doctor_id", "number"]))
    minute = F.pmod("slot", F.lit(SLOTS)) * (SLOT // 60) + OPENS // 60
    return got.select(
        "app_id", "doctor_id", "old_date", "old_time",
        F.date_from_unix_date(F.floor(F.col("slot") / SLOTS).cast("int")).alias("new_date"),
        F.format_string("%02d:%02d:00", F.floor(minute / 60), minute % 60).alias("new_time")
    ).filter("old_date != new_date or old_time != new_time")
