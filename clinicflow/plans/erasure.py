"""Erasing the identity of patients who asked for it, in every record of theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.text import normalized_words
from clinicflow.operators.components import connected_components
from clinicflow.plans.common import lookup
from clinicflow.session import materialize, run_folder
from clinicflow.sources.store import TableStore
from clinicflow.sources.tables import Tables

IDENTITY = ("patient_fname", "patient_lname", "dob", "address", "er_number", "patient_phone")


def is_patient_request() -> Column:
    return F.lower(F.trim("target_table")) == "patient"


def erase_patient_identities(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The patient table without the identity of those for whom a delete was requested.

    Rows belong to one person if they share the key, or names (but for case, spacing and
    Unicode form) and birth date; this is followed from row to row. Keys, doctors and
    arrival times stay, so visits keep their patient. ``root`` (default: a fresh folder)
    gets the tables ``patient`` and ``change_request``; the latter without new values for the
    erased patients, so that a later merge can't bring them back.
    """
    t = Tables(spark, base_dir)
    store = TableStore(spark, root or run_folder(spark, "erase_patient_identities"))
    first, last = normalized_words("patient_fname"), normalized_words("patient_lname")
    person = F.when(first.isNotNull() & last.isNotNull() & F.col("dob").isNotNull(), F.sha2(
        F.to_json(F.array(first, last, F.col("dob").cast("string"))), 256))
    rows = materialize(t.patient.withColumn("person", person), "persons")

    asked = t.change_request.filter(is_patient_request() & (F.lower(F.trim("action")) == "delete")) \
        .select(F.col("target_id").alias("patient_id")).dropna().distinct()
    linked = materialize(connected_components(rows.select("patient_id", "person"), "patient_id", "person"),
                         "linked_patients")
    # a key without a full name is linked to no other
    reached = linked.join(linked.join(asked, "patient_id", "left_semi").select("component").distinct(),
                          "component", "left_semi").select("patient_id")
    keys = lookup(asked.union(reached).distinct(), "erased_patients")
    # persons with an erased key may also have rows without any
    persons = lookup(rows.join(keys, "patient_id", "left_semi").select("person").dropna().distinct(),
                     "erased_persons")

    marked = (rows.join(keys.withColumn("by_key", F.lit(True)), "patient_id", "left")
              .join(persons.withColumn("by_person", F.lit(True)), "person", "left"))
    gone = F.coalesce("by_key", "by_person", F.lit(False))
    store.replace("patient", marked.select(*[
        F.when(~gone, F.col(c)).alias(c) if c in IDENTITY else F.col(c) for c in t.patient.columns]))
    feed = t.change_request
    forgotten = (is_patient_request() & F.col("by_key") & ~F.col("column_name").eqNullSafe("doctor_id"))
    store.replace("change_request", feed.join(
        keys.select(F.col("patient_id").alias("target_id"), F.lit(True).alias("by_key")), "target_id", "left")
        .withColumn("new_value", F.when(~F.coalesce(forgotten, F.lit(False)), F.col("new_value")))
        .select(feed.columns))
    return store.read("patient", t.patient.schema)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
ERASE_PATIENT_IDENTITIES_SQL = r"""
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER () AS r,
         lower(trim(regexp_replace(nfc_normalize(patient_fname), '\s+', ' ', 'g'))) AS f,
         lower(trim(regexp_replace(nfc_normalize(patient_lname), '\s+', ' ', 'g'))) AS l FROM patient),
gone(r) AS (
  SELECT r FROM p WHERE patient_id IN (SELECT target_id FROM change_request
    WHERE lower(trim(target_table)) = 'patient' AND lower(trim(action)) = 'delete')
  UNION
  (WITH g AS (SELECT p.* FROM gone JOIN p USING (r))
   SELECT p.r FROM p JOIN g USING (patient_id)
   UNION SELECT p.r FROM p JOIN g ON p.f = g.f AND p.l = g.l AND p.dob = g.dob))
SELECT patient_id, CASE WHEN g.r IS NULL THEN patient_fname END AS patient_fname,
       CASE WHEN g.r IS NULL THEN patient_lname END AS patient_lname, CASE WHEN g.r IS NULL THEN dob END AS dob,
       CASE WHEN g.r IS NULL THEN address END AS address, CASE WHEN g.r IS NULL THEN er_number END AS er_number,
       doctor_id, CASE WHEN g.r IS NULL THEN patient_phone END AS patient_phone, entered_at
FROM p LEFT JOIN gone g ON p.r = g.r
"""
