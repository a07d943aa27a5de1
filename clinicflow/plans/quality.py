"""Data quality: the integrity audit and duplicate / linked records.

The audit runs every table rule over the tables as they stand. Duplicate
detection normalises names (composed Unicode form, trimmed, single spaces,
lower case); record linkage follows shared phones and shared identities
transitively with the connected-components operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.text import digits_only, normalized_words
from clinicflow.operators import integrity as ck
from clinicflow.operators.components import connected_components, with_component_size
from clinicflow.plans.common import CUR_APPOINTMENT, CUR_PATIENT, current_appointments, current_patients
from clinicflow.sources.schema import LOAD_ORDER, PAYMENT_VALUES, STATUS_VALUES
from clinicflow.sources.tables import Tables

MIN_PHONE_DIGITS = 7


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key, uniqueness, reference, check, length and type violation.

    Per table: one scan evaluates all row-level rules, one grouped count
    finds repeated keys; references are checked together (see
    ``dangling_references_many``).
    """
    found, refs = [], []
    for t in LOAD_ORDER:
        df, name, key = tables[t.name], t.name, t.key
        checks = [ck.missing_key_check(key)] + ck.length_checks(t.limits)
        if name == "department":
            checks.append(ck.too_long_check("dept_phone", 15, "dept_phone_length"))
        if name == "appointment":
            checks += [ck.allowed_values_check("status", STATUS_VALUES, "status_value"),
                       ck.allowed_values_check("payment", PAYMENT_VALUES, "payment_value"),
                       ck.time_check("app_time")]
        found += [ck.row_checks(df, name, key, checks), ck.key_repeated(df, name, key)]
        refs += [(df, name, key, column, tables[parent].select(parent_key))
                 for column, (parent, parent_key) in t.references.items()]
    found.append(ck.value_repeated(tables["doctor"], "doctor", "doctor_num",
                                   "doctor_num_repeated"))
    found.append(ck.dangling_references_many(refs))
    return ck.union_all(found)


def integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the five tables in ``base_dir`` as they stand."""
    t = Tables(spark, base_dir)
    return audit({s.name: getattr(t, s.name) for s in LOAD_ORDER})


def normalized_patients(t: Tables) -> DataFrame:
    p = current_patients(t).filter(F.col("patient_fname").isNotNull()
                                   & F.col("patient_lname").isNotNull()
                                   & F.col("dob").isNotNull())
    return p.select("patient_id", "dob", normalized_words("patient_fname").alias("nf"),
                    normalized_words("patient_lname").alias("nl"))


def duplicate_patient_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of current patients with equal normalised names and birth date.

    The result is the list of pairs itself, so it is a self-join on the
    normalised identity; ``patient_identity_clusters`` gives the same
    grouping without pairs.
    """
    p = normalized_patients(Tables(spark, base_dir))
    a, b = p.alias("a"), p.alias("b")
    cond = ((F.col("a.nf") == F.col("b.nf")) & (F.col("a.nl") == F.col("b.nl"))
            & (F.col("a.dob") == F.col("b.dob"))
            & (F.col("a.patient_id") < F.col("b.patient_id")))
    return a.join(b, cond).select(F.col("a.patient_id").alias("patient_id_a"),
                                  F.col("b.patient_id").alias("patient_id_b"),
                                  F.col("a.dob").alias("dob"))


def patient_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of current patients linked by phone digits or by identity.

    Each patient joins a "phone" group (its phone reduced to digits, when at
    least seven long) and an "identity" group (normalised names and birth
    date); clusters are the connected components, of two or more patients.
    """
    t = Tables(spark, base_dir)
    phones = current_patients(t).select(
        "patient_id", digits_only("patient_phone").alias("d")).filter(
        F.length("d") >= MIN_PHONE_DIGITS).select(
        "patient_id", F.concat(F.lit("phone:"), F.col("d")).alias("group"))
    ident = normalized_patients(t).select("patient_id", F.format_string(
        "identity:%d:%s|%d:%s|%s", F.length("nf"), F.col("nf"), F.length("nl"), F.col("nl"),
        F.col("dob").cast("string")).alias("group"))
    labels = connected_components(phones.unionByName(ident), "patient_id", "group")
    sized = with_component_size(labels, "patient_id")
    return sized.filter(F.col("component_size") >= 2).select(
        "patient_id", F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"))


def doctor_shared_patient_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of doctors connected by patients they have both seen."""
    a = current_appointments(Tables(spark, base_dir)).filter(
        F.col("patient_id").isNotNull() & F.col("doctor_id").isNotNull())
    labels = connected_components(a.select("doctor_id", "patient_id"), "doctor_id", "patient_id")
    return with_component_size(labels, "doctor_id").select(
        "doctor_id", F.col("component").alias("component_id"), "component_size")


# Reference SQL (DuckDB) over the raw tables, used by the tests.
def _audit_sql() -> str:
    parts = []
    for t in LOAD_ORDER:
        n, k = t.name, t.key
        parts.append(f"SELECT '{n}', 'key_missing', NULL, NULL FROM {n} WHERE {k} IS NULL")
        parts.append(f"SELECT '{n}', 'key_repeated', {k}, CAST(count(*) AS VARCHAR) FROM {n} "
                     f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1")
        for col, (parent, pk) in t.references.items():
            parts.append(f"SELECT '{n}', 'reference', {k}, '{col}=' || CAST({col} AS VARCHAR) "
                         f"FROM {n} WHERE {col} IS NOT NULL AND {col} NOT IN "
                         f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
        for col, lim in t.limits.items():
            parts.append(f"SELECT '{n}', 'text_length', {k}, '{col}' FROM {n} "
                         f"WHERE length(rtrim({col})) > {lim}")
    parts.append("SELECT 'department', 'dept_phone_length', dept_id, dept_phone FROM department "
                 "WHERE length(dept_phone) > 15")
    parts.append("SELECT 'doctor', 'doctor_num_repeated', NULL, doctor_num FROM doctor "
                 "WHERE doctor_num IS NOT NULL GROUP BY doctor_num HAVING count(*) > 1")
    parts.append("SELECT 'appointment', 'status_value', app_id, status FROM appointment "
                 "WHERE status NOT IN ('Scheduled', 'Completed', 'Cancelled')")
    parts.append("SELECT 'appointment', 'payment_value', app_id, payment FROM appointment "
                 "WHERE payment NOT IN ('Paid', 'Pending', 'Unpaid')")
    from clinicflow.plans.ingest import _VALID_TIME
    parts.append(f"SELECT 'appointment', 'time_value', app_id, app_time FROM appointment "
                 f"WHERE app_time IS NOT NULL AND NOT {_VALID_TIME}")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT col0 AS table_name, col1 AS rule, CAST(col2 AS BIGINT) AS row_key, "
            f"CAST(col3 AS VARCHAR) AS detail FROM (\n{body}\n) AS v(col0, col1, col2, col3)")


INTEGRITY_AUDIT_SQL = _audit_sql()

_NORMALIZED = f"""(SELECT patient_id, dob,
    lower(trim(regexp_replace(nfc_normalize(patient_fname), '\\s+', ' ', 'g'))) AS nf,
    lower(trim(regexp_replace(nfc_normalize(patient_lname), '\\s+', ' ', 'g'))) AS nl
  FROM {CUR_PATIENT} WHERE patient_fname IS NOT NULL AND patient_lname IS NOT NULL
    AND dob IS NOT NULL)"""

DUPLICATE_PATIENT_CANDIDATES_SQL = f"""
WITH p AS {_NORMALIZED}
SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.dob
FROM p a JOIN p b ON a.nf = b.nf AND a.nl = b.nl AND a.dob = b.dob
  AND a.patient_id < b.patient_id
"""

DOCTOR_SHARED_PATIENT_COMPONENTS_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT doctor_id, patient_id FROM {CUR_APPOINTMENT} x
                     WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL),
link AS (SELECT DISTINCT x.doctor_id AS s, y.doctor_id AS t FROM a x JOIN a y USING (patient_id)),
reach(s, t) AS (SELECT s, t FROM link UNION SELECT r.s, l.t FROM reach r JOIN link l ON r.t = l.s),
comp AS (SELECT s AS doctor_id, min(t) AS component_id FROM reach GROUP BY s)
SELECT doctor_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""

PATIENT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS {CUR_PATIENT},
n AS {_NORMALIZED},
m AS (SELECT patient_id, 'phone:' || regexp_replace(patient_phone, '[^0-9]', '', 'g') AS g
      FROM p WHERE length(regexp_replace(patient_phone, '[^0-9]', '', 'g')) >= 7
      UNION ALL
      SELECT patient_id, 'identity:' || nf || chr(31) || nl || chr(31) || CAST(dob AS VARCHAR)
      FROM n),
link AS (SELECT DISTINCT a.patient_id AS s, b.patient_id AS t FROM m a JOIN m b USING (g)),
reach(s, t) AS (SELECT s, t FROM link UNION SELECT r.s, l.t FROM reach r JOIN link l ON r.t = l.s),
comp AS (SELECT s AS patient_id, min(t) AS cluster_id FROM reach GROUP BY s),
sized AS (SELECT patient_id, cluster_id,
                 count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp)
SELECT * FROM sized WHERE cluster_size >= 2
"""
