"""Table rules as jobs that return their violations.

Parquet tables enforce no keys, uniqueness, references or checks, so each
rule is a DataFrame job returning one row per violation:
``(table_name, rule, row_key, detail)``. Keys and uniqueness are grouped
counts (map-side combined); references are anti-joins against the parent's
keys; value and length rules are single-scan filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.time import visit_time
from clinicflow.session import materialize

VIOLATION_COLUMNS = ("table_name", "rule", "row_key", "detail")
VIOLATION_DDL = "table_name string, rule string, row_key bigint, detail string"


def _shape(df: DataFrame, table: str, rule: str, row_key: Column, detail: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     row_key.cast("long").alias("row_key"), detail.cast("string").alias("detail"))


def _key(key: str | None) -> Column:
    return F.col(key) if key else F.lit(None)


def key_missing(df: DataFrame, table: str, key: str) -> DataFrame:
    return _shape(df.filter(F.col(key).isNull()), table, "key_missing",
                  F.lit(None), F.lit(None))


def key_repeated(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per key held by several rows; detail is the row count."""
    counts = (df.filter(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    return _shape(counts, table, "key_repeated", F.col(key), F.col("n"))


def value_repeated(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    """One row per non-null value held by several rows; detail is the value."""
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    return _shape(counts, table, rule, F.lit(None), F.col(column))


def dangling_references(child: DataFrame, table: str, key: str | None, column: str,
                        parent_keys: DataFrame) -> DataFrame:
    """Rows whose non-null ``column`` equals no non-null key of the parent."""
    return dangling_references_many([(child, table, key, column, parent_keys)])


def dangling_references_many(checks: list[tuple]) -> DataFrame:
    """Reference violations for several ``(child, table, key, column, parent_keys)``.

    The distinct referenced values of every check (a map-side combined
    aggregate) are outer-joined with the distinct parent keys in one job; only
    the dangling values survive. They are written down and matched back to the
    child rows; coming straight from files, they leave adaptive execution free
    to broadcast them or to split a skewed reference column.
    """
    used, parents = [], []
    for i, (child, _, _, column, parent_keys) in enumerate(checks):
        used.append(child.select(F.lit(i).alias("_ref"), F.col(column).alias("_v"))
                    .filter(F.col("_v").isNotNull()))
        parents.append(parent_keys.select(F.lit(i).alias("_pref"),
                                          F.col(parent_keys.columns[0]).alias("_parent"))
                       .filter(F.col("_parent").isNotNull()))
    values = union_all(used).distinct()
    # an outer join plus a null test keeps the distinct below the join (an
    # anti-join would be pushed beneath it and see every child row)
    dangling = materialize(
        values.join(union_all(parents).distinct(), (F.col("_ref") == F.col("_pref"))
                    & (F.col("_v") == F.col("_parent")), "left")
              .filter(F.col("_parent").isNull()).select("_ref", "_v").distinct(), "dangling")
    found = []
    for i, (child, table, key, column, _) in enumerate(checks):
        mine = dangling.filter(F.col("_ref") == i)
        orphans = child.join(mine, F.col(column) == F.col("_v"), "left_semi")
        found.append(_shape(orphans, table, "reference", _key(key),
                            F.concat(F.lit(f"{column}="), F.col(column).cast("string"))))
    return union_all(found)


def values_outside(df: DataFrame, table: str, key: str | None, column: str,
                   allowed: Iterable[str], rule: str) -> DataFrame:
    """Non-null values not exactly in ``allowed``; detail is the value."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    return _shape(bad, table, rule, _key(key), F.col(column))


def too_long(df: DataFrame, table: str, key: str | None, column: str, limit: int,
             rule: str, ignore_trailing_spaces: bool = False) -> DataFrame:
    """Values longer than ``limit`` characters; detail is the value."""
    value = F.rtrim(F.col(column)) if ignore_trailing_spaces else F.col(column)
    return _shape(df.filter(F.length(value) > limit), table, rule, _key(key), F.col(column))


def text_lengths(df: DataFrame, table: str, key: str | None,
                 limits: Mapping[str, int]) -> DataFrame:
    """One row per value over its column's limit after dropping trailing spaces.

    All columns are checked in one scan: each row yields the names of its
    offending columns, which are then exploded.
    """
    if not limits:
        return _shape(df.limit(0), table, "text_length", F.lit(None), F.lit(None))
    over = F.array(*[F.when(F.length(F.rtrim(F.col(c))) > n, F.lit(c))
                     for c, n in limits.items()])
    flagged = df.select(_key(key).alias("_k"),
                        F.explode(F.filter(over, lambda x: x.isNotNull())).alias("_c"))
    return _shape(flagged, table, "text_length", F.col("_k"), F.col("_c"))


def invalid_times(df: DataFrame, table: str, key: str | None, column: str = "app_time") -> DataFrame:
    """Non-null visit times that are not valid times; detail is the value."""
    bad = df.filter(F.col(column).isNotNull() & visit_time(column).isNull())
    return _shape(bad, table, "time_value", _key(key), F.col(column))


def row_checks(df: DataFrame, table: str, key: str | None,
               checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Every row-level rule of a table in one scan.

    ``checks`` holds ``(rule, violated, detail)``; each row yields the rules
    it breaks (a null condition breaks nothing), which are then exploded.
    """
    if not checks:
        return _shape(df.limit(0), table, "none", F.lit(None), F.lit(None))
    hits = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"),
                                           detail.cast("string").alias("detail")))
                     for rule, cond, detail in checks])
    flagged = df.select(_key(key).alias("_k"),
                        F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_h"))
    return flagged.select(F.lit(table).alias("table_name"), F.col("_h.rule").alias("rule"),
                          F.col("_k").cast("long").alias("row_key"),
                          F.col("_h.detail").alias("detail"))


def missing_key_check(key: str) -> tuple[str, Column, Column]:
    return ("key_missing", F.col(key).isNull(), F.lit(None))


def length_checks(limits: Mapping[str, int]) -> list[tuple[str, Column, Column]]:
    """Values over their column's limit after dropping trailing spaces; detail = column."""
    return [("text_length", F.length(F.rtrim(F.col(c))) > n, F.lit(c)) for c, n in limits.items()]


def too_long_check(column: str, limit: int, rule: str) -> tuple[str, Column, Column]:
    return (rule, F.length(F.col(column)) > limit, F.col(column))


def allowed_values_check(column: str, allowed: Iterable[str],
                         rule: str) -> tuple[str, Column, Column]:
    c = F.col(column)
    return (rule, c.isNotNull() & ~c.isin(*allowed), c)


def time_check(column: str = "app_time") -> tuple[str, Column, Column]:
    c = F.col(column)
    return ("time_value", c.isNotNull() & visit_time(c).isNull(), c)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def type_mismatches(raw: DataFrame, table: str, key: str | None,
                    schema_fields: list) -> DataFrame:
    """Values given but not convertible to their column's type; detail = column.

    ``raw`` holds the incoming values (typically text); each non-null value
    whose strict conversion is null is one violation.
    """
    from clinicflow.functions.coerce import coerce

    checks = [F.when(F.col(f.name).isNotNull()
                     & coerce(F.col(f.name), f.dataType, f.name).isNull(), F.lit(f.name))
              for f in schema_fields if f.name in raw.columns]
    keyed = coerce(F.col(key), T.LongType()) if key and key in raw.columns else F.lit(None)
    flagged = raw.select(keyed.alias("_k"),
                         F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_c"))
    return _shape(flagged, table, "value_type", F.col("_k"), F.col("_c"))
