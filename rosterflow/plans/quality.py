"""Data quality reports to run before a submission.

They find what would make the extracts fail or mislead: values that do not
decode, raw fields that would stop the extract, employees the two extract
sources disagree on, identifiers shared by several employees, and employee
numbers that belong to one person.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions import codes
from rosterflow.functions.dates import compact_date_problem
from rosterflow.functions.numbers import integer_years_problem, rounded_years_problem
from rosterflow.functions.text import code_key, right_trim, strip_hyphens
from rosterflow.operators.graph import connected_components
from rosterflow.plans.live_extract import (LIVE_STAFF_EXTRACT_SQL, STATE_PAGE, live_extract_from,
                                          marked_degrees, state_page_rows)
from rosterflow.plans.staged_extract import STAGED_STAFF_EXTRACT_SQL, staged_extract_from
from rosterflow.plans.sqltext import quote
from rosterflow.schemas import EXTRACT_COLUMNS
from rosterflow.session import shared_dir
from rosterflow.sources.tables import Tables

COMPARED_COLUMNS = tuple(c for c in EXTRACT_COLUMNS if c not in ("Employee", "StaffTypeCode"))
NULL_MARK = "\u0000NULL"  # stands for NULL inside a compared set of values

# Coded columns and the keys that decode (compared trimmed and upper-cased).
KNOWN_CODES: dict[tuple[str, str], tuple[str, ...]] = {
    ("person", "sex"): tuple(k for _, _, k in codes.SEX_CODES),
    ("pem_040", "sex"): tuple(k for _, _, k in codes.SEX_CODES),
    ("empl_races", "race_code"): tuple(k for _, _, k, _ in codes.RACE_CODES),
    ("emp_degree", "dtype"): tuple(k for _, _, k in codes.DEGREE_CODES),
    ("pem_040", "high_degree"): tuple(k for _, _, k in codes.DEGREE_CODES),
    ("employee", "name_suffix"): tuple(k for _, _, k, _ in codes.SUFFIX_CODES if k),
    ("pem_040", "gen_code"): tuple(g for _, _, _, g in codes.SUFFIX_CODES),
}


def multiple_highest_degree_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Employees with several degree rows marked highest, who get no degree."""
    marked = marked_degrees(Tables(spark, table_dir).emp_degree)
    grouped = marked.groupBy("empl_no").agg(
        F.count(F.lit(1)).alias("marked_rows"),
        F.sort_array(F.collect_set(right_trim(F.col("dtype")))).alias("dtypes"))
    return (grouped.where(F.col("marked_rows") >= 2)
            .select("empl_no", "marked_rows", "dtypes", (F.size("dtypes") <= 1).alias("same_level")))


def unknown_code_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored code values that decode to no state label, with their row counts."""
    t = Tables(spark, table_dir)
    parts = []
    for (table, column), known in KNOWN_CODES.items():
        value = F.col(column)
        rows = t.get(table).select(F.lit(f"{table}.{column}").alias("source"), value.alias("value"))
        parts.append(rows.where(value.isNotNull() & ~code_key(value).isin(*[k.upper() for k in known])))
    unknown = reduce(DataFrame.unionByName, parts)
    return unknown.groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows"))


def _value_sets(extract: DataFrame, flag: str) -> DataFrame:
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK))
    return extract.groupBy("Employee").agg(
        F.lit(True).alias(flag),
        *[F.array_sort(F.collect_set(text(c))).alias(f"{flag}_{c}") for c in COMPARED_COLUMNS])


def reconcile_extracts(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Employees missing from one extract, or whose value sets differ in some column."""
    both = _value_sets(live, "in_live").join(_value_sets(staged, "in_staged"), "Employee", "full")
    in_live = F.coalesce(F.col("in_live"), F.lit(False))
    in_staged = F.coalesce(F.col("in_staged"), F.lit(False))
    diffs = F.array(*[F.when(F.col(f"in_live_{c}") != F.col(f"in_staged_{c}"), F.lit(c))
                      for c in COMPARED_COLUMNS])
    differing = F.when(in_live & in_staged, F.filter(diffs, lambda c: c.isNotNull())) \
        .otherwise(F.array().cast("array<string>"))
    out = both.select("Employee", in_live.alias("in_live"), in_staged.alias("in_staged"),
                      differing.alias("differing"))
    return out.where((F.col("in_live") != F.col("in_staged")) | (F.size("differing") > 0))


def live_vs_staged_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Employees on which the live and staged extracts disagree, and in which columns."""
    t = Tables(spark, table_dir)
    return reconcile_extracts(live_extract_from(t), staged_extract_from(t))


def staff_field_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw years and birth-date values that would fail the extracts."""
    t = Tables(spark, table_dir)
    tcode = state_page_rows(t.empuser).select(
        F.lit("empuser.tcode3").alias("source"), F.col("empl_no").cast("string").alias("row_key"),
        F.col("tcode3").alias("value"), rounded_years_problem(F.col("tcode3")).alias("problem"))
    years = t.pem_040.select(
        F.lit("pem_040.t_years").alias("source"), F.col("empl_no").cast("string").alias("row_key"),
        F.col("t_years").alias("value"), integer_years_problem(F.col("t_years")).alias("problem"))
    dob = t.pem_043.select(
        F.lit("pem_043.dob").alias("source"), F.col("staff_id").alias("row_key"),
        F.col("dob").alias("value"), compact_date_problem(F.col("dob")).alias("problem"))
    return tcode.unionByName(years).unionByName(dob).where(F.col("problem").isNotNull())


def ssn_shared_by_employees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Social security numbers (hyphens removed) held by several employee rows."""
    employee = Tables(spark, table_dir).employee
    keyed = employee.select(strip_hyphens(F.col("ssn")).alias("ssn_digits"), "empl_no") \
        .where(F.col("ssn_digits").isNotNull() & (F.col("ssn_digits") != ""))
    grouped = keyed.groupBy("ssn_digits").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sort_array(F.collect_list("empl_no")).alias("empl_nos"))
    return grouped.where(F.col("employees") >= 2)


def identity_memberships(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Nodes (employee numbers) and their identity keys: ssn digits and unique ids."""
    employee, pem_040 = t.employee, t.pem_040
    nodes = employee.select(F.col("empl_no").alias("node")).unionByName(
        pem_040.select(F.col("empl_no").alias("node"))).distinct()

    def ssn_key(col: Column) -> Column:
        return F.concat(F.lit("S:"), strip_hyphens(col))

    def uid_key(col: Column) -> Column:
        return F.concat(F.lit("U:"), code_key(col))

    ssn = (employee.select(F.col("empl_no").alias("node"), F.col("ssn").alias("_raw"))
           .unionByName(pem_040.select(F.col("empl_no").alias("node"), F.col("staff_id").alias("_raw")))
           .where(strip_hyphens(F.col("_raw")) != "")
           .select("node", ssn_key(F.col("_raw")).alias("key")))
    erp_uid = (state_page_rows(t.empuser).where(code_key(F.col("ftext9")) != "")
               .select(F.col("empl_no").alias("node"), uid_key(F.col("ftext9")).alias("key")))
    staged_uid = (pem_040.select("empl_no", "staff_id")
                  .join(t.pem_043.select("staff_id", "tx_uniq_staff_id"), "staff_id")
                  .where(code_key(F.col("tx_uniq_staff_id")) != "")
                  .select(F.col("empl_no").alias("node"), uid_key(F.col("tx_uniq_staff_id")).alias("key")))
    return nodes, ssn.unionByName(erp_uid).unionByName(staged_uid)


def staff_identity_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Employee numbers grouped into people through shared ssn or unique state id.

    Only identifiers that several employee numbers hold can link them, so the
    search runs on those alone; every other number is a person of its own.
    """
    shared_dir(spark)
    nodes, members = identity_memberships(Tables(spark, table_dir))
    nodes = nodes.select("node").distinct()
    members = members.join(nodes, "node", "left_semi").select("node", "key").checkpoint(eager=True)
    shared = (members.groupBy("key").agg(F.min("node").alias("_least"), F.max("node").alias("_greatest"))
              .where(F.col("_least") != F.col("_greatest")).select("key"))
    links = members.join(shared, "key", "left_semi")
    found = connected_components(links.select("node"), links)
    labels = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("empl_no"), F.col("component").alias("cluster_id"), "cluster_size")


# ---------------------------------------------------------------------------
# Reference SQL over tables registered under their own names
# ---------------------------------------------------------------------------

MULTIPLE_HIGHEST_DEGREE_REPORT_SQL = """
SELECT empl_no, count(*) AS marked_rows,
       coalesce(list_sort(list(DISTINCT rtrim(dtype, ' ')) FILTER (WHERE dtype IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS dtypes,
       count(DISTINCT rtrim(dtype, ' ')) <= 1 AS same_level
FROM emp_degree WHERE rtrim(highest, ' ') = '*'
GROUP BY empl_no HAVING count(*) >= 2
"""

UNKNOWN_CODE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{table}.{column}' AS source, {column} AS value, count(*) AS rows FROM {table} "
    f"WHERE {column} IS NOT NULL AND upper(rtrim({column}, ' ')) NOT IN "
    f"({', '.join(quote(k.upper()) for k in known)}) GROUP BY {column}"
    for (table, column), known in KNOWN_CODES.items())


def _sets_sql(extract_sql: str, side: str) -> str:
    cols = ", ".join(
        f"list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), '<null>'))) AS {side}_{c}"
        for c in COMPARED_COLUMNS)
    return f"SELECT Employee, {cols} FROM ({extract_sql}) GROUP BY Employee"


LIVE_VS_STAGED_RECONCILIATION_SQL = f"""
WITH l AS ({_sets_sql(LIVE_STAFF_EXTRACT_SQL, 'l')}),
     s AS ({_sets_sql(STAGED_STAFF_EXTRACT_SQL, 's')}),
     j AS (
  SELECT coalesce(l.Employee, s.Employee) AS Employee, l.Employee IS NOT NULL AS in_live,
         s.Employee IS NOT NULL AS in_staged,
         CASE WHEN l.Employee IS NOT NULL AND s.Employee IS NOT NULL THEN list_filter([
           {", ".join(f"CASE WHEN l.l_{c} <> s.s_{c} THEN '{c}' END" for c in COMPARED_COLUMNS)}
         ], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS differing
  FROM l FULL JOIN s ON l.Employee = s.Employee)
SELECT * FROM j WHERE in_live <> in_staged OR len(differing) > 0
"""

STAFF_FIELD_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT 'empuser.tcode3' AS source, CAST(empl_no AS VARCHAR) AS row_key, tcode3 AS value,
         CASE WHEN NOT regexp_matches(trim(tcode3), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN 'not_a_number'
              WHEN round(CAST(trim(tcode3) AS DECIMAL(38, 10))) NOT BETWEEN 0 AND 255 THEN 'out_of_range' END AS problem
  FROM empuser WHERE page_no = {STATE_PAGE} AND tcode3 IS NOT NULL
  UNION ALL
  SELECT 'pem_040.t_years', CAST(empl_no AS VARCHAR), t_years,
         CASE WHEN NOT regexp_matches(trim(t_years), '^[+-]?[0-9]+$') THEN 'not_a_number'
              WHEN CAST(trim(t_years) AS DECIMAL(38, 0)) NOT BETWEEN 0 AND 255 THEN 'out_of_range' END
  FROM pem_040 WHERE t_years IS NOT NULL AND trim(t_years) <> ''
  UNION ALL
  SELECT 'pem_043.dob', staff_id, dob,
         CASE WHEN NOT regexp_matches(dob, '^[0-9]{{8}}$') OR try_strptime(dob, '%m%d%Y') IS NULL
              THEN 'bad_date' END
  FROM pem_043 WHERE dob IS NOT NULL AND dob <> '')
WHERE problem IS NOT NULL
"""

SSN_SHARED_BY_EMPLOYEES_SQL = """
SELECT replace(ssn, '-', '') AS ssn_digits, count(*) AS employees, list_sort(list(empl_no)) AS empl_nos
FROM employee WHERE ssn IS NOT NULL AND replace(ssn, '-', '') <> ''
GROUP BY 1 HAVING count(*) >= 2
"""
