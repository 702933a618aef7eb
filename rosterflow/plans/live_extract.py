"""The live staff extract: ERP HR tables flattened into the 15-column extract.

Shape of the job (every join is on ``empl_no``, so Spark hash-partitions the
inputs once and the per-employee aggregates arrive already partitioned):

* employee x state-reporting page rows (page 32001, non-NULL id) x person rows:
  inner joins, repeats fan out;
* highest degree: the one row marked '*', aggregated before the join;
* race list: per-employee counters per race code, aggregated before the join;
* code tables decode as CASE expressions, the district id is a scalar subquery.

The component jobs below expose each derived field on its own, for checking a
source system before a submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions import codes
from rosterflow.functions.dates import calendar_date
from rosterflow.functions.numbers import round_years
from rosterflow.functions.text import code_key, null_to_empty, right_trim, strip_hyphens
from rosterflow.operators.relational import ordered_label_list, over_all_partitions, scalar_min_text, sole_row_per_key
from rosterflow.plans.sqltext import case_sql, values_sql
from rosterflow.schemas import EXTRACT_COLUMNS
from rosterflow.session import run_dir
from rosterflow.sources.tables import Tables
from rosterflow.sources.tsv import read_tsv, save_extract, write_tsv

STATE_PAGE = 32001  # custom-field page that holds the state reporting fields
STAFF_TYPE_CODE = "1"  # school district or charter school employee


# ---------------------------------------------------------------------------
# Builders over DataFrames
# ---------------------------------------------------------------------------

def state_page_rows(empuser: DataFrame, page_no: int = STATE_PAGE) -> DataFrame:
    """Rows of the state-reporting custom-field page; other pages are never read."""
    return empuser.where(F.col("page_no") == F.lit(page_no))


def unique_state_ids(employee: DataFrame, empuser: DataFrame, page_no: int = STATE_PAGE) -> DataFrame:
    """(empl_no, unique_state_id) per page row with a non-NULL id; blanks give ''."""
    page = state_page_rows(empuser, page_no).where(F.col("ftext9").isNotNull())
    known = page.join(employee.select("empl_no"), "empl_no", "left_semi")
    return known.select("empl_no", right_trim(F.col("ftext9")).alias("unique_state_id"))


def prior_teaching_years(empuser: DataFrame, page_no: int = STATE_PAGE,
                         on_error: str = "fail") -> DataFrame:
    """(empl_no, years) per page row: decimal text rounded, NULL gives 0."""
    page = state_page_rows(empuser, page_no)
    return page.select("empl_no", round_years(F.col("tcode3"), on_error).alias("years"))


def marked_degrees(emp_degree: DataFrame) -> DataFrame:
    """Degree rows marked highest ('*' once trailing spaces are removed)."""
    return emp_degree.where(right_trim(F.col("highest")) == F.lit("*"))


def highest_degrees(emp_degree: DataFrame) -> DataFrame:
    """(empl_no, dtype, degree) for employees with exactly one marked degree row."""
    marked = marked_degrees(emp_degree).select("empl_no", right_trim(F.col("dtype")).alias("dtype"))
    sole = sole_row_per_key(marked, "empl_no", "dtype")
    return sole.select("empl_no", "dtype", codes.degree_label(F.col("dtype")).alias("degree"))


def race_lists(empl_races: DataFrame) -> DataFrame:
    """(empl_no, race, race_count) for employees with race rows, in code-table order."""
    pairs = [(key, label) for _, label, key, _ in codes.RACE_CODES]
    return ordered_label_list(empl_races, "empl_no", code_key(F.col("race_code")), pairs,
                              name="race", count_name="race_count")


def district_id_value(pem_prof: DataFrame):
    """The district id every record carries: smallest non-NULL dist_id, else ''."""
    return scalar_min_text(pem_prof, "dist_id")


def build_live_extract(employee: DataFrame, empuser: DataFrame, person: DataFrame,
                       empl_races: DataFrame, emp_degree: DataFrame, pem_prof: DataFrame,
                       page_no: int = STATE_PAGE, on_error: str = "fail", spread: bool = False) -> DataFrame:
    """The live staff extract with the columns of ``EXTRACT_COLUMNS``.

    ``spread`` joins in all shuffle partitions, which bounds the memory of a task.  It is
    for extracts that are aggregated next; saved ones would become as many files.
    """
    if spread:
        employee = over_all_partitions(employee, "empl_no")
    page = (state_page_rows(empuser, page_no).where(F.col("ftext9").isNotNull())
            .select("empl_no", "ftext9", "tcode3"))
    people = person.select("empl_no", "sex", "ethnic_code")
    degree = highest_degrees(emp_degree).select("empl_no", F.col("degree").alias("_degree"))
    race = race_lists(empl_races).select("empl_no", F.col("race").alias("_race"))
    rows = (employee.join(page, "empl_no")
            .join(people, "empl_no")
            .join(degree, "empl_no", "left")
            .join(race, "empl_no", "left"))
    return rows.select(
        F.col("empl_no").alias("Employee"),
        right_trim(F.col("ftext9")).alias("UniqueStateId"),
        strip_hyphens(F.col("ssn")).alias("StateId"),
        right_trim(F.col("f_name")).alias("FirstName"),
        null_to_empty(right_trim(F.col("m_name"))).alias("MiddleName"),
        right_trim(F.col("l_name")).alias("LastName"),
        codes.suffix_label_by_name(F.col("name_suffix")).alias("GenerationCodeSuffix"),
        codes.sex_label(F.col("sex")).alias("Sex"),
        calendar_date(F.col("birthdate")).alias("DateOfBirth"),
        codes.flag_to_text(F.col("ethnic_code"), "H").alias("HispanicLatinoEthnicity"),
        null_to_empty(F.col("_race")).alias("Race"),
        null_to_empty(F.col("_degree")).alias("HighestLevelOfEducationCompleted"),
        round_years(F.col("tcode3"), on_error).alias("YearsOfPriorTeachingExperience"),
        district_id_value(pem_prof).alias("DistrictId"),
        F.lit(STAFF_TYPE_CODE).alias("StaffTypeCode"),
    )


def live_extract_from(tables: Tables, **kwargs) -> DataFrame:
    """The live extract over the tables of one folder."""
    return build_live_extract(tables.employee, tables.empuser, tables.person,
                              tables.empl_races, tables.emp_degree, tables.pem_prof, **kwargs)


# ---------------------------------------------------------------------------
# Jobs of (spark, table_dir)
# ---------------------------------------------------------------------------

def live_staff_extract(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Build the live extract, save it as tab-delimited text and return it.

    An invalid years value fails the write job, so nothing is committed.
    """
    return save_extract(live_extract_from(Tables(spark, table_dir)), output or run_dir(spark, "live_staff_extract"))


def extract_tsv_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Save the live extract as tab-delimited text and read it back by header name.

    Every value comes back as text exactly as written: leading zeros, spaces,
    accents and markup characters are kept, NULL reads back as ''.
    """
    path = run_dir(spark, "extract_tsv_round_trip")
    write_tsv(live_extract_from(Tables(spark, table_dir)), path)
    return read_tsv(spark, path, EXTRACT_COLUMNS)


def employee_unique_state_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each employee's unique state id from the state-reporting page (NULL ids dropped)."""
    t = Tables(spark, table_dir)
    return unique_state_ids(t.employee, t.empuser)


def prior_teaching_years_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """Years of prior teaching per state-reporting page row, rounded; NULL gives 0."""
    return prior_teaching_years(Tables(spark, table_dir).empuser)


def highest_degree_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """The highest degree of employees with exactly one degree row marked highest."""
    return highest_degrees(Tables(spark, table_dir).emp_degree)


def race_list_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every employee with its race list ('' and 0 when it has no known code)."""
    t = Tables(spark, table_dir)
    races = race_lists(t.empl_races)
    return (t.employee.select("empl_no").join(races, "empl_no", "left")
            .select("empl_no", null_to_empty(F.col("race")).alias("race"),
                    F.coalesce(F.col("race_count"), F.lit(0)).cast("int").alias("race_count")))


def hispanic_flag_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ethnicity code as 'true' (Hispanic or Latino) or 'false'."""
    person = Tables(spark, table_dir).person
    return person.select("empl_no", codes.flag_to_text(F.col("ethnic_code"), "H").alias("hispanic"))


def sex_label_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sex code as Female, Male or NULL."""
    person = Tables(spark, table_dir).person
    return person.select("empl_no", codes.sex_label(F.col("sex")).alias("sex"))


def name_suffix_label_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """The name suffix as a state generation-code label, or ''."""
    employee = Tables(spark, table_dir).employee
    return employee.select("empl_no", codes.suffix_label_by_name(F.col("name_suffix")).alias("suffix"))


def birth_date_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """The birth timestamp reduced to a calendar date, with no time-zone shift."""
    employee = Tables(spark, table_dir).employee
    return employee.select("empl_no", calendar_date(F.col("birthdate")).alias("birth_date"))


def district_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """The one district id every staff record carries."""
    pem_prof = Tables(spark, table_dir).pem_prof
    return pem_prof.agg(F.coalesce(F.min("dist_id"), F.lit("")).alias("district_id"))


def state_id_digits(spark: SparkSession, table_dir: str) -> DataFrame:
    """State identification codes of both the live and the staged staff tables."""
    t = Tables(spark, table_dir)
    live = t.employee.select(F.lit("employee").alias("source"), "empl_no",
                             strip_hyphens(F.col("ssn")).alias("state_id"))
    staged = t.pem_040.select(F.lit("pem_040").alias("source"), "empl_no",
                              strip_hyphens(F.col("staff_id")).alias("state_id"))
    return live.unionByName(staged)


def live_employee_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Why each employee does or does not reach the live extract, and how often."""
    t = Tables(spark, table_dir)
    pages = (state_page_rows(t.empuser).groupBy("empl_no")
             .agg(F.count(F.lit(1)).alias("page_rows"),
                  F.count("ftext9").alias("id_rows")))
    people = t.person.groupBy("empl_no").agg(F.count(F.lit(1)).alias("person_rows"))
    zero = F.lit(0).cast("bigint")
    joined = (t.employee.select("empl_no")
              .join(pages, "empl_no", "left").join(people, "empl_no", "left")
              .select("empl_no",
                      F.coalesce("page_rows", zero).alias("page_rows"),
                      F.coalesce("id_rows", zero).alias("id_rows"),
                      F.coalesce("person_rows", zero).alias("person_rows")))
    return joined.select(
        "empl_no", "page_rows", "id_rows", "person_rows",
        (F.col("id_rows") * F.col("person_rows")).alias("extract_rows"),
        F.when(F.col("page_rows") == 0, "no_state_page")
        .when(F.col("id_rows") == 0, "null_state_id")
        .when(F.col("person_rows") == 0, "no_person")
        .otherwise("ok").alias("reason"))


# ---------------------------------------------------------------------------
# Reference SQL over tables registered under their own names
# ---------------------------------------------------------------------------

_SUFFIX_BY_NAME = [(key, label) for _, label, key, _ in codes.SUFFIX_CODES]
_SEX = [(key, label) for _, label, key in codes.SEX_CODES]
_DEGREE = [(key, label) for _, label, key in codes.DEGREE_CODES]
_RACE_TABLE = values_sql([(c, label, key) for c, label, key, _ in codes.RACE_CODES],
                         ["code", "label", "race_code"])

LIVE_RACE_LIST_SQL = f"""
SELECT r.empl_no, string_agg(t.label, ',' ORDER BY t.code) AS race, count(*) AS race_count
FROM empl_races r JOIN {_RACE_TABLE} ON upper(rtrim(r.race_code, ' ')) = t.race_code
GROUP BY r.empl_no
"""

LIVE_HIGHEST_DEGREE_SQL = f"""
SELECT empl_no, dtype, {case_sql('dtype', _DEGREE)} AS degree
FROM (SELECT empl_no, max(rtrim(dtype, ' ')) AS dtype FROM emp_degree
      WHERE rtrim(highest, ' ') = '*' GROUP BY empl_no HAVING count(*) = 1)
"""

LIVE_STAFF_EXTRACT_SQL = f"""
WITH page AS (
  SELECT empl_no, ftext9, tcode3 FROM empuser WHERE page_no = {STATE_PAGE} AND ftext9 IS NOT NULL
), deg AS ({LIVE_HIGHEST_DEGREE_SQL}
), race AS ({LIVE_RACE_LIST_SQL}
)
SELECT e.empl_no AS Employee,
       rtrim(p.ftext9, ' ') AS UniqueStateId,
       replace(e.ssn, '-', '') AS StateId,
       rtrim(e.f_name, ' ') AS FirstName,
       coalesce(rtrim(e.m_name, ' '), '') AS MiddleName,
       rtrim(e.l_name, ' ') AS LastName,
       {case_sql('e.name_suffix', _SUFFIX_BY_NAME, '')} AS GenerationCodeSuffix,
       {case_sql('pr.sex', _SEX)} AS Sex,
       CAST(e.birthdate AS DATE) AS DateOfBirth,
       CASE WHEN upper(rtrim(pr.ethnic_code, ' ')) = 'H' THEN 'true' ELSE 'false' END
         AS HispanicLatinoEthnicity,
       coalesce(race.race, '') AS Race,
       coalesce(deg.degree, '') AS HighestLevelOfEducationCompleted,
       CAST(coalesce(CAST(trim(p.tcode3) AS DECIMAL(3, 0)), 0) AS SMALLINT)
         AS YearsOfPriorTeachingExperience,
       (SELECT coalesce(min(dist_id), '') FROM pem_prof) AS DistrictId,
       '{STAFF_TYPE_CODE}' AS StaffTypeCode
FROM employee e
JOIN page p ON e.empl_no = p.empl_no
JOIN person pr ON e.empl_no = pr.empl_no
LEFT JOIN deg ON e.empl_no = deg.empl_no
LEFT JOIN race ON e.empl_no = race.empl_no
"""

EMPLOYEE_UNIQUE_STATE_ID_SQL = f"""
SELECT u.empl_no, rtrim(u.ftext9, ' ') AS unique_state_id
FROM empuser u JOIN employee e ON u.empl_no = e.empl_no
WHERE u.page_no = {STATE_PAGE} AND u.ftext9 IS NOT NULL
"""

PRIOR_TEACHING_YEARS_LIVE_SQL = f"""
SELECT empl_no, CAST(coalesce(CAST(trim(tcode3) AS DECIMAL(3, 0)), 0) AS SMALLINT) AS years
FROM empuser WHERE page_no = {STATE_PAGE}
"""

RACE_LIST_LIVE_SQL = f"""
SELECT e.empl_no, coalesce(r.race, '') AS race, CAST(coalesce(r.race_count, 0) AS INTEGER) AS race_count
FROM employee e LEFT JOIN ({LIVE_RACE_LIST_SQL}) r ON e.empl_no = r.empl_no
"""

HISPANIC_FLAG_LIVE_SQL = """
SELECT empl_no, CASE WHEN upper(rtrim(ethnic_code, ' ')) = 'H' THEN 'true' ELSE 'false' END AS hispanic
FROM person
"""

SEX_LABEL_LIVE_SQL = f"SELECT empl_no, {case_sql('sex', _SEX)} AS sex FROM person"

NAME_SUFFIX_LABEL_LIVE_SQL = (
    f"SELECT empl_no, {case_sql('name_suffix', _SUFFIX_BY_NAME, '')} AS suffix FROM employee")

BIRTH_DATE_LIVE_SQL = "SELECT empl_no, CAST(birthdate AS DATE) AS birth_date FROM employee"

DISTRICT_ID_SQL = "SELECT coalesce(min(dist_id), '') AS district_id FROM pem_prof"

STATE_ID_DIGITS_SQL = """
SELECT 'employee' AS source, empl_no, replace(ssn, '-', '') AS state_id FROM employee
UNION ALL
SELECT 'pem_040' AS source, empl_no, replace(staff_id, '-', '') AS state_id FROM pem_040
"""

LIVE_EMPLOYEE_COVERAGE_SQL = f"""
WITH c AS (
  SELECT e.empl_no,
         (SELECT count(*) FROM empuser u WHERE u.empl_no = e.empl_no AND u.page_no = {STATE_PAGE}) AS page_rows,
         (SELECT count(*) FROM empuser u WHERE u.empl_no = e.empl_no AND u.page_no = {STATE_PAGE}
            AND u.ftext9 IS NOT NULL) AS id_rows,
         (SELECT count(*) FROM person p WHERE p.empl_no = e.empl_no) AS person_rows
  FROM employee e
)
SELECT empl_no, page_rows, id_rows, person_rows, id_rows * person_rows AS extract_rows,
       CASE WHEN page_rows = 0 THEN 'no_state_page' WHEN id_rows = 0 THEN 'null_state_id'
            WHEN person_rows = 0 THEN 'no_person' ELSE 'ok' END AS reason
FROM c
"""

EXTRACT_TSV_ROUND_TRIP_SQL = f"""
SELECT {", ".join(
    f"coalesce(strftime({c}, '%Y-%m-%d'), '') AS {c}" if c == "DateOfBirth"
    else f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in EXTRACT_COLUMNS)}
FROM ({LIVE_STAFF_EXTRACT_SQL})
"""

HIGHEST_DEGREE_LIVE_SQL = LIVE_HIGHEST_DEGREE_SQL
