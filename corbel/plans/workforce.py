"""Workforce analyses over ``employees`` and ``departments``.

Grouping is by department number as stored: a NULL ``depno`` is one group and numbers
without a department row still count. Headcounts count rows that carry an ``id``, so a
group can count 0. ``departments`` is a small fixed list; Spark broadcasts it when its
measured size is under the broadcast threshold, otherwise the joins shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel import schemas
from corbel.operators.relational import top_k, unmatched_rows
from corbel.sources.delimited import PIG, read_delimited, read_quoted, write_delimited
from corbel.sources.tables import read_table

EMPLOYEE_COLUMNS = ["id", "nom", "prenom", "depno", "ville", "salaire", "sexe"]


def avg_salary_per_dept(employees: DataFrame) -> DataFrame:
    """Mean of the non-NULL salaries per department number, as a double."""
    return employees.groupBy("depno").agg(F.avg("salaire").alias("salaire_moyen"))


AVG_SALARY_PER_DEPT_SQL = "SELECT depno, AVG(salaire) AS salaire_moyen FROM employees GROUP BY depno"


def headcount_per_dept(employees: DataFrame) -> DataFrame:
    """Rows with an id per department number."""
    return employees.groupBy("depno").agg(F.count("id").alias("nb_employes"))


HEADCOUNT_PER_DEPT_SQL = "SELECT depno, CAST(COUNT(id) AS BIGINT) AS nb_employes FROM employees GROUP BY depno"


def employees_with_dept(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees joined to their department name; unknown and NULL departments drop out."""
    return employees.select(*EMPLOYEE_COLUMNS).join(departments.select("depno", "dname"), "depno").select(
        *EMPLOYEE_COLUMNS, "dname"
    )


EMPLOYEES_WITH_DEPT_SQL = """
SELECT e.id, e.nom, e.prenom, e.depno, e.ville, e.salaire, e.sexe, d.dname
FROM employees e JOIN departments d ON e.depno = d.depno
"""


def high_earners(employees: DataFrame, threshold: int = 60000) -> DataFrame:
    """Employees paid strictly more than ``threshold``."""
    return employees.where(F.col("salaire") > threshold).select(*EMPLOYEE_COLUMNS)


HIGH_EARNERS_SQL = "SELECT id, nom, prenom, depno, ville, salaire, sexe FROM employees WHERE salaire > 60000"


def top_salary_dept(employees: DataFrame) -> DataFrame:
    """The department holding the highest single salary (ties: smallest depno)."""
    per_dept = employees.groupBy("depno").agg(F.max("salaire").alias("max_salaire"))
    return top_k(per_dept, 1, F.desc_nulls_last("max_salaire"), F.asc_nulls_last("depno"))


TOP_SALARY_DEPT_SQL = """
SELECT depno, MAX(salaire) AS max_salaire FROM employees GROUP BY depno
ORDER BY max_salaire DESC NULLS LAST, depno NULLS LAST LIMIT 1
"""


def empty_depts(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Departments kept by ``departments LEFT JOIN employees ... WHERE id IS NULL``."""
    return unmatched_rows(departments.select("depno", "dname"), employees, "depno", "id")


EMPTY_DEPTS_SQL = """
SELECT d.depno, d.dname FROM departments d LEFT JOIN employees e ON d.depno = e.depno WHERE e.id IS NULL
"""


def employees_in_city(employees: DataFrame, city: str = "Paris") -> DataFrame:
    """Employees whose city equals ``city`` exactly."""
    return employees.where(F.col("ville") == city).select(*EMPLOYEE_COLUMNS)


EMPLOYEES_IN_CITY_SQL = "SELECT id, nom, prenom, depno, ville, salaire, sexe FROM employees WHERE ville = 'Paris'"


def payroll_per_city(employees: DataFrame) -> DataFrame:
    """Sum of the non-NULL salaries per city, as a 64-bit integer."""
    return employees.groupBy("ville").agg(F.sum(F.col("salaire").cast("bigint")).alias("total_salaire"))


PAYROLL_PER_CITY_SQL = "SELECT ville, CAST(SUM(salaire) AS BIGINT) AS total_salaire FROM employees GROUP BY ville"


def total_headcount(employees: DataFrame) -> DataFrame:
    """Company headcount: rows with an id."""
    return employees.agg(F.count("id").alias("total"))


def women_with_dept(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with ``sexe = 'F'`` exactly, one row per employee and department row."""
    return employees_with_dept(employees.where(F.col("sexe") == "F"), departments)


WOMEN_WITH_DEPT_SQL = """
SELECT e.id, e.nom, e.prenom, e.depno, e.ville, e.salaire, e.sexe, d.dname
FROM employees e JOIN departments d ON e.depno = d.depno WHERE e.sexe = 'F'
"""


def dept_salary_summary(employees: DataFrame) -> DataFrame:
    """Headcount, mean, highest and total salary per department, in one aggregate."""
    return employees.groupBy("depno").agg(
        F.count("id").alias("nb_employes"),
        F.avg("salaire").alias("salaire_moyen"),
        F.max("salaire").alias("max_salaire"),
        F.sum(F.col("salaire").cast("bigint")).alias("total_salaire"),
    )


DEPT_SALARY_SUMMARY_SQL = """
SELECT depno, CAST(COUNT(id) AS BIGINT) AS nb_employes, AVG(salaire) AS salaire_moyen,
       MAX(salaire) AS max_salaire, CAST(SUM(salaire) AS BIGINT) AS total_salaire
FROM employees GROUP BY depno
"""


def women_with_dept_job(
    spark: SparkSession, employees_path: str, departments_path: str, output_path: str, quoted: bool = False
) -> DataFrame:
    """The workforce job: read both delimited inputs, store the women's staff list.

    Inputs are Pig comma-separated text read with their declared schemas, with fields in quotes
    where they hold commas if ``quoted`` is set; the output is
    comma-separated text with no header and NULL as an empty field. The job refuses to
    write into an existing folder. Returns the stored rows as a DataFrame.
    """
    read = read_quoted if quoted else read_delimited
    employees = read(spark, employees_path, schemas.EMPLOYEES, PIG)
    departments = read(spark, departments_path, schemas.DEPARTMENTS, PIG)
    result = women_with_dept(employees, departments)
    write_delimited(result, output_path)
    return result


# ---- runs over Parquet tables under a root folder ---------------------------------------


def avg_salary_per_dept_at(spark: SparkSession, root: str) -> DataFrame:
    return avg_salary_per_dept(read_table(spark, root, "employees"))


def headcount_per_dept_at(spark: SparkSession, root: str) -> DataFrame:
    return headcount_per_dept(read_table(spark, root, "employees"))


def employees_with_dept_at(spark: SparkSession, root: str) -> DataFrame:
    return employees_with_dept(read_table(spark, root, "employees"), read_table(spark, root, "departments"))


def high_earners_at(spark: SparkSession, root: str) -> DataFrame:
    return high_earners(read_table(spark, root, "employees"))


def top_salary_dept_at(spark: SparkSession, root: str) -> DataFrame:
    return top_salary_dept(read_table(spark, root, "employees"))


def empty_depts_at(spark: SparkSession, root: str) -> DataFrame:
    return empty_depts(read_table(spark, root, "departments"), read_table(spark, root, "employees"))


def employees_in_city_at(spark: SparkSession, root: str) -> DataFrame:
    return employees_in_city(read_table(spark, root, "employees"))


def payroll_per_city_at(spark: SparkSession, root: str) -> DataFrame:
    return payroll_per_city(read_table(spark, root, "employees"))


def total_headcount_at(spark: SparkSession, root: str) -> DataFrame:
    return total_headcount(read_table(spark, root, "employees"))


def women_with_dept_at(spark: SparkSession, root: str) -> DataFrame:
    return women_with_dept(read_table(spark, root, "employees"), read_table(spark, root, "departments"))


def dept_salary_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return dept_salary_summary(read_table(spark, root, "employees"))


TOTAL_HEADCOUNT_SQL = "SELECT CAST(COUNT(id) AS BIGINT) AS total FROM employees"
