"""Employees and their departments.

Employee rows are a bag: an employee sent twice gives two joined rows. A NULL
dept_id matches no department. Departments are a small dimension table; the
optimizer broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.joins import join_inner, join_left, join_right
from logtally.sources.tables import read_table

JOINED_COLUMNS = ["emp_id", "dept_id", "name", "dept_name"]


def employees_with_departments(employees: DataFrame, departments: DataFrame, how: str) -> DataFrame:
    """Employees joined to departments on dept_id: emp_id, dept_id, name, dept_name."""
    joiner = {"inner": join_inner, "left": join_left, "right": join_right}[how]
    return joiner(employees, departments, "dept_id").select(*JOINED_COLUMNS)


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct employees of every department, 0 for departments without staff."""
    staff = (
        employees.where(F.col("dept_id").isNotNull())
        .select("dept_id", "emp_id")
        .distinct()
        .groupBy("dept_id")
        .agg(F.count(F.lit(1)).alias("employees"))
    )
    return departments.join(staff, "dept_id", "left").select(
        "dept_id", "dept_name", F.coalesce(F.col("employees"), F.lit(0)).cast("long").alias("employees")
    )


def unassigned_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department is NULL ('no_department') or unknown ('unknown_department')."""
    unmatched = employees.join(departments.select("dept_id"), "dept_id", "left_anti")
    reason = F.when(F.col("dept_id").isNull(), F.lit("no_department")).otherwise(
        F.lit("unknown_department")
    )
    return (
        unmatched.select("emp_id", "dept_id", "name", reason.alias("reason"))
        .groupBy("emp_id")
        .agg(
            F.any_value("dept_id").alias("dept_id"),
            F.any_value("name").alias("name"),
            F.any_value("reason").alias("reason"),
        )
    )


def _load(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "employees"), read_table(spark, tables, "departments")


def run_join_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Employees joined to departments on dept_id: emp_id, dept_id, name, dept_name."""
    return employees_with_departments(*_load(spark, tables), "inner")


def run_join_left(spark: SparkSession, tables: str) -> DataFrame:
    """Employees joined to departments on dept_id: emp_id, dept_id, name, dept_name."""
    return employees_with_departments(*_load(spark, tables), "left")


def run_join_right(spark: SparkSession, tables: str) -> DataFrame:
    """Employees joined to departments on dept_id: emp_id, dept_id, name, dept_name."""
    return employees_with_departments(*_load(spark, tables), "right")


def run_department_headcount(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct employees of every department, 0 for departments without staff."""
    return department_headcount(*_load(spark, tables))


def run_unassigned_employees(spark: SparkSession, tables: str) -> DataFrame:
    """Employees whose department is NULL ('no_department') or unknown ('unknown_department')."""
    return unassigned_employees(*_load(spark, tables))


# --- The same results stated in DuckDB SQL, for the tests ------------------------

EMPLOYEES_INNER_JOIN_SQL = """
SELECT e.emp_id, e.dept_id, e.name, d.dept_name
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""

EMPLOYEES_LEFT_JOIN_SQL = """
SELECT e.emp_id, e.dept_id, e.name, d.dept_name
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""

EMPLOYEES_RIGHT_JOIN_SQL = """
SELECT e.emp_id, d.dept_id, e.name, d.dept_name
FROM employees e RIGHT JOIN departments d ON e.dept_id = d.dept_id
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_id, d.dept_name, count(DISTINCT e.emp_id) AS employees
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

UNASSIGNED_EMPLOYEES_SQL = """
SELECT DISTINCT e.emp_id, e.dept_id, e.name,
       CASE WHEN e.dept_id IS NULL THEN 'no_department' ELSE 'unknown_department' END AS reason
FROM employees e
WHERE e.dept_id IS NULL OR e.dept_id NOT IN (SELECT dept_id FROM departments)
"""
