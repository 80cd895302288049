"""Queries that join and union the employees and departments tables.

The join key is skewed by very large departments. Employees are always on the side of a join that
AQE can split, and departments are broadcast only if Spark estimates the table is small enough.
Neither table has a unique column, so sorts use each row's index in its file as a tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlake.operators.joins import skew_safe_right_join, anti_join
from fleetlake.operators.ordering import ASCENDING, sort_rows
from fleetlake.sources.tables import read_table

ROW_POSITION_COLUMNS = ("employee_row", "department_row")
STAFF_COLUMNS = "emp_id, emp_name, e.dept_id AS emp_dept_id, d.dept_id, department"


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join employees to their departments."""
    employees, departments = _read_join_inputs(spark, data_dir)
    joined = employees.join(departments, col("emp_dept_id") == col("dept_id"))
    return joined.drop(*ROW_POSITION_COLUMNS)


MATCHED_EMPLOYEES_SQL = f"""
SELECT {STAFF_COLUMNS} FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join employees to departments, sorted by employee ID."""
    employees, departments = _read_join_inputs(spark, data_dir)
    joined = employees.join(departments, col("emp_dept_id") == col("dept_id"), "left")
    return _sort_by_employee_id(joined)


ALL_EMPLOYEES_SQL = f"""
SELECT {STAFF_COLUMNS} FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
ORDER BY emp_id NULLS FIRST
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join employees to departments, sorted by employee ID with empty departments first."""
    employees, departments = _read_join_inputs(spark, data_dir)
    return _sort_by_employee_id(
        skew_safe_right_join(employees, "emp_dept_id", departments, "dept_id")
    )


ALL_DEPARTMENTS_SQL = f"""
SELECT {STAFF_COLUMNS} FROM employees e RIGHT JOIN departments d ON e.dept_id = d.dept_id
ORDER BY emp_id NULLS FIRST
"""


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no matching department, sorted by employee ID."""
    employees, departments = _read_join_inputs(spark, data_dir)
    unmatched = anti_join(employees, "emp_dept_id", departments, "dept_id")
    return _sort_by_employee_id(unmatched).withColumnRenamed("emp_dept_id", "dept_id")


UNMATCHED_EMPLOYEES_SQL = """
FROM employees ANTI JOIN departments USING (dept_id) ORDER BY emp_id NULLS FIRST
"""


def union_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union employees and departments by column position, which swaps department IDs and names."""
    employees, departments = _read_union_inputs(spark, data_dir)
    return employees.drop("dept_id").union(departments)


DIRECTORY_BY_POSITION_SQL = """
SELECT emp_id AS id, emp_name AS name FROM employees
UNION ALL SELECT department, dept_id FROM departments
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union employees and departments by column name, filling missing columns with nulls."""
    employees, departments = _read_union_inputs(spark, data_dir)
    return employees.unionByName(departments, allowMissingColumns=True)


DIRECTORY_BY_NAME_SQL = """
SELECT emp_id AS id, emp_name AS name, dept_id FROM employees
UNION ALL SELECT dept_id, department, NULL FROM departments
"""


def _read_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both tables with disjoint column names, each with one of ``ROW_POSITION_COLUMNS``."""
    employees, departments = (
        read_table(spark, data_dir, table).withColumn(
            position_col, col("_metadata.row_index")
        )
        for table, position_col in zip(
            ("employees", "departments"), ROW_POSITION_COLUMNS
        )
    )
    return employees.withColumnRenamed("dept_id", "emp_dept_id"), departments


def _sort_by_employee_id(staff: DataFrame) -> DataFrame:
    tiebreakers = [name for name in ROW_POSITION_COLUMNS if name in staff.columns]
    return sort_rows(staff, {"emp_id": ASCENDING}, split_ties_by=tiebreakers).drop(
        *tiebreakers
    )


def _read_union_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both tables with ``id`` and ``name`` columns, in reverse order for departments."""
    employees = read_table(spark, data_dir, "employees").toDF("id", "name", "dept_id")
    departments = read_table(spark, data_dir, "departments").toDF("id", "name")
    return employees, departments.select("name", "id")
