"""Queries over the staff list (``emp_id name emp_type salary``, one space apart).

Employment types are few, so every query here groups on a low-cardinality
key that can hold a large share of all rows. They therefore use hash
aggregates with map-side combining, never a sort of a whole type in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import field, is_int32, with_fields
from tallyframe.operators.aggregates import int_div, integer_avg_by_key, last_by_key
from tallyframe.operators.order import count_greater_within
from tallyframe.plans.parsing import EMPLOYEE_SEP, ok_rows, parse_employees_full
from tallyframe.plans.sql_parts import EMPLOYEE_PARSED, int_ok

PERMANENT = "permanent"


def _classified(employee_lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    return (
        with_fields(employee_lines, EMPLOYEE_SEP)
        .withColumn(
            "_reason", F.when(F.col("_n") < 4, "too_few_fields").when(~is_int32(field(f, 4)), "bad_salary")
        )
    )


def salary_rows(employee_lines: DataFrame) -> DataFrame:
    """Lines with at least four fields and an integer salary; repeats all count."""
    f = F.col("_f")
    return _classified(employee_lines).where(F.col("_reason").isNull()).select(
        "line_id", field(f, 1).alias("emp_id"), field(f, 3).alias("emp_type"), field(f, 4).cast("int").alias("salary")
    )


def salary_rejects(employee_lines: DataFrame) -> DataFrame:
    """Staff lines with fewer than four fields or a salary that is not an integer."""
    c = _classified(employee_lines).where(F.col("_reason").isNotNull())
    return c.select("line_id", "src_file", "line", F.col("_reason").alias("reason"))


def average_salary(employee_lines: DataFrame) -> DataFrame:
    """Truncated mean salary per type, routed to bucket 1 for exactly 'permanent', else 0."""
    avg = integer_avg_by_key(salary_rows(employee_lines), "emp_type", "salary", "avg_salary")
    bucket = F.when(F.col("emp_type") == PERMANENT, 1).otherwise(0)
    return avg.select(bucket.alias("bucket"), "emp_type", "avg_salary")


def current_staff(employee_lines: DataFrame) -> DataFrame:
    """OK staff lines, one per emp_id: the one with the largest line_id."""
    ok = ok_rows(parse_employees_full(employee_lines))
    return last_by_key(ok, "emp_id", "line_id", ["name", "emp_type", "salary"])


def employee_type_stats(employee_lines: DataFrame) -> DataFrame:
    """Per type over current staff: headcount, lowest, highest and truncated mean salary."""
    cur = current_staff(employee_lines)
    agg = cur.groupBy("emp_type").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum(F.col("salary").cast("bigint")).alias("_sum"),
    )
    return agg.select(
        "emp_type", "n_employees", "min_salary", "max_salary", int_div(F.col("_sum"), F.col("n_employees")).cast("int").alias("avg_salary")
    )


def salary_rank_within_type(employee_lines: DataFrame) -> DataFrame:
    """1 + the number of same-type employees with a strictly higher salary.

    Employees are first counted per distinct (type, salary); the number of
    higher-paid colleagues is a prefix count over those values, computed
    across range partitions so that a large type is spread over many tasks.
    """
    cur = current_staff(employee_lines)
    per_value = cur.groupBy("emp_type", "salary").agg(F.count(F.lit(1)).alias("_cnt"))
    ranks = count_greater_within(per_value, "emp_type", "salary", "_cnt", "_higher").select(
        "emp_type", "salary", (F.col("_higher") + 1).cast("int").alias("salary_rank")
    )
    return cur.join(ranks, ["emp_type", "salary"]).select("emp_id", "emp_type", "salary", "salary_rank")


def approx_salary_median_by_type(employee_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median salary per type over current staff (rank error ``1/accuracy``)."""
    cur = current_staff(employee_lines)
    return cur.groupBy("emp_type").agg(F.percentile_approx("salary", 0.5, accuracy).alias("median_salary"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

AVERAGE_SALARY_SQL = f"""
WITH emp_s AS (SELECT regexp_replace(line, '\\r$', '') AS t FROM employee_lines),
emp_f AS (SELECT string_split(t, ' ') AS f FROM emp_s),
valid AS (SELECT f[3] AS emp_type, CAST(f[4] AS BIGINT) AS salary FROM emp_f WHERE len(f) >= 4 AND {int_ok('f[4]')})
SELECT CASE WHEN emp_type = 'permanent' THEN 1 ELSE 0 END AS bucket, emp_type,
  CAST(CASE WHEN sum(salary) >= 0 THEN sum(salary) // count(*) ELSE -((-sum(salary)) // count(*)) END AS INTEGER)
    AS avg_salary
FROM valid GROUP BY emp_type
"""

_CURRENT_STAFF = f"""{EMPLOYEE_PARSED},
staff AS (
  SELECT emp_id, emp_type, salary FROM emp_p WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY line_id DESC) = 1
)"""

EMPLOYEE_TYPE_STATS_SQL = f"""
WITH {_CURRENT_STAFF}
SELECT emp_type, count(*) AS n_employees, min(salary) AS min_salary, max(salary) AS max_salary,
  CAST(CASE WHEN sum(salary) >= 0 THEN sum(salary) // count(*) ELSE -((-sum(salary)) // count(*)) END AS INTEGER)
    AS avg_salary
FROM staff GROUP BY emp_type
"""

SALARY_RANK_WITHIN_TYPE_SQL = f"""
WITH {_CURRENT_STAFF}
SELECT emp_id, emp_type, salary, CAST(rank() OVER (PARTITION BY emp_type ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM staff
"""
