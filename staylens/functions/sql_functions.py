"""Month-list function callable by name from SQL.

``register_month_function`` defines a session SQL function (a SQL-bodied
temporary function, not a Python UDF) that returns the same labels as
:func:`staylens.functions.dates.month_labels` with invalid dates skipped, so
any table can be expanded by month from SQL text without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MONTH_FUNCTION_NAME = "stay_year_months"

_MONTH_FUNCTION_BODY = r"""
CASE
  WHEN start_text IS NULL OR end_text IS NULL
       OR start_text RLIKE '^\\p{javaWhitespace}*\\z'
       OR end_text RLIKE '^\\p{javaWhitespace}*\\z' THEN CAST(array() AS array<string>)
  WHEN NOT (start_text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z')
       OR NOT (end_text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z')
       OR try_cast(start_text AS DATE) IS NULL
       OR try_cast(end_text AS DATE) IS NULL THEN CAST(array() AS array<string>)
  WHEN trunc(try_cast(start_text AS DATE), 'MM') <= trunc(try_cast(end_text AS DATE), 'MM')
    THEN transform(
           sequence(trunc(try_cast(start_text AS DATE), 'MM'),
                    trunc(try_cast(end_text AS DATE), 'MM'),
                    INTERVAL 1 MONTH),
           m -> date_format(m, 'yyyy-MM'))
  ELSE CAST(array() AS array<string>)
END
"""


def register_month_function(spark: SparkSession, name: str = MONTH_FUNCTION_NAME) -> str:
    """Create or replace the temporary SQL function ``name(start_text, end_text)``.

    Spark does not accept a SQL function directly under ``explode``; call it in
    a subquery and explode outside it.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_text STRING, end_text STRING) "
        f"RETURNS ARRAY<STRING> RETURN {_MONTH_FUNCTION_BODY}"
    )
    return name
