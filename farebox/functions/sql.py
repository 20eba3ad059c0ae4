"""SQL functions registered in the session, for jobs written in Spark SQL.

They are SQL-bodied functions, so Spark inlines them into the plan like
any built-in expression (no Python runs per row).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PAYMENT_DESCRIPTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(payment_type BIGINT)
RETURNS STRING
RETURN CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
  WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
  WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``payment_type_description(code)`` for this session."""
    spark.sql(PAYMENT_DESCRIPTION_SQL)
