"""SQL access: the half-hour label as a SQL function, and stored star tables as named views.

The label is registered as a SQL function whose body is a native
expression, so queries written in SQL keep whole-stage code generation
instead of calling into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.contracts import STAR_TABLES
from tunelake.sources.tables import read_star

HALF_HOUR_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION half_hour(ts TIMESTAMP)
RETURNS STRING
RETURN concat(date_format(ts, 'HH'), CASE WHEN minute(ts) > 30 THEN ':30' ELSE ':00' END)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make `half_hour(ts)` callable from SQL in this session."""
    spark.sql(HALF_HOUR_FUNCTION)


def register_star_views(spark: SparkSession, star_root: str, prefix: str = "") -> list[str]:
    """Register each stored star table as a temporary view `<prefix><name>`; returns the view names."""
    names = []
    for contract in STAR_TABLES:
        name = f"{prefix}{contract.name}"
        read_star(spark, star_root, contract.name).createOrReplaceTempView(name)
        names.append(name)
    return names


def sql_over_views(spark: SparkSession, star_root: str, query: str, prefix: str = "") -> DataFrame:
    """Run ad-hoc Spark SQL over the stored star tables, with the SQL functions registered."""
    register_sql_functions(spark)
    register_star_views(spark, star_root, prefix)
    return spark.sql(query)
