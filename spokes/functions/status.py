"""Readable order status, as the database's status-text function returns it."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Status codes and their display text; every other value is invalid.
STATUS_TEXT = {
    1: "In process",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
    6: "Cancelled",
}
INVALID_STATUS = "** Invalid **"


def order_status_text(status="Status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    out = None
    for code, text in STATUS_TEXT.items():
        out = F.when(s == code, F.lit(text)) if out is None else out.when(s == code, F.lit(text))
    return out.otherwise(F.lit(INVALID_STATUS))


def order_status_text_sql(arg: str = "status") -> str:
    cases = " ".join(f"WHEN {arg} = {code} THEN '{text}'" for code, text in STATUS_TEXT.items())
    return f"CASE {cases} ELSE '{INVALID_STATUS}' END"


def register_status_function(spark: SparkSession, name: str = "order_status_text") -> None:
    """Register the status text as a SQL function, inlined by the optimizer."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(status INT) RETURNS STRING RETURN {order_status_text_sql('status')}"
    )
