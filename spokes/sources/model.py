"""Snapshot of the report tables (the report model's import).

The report reads five tables as column subsets: no password or GUID
columns, no photos, no free-text comments.  Integer columns are widened
to ``bigint`` and values that fail their type become NULL (``try_cast``),
so one bad value never fails a refresh.  Money stays ``decimal(19,4)`` and
times ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.sources.schemas import SALES_TABLES

# model table -> (source table, columns left out of the snapshot)
MODEL_TABLES = {
    "Customer": ("customer_accounts", ("NameStyle", "Title", "Suffix", "PasswordHash", "PasswordSalt", "rowguid")),
    "Product": ("products", ("DiscontinuedDate", "ThumbNailPhoto", "ThumbnailPhotoFileName", "rowguid")),
    "ProductCategory": ("product_categories", ("rowguid",)),
    "SalesOrderHeader": ("order_headers", ("RevisionNumber", "CreditCardApprovalCode", "Comment", "rowguid")),
    "SalesOrderDetail": ("order_lines", ("rowguid",)),
}


def _model_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(19, 4)
    return dtype


def snapshot_table(df: DataFrame, model_table: str) -> DataFrame:
    source, left_out = MODEL_TABLES[model_table]
    spec = SALES_TABLES[source]
    return df.select(
        *[
            F.col(c).try_cast(_model_type(spec.schema[c].dataType)).alias(c)
            for c in spec.column_names
            if c not in left_out
        ]
    )
