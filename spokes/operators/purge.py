"""Removes customers together with everything that only they lead to."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.text import row_key
from spokes.operators.clean_load import current_by_key
from spokes.sources.schemas import SALES_TABLES

TABLES = ("customer_accounts", "account_addresses", "postal_addresses", "order_headers", "order_lines")


def _used_addresses(links: DataFrame, orders: DataFrame) -> DataFrame:
    used = [links.select("AddressID"), *(orders.select(F.col(c).alias("AddressID")) for c in ("ShipToAddressID", "BillToAddressID"))]
    return used[0].union(used[1]).union(used[2]).where("AddressID IS NOT NULL").distinct()


def purge_customers(
    tables: Mapping[str, DataFrame], customer_ids: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the customers in ``customer_ids`` (``CustomerID``) from the five tables about them.

    Their orders, order lines and address links go with them, and so do the
    addresses that only these used.  Returns the remaining current rows of
    each table, and ``TableName`` and ``RowKey`` of every removed row.
    ``store`` keeps an intermediate result.
    """
    rows = {name: current_by_key(tables[name], SALES_TABLES[name]) for name in TABLES}
    customers = store(customer_ids.where("CustomerID IS NOT NULL").distinct())
    marks = {name: (customers, "CustomerID") for name in ("customer_accounts", "account_addresses", "order_headers")}
    rows["order_headers"], rows["account_addresses"] = store(rows["order_headers"]), store(rows["account_addresses"])
    orders, links = (rows[name].join(customers, "CustomerID", "left_semi") for name in ("order_headers", "account_addresses"))
    marks["order_lines"] = (store(orders.select("SalesOrderID")), "SalesOrderID")
    left = [rows[name].join(customers, "CustomerID", "left_anti") for name in ("account_addresses", "order_headers")]
    marks["postal_addresses"] = (store(_used_addresses(links, orders).join(_used_addresses(*left), "AddressID", "left_anti")), "AddressID")

    remaining, removed = {}, []
    for name in TABLES:
        gone, key = marks[name]
        remaining[name] = rows[name].join(gone, key, "left_anti").select(*rows[name].columns)
        removed.append(rows[name].join(gone, key, "left_semi").select(F.lit(name).alias("TableName"), row_key(SALES_TABLES[name].primary_key).alias("RowKey")))
    out = removed[0]
    for more in removed[1:]:
        out = out.union(more)
    return remaining, out


def _current_sql(name: str) -> str:
    key = ", ".join(SALES_TABLES[name].primary_key)
    return f"c_{name} AS (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ModifiedDate DESC NULLS LAST, rowguid) = 1)"


PURGE_CUSTOMERS_SQL = f"""
WITH {", ".join(map(_current_sql, TABLES))},
k AS (SELECT DISTINCT KeyValue AS id FROM entity_requests WHERE Entity = 'Customers' AND Action = 'delete' AND KeyValue IS NOT NULL),
used AS (SELECT CustomerID, AddressID FROM c_account_addresses
         UNION ALL SELECT CustomerID, ShipToAddressID FROM c_order_headers
         UNION ALL SELECT CustomerID, BillToAddressID FROM c_order_headers)
SELECT 'customer_accounts' AS TableName, CAST(CustomerID AS VARCHAR) AS RowKey FROM c_customer_accounts WHERE CustomerID IN (FROM k)
UNION ALL SELECT 'account_addresses', CustomerID || '|' || AddressID FROM c_account_addresses WHERE CustomerID IN (FROM k)
UNION ALL SELECT 'order_headers', CAST(SalesOrderID AS VARCHAR) FROM c_order_headers WHERE CustomerID IN (FROM k)
UNION ALL SELECT 'order_lines', SalesOrderID || '|' || SalesOrderDetailID FROM c_order_lines
          WHERE SalesOrderID IN (SELECT SalesOrderID FROM c_order_headers WHERE CustomerID IN (FROM k))
UNION ALL SELECT 'postal_addresses', CAST(AddressID AS VARCHAR) FROM c_postal_addresses
          WHERE AddressID IN (SELECT AddressID FROM used GROUP BY AddressID HAVING bool_and(CustomerID IN (FROM k)))
"""
