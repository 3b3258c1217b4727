"""The set-based feed jobs agree with applying the requests one at a time.

The yardstick here is a plain Python loop over the requests in RequestID
order, holding the table in a dict: the way a database applies them.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from helpers import data_root
from spokes.jobs import entities as entity_jobs
from spokes.sources.schemas import CUSTOMER_ACCOUNTS, ORDER_HEADERS

FOLDERS = ["odd", "sf0.01"]


def _read(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def _current(df, key):
    return df.sort_values("ModifiedDate").groupby(key, as_index=False).tail(1)


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _requests(folder, entity):
    r = _read(folder, "entity_requests").drop_duplicates("RequestID")
    r = r[r.Entity == entity].sort_values("RequestID")
    return [{k: _clean(v) for k, v in row.items()} for row in r.to_dict("records")]


def _body(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return str(v)


def sequential_customers(folder):
    start = _current(_read(folder, "customer_accounts"), "CustomerID")
    table = {int(r["CustomerID"]): {k: _clean(v) for k, v in r.items()} for r in start.to_dict("records")}
    headers = _current(_read(folder, "order_headers"), "SalesOrderID")
    blocked = set(headers.CustomerID.dropna().astype(int)) | set(_read(folder, "account_addresses").CustomerID.astype(int))
    allowed = [c for c in CUSTOMER_ACCOUNTS.column_names if c not in ("CustomerID", "rowguid")]
    high = max(table)
    for r in _requests(folder, "Customers"):
        action, key, body = r["Action"], r["KeyValue"], _body(r["Body"])
        if action not in ("create", "update", "delete"):
            continue
        if action in ("create", "update") and body is None:
            continue
        if body is not None and any(k not in allowed for k in body):
            continue
        if action in ("update", "delete") and key is None:
            continue
        if action != "delete":
            if any(v is not None and not isinstance(v, bool if k == "NameStyle" else str) for k, v in body.items()):
                continue
            if any(k in body and body[k] is None for k in ("PasswordHash", "PasswordSalt", "ModifiedDate")):
                continue
            time = body.get("ModifiedDate")
            body["ModifiedDate"] = dt.datetime.fromisoformat(time) if time else r["ReceivedAt"]
        if action == "create":
            if "PasswordHash" not in body or "PasswordSalt" not in body:
                continue
            high += 1
            row = dict.fromkeys(CUSTOMER_ACCOUNTS.column_names)
            row.update(body)
            row["CustomerID"] = high
            if "NameStyle" not in body:
                row["NameStyle"] = False
            table[high] = row
        elif action == "update":
            if int(key) not in table:
                continue
            table[int(key)].update(body)
        else:
            if int(key) not in table or int(key) in blocked:
                continue
            del table[int(key)]
    return table


def _compare(spark_rows, expected, columns):
    got = {r["CustomerID"] if "CustomerID" in columns[:1] else r[columns[0]]: tuple(r[c] for c in columns) for r in spark_rows}
    want = {k: tuple(v[c] for c in columns) for k, v in expected.items()}
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]][:5]
    assert not diffs, diffs


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_requests_match_sequential(spark, folder):
    expected = sequential_customers(folder)
    result = entity_jobs.apply_customer_requests(spark, os.path.join(data_root(), folder))
    columns = [c for c in CUSTOMER_ACCOUNTS.column_names if c != "rowguid"]
    _compare([r.asDict() for r in result.collect()], expected, columns)


def _money(v):
    return Decimal(str(v)).quantize(Decimal("0.0001"))


def _cents(v):
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).quantize(Decimal("0.0001"))


def sequential_orders(folder):
    start = _current(_read(folder, "order_headers"), "SalesOrderID")
    table = {int(r["SalesOrderID"]): {k: _clean(v) for k, v in r.items()} for r in start.to_dict("records")}
    customers = set(_read(folder, "customer_accounts").CustomerID.astype(int))
    allowed = [c for c in ORDER_HEADERS.column_names if c not in ("SalesOrderID", "rowguid")]
    typed = {"SubTotal": _money, "TaxAmt": _money, "Freight": _money}
    high = max(table)

    def value(k, v):
        if v is None:
            return None
        if k in typed:
            return typed[k](v)
        if k in ("Status", "RevisionNumber", "CustomerID", "ShipToAddressID", "BillToAddressID"):
            return int(v)
        return _as_text(v)

    for r in _requests(folder, "SalesOrderHeader"):
        action, key, body = r["Action"], r["KeyValue"], _body(r["Body"])
        if action not in ("create", "update", "delete"):
            continue
        if action in ("create", "update") and body is None:
            continue
        if body is not None and any(k not in allowed for k in body):
            continue
        if action in ("update", "delete") and key is None:
            continue
        if action == "create" or (action == "update" and "CustomerID" in body):
            cid = body.get("CustomerID")
            if cid is None or int(cid) not in customers:
                continue
        if action == "create":
            high += 1
            row = dict.fromkeys(ORDER_HEADERS.column_names)
            row.update({k: value(k, v) for k, v in body.items() if k != "ModifiedDate"})
            sub = row["SubTotal"]
            row.update(
                SalesOrderID=high, OrderDate=r["ReceivedAt"], DueDate=r["ReceivedAt"] + dt.timedelta(days=14),
                TaxAmt=None if sub is None else _cents(sub * Decimal("0.08")),
                Freight=None if sub is None else _cents(sub * Decimal("0.02")),
                RevisionNumber=0, Status=1, OnlineOrderFlag=True,
            )
            table[high] = row
        elif action == "update":
            if int(key) not in table:
                continue
            for k, v in body.items():
                if k != "ModifiedDate":
                    table[int(key)][k] = value(k, v)
        else:
            table.pop(int(key), None)
    return table


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_requests_match_sequential(spark, folder):
    expected = sequential_orders(folder)
    result = entity_jobs.apply_order_requests(spark, os.path.join(data_root(), folder))
    columns = [c for c in ORDER_HEADERS.column_names if c not in ("rowguid", "ModifiedDate")]
    got = {r["SalesOrderID"]: tuple(r[c] for c in columns) for r in (x.asDict() for x in result.collect())}
    want = {k: tuple(v[c] for c in columns) for k, v in expected.items()}
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]][:3]
    assert not diffs, diffs


def sequential_lines(folder):
    lines = _read(folder, "order_lines").drop_duplicates("SalesOrderDetailID")
    table = {int(r["SalesOrderDetailID"]): {k: _clean(v) for k, v in r.items()} for r in lines.to_dict("records")}
    orders = set(_current(_read(folder, "order_headers"), "SalesOrderID").SalesOrderID.astype(int))
    products = set(_read(folder, "products").ProductID.astype(int))
    from spokes.sources.schemas import ORDER_LINES

    allowed = [c for c in ORDER_LINES.column_names if c not in ("SalesOrderDetailID", "rowguid")]
    high = max(table)

    def value(k, v):
        if v is None:
            return None
        if k in ("UnitPrice", "UnitPriceDiscount"):
            return _money(v)
        if k in ("OrderQty", "SalesOrderID", "ProductID"):
            return int(v)
        return _as_text(v)

    for r in _requests(folder, "SalesOrderDetail"):
        action, key, body = r["Action"], r["KeyValue"], _body(r["Body"])
        if action not in ("create", "update", "delete"):
            continue
        if action in ("create", "update") and body is None:
            continue
        if body is not None and any(k not in allowed for k in body):
            continue
        if action in ("update", "delete") and key is None:
            continue
        if body is not None and "SalesOrderID" in body and (body["SalesOrderID"] is None or int(body["SalesOrderID"]) not in orders):
            continue
        if body is not None and "ProductID" in body and (body["ProductID"] is None or int(body["ProductID"]) not in products):
            continue
        if action == "create":
            if any(body.get(c) is None for c in ("SalesOrderID", "ProductID", "OrderQty", "UnitPrice")):
                continue
            high += 1
            row = dict.fromkeys(ORDER_LINES.column_names)
            row.update({k: value(k, v) for k, v in body.items() if k != "ModifiedDate"})
            row["SalesOrderDetailID"] = high
            if "UnitPriceDiscount" not in body:
                row["UnitPriceDiscount"] = Decimal("0.0000")
            table[high] = row
        elif action == "update":
            if int(key) not in table:
                continue
            for k, v in body.items():
                if k != "ModifiedDate":
                    table[int(key)][k] = value(k, v)
        else:
            table.pop(int(key), None)
    return table


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_requests_match_sequential(spark, folder):
    from spokes.sources.schemas import ORDER_LINES

    expected = sequential_lines(folder)
    result = entity_jobs.apply_line_requests(spark, os.path.join(data_root(), folder))
    columns = [c for c in ORDER_LINES.column_names if c not in ("rowguid", "ModifiedDate")]
    got = {r["SalesOrderDetailID"]: tuple(r[c] for c in columns) for r in (x.asDict() for x in result.collect())}
    want = {k: tuple(v[c] for c in columns) for k, v in expected.items()}
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]][:3]
    assert not diffs, diffs


def sequential_product_updates(folder):
    from spokes.sources.schemas import PRODUCTS

    products = _read(folder, "products")
    table = {int(r["ProductID"]): {k: _clean(v) for k, v in r.items()} for r in products.to_dict("records")}
    allowed = [c for c in PRODUCTS.column_names if c not in ("ProductID", "rowguid")]
    for r in _requests(folder, "Product"):
        if r["Action"] != "update" or r["KeyValue"] is None or int(r["KeyValue"]) not in table:
            continue
        body = _body(r["Body"])
        if body is None or any(k not in allowed for k in body):
            continue
        for k, v in body.items():
            if k in ("ListPrice", "StandardCost"):
                table[int(r["KeyValue"])][k] = None if v is None else _money(v)
            elif k not in ("ModifiedDate", "SellStartDate", "SellEndDate", "DiscontinuedDate", "Weight"):
                table[int(r["KeyValue"])][k] = _as_text(v) if not isinstance(v, int) else v
    return table


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_updates_match_sequential(spark, folder):
    expected = sequential_product_updates(folder)
    result = entity_jobs.apply_product_updates(spark, os.path.join(data_root(), folder))
    columns = ["ProductID", "Name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size", "ProductCategoryID", "ProductModelID"]
    got = {r["ProductID"]: tuple(r[c] for c in columns) for r in (x.asDict() for x in result.collect())}
    want = {k: tuple(v[c] for c in columns) for k, v in expected.items()}
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]][:3]
    assert not diffs, diffs
