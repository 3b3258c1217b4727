"""Splitting the tables into rows that a constrained database accepts, against repeated passes in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from helpers import data_root
from spokes.jobs import integrity as jobs
from spokes.sources.committed import TableFolder
from spokes.sources.schemas import SALES_TABLES

DAY = dt.datetime(2026, 1, 1)


def fold(value):
    return None if value is None else str(value).rstrip(" ").lower()


def plain(value):
    return None if value is pd.NaT or (isinstance(value, float) and pd.isna(value)) else value


def key_of(spec, row):
    return tuple(fold(row[c]) if c == "Culture" else row[c] for c in spec.primary_key)


def holds(rule, row):
    """Whether a rule such as ``ListPrice >= 0`` or ``DueDate >= OrderDate`` isn't false."""
    if rule.startswith("Status"):
        return 0 <= row["Status"] <= 8 if row["Status"] is not None else True
    left, sign, right = rule.split()
    right = row[right] if right in row else int(right)
    if row[left] is None or right is None:
        return True
    return row[left] > right if sign == ">" else row[left] >= right


def refused_rows(folder):
    current, refused = {}, {}
    for name, spec in SALES_TABLES.items():
        rows = [{c: plain(v) for c, v in r.items()} for r in pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object).to_dict("records")]
        rows.sort(key=lambda r: r["rowguid"], reverse=True)
        rows.sort(key=lambda r: r["ModifiedDate"])
        current[name] = {key_of(spec, r): r for r in rows}
        taken = set()
        for key, row in sorted(current[name].items()):
            alternate = {(c, fold(row[c])) for c in spec.unique}
            fine = not alternate & taken and all(row[c] is not None for c in spec.required)
            fine &= all(row[c] is None or len(row[c].encode("utf-16-le")) <= 2 * n for c, n in spec.lengths)
            fine &= all(row[c] is None or 0 <= row[c] <= 255 for c in spec.tiny) and all(holds(rule, row) for rule, _ in spec.checks)
            taken |= alternate
            if not fine:
                refused[name, key] = "own"
    while True:
        before = len(refused)
        for name, spec in SALES_TABLES.items():
            for key, row in current[name].items():
                parents = [(fk.parent, (row[fk.column],)) for fk in spec.foreign_keys if row[fk.column] is not None]
                if (name, key) not in refused and any(p[1] not in current[p[0]] or p in refused for p in parents):
                    refused[name, key] = "parent"
        if len(refused) == before:
            return current, refused


def check(spark, folder, out):
    current, refused = refused_rows(folder)
    expected = {(name, "|".join(str(v).upper() for v in key)): cause for (name, key), cause in refused.items()}
    found = jobs.constraint_clean_load(spark, folder, out).collect()
    assert {(r.TableName, r.RowKey.upper()): r.Cause for r in found} == expected
    assert len(found) == len(expected)
    for name in SALES_TABLES:
        bad = sum(1 for table, _ in refused if table == name)
        assert TableFolder(spark, out).read(name).count() == len(current[name]) - bad
        assert TableFolder(spark, out).read(f"{name}_refused").where("size(Constraints) > 0").count() == bad


def test_given_tables(spark, tmp_path):
    check(spark, os.path.join(data_root(), "odd"), str(tmp_path))


@pytest.fixture
def small_tables(spark, tmp_path):
    """Made-up tables with long chains of references, a circle and shared names."""
    category = lambda i, parent, name=None: {"ProductCategoryID": i, "ParentProductCategoryID": parent, "Name": name or f"c{i}"}
    product = {"ProductNumber": "n", "StandardCost": 1, "ListPrice": 1, "SellStartDate": DAY, "Name": "p"}
    rows = {
        # 1 <- 2 <- 3 <- 4 hang on a missing row, 5 and 6 on each other, 8 has the name of 7, 9 and 10 hang on 8
        "product_categories": [category(1, 99), category(2, 1), category(3, 2), category(4, 3), category(5, 6), category(6, 5), category(7, None, "Same"), category(8, None, "same "), category(9, 8), category(10, 9)],
        "products": [{**product, "ProductID": 1, "ProductCategoryID": 4}, {**product, "ProductID": 2, "ProductCategoryID": 5, "Name": "q", "ProductNumber": "m"}],
        "customer_accounts": [{"CustomerID": 1, "PasswordHash": None, "PasswordSalt": "s"}],
        "order_headers": [{"SalesOrderID": 1, "CustomerID": 1, "RevisionNumber": 1, "OrderDate": DAY, "DueDate": DAY, "Status": 1, "ShipMethod": "m", "SubTotal": 1, "TaxAmt": 1, "Freight": 1}],
        "order_lines": [{"SalesOrderID": 1, "SalesOrderDetailID": 1, "OrderQty": 1, "ProductID": 2, "UnitPrice": 1, "UnitPriceDiscount": 0}],
    }
    for name, spec in SALES_TABLES.items():
        decimals = {f.name for f in spec.schema if f.dataType.typeName() == "decimal"}
        full = [{"rowguid": f"{name}{k}", "ModifiedDate": DAY, **r} for k, r in enumerate(rows.get(name, []))]
        values = [[Decimal(r[c]) if c in decimals and r.get(c) is not None else r.get(c) for c in spec.column_names] for r in full]
        spark.createDataFrame(values, spec.schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_refusals_follow_references_to_their_end(spark, small_tables, tmp_path):
    check(spark, small_tables, str(tmp_path / "out"))
    kept = TableFolder(spark, str(tmp_path / "out")).read("product_categories")
    assert sorted(r.ProductCategoryID for r in kept.collect()) == [5, 6, 7]
