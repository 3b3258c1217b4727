"""Requests for products, the catalog and address links agree with applying them one at a time.

The yardstick is a loop over the requests with the tables in dicts.  It runs
over the given feeds and over a made-up feed full of requests that depend on
each other: names given up and taken again, links created twice, rows deleted
while something still refers to them.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pandas as pd
import pytest

from helpers import data_root
from spokes.jobs import entities as jobs
from spokes.sources.committed import TableFolder
from spokes.sources.schemas import ALL_TABLES, SALES_TABLES

FOLDERS = ["odd"]
IDS = {"ProductCategory": "product_categories", "ProductModel": "product_models", "ProductDescription": "product_descriptions", "Product": "products"}
LINKS = {"ProductModelProductDescription": "model_descriptions", "CustomerAddress": "account_addresses"}
RULES = [
    ({"ListPrice"}, lambda r: r["ListPrice"] is None or r["ListPrice"] >= 0),
    ({"StandardCost"}, lambda r: r["StandardCost"] is None or r["StandardCost"] >= 0),
    ({"Weight"}, lambda r: r["Weight"] is None or r["Weight"] > 0),
    ({"SellStartDate", "SellEndDate"}, lambda r: None in (r["SellStartDate"], r["SellEndDate"]) or r["SellEndDate"] >= r["SellStartDate"]),
]


def fold(value):
    return None if value is None else value.rstrip(" ").lower()


def plain(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and pd.isna(value)):
        return None
    return value.to_pydatetime() if isinstance(value, pd.Timestamp) else value


def frame(folder, name):
    schema = ALL_TABLES[name].schema
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object)
    whole = [f.name for f in schema if f.dataType.typeName() in ("long", "short")]
    rows = [{k: plain(v) for k, v in row.items()} for row in df.to_dict("records")]
    return [{k: int(v) if k in whole and v is not None else v for k, v in row.items()} for row in rows]


def distinct_requests(folder, name):
    return sorted({r["RequestID"]: r for r in frame(folder, name)}.values(), key=lambda r: r["RequestID"])


def body_of(text):
    try:
        value = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def typed(value, kind):
    """The value as its column holds it; raises ValueError if it's of another type."""
    if value is None:
        return None
    if kind == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    wanted = {"string": str, "boolean": bool, "long": int}.get(kind, (int, Decimal))
    if not isinstance(value, wanted) or (kind != "boolean" and isinstance(value, bool)):
        raise ValueError(value)
    return Decimal(value) if kind == "decimal" else value


class Database:
    """Tables with keys, unique names and references, changed one request at a time."""

    def __init__(self, folder, changed):
        self.tables = {}
        for name, spec in SALES_TABLES.items():
            if name in ("order_headers",):
                continue
            self.tables[name] = {self.key(name, r) if name != "order_lines" else k: r for k, r in enumerate(sorted(frame(folder, name), key=lambda r: (r["ModifiedDate"], r["rowguid"])))}
        links = {}
        for r in sorted(frame(folder, "account_addresses"), key=lambda r: r["rowguid"], reverse=True):
            if self.key("account_addresses", r) not in links or r["ModifiedDate"] >= links[self.key("account_addresses", r)]["ModifiedDate"]:
                links[self.key("account_addresses", r)] = r
        self.tables["account_addresses"] = links
        self.last = {name: max((k for k in self.tables[name]), default=0) for name in IDS.values()}
        self.changed = changed

    def key(self, name, row):
        parts = SALES_TABLES[name].primary_key
        if any(row.get(p) is None for p in parts):
            return None
        return row[parts[0]] if len(parts) == 1 else tuple(fold(row[p]) if p == "Culture" else row[p] for p in parts)

    def refers(self, name, key):
        for other, spec in SALES_TABLES.items():
            for fk in spec.foreign_keys:
                if fk.parent == name and other in self.tables and any(r[fk.column] == key for k, r in self.tables[other].items() if (other, k) != (name, key)):
                    return True
        return False

    def apply(self, request):
        """Whether the request was accepted, and a new row's id."""
        name = {**IDS, **LINKS}[request["Entity"]]
        spec, table, action, body = SALES_TABLES[name], self.tables[name], request["Action"], body_of(request["Body"])
        linked = name in LINKS.values()
        key = self.key(name, request) if linked or request.get("KeyValue") is None else request["KeyValue"]
        if action not in ("create", "update", "delete") or (action != "create" and key not in table):
            return False, None
        strict = name == "products"
        if action == "delete" and not (strict and body is not None):
            if not linked and self.refers(name, key):
                return False, None
            del table[key]
            return True, None
        allowed = {c for c in spec.column_names if c != "rowguid" and (linked or c not in spec.primary_key)}
        if linked and action == "update":
            allowed -= set(spec.primary_key)
        if body is None or not set(body) <= allowed:
            return False, None
        try:
            values = {c: typed(v, spec.schema[c].dataType.typeName()) for c, v in body.items()}
        except ValueError:
            return False, None
        if action == "delete":
            if self.refers(name, key):
                return False, None
            del table[key]
            return True, None
        row = {**(dict.fromkeys(spec.column_names) if action == "create" else table[key]), "ModifiedDate": request["ReceivedAt"], **values}
        named = set(spec.column_names) - {"rowguid"} if action == "create" else set(values)
        generated = set() if linked else set(spec.primary_key)
        if any(row[c] is None for c in spec.required if c in named - generated):
            return False, None
        if action == "create":
            key = self.key(name, row) if linked else self.last[name] + 1
            if key in table:
                return False, None
        for c in spec.unique:
            if c != "rowguid" and c in named and any(fold(r[c]) == fold(row[c]) for k, r in table.items() if k != key):
                return False, None
        for fk in spec.foreign_keys:
            if fk.column in named and row[fk.column] is not None and row[fk.column] not in self.tables[fk.parent]:
                return False, None
        if name == "products" and not all(holds(row) for columns, holds in RULES if columns & named):
            return False, None
        if not linked:
            self.last[name] = max(self.last[name], key)
            row[spec.primary_key[0]] = key
        if action == "create":
            row["rowguid"] = "new"
        table[key] = row
        return True, None if linked or action != "create" else key


def replay(folder, entities, feeds=("entity_requests", "keyed_requests")):
    database, outcomes = Database(folder, entities), {}
    for feed in feeds:
        for r in distinct_requests(folder, feed):
            if r["Entity"] in entities:
                outcomes[feed, r["RequestID"]] = database.apply(r)
    return database, outcomes


def contents(rows, known):
    """Rows as comparable text, with ids generated for new ones left out."""
    even = lambda v: v.normalize() if isinstance(v, Decimal) else v
    return sorted(str(sorted({c: even(v) for c, v in {**r, "rowguid": r["rowguid"] if r["rowguid"] in known else "new"}.items()}.items())) for r in rows)


def assert_table(df, folder, database, name):
    known = {r["rowguid"] for r in frame(folder, name)}
    found = [{k: v if not isinstance(v, bytearray) else bytes(v) for k, v in r.asDict().items()} for r in df.collect()]
    new = [r["rowguid"] for r in found if r["rowguid"] not in known]
    assert len(new) == len(set(new)) and None not in new
    found, expected = contents(found, known), contents(database.tables[name].values(), known)
    assert ([r for r in found if r not in expected], [r for r in expected if r not in found]) == ([], [])
    assert len(found) == len(expected)


def check_all(spark, folder, scratch):
    products, _ = replay(folder, ["Product"], ["entity_requests"])
    assert_table(jobs.apply_product_requests(spark, folder), folder, products, "products")

    links, _ = replay(folder, ["CustomerAddress"])
    assert_table(jobs.apply_address_link_requests(spark, folder), folder, links, "account_addresses")

    catalog, outcomes = replay(folder, [e for e in [*IDS, *LINKS] if e not in ("Product", "CustomerAddress")])
    found = {(r.Feed, r.RequestID): (r.Applied, r.NewID) for r in jobs.apply_catalog_requests(spark, folder, str(scratch)).collect()}
    assert {k: (v, outcomes.get(k)) for k, v in found.items() if v != outcomes.get(k)} == {}
    assert found.keys() == outcomes.keys()
    for name in ("product_categories", "product_models", "product_descriptions", "model_descriptions"):
        assert_table(TableFolder(spark, str(scratch)).read(name), folder, catalog, name)


@pytest.mark.parametrize("name", FOLDERS)
def test_given_feeds(spark, tmp_path, name):
    check_all(spark, os.path.join(data_root(), name), tmp_path)


def contending_requests(rng, n):
    """Made-up requests over few rows and names, so that most of them depend on earlier ones."""
    names = ["Alpha", "alpha ", "Beta", "Gamma", None]
    out = []
    for k in range(n):
        entity, action = rng.choice([*IDS, *LINKS]), rng.choice(["create", "create", "update", "delete"])
        key = rng.randint(1, 7)
        body = {"Name": rng.choice(names)}
        if entity == "ProductCategory" and rng.random() < 0.6:
            body["ParentProductCategoryID"] = rng.randint(1, 7)
        if entity == "ProductDescription":
            body = {"Description": rng.choice(["Text", None, 5])}
        if entity == "Product":
            body |= {"ProductNumber": f"N{rng.randint(1, 4)}", "StandardCost": 1, "ListPrice": rng.choice([2.5, 3, -1, "3"]), "SellStartDate": "2026-01-02T00:00:00", "ProductCategoryID": rng.choice([None, 1, 2])}
            if action == "update":
                body = dict(rng.sample(sorted(body.items()), 2)) | rng.choice([{}, {"SellEndDate": "2026-01-01T00:00:00"}, {"SellEndDate": "2026-02-01T00:00:00"}])
        link = {"ProductModelID": rng.randint(1, 3), "ProductDescriptionID": rng.randint(1, 3), "Culture": rng.choice(["en", "EN    "])}
        if entity == "CustomerAddress":
            link = {"CustomerID": rng.randint(1, 2), "AddressID": rng.randint(1, 2)}
        keys = {}
        if entity in LINKS:
            body = link if action == "create" else {"ModifiedDate": "2026-08-01T00:00:00"}
            keys = {} if action == "create" else link
        elif action != "create":
            keys = {"KeyValue": key}
        text = rng.choice(["[1]", '{"a": 1}]']) if rng.random() < 0.03 else json.dumps(body)
        out.append({"RequestID": k + 1, "Entity": entity, "Action": action, "Body": None if action == "delete" else text, **keys})
    return out


@pytest.mark.parametrize("seed", [1])
def test_requests_that_depend_on_each_other(spark, tmp_path, seed):
    rng, day = random.Random(seed), dt.datetime(2026, 7, 1)
    stamp = {"rowguid": "g", "ModifiedDate": day, "SentAt": day, "ReceivedAt": day}
    tables = {name: [] for name in SALES_TABLES}
    tables["product_categories"] = [{"ProductCategoryID": 1, "Name": "Alpha"}, {"ProductCategoryID": 2, "Name": "Root", "ParentProductCategoryID": 2}]
    tables["product_models"] = [{"ProductModelID": 1, "Name": "Beta"}]
    tables["product_descriptions"] = [{"ProductDescriptionID": 1, "Description": "Text"}]
    tables["products"] = [{"ProductID": 1, "Name": "Alpha", "ProductNumber": "N1", "StandardCost": Decimal(1), "ListPrice": Decimal(1), "SellStartDate": day, "ProductCategoryID": 1}]
    tables["customer_accounts"] = [{"CustomerID": 1}]
    tables["postal_addresses"] = [{"AddressID": 1}, {"AddressID": 2}]
    tables["order_lines"] = [{"SalesOrderID": 1, "SalesOrderDetailID": 1, "ProductID": 2}]
    requests = contending_requests(rng, 150)
    tables["entity_requests"] = [r for r in requests if r["Entity"] in IDS]
    tables["keyed_requests"] = [r for r in requests if r["Entity"] in LINKS]
    for name, rows in tables.items():
        schema = ALL_TABLES[name].schema
        full = [[{**stamp, **r, "rowguid": f"{name} {k}"}.get(c) for c in schema.names] for k, r in enumerate(rows)]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    check_all(spark, str(tmp_path / "in"), tmp_path / "out")
