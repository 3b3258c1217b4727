"""The address book on a few customers and addresses made up for the test."""

from __future__ import annotations

import datetime as dt

from spokes.operators.customers import customer_address_book


def test_address_book(spark):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    customers = spark.createDataFrame([(1, None, "Ana", "Ito"), (2, "Works", None, "Oz"), (3, "Gone", "No", "Links")], "CustomerID long, CompanyName string, FirstName string, LastName string")
    place = lambda key, country: (key, f"Road {key}", None, "Town", None, country, "1")
    columns = "AddressID long, AddressLine1 string, AddressLine2 string, City string, StateProvince string, CountryRegion string, PostalCode string"
    addresses = spark.createDataFrame([place(1, "canada "), place(1, "canada "), place(2, "Canada"), place(3, None), place(4, "CANADA")], columns)
    links = [
        (1, 1, "Shipping", old, "a"),
        (1, 1, "HOME", new, "c"),  # tied with the next, whose rowguid is smaller
        (1, 1, "home ", new, "b"),
        (1, 1, "home ", new, "b"),
        (1, 3, None, old, "d"),
        (2, 2, "Home", old, "e"),
        (2, 9, "Home", old, "f"),  # no such address
        (7, 2, "HOme", old, "g"),  # no such customer, but its spelling counts
    ]
    links = spark.createDataFrame(links, "CustomerID long, AddressID long, AddressType string, ModifiedDate timestamp_ntz, rowguid string")
    found = customer_address_book(customers, links, addresses)
    shown = {(r.CustomerID, r.AddressID): (r.FirstName, r.AddressType, r.AddressLine1, r.CountryRegion) for r in found.collect()}
    assert found.count() == 3
    assert shown == {(1, 1): ("Ana", "HOme", "Road 1", "CANADA"), (1, 3): ("Ana", None, "Road 3", None), (2, 2): (None, "HOme", "Road 2", "CANADA")}
