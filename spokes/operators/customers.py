"""Customer lookups: by id, by e-mail as the database compares text, the exposed entity and the address book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import body as B
from spokes.functions.text import ci_key
from spokes.operators.entities import requests_for

CURRENT_CUSTOMERS_SQL = (
    "(SELECT * FROM customer_accounts "
    "QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC) = 1)"
)


def customer_information(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Names of the customers whose ids are in ``ids`` (column CustomerID); unknown ids give no row.

    This is the set form of the customer-information table function: a
    semi-join instead of one lookup per id.
    """
    return customers.join(ids.select("CustomerID").distinct(), "CustomerID", "left_semi").select(
        "CustomerID", "FirstName", "LastName"
    )


def register_customer_information_function(
    customers: DataFrame, view: str = "current_customers", name: str = "customer_information"
) -> None:
    """Register the lookup as a SQL table function over a view of ``customers``.

    ``SELECT * FROM customer_information(42)`` returns zero or one row, and
    the function can be applied per row with ``LATERAL``.  Spark inlines
    the function body, so the lookup is a filter the scan can push down.
    """
    spark = customers.sparkSession
    customers.createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) "
        "RETURNS TABLE (CustomerID BIGINT, FirstName STRING, LastName STRING) "
        f"RETURN SELECT CustomerID, FirstName, LastName FROM {view} WHERE CustomerID = id"
    )


def customer_ids_in_requests(requests: DataFrame) -> DataFrame:
    return (
        requests_for(requests, "Customers")
        .where(F.col("KeyValue").isNotNull())
        .select(F.col("KeyValue").alias("CustomerID"))
    )


CUSTOMER_INFORMATION_SQL = f"""
SELECT CustomerID, FirstName, LastName FROM {CURRENT_CUSTOMERS_SQL} c
WHERE CustomerID IN (SELECT KeyValue FROM entity_requests WHERE Entity = 'Customers' AND KeyValue IS NOT NULL)
"""


def customer_email_lookup(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """(RequestID, CustomerID) for sign-ups whose e-mail matches an existing customer's.

    E-mails match ignoring case and trailing blanks.  Both sides are keyed
    on that comparison key and equi-joined, so the lookup is a hash or
    sort-merge join rather than a comparison of every pair.
    """
    v = F.col("_v")
    signups = (
        requests_for(requests, "Customers", "create")
        .select("RequestID", B.parsed("Body").alias("_v"), B.is_object("Body").alias("_obj"))
        .where(F.col("_obj") & (B.kind(v, "EmailAddress") == "STRING"))
        .select("RequestID", ci_key(F.try_variant_get(v, "$.EmailAddress", "string")).alias("_email"))
    )
    existing = customers.where(F.col("EmailAddress").isNotNull()).select(
        "CustomerID", ci_key("EmailAddress").alias("_email")
    )
    return signups.join(existing, "_email").select("RequestID", "CustomerID").distinct()


CUSTOMER_EMAIL_LOOKUP_SQL = f"""
WITH s AS (SELECT DISTINCT RequestID, Body->>'EmailAddress' AS email FROM entity_requests
           WHERE Entity = 'Customers' AND Action = 'create' AND json_valid(Body) AND json_type(Body) = 'OBJECT'
             AND json_type(Body, '$.EmailAddress') = 'VARCHAR')
SELECT DISTINCT s.RequestID, c.CustomerID FROM s JOIN {CURRENT_CUSTOMERS_SQL} c
  ON lower(rtrim(c.EmailAddress)) = lower(rtrim(s.email))
"""


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """E-mail groups (case and trailing blanks ignored) held by two or more customers."""
    return (
        customers.where(F.col("EmailAddress").isNotNull())
        .groupBy(ci_key("EmailAddress").alias("_k"))
        .agg(
            F.min("EmailAddress").alias("Email"),
            F.countDistinct("CustomerID").alias("Customers"),
            F.min("CustomerID").alias("FirstCustomerID"),
        )
        .where("Customers > 1")
        .select("Email", "Customers", "FirstCustomerID")
    )


DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
SELECT min(EmailAddress) AS Email, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       min(CustomerID) AS FirstCustomerID
FROM {CURRENT_CUSTOMERS_SQL} c WHERE EmailAddress IS NOT NULL
GROUP BY lower(rtrim(EmailAddress)) HAVING count(DISTINCT CustomerID) > 1
"""

# password columns are never exposed unless asked for by name
HIDDEN_COLUMNS = ("PasswordHash", "PasswordSalt")


def entity_read(table: DataFrame, key: str, columns=None, where=None, order_by=None, limit: int | None = None) -> DataFrame:
    """Read an exposed entity: optional filter, order, limit and column list.

    Without an explicit column list the password columns are left out.
    """
    df = table
    if where is not None:
        df = df.where(where)
    df = df.orderBy(*(order_by or [key]))
    if limit is not None:
        df = df.limit(limit)
    cols = columns or [c for c in table.columns if c not in HIDDEN_COLUMNS]
    return df.select(*cols)


ENTITY_READ_CUSTOMERS_SQL = f"""
SELECT CustomerID, NameStyle, Title, FirstName, MiddleName, LastName, Suffix, CompanyName, SalesPerson,
       EmailAddress, Phone, rowguid, ModifiedDate
FROM {CURRENT_CUSTOMERS_SQL} c ORDER BY CustomerID
"""


def _labelled(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``df`` with each value of ``column`` replaced by the smallest spelling of it in ``spellings``."""
    labels = spellings.select(column).distinct().groupBy(ci_key(column).alias("_key")).agg(F.min(column).alias("_label"))
    keyed = df.withColumn("_key", ci_key(column)).drop(column)
    return keyed.join(labels, "_key", "left").drop("_key").withColumnRenamed("_label", column)


def customer_address_book(customers: DataFrame, links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every current customer's addresses, one row per linked address that exists.

    A customer and an address can have been linked more than once; the
    latest link counts, then the one with the smallest rowguid.  Address
    types and countries that differ only in case and trailing blanks show
    their smallest spelling.
    """
    latest = Window.partitionBy("CustomerID", "AddressID").orderBy(F.desc("ModifiedDate"), "rowguid")
    links = (
        links.select("CustomerID", "AddressID", "AddressType", "ModifiedDate", "rowguid")
        .withColumn("_age", F.row_number().over(latest))
        .where("_age = 1")
        .select("CustomerID", "AddressID", "AddressType")
    )
    places = addresses.select("AddressID", "AddressLine1", "AddressLine2", "City", "StateProvince", "CountryRegion", "PostalCode").distinct()
    names = customers.select("CustomerID", "CompanyName", "FirstName", "LastName")
    return (
        _labelled(links, "AddressType", links)
        .join(names, "CustomerID")
        .join(_labelled(places, "CountryRegion", addresses), "AddressID")
        .select(*names.columns, "AddressType", *places.columns)
    )


CUSTOMER_ADDRESS_BOOK_SQL = """
WITH c AS (SELECT * FROM customer_accounts QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC) = 1),
l AS (SELECT * FROM account_addresses
      QUALIFY row_number() OVER (PARTITION BY CustomerID, AddressID ORDER BY ModifiedDate DESC, rowguid) = 1),
a AS (SELECT *, min(CountryRegion) OVER (PARTITION BY lower(rtrim(CountryRegion))) AS Country
      FROM (SELECT DISTINCT * FROM postal_addresses))
SELECT c.CustomerID, c.CompanyName, c.FirstName, c.LastName, t.AddressType, a.AddressID, a.AddressLine1, a.AddressLine2,
       a.City, a.StateProvince, a.Country AS CountryRegion, a.PostalCode
FROM (SELECT CustomerID, AddressID, min(AddressType) OVER (PARTITION BY lower(rtrim(AddressType))) AS AddressType FROM l) t
JOIN c ON c.CustomerID = t.CustomerID JOIN a ON a.AddressID = t.AddressID
"""
