"""Table specifications of the sales database.

Each :class:`TableSpec` carries the Spark schema the extracts are read with,
plus the constraints the operational database declares for the table:
required columns, text lengths, the primary key, alternate keys, foreign
keys and check rules.  The integrity jobs, the loaders and the change jobs
are all driven from these specs, so a constraint is written down once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
WEIGHT = T.DecimalType(8, 2)
TS = T.TimestampNTZType()
ID = T.LongType()
SMALL = T.ShortType()
STR = T.StringType()
BOOL = T.BooleanType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table of the sales schema: file name, columns and constraints."""

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # (rule name, SQL predicate); a row fails only when the predicate is false
    checks: tuple[tuple[str, str], ...] = ()
    # columns whose values are 0..255 in the source (TINYINT)
    tiny: tuple[str, ...] = ()
    entity: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]


def _c(name, dtype, required=False, max_length=None):
    return Column(name, dtype, required, max_length)


def _audit():
    return (_c("rowguid", STR, True), _c("ModifiedDate", TS, True))


CUSTOMER_ACCOUNTS = TableSpec(
    name="customer_accounts",
    entity="Customers",
    columns=(
        _c("CustomerID", ID, True),
        _c("NameStyle", BOOL),
        _c("Title", STR, max_length=8),
        _c("FirstName", STR, max_length=50),
        _c("MiddleName", STR, max_length=50),
        _c("LastName", STR, max_length=50),
        _c("Suffix", STR, max_length=10),
        _c("CompanyName", STR, max_length=128),
        _c("SalesPerson", STR, max_length=256),
        _c("EmailAddress", STR, max_length=50),
        _c("Phone", STR, max_length=25),
        _c("PasswordHash", STR, True, 128),
        _c("PasswordSalt", STR, True, 10),
    )
    + _audit(),
    primary_key=("CustomerID",),
    unique=("rowguid",),
)

POSTAL_ADDRESSES = TableSpec(
    name="postal_addresses",
    columns=(
        _c("AddressID", ID, True),
        _c("AddressLine1", STR, True, 60),
        _c("AddressLine2", STR, max_length=60),
        _c("City", STR, True, 30),
        _c("StateProvince", STR, max_length=50),
        _c("CountryRegion", STR, max_length=50),
        _c("PostalCode", STR, True, 15),
    )
    + _audit(),
    primary_key=("AddressID",),
    unique=("rowguid",),
)

ACCOUNT_ADDRESSES = TableSpec(
    name="account_addresses",
    entity="CustomerAddress",
    columns=(
        _c("CustomerID", ID, True),
        _c("AddressID", ID, True),
        _c("AddressType", STR, max_length=50),
    )
    + _audit(),
    primary_key=("CustomerID", "AddressID"),
    unique=("rowguid",),
    foreign_keys=(
        ForeignKey("CustomerID", "customer_accounts", "CustomerID"),
        ForeignKey("AddressID", "postal_addresses", "AddressID"),
    ),
)

PRODUCT_CATEGORIES = TableSpec(
    name="product_categories",
    entity="ProductCategory",
    columns=(
        _c("ProductCategoryID", ID, True),
        _c("ParentProductCategoryID", ID),
        _c("Name", STR, max_length=50),
    )
    + _audit(),
    primary_key=("ProductCategoryID",),
    unique=("Name", "rowguid"),
    foreign_keys=(ForeignKey("ParentProductCategoryID", "product_categories", "ProductCategoryID"),),
)

PRODUCT_MODELS = TableSpec(
    name="product_models",
    entity="ProductModel",
    columns=(_c("ProductModelID", ID, True), _c("Name", STR, max_length=50)) + _audit(),
    primary_key=("ProductModelID",),
    unique=("Name", "rowguid"),
)

PRODUCT_DESCRIPTIONS = TableSpec(
    name="product_descriptions",
    entity="ProductDescription",
    columns=(_c("ProductDescriptionID", ID, True), _c("Description", STR, True, 400)) + _audit(),
    primary_key=("ProductDescriptionID",),
    unique=("rowguid",),
)

MODEL_DESCRIPTIONS = TableSpec(
    name="model_descriptions",
    entity="ProductModelProductDescription",
    columns=(
        _c("ProductModelID", ID, True),
        _c("ProductDescriptionID", ID, True),
        _c("Culture", STR, True, 6),
    )
    + _audit(),
    primary_key=("ProductModelID", "ProductDescriptionID", "Culture"),
    unique=("rowguid",),
    foreign_keys=(
        ForeignKey("ProductModelID", "product_models", "ProductModelID"),
        ForeignKey("ProductDescriptionID", "product_descriptions", "ProductDescriptionID"),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    entity="Product",
    columns=(
        _c("ProductID", ID, True),
        _c("Name", STR, max_length=50),
        _c("ProductNumber", STR, True, 25),
        _c("Color", STR, max_length=15),
        _c("StandardCost", MONEY, True),
        _c("ListPrice", MONEY, True),
        _c("Size", STR, max_length=5),
        _c("Weight", WEIGHT),
        _c("ProductCategoryID", ID),
        _c("ProductModelID", ID),
        _c("SellStartDate", TS, True),
        _c("SellEndDate", TS),
        _c("DiscontinuedDate", TS),
        _c("ThumbNailPhoto", T.BinaryType()),
        _c("ThumbnailPhotoFileName", STR, max_length=50),
    )
    + _audit(),
    primary_key=("ProductID",),
    unique=("Name", "ProductNumber", "rowguid"),
    foreign_keys=(
        ForeignKey("ProductCategoryID", "product_categories", "ProductCategoryID"),
        ForeignKey("ProductModelID", "product_models", "ProductModelID"),
    ),
    checks=(
        ("ListPrice >= 0", "ListPrice >= 0"),
        ("StandardCost >= 0", "StandardCost >= 0"),
        ("Weight > 0", "Weight > 0"),
        ("SellEndDate >= SellStartDate", "SellEndDate >= SellStartDate"),
    ),
)

ORDER_HEADERS = TableSpec(
    name="order_headers",
    entity="SalesOrderHeader",
    columns=(
        _c("SalesOrderID", ID, True),
        _c("RevisionNumber", SMALL, True),
        _c("OrderDate", TS, True),
        _c("DueDate", TS, True),
        _c("ShipDate", TS),
        _c("Status", SMALL, True),
        _c("OnlineOrderFlag", BOOL),
        _c("PurchaseOrderNumber", STR, max_length=25),
        _c("AccountNumber", STR, max_length=15),
        _c("CustomerID", ID, True),
        _c("ShipToAddressID", ID),
        _c("BillToAddressID", ID),
        _c("ShipMethod", STR, True, 50),
        _c("CreditCardApprovalCode", STR, max_length=15),
        _c("SubTotal", MONEY, True),
        _c("TaxAmt", MONEY, True),
        _c("Freight", MONEY, True),
        _c("Comment", STR),
    )
    + _audit(),
    primary_key=("SalesOrderID",),
    unique=("rowguid",),
    foreign_keys=(
        ForeignKey("CustomerID", "customer_accounts", "CustomerID"),
        ForeignKey("ShipToAddressID", "postal_addresses", "AddressID"),
        ForeignKey("BillToAddressID", "postal_addresses", "AddressID"),
    ),
    checks=(
        ("DueDate >= OrderDate", "DueDate >= OrderDate"),
        ("ShipDate >= OrderDate", "ShipDate >= OrderDate"),
        ("Status 0 to 8", "Status >= 0 AND Status <= 8"),
        ("SubTotal >= 0", "SubTotal >= 0"),
        ("TaxAmt >= 0", "TaxAmt >= 0"),
        ("Freight >= 0", "Freight >= 0"),
    ),
    tiny=("RevisionNumber", "Status"),
)

ORDER_LINES = TableSpec(
    name="order_lines",
    entity="SalesOrderDetail",
    columns=(
        _c("SalesOrderID", ID, True),
        _c("SalesOrderDetailID", ID, True),
        _c("OrderQty", SMALL, True),
        _c("ProductID", ID, True),
        _c("UnitPrice", MONEY, True),
        _c("UnitPriceDiscount", MONEY, True),
    )
    + _audit(),
    primary_key=("SalesOrderID", "SalesOrderDetailID"),
    unique=("rowguid",),
    foreign_keys=(
        ForeignKey("ProductID", "products", "ProductID"),
        ForeignKey("SalesOrderID", "order_headers", "SalesOrderID"),
    ),
    checks=(
        ("OrderQty > 0", "OrderQty > 0"),
        ("UnitPrice >= 0", "UnitPrice >= 0"),
        ("UnitPriceDiscount >= 0", "UnitPriceDiscount >= 0"),
    ),
)

ENTITY_REQUESTS = TableSpec(
    name="entity_requests",
    columns=(
        _c("RequestID", ID, True),
        _c("Entity", STR, True),
        _c("Action", STR, True),
        _c("KeyValue", ID),
        _c("Body", STR),
        _c("SentAt", TS, True),
        _c("ReceivedAt", TS, True),
        _c("ClientName", STR),
    ),
    primary_key=("RequestID",),
)

# The later part of the feed: each key column of the row that a request names has a column.
KEYED_REQUESTS = TableSpec(
    name="keyed_requests",
    columns=(
        _c("RequestID", ID, True),
        _c("Entity", STR, True),
        _c("Action", STR, True),
        _c("CustomerID", ID),
        _c("AddressID", ID),
        _c("ProductCategoryID", ID),
        _c("ProductModelID", ID),
        _c("ProductDescriptionID", ID),
        _c("Culture", STR),
        _c("Body", STR),
        _c("SentAt", TS, True),
        _c("ReceivedAt", TS, True),
        _c("ClientName", STR),
    ),
    primary_key=("RequestID",),
)

OFFER_FEED = TableSpec(
    name="offer_feed",
    columns=(_c("LineNumber", ID, True), _c("RawLine", STR, True)),
    primary_key=("LineNumber",),
)

ERROR_LOG = TableSpec(
    name="error_log",
    columns=(
        _c("ErrorLogID", ID, True),
        _c("ErrorTime", TS, True),
        _c("UserName", STR, True, 128),
        _c("ErrorNumber", T.IntegerType(), True),
        _c("ErrorSeverity", T.IntegerType()),
        _c("ErrorState", T.IntegerType()),
        _c("ErrorProcedure", STR, max_length=126),
        _c("ErrorLine", T.IntegerType()),
        _c("ErrorMessage", STR, True, 4000),
    ),
    primary_key=("ErrorLogID",),
)

# The discount offers once parsed out of the offer file.
OFFERS = TableSpec(
    name="offers",
    columns=(
        _c("SpecialOfferID", T.IntegerType(), True),
        _c("Description", STR),
        _c("DiscountPct", T.DecimalType(10, 4)),
        _c("Type", STR),
        _c("Category", STR),
        _c("StartDate", TS),
        _c("EndDate", TS),
        _c("MinQty", T.IntegerType()),
        _c("MaxQty", T.IntegerType()),
        _c("rowguid", STR),
        _c("ModifiedDate", TS),
    ),
    primary_key=("SpecialOfferID",),
)

# The ten tables of the sales schema, in dependency order (parents first).
SALES_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        CUSTOMER_ACCOUNTS,
        POSTAL_ADDRESSES,
        ACCOUNT_ADDRESSES,
        PRODUCT_CATEGORIES,
        PRODUCT_MODELS,
        PRODUCT_DESCRIPTIONS,
        MODEL_DESCRIPTIONS,
        PRODUCTS,
        ORDER_HEADERS,
        ORDER_LINES,
    )
}

ALL_TABLES: dict[str, TableSpec] = {
    **SALES_TABLES,
    ENTITY_REQUESTS.name: ENTITY_REQUESTS,
    KEYED_REQUESTS.name: KEYED_REQUESTS,
    OFFER_FEED.name: OFFER_FEED,
}

# Entities the change-request service exposes, and the table behind each.
EXPOSED_ENTITIES: dict[str, str] = {
    "Customers": "customer_accounts",
    "CustomerAddress": "account_addresses",
    "Product": "products",
    "ProductCategory": "product_categories",
    "ProductDescription": "product_descriptions",
    "ProductModel": "product_models",
    "ProductModelProductDescription": "model_descriptions",
    "SalesOrderHeader": "order_headers",
    "SalesOrderDetail": "order_lines",
}

ACTIONS = ("create", "update", "delete")
