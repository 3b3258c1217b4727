"""Integrity checks: the database's constraints run as data-quality jobs.

Parquet enforces no constraints, so each declared constraint of
:mod:`spokes.sources.schemas` becomes a job that returns the violating
rows as ``(TableName, ConstraintName, RowKey)``.  Each table is scanned
once per check: all its rules are evaluated in one projection and exploded
into one row per broken rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.text import ci_key, row_key, wall_clock
from spokes.operators.keys import assign_ids
from spokes.sources.schemas import ERROR_LOG, SALES_TABLES, TableSpec

VIOLATION_COLUMNS = ["TableName", "ConstraintName", "RowKey"]

# Columns that identify copies of a row in each extract; rows equal in
# them are exact repeats.
COPY_IDENTITY = {
    "customer_accounts": ["CustomerID", "ModifiedDate"],
    "postal_addresses": ["AddressID"],
    "account_addresses": ["rowguid"],
    "order_headers": ["SalesOrderID", "ModifiedDate"],
    "order_lines": ["SalesOrderDetailID"],
}

# error numbers the database raises for each kind of violation
ERROR_NUMBERS = {"not_null": 515, "pk": 2627, "fk": 547, "check": 547}


def _key(spec: TableSpec) -> F.Column:
    return row_key(spec.primary_key, trim=("Culture",))


def _explode_failures(df: DataFrame, spec: TableSpec, failures: list[F.Column]) -> DataFrame:
    """One row per (row, failed rule); ``failures`` yield a rule name or NULL."""
    names = F.array_compact(F.array(*failures))
    return (
        df.select(_key(spec).alias("RowKey"), names.alias("_failed"))
        .where(F.size("_failed") > 0)
        .select(
            F.lit(spec.name).alias("TableName"),
            F.explode("_failed").alias("ConstraintName"),
            "RowKey",
        )
    )


VIOLATION_SCHEMA = "TableName string, ConstraintName string, RowKey string"


def _union(frames: list[DataFrame], tables: Mapping[str, DataFrame] | None = None, schema: str = VIOLATION_SCHEMA) -> DataFrame:
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_failures(spec: TableSpec) -> list[F.Column]:
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]


def domain_failures(spec: TableSpec) -> list[F.Column]:
    too_long = [F.when(_too_long(c, n), F.lit(f"length:{c}")) for c, n in spec.lengths]
    return too_long + [F.when(~F.col(c).between(0, 255), F.lit(f"range:{c}")) for c in spec.tiny]


def rule_failures(spec: TableSpec) -> list[F.Column]:
    return [F.when(~F.coalesce(F.expr(rule), F.lit(True)), F.lit(name)) for name, rule in spec.checks]


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose required columns are NULL: ``not_null:<column>``."""
    frames = []
    for name, spec in SALES_TABLES.items():
        if name not in tables:
            continue
        df = tables[name]
        any_null = F.greatest(*[F.col(c).isNull() for c in spec.required])
        frames.append(_explode_failures(df.where(any_null), spec, null_failures(spec)))
    return _union(frames, tables).dropDuplicates(VIOLATION_COLUMNS)


def _too_long(col: str, limit: int) -> F.Column:
    """Longer than ``limit`` UTF-16 code units (a character beyond the basic plane counts 2).

    Code points bound the UTF-16 length from below and twice that from
    above, so only strings in between are encoded to measure them.
    """
    c = F.col(col)
    n = F.length(c)
    return (
        F.when(n > limit, True)
        .when(n * 2 <= limit, False)
        .otherwise(F.octet_length(F.encode(c, "UTF-16LE")) / 2 > limit)
    )


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length (``length:``), tiny ints outside 0-255 (``range:``)."""
    frames = []
    for name, spec in SALES_TABLES.items():
        if name not in tables or name == "order_lines":
            continue
        failures = domain_failures(spec)
        if failures:
            frames.append(_explode_failures(tables[name], spec, failures))
    return _union(frames, tables).dropDuplicates(VIOLATION_COLUMNS)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary key values held by two or more rows (every row counts)."""
    frames = []
    for name, spec in SALES_TABLES.items():
        if name not in tables:
            continue
        df = tables[name]
        keys = [ci_key(c).alias(c) if c == "Culture" else F.col(c) for c in spec.primary_key]
        aggs = [F.count(F.lit(1)).alias("Rows")]
        if "Culture" in spec.primary_key:
            aggs.append(F.min(F.rtrim("Culture")).alias("_culture"))
        grouped = df.groupBy(*keys).agg(*aggs).where("Rows > 1")
        if "Culture" in spec.primary_key:
            grouped = grouped.withColumn("Culture", F.col("_culture"))
        frames.append(
            grouped.select(F.lit(name).alias("TableName"), row_key(spec.primary_key).alias("RowKey"), "Rows")
        )
    return _union(frames, tables, "TableName string, RowKey string, Rows bigint")


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Alternate-key values shared by two or more distinct rows.

    Values compare ignoring case and trailing blanks, and NULLs compare
    equal.  All alternate keys of a table go through one aggregation: each
    row is exploded into (constraint, comparison key, value) entries.
    """
    frames = []
    for name, spec in SALES_TABLES.items():
        if name not in tables:
            continue
        identity = COPY_IDENTITY.get(name, list(spec.primary_key))
        df = tables[name].dropDuplicates(identity)
        entries = F.array(
            *[
                F.struct(
                    F.lit(f"unique:{c}").alias("c"),
                    ci_key(F.col(c).cast("string")).alias("k"),
                    F.col(c).cast("string").alias("v"),
                )
                for c in spec.unique
            ]
        )
        frames.append(
            df.select(F.explode(entries).alias("e"))
            .groupBy(F.col("e.c").alias("ConstraintName"), F.col("e.k").alias("_k"))
            .agg(F.min("e.v").alias("Value"), F.count(F.lit(1)).alias("Rows"))
            .where("Rows > 1")
            .select(F.lit(name).alias("TableName"), "ConstraintName", "Value", "Rows")
        )
    return _union(frames, tables, "TableName string, ConstraintName string, Value string, Rows bigint")


def broken_references(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``RowKey``, ``ConstraintName`` and ``MissingValue`` of references to rows that ``parents`` lack.

    All references of a table go through one aggregation: the distinct
    (reference, value) pairs meet the parents' keys, and only the missing
    ones (normally few) are matched back to the rows.  A value that most rows
    share costs one row per task, not one oversized task.
    """
    references = [fk for fk in spec.foreign_keys if fk.parent in parents]
    values = [F.struct(F.lit(fk.column).alias("column"), F.lit(fk.parent).alias("parent"), F.col(fk.column).cast("long").alias("value")) for fk in references]
    named = rows.select(_key(spec).alias("RowKey"), F.inline(F.array(*values))).where("value IS NOT NULL")
    keys = {fk.parent: parents[fk.parent].select(F.lit(fk.parent).alias("parent"), F.col(fk.parent_column).cast("long").alias("value")) for fk in references}
    known = _union(list(keys.values()))
    missing = named.select("column", "parent", "value").distinct().join(known, ["parent", "value"], "left_anti")
    return named.join(missing.select("column", "value"), ["column", "value"], "left_semi").select(
        "RowKey", F.concat(F.lit("fk:"), "column").alias("ConstraintName"), F.col("value").alias("MissingValue")
    )


def check_foreign_keys(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """Rows (of the tables ``names``, by default all) whose non-NULL reference matches no row of the parent table.

    Of several missing values under one key, the smallest is named.
    """
    frames = [
        broken_references(tables[name], spec, tables).withColumn("TableName", F.lit(name))
        for name, spec in SALES_TABLES.items()
        if name in (names or tables) and any(fk.parent in tables for fk in spec.foreign_keys)
    ]
    return _union(frames, tables, VIOLATION_SCHEMA + ", MissingValue bigint").groupBy(*VIOLATION_COLUMNS).agg(F.min("MissingValue").alias("MissingValue"))


def check_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows for which a CHECK rule is false (a NULL comparison passes)."""
    frames = []
    for name, spec in SALES_TABLES.items():
        if name not in tables or not spec.checks:
            continue
        frames.append(_explode_failures(tables[name], spec, rule_failures(spec)))
    return _union(frames, tables).dropDuplicates(VIOLATION_COLUMNS)


# --- order lines: validate, keep the good, quarantine the bad ---------------
LINE_RULES = ("OrderQty > 0", "UnitPrice >= 0", "UnitPriceDiscount >= 0", "fk:ProductID", "fk:SalesOrderID", "unique:SalesOrderDetailID")


def _missing_refs(lines: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Distinct values of ``lines.column`` absent from ``known``, flagged for a join back."""
    return (
        lines.select(column)
        .distinct()
        .join(known.select(column), column, "left_anti")
        .withColumn(f"_missing_{column}", F.lit(True))
    )


def line_rule_failures(lines: DataFrame, product_ids: DataFrame, order_ids: DataFrame | None) -> DataFrame:
    """Each line with ``_failed``: the rules it breaks (empty if none).

    Unknown products and orders are found on the distinct referenced ids
    first and joined back as a small flag table, so a product on a large
    share of all lines is never a single oversized join partition.
    """
    flagged = lines.join(_missing_refs(lines, "ProductID", product_ids), "ProductID", "left")
    if order_ids is not None:
        flagged = flagged.join(_missing_refs(lines, "SalesOrderID", order_ids), "SalesOrderID", "left")
    checks = [
        F.when(~F.coalesce(F.col("OrderQty") > 0, F.lit(False)), F.lit("OrderQty > 0")),
        F.when(~F.coalesce(F.col("UnitPrice") >= 0, F.lit(False)), F.lit("UnitPrice >= 0")),
        F.when(~F.coalesce(F.col("UnitPriceDiscount") >= 0, F.lit(False)), F.lit("UnitPriceDiscount >= 0")),
        F.when(F.col("ProductID").isNull() | F.col("_missing_ProductID").isNotNull(), F.lit("fk:ProductID")),
    ]
    if order_ids is not None:
        checks.append(
            F.when(F.col("SalesOrderID").isNull() | F.col("_missing_SalesOrderID").isNotNull(), F.lit("fk:SalesOrderID"))
        )
    if "_dup" in lines.columns:
        checks.append(F.when(F.col("_dup"), F.lit("unique:SalesOrderDetailID")))
    return flagged.withColumn("_failed", F.array_compact(F.array(*checks)))


def validate_order_lines(
    lines: DataFrame, products: DataFrame, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split distinct order lines into (good lines, quarantine with one row per broken rule)."""
    cols = list(lines.columns)
    distinct_lines = lines.distinct()
    repeated_ids = (
        distinct_lines.groupBy("SalesOrderDetailID").count().where("count > 1").select("SalesOrderDetailID")
    )
    marked = distinct_lines.join(
        repeated_ids.withColumn("_dup", F.lit(True)), "SalesOrderDetailID", "left"
    ).fillna({"_dup": False})
    flagged = line_rule_failures(marked, products, headers)
    good = flagged.where(F.size("_failed") == 0).select(*cols)
    bad = flagged.where(F.size("_failed") > 0).select(*cols, F.explode("_failed").alias("Rule"))
    return good, bad


# --- error log -------------------------------------------------------------------
def violations_for_log(all_tables: Mapping[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Violations of not-null, primary-key, foreign-key and check rules in the tables ``names``, each once."""
    tables = {name: all_tables[name] for name in names}
    pk_names = F.create_map(
        *[x for name, spec in SALES_TABLES.items() for x in (F.lit(name), F.lit("pk:" + ",".join(spec.primary_key)))]
    )
    pk = check_primary_keys(tables).select("TableName", pk_names[F.col("TableName")].alias("ConstraintName"), "RowKey")
    return (
        check_not_null(tables)
        .unionByName(pk)
        .unionByName(check_foreign_keys(all_tables, names).select(*VIOLATION_COLUMNS))
        .unionByName(check_rules(tables))
        .dropDuplicates(VIOLATION_COLUMNS)
    )


def _error_number(constraint: F.Column) -> F.Column:
    kind = F.split(constraint, ":").getItem(0)
    return (
        F.when(kind == "not_null", ERROR_NUMBERS["not_null"])
        .when(kind == "pk", ERROR_NUMBERS["pk"])
        .when(kind == "fk", ERROR_NUMBERS["fk"])
        .otherwise(ERROR_NUMBERS["check"])
    )


def log_errors(violations: DataFrame, now: dt.datetime, user: str, first_id: int | F.Column = 1) -> DataFrame:
    """Error log rows for violations: consecutive ids from ``first_id``, time, user, message.

    Rows without an error number are skipped, as the logging procedure does.
    """
    entries = violations.select(
        wall_clock(now).alias("ErrorTime"),
        F.lit(user).alias("UserName"),
        _error_number(F.col("ConstraintName")).cast("int").alias("ErrorNumber"),
        F.lit(16).cast("int").alias("ErrorSeverity"),
        F.lit(1).cast("int").alias("ErrorState"),
        F.col("TableName").alias("ErrorProcedure"),
        F.lit(0).cast("int").alias("ErrorLine"),
        F.concat(
            F.lit("Constraint "), F.col("ConstraintName"), F.lit(" violated by row "), F.col("RowKey")
        ).alias("ErrorMessage"),
        "TableName",
        "ConstraintName",
        "RowKey",
    ).where(F.col("ErrorNumber").isNotNull())
    with_ids = assign_ids(entries, ["TableName", "ConstraintName", "RowKey"], "ErrorLogID", first_id)
    return with_ids.select(*ERROR_LOG.column_names)


def format_errors(log: DataFrame) -> DataFrame:
    """The one-line summary of each log entry; NULL if a part other than the procedure is NULL."""
    text = F.concat(
        F.lit("Error "),
        F.col("ErrorNumber").cast("string"),
        F.lit(", Severity "),
        F.col("ErrorSeverity").cast("string"),
        F.lit(", State "),
        F.col("ErrorState").cast("string"),
        F.lit(", Procedure "),
        F.coalesce(F.col("ErrorProcedure"), F.lit("-")),
        F.lit(", Line "),
        F.col("ErrorLine").cast("string"),
    )
    return log.select("ErrorLogID", text.alias("ErrorText"), "ErrorMessage")


# --- DuckDB statements of the checks, generated from the same specs ---------
def _sql_key(spec: TableSpec) -> str:
    parts = []
    for c in spec.primary_key:
        v = f"CAST({c} AS VARCHAR)"
        if c == "Culture":
            v = f"rtrim({v})"
        parts.append(f"coalesce({v}, 'NULL')")
    return "concat_ws('|', " + ", ".join(parts) + ")"


def _sql_union(selects: list[str]) -> str:
    return "\nUNION\n".join(selects)


def _not_null_sql() -> str:
    sel = []
    for spec in SALES_TABLES.values():
        for c in spec.required:
            sel.append(
                f"SELECT '{spec.name}' AS TableName, 'not_null:{c}' AS ConstraintName, {_sql_key(spec)} AS RowKey "
                f"FROM {spec.name} WHERE {c} IS NULL"
            )
    return _sql_union(sel)


def _utf16_len(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _domains_sql() -> str:
    sel = []
    for spec in SALES_TABLES.values():
        if spec.name == "order_lines":
            continue
        for c, n in spec.lengths:
            sel.append(
                f"SELECT '{spec.name}' AS TableName, 'length:{c}' AS ConstraintName, {_sql_key(spec)} AS RowKey "
                f"FROM {spec.name} WHERE {_utf16_len(c)} > {n}"
            )
        for c in spec.tiny:
            sel.append(
                f"SELECT '{spec.name}', 'range:{c}', {_sql_key(spec)} FROM {spec.name} WHERE {c} NOT BETWEEN 0 AND 255"
            )
    return _sql_union(sel)


def _primary_keys_sql() -> str:
    sel = []
    for spec in SALES_TABLES.values():
        if "Culture" in spec.primary_key:
            cols = [c for c in spec.primary_key if c != "Culture"]
            key = ", ".join(cols + ["lower(rtrim(Culture))"])
            out = spec.primary_key
            inner = ", ".join(cols) + ", min(rtrim(Culture)) AS Culture"
            sel.append(
                f"SELECT '{spec.name}' AS TableName, "
                + "concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in out) + ") AS RowKey, Rows FROM ("
                f"SELECT {inner}, CAST(count(*) AS BIGINT) AS Rows FROM {spec.name} GROUP BY {key} HAVING count(*) > 1) x"
            )
        else:
            cols = ", ".join(spec.primary_key)
            sel.append(
                f"SELECT '{spec.name}' AS TableName, {_sql_key(spec)} AS RowKey, CAST(count(*) AS BIGINT) AS Rows "
                f"FROM {spec.name} GROUP BY {cols} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(sel)


def _unique_sql() -> str:
    sel = []
    for spec in SALES_TABLES.values():
        for c in spec.unique:
            sel.append(
                f"SELECT '{spec.name}' AS TableName, 'unique:{c}' AS ConstraintName, min({c}) AS Value, "
                f"CAST(count(*) AS BIGINT) AS Rows FROM (SELECT DISTINCT * FROM {spec.name}) t "
                f"GROUP BY lower(rtrim({c})) HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(sel)


def _foreign_keys_sql() -> str:
    sel = []
    for spec in SALES_TABLES.values():
        for fk in spec.foreign_keys:
            sel.append(
                f"SELECT DISTINCT '{spec.name}' AS TableName, 'fk:{fk.column}' AS ConstraintName, "
                f"{_sql_key(spec)} AS RowKey, {fk.column} AS MissingValue FROM {spec.name} "
                f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} "
                f"WHERE {fk.parent_column} IS NOT NULL)"
            )
    return _sql_union(sel)


def _rules_sql() -> str:
    sel = []
    for spec in SALES_TABLES.values():
        for rule, pred in spec.checks:
            sel.append(
                f"SELECT '{spec.name}' AS TableName, '{rule}' AS ConstraintName, {_sql_key(spec)} AS RowKey "
                f"FROM {spec.name} WHERE NOT coalesce({pred}, true)"
            )
    return _sql_union(sel)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_DOMAINS_SQL = _domains_sql()
CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_RULES_SQL = _rules_sql()

VALIDATE_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
dup AS (SELECT SalesOrderDetailID FROM l GROUP BY SalesOrderDetailID HAVING count(*) > 1)
SELECT * FROM l
WHERE coalesce(OrderQty > 0, false) AND coalesce(UnitPrice >= 0, false) AND coalesce(UnitPriceDiscount >= 0, false)
  AND ProductID IN (SELECT ProductID FROM products)
  AND SalesOrderID IN (SELECT SalesOrderID FROM order_headers)
  AND SalesOrderDetailID NOT IN (SELECT SalesOrderDetailID FROM dup)
"""


def validate_batch(tables: Mapping[str, DataFrame], table: str, quarantine: bool = False):
    """Check a proposed state of ``table`` against its constraints.

    By default any violation rejects the whole change (``ValueError``), as
    the database would.  With ``quarantine`` the rows are split instead:
    returns (rows without violations, rows with them, the violations).
    Violations are keyed by the row's primary key text.
    """
    only = {table: tables[table], **{k: v for k, v in tables.items() if k != table}}
    checks = [check_not_null, check_domains, check_rules]
    found = [c({table: only[table]}) for c in checks]
    found.append(check_foreign_keys(only).where(F.col("TableName") == table).select(*VIOLATION_COLUMNS))
    pk_name = "pk:" + ",".join(SALES_TABLES[table].primary_key)
    found.append(
        check_primary_keys({table: only[table]}).select("TableName", F.lit(pk_name).alias("ConstraintName"), "RowKey")
    )
    violations = _union(found, tables).where(F.col("TableName") == table).dropDuplicates(VIOLATION_COLUMNS)
    if not quarantine:
        n = violations.count()
        if n:
            raise ValueError(f"{table}: change rejected, {n} constraint violations")
        return only[table], None, violations
    rows = only[table].withColumn("_row_key", _key(SALES_TABLES[table]))
    bad_keys = violations.select(F.col("RowKey").alias("_row_key")).distinct()
    good = rows.join(bad_keys, "_row_key", "left_anti").drop("_row_key")
    bad = rows.join(bad_keys, "_row_key", "left_semi").drop("_row_key")
    return good, bad, violations
