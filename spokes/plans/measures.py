"""The report model: five tables, four relationships and ten measures.

Tables and their many-to-one relationships::

    customers --< headers --< lines >-- products >-- categories

(``headers.CustomerID -> customers``, ``lines.SalesOrderID -> headers``,
``lines.ProductID -> products``, ``products.ProductCategoryID -> categories``).

The rules a report applies, and how :func:`summarize` plans them:

1. A selection (filter) on a table restricts that table and every table on
   the many side of it, never the one side: a product colour changes the
   line measures but not the order or customer measures.  Restriction is a
   chain of ``left_semi`` joins.
2. Each measure is aggregated on its own (home) table, so an order's
   revenue is counted once however many lines it has.
3. A grouping column is brought to a home table by ``left`` joins along
   the relationships; rows whose key matches nothing form the NULL group.
   If the grouping table cannot be reached, the measure repeats for every
   group.
4. Results of different home tables meet on the group key with a
   NULL-safe full outer join.  A measure over no rows is NULL (counts
   included); groups whose measures are all NULL are dropped.

The fact tables are reduced by partial aggregation before any dimension
join whenever the grouping column lives on a dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions.money import line_total, rounded_mean
from spokes.functions.text import attach_label, ranked_names, with_name_rank

# many-side table -> [(foreign key, one-side table, primary key)]
RELATIONSHIPS: dict[str, list[tuple[str, str, str]]] = {
    "headers": [("CustomerID", "customers", "CustomerID")],
    "lines": [("SalesOrderID", "headers", "SalesOrderID"), ("ProductID", "products", "ProductID")],
    "products": [("ProductCategoryID", "categories", "ProductCategoryID")],
    "customers": [],
    "categories": [],
}


@dataclass(frozen=True)
class Measure:
    """A named aggregate on a home table.

    ``parts`` are the aggregates computed in the home table's group-by, as
    (aggregate, re-aggregate) pairs: the second combines partial results
    (a sum of sums, a sum of counts) or is None when partials cannot be
    combined (distinct counts).  ``final`` turns the parts (by name) into
    the measure's value.
    """

    name: str
    home: str
    parts: dict[str, tuple[Callable[[], Column], Callable[[], Column] | None]]
    final: Callable[[], Column]
    output_type: str = field(default="")


def _count_keys(col: str):
    """Distinct keys of a model table: every table holds one row per key, so a
    plain count, which partial results can add up, gives the distinct count."""
    return {f"_n_{col}": (lambda: F.count(col), lambda: F.sum(f"_n_{col}"))}


def _sum(name: str, expr: Callable[[], Column]):
    return {name: (lambda: F.sum(expr()), lambda: F.sum(name))}


def _count(name: str, col: str):
    return {name: (lambda: F.count(col), lambda: F.sum(name))}


def _nonzero(name: str) -> Callable[[], Column]:
    return lambda: F.when(F.col(name) > 0, F.col(name))


MEASURES: dict[str, Measure] = {
    "customer_count": Measure(
        "Customers", "customers", _count_keys("CustomerID"), _nonzero("_n_CustomerID"), "bigint"
    ),
    "product_count": Measure("Products", "products", _count_keys("ProductID"), _nonzero("_n_ProductID"), "bigint"),
    "order_count": Measure("Orders", "headers", _count_keys("SalesOrderID"), _nonzero("_n_SalesOrderID"), "bigint"),
    "total_subtotal": Measure(
        "TotalSubTotal", "headers", _sum("_sub", lambda: F.col("SubTotal")), lambda: F.col("_sub"), "decimal(38,4)"
    ),
    "total_tax": Measure("TotalTax", "headers", _sum("_tax", lambda: F.col("TaxAmt")), lambda: F.col("_tax"), "decimal(38,4)"),
    "total_freight": Measure(
        "TotalFreight", "headers", _sum("_frt", lambda: F.col("Freight")), lambda: F.col("_frt"), "decimal(38,4)"
    ),
    # a measure made of measures: subtotal + tax + freight, each summed
    "total_revenue": Measure(
        "TotalRevenue",
        "headers",
        {
            **_sum("_sub", lambda: F.col("SubTotal")),
            **_sum("_tax", lambda: F.col("TaxAmt")),
            **_sum("_frt", lambda: F.col("Freight")),
        },
        lambda: F.col("_sub") + F.col("_tax") + F.col("_frt"),
        "decimal(38,4)",
    ),
    "total_quantity": Measure(
        "TotalQuantity", "lines", _sum("_qty", lambda: F.col("OrderQty")), lambda: F.col("_qty"), "bigint"
    ),
    "total_line_revenue": Measure(
        "TotalLineRevenue", "lines", _sum("_lt", line_total), lambda: F.col("_lt"), "decimal(38,8)"
    ),
    # mean over lines, not weighted by quantity, rounded once to 4 places
    "avg_unit_price": Measure(
        "AvgUnitPrice",
        "lines",
        {**_sum("_price_sum", lambda: F.col("UnitPrice")), **_count("_price_n", "UnitPrice")},
        lambda: rounded_mean("_price_sum", "_price_n", 4, 4),
        "decimal(38,4)",
    ),
}


@dataclass(frozen=True)
class GroupBy:
    """A grouping column of one model table.

    ``key`` is the expression rows are grouped by; ``label`` (optional)
    an aggregate giving the value shown for a group, e.g. the smallest
    member of a case-insensitive group.
    """

    table: str
    name: str
    key: Callable[[], Column]
    label: Callable[[], Column] | None = None


class ReportModel:
    """The five report tables, one row per key, with the relationships above."""

    def __init__(self, customers: DataFrame, products: DataFrame, categories: DataFrame, headers: DataFrame, lines: DataFrame):
        self.tables = {
            "customers": customers,
            "products": products,
            "categories": categories,
            "headers": headers,
            "lines": lines,
        }

    # -- rule 1: selections flow from the one side to the many side -----------
    def restricted(self, table: str, filters: dict[str, Column]) -> DataFrame:
        df = self.tables[table]
        if table in filters:
            df = df.where(filters[table])
        for fk, parent, pk in RELATIONSHIPS[table]:
            if self._filtered_upstream(parent, filters):
                keys = self.restricted(parent, filters).select(F.col(pk).alias(fk))
                df = df.join(keys, fk, "left_semi")
        return df

    def _filtered_upstream(self, table: str, filters: dict[str, Column]) -> bool:
        return table in filters or any(self._filtered_upstream(p, filters) for _, p, _ in RELATIONSHIPS[table])

    def _path(self, home: str, target: str) -> list[tuple[str, str, str]] | None:
        """Relationships leading from ``home`` to ``target`` (many to one)."""
        if home == target:
            return []
        for fk, parent, pk in RELATIONSHIPS[home]:
            rest = self._path(parent, target)
            if rest is not None:
                return [(fk, parent, pk), *rest]
        return None

    # -- rules 2-4 -----------------------------------------------------------
    def summarize(
        self,
        measures: Sequence[str],
        by: GroupBy | None = None,
        filters: dict[str, Column] | None = None,
    ) -> DataFrame:
        filters = filters or {}
        homes: dict[str, list[Measure]] = {}
        for m in measures:
            homes.setdefault(MEASURES[m].home, []).append(MEASURES[m])
        ranks = None
        if by is not None and by.label is not None:
            # labels travel as integer ranks so the aggregations stay hash-based
            dim = self.restricted(by.table, filters).select(by.key().alias("_g"), by.label().alias("_l"))
            ranks = ranked_names(dim, "_g", "_l", "_label")
        results = [self._aggregate_home(home, ms, by, filters, ranks) for home, ms in homes.items()]
        names = [MEASURES[m].name for m in measures]
        if by is None:
            # every part is a one-row aggregate: stack them and take each
            # column's only value, with no join at all
            stacked = results[0][0]
            for r, _ in results[1:]:
                stacked = stacked.unionByName(r, allowMissingColumns=True)
            if len(results) == 1:
                return stacked.select(*names)
            return stacked.agg(*[F.max(n).alias(n) for n in names])
        grouped = [r for r, reach in results if reach]
        repeated = [r for r, reach in results if not reach]
        out = grouped[0] if grouped else self._groups(by, filters, ranks)
        for r in grouped[1:]:
            out = out.join(r, out["_g"].eqNullSafe(r["_g"]), "full").select(
                F.coalesce(out["_g"], r["_g"]).alias("_g"),
                F.least(out["_label"], r["_label"]).alias("_label"),
                *[c for c in out.columns if c not in ("_g", "_label")],
                *[c for c in r.columns if c not in ("_g", "_label")],
            )
        for r in repeated:
            # an unreachable grouping: the one-row total repeats for every
            # group, attached as literals
            total = r.first()
            out = out.select("*", *[F.lit(total[c]).cast(r.schema[c].dataType).alias(c) for c in r.columns])
        out = out.where(F.greatest(*[F.col(n).isNotNull() for n in names]) if len(names) > 1 else F.col(names[0]).isNotNull())
        if ranks is not None:
            out = attach_label(out, ranks, "_g", "_l", rank="_label", label="_shown")
        else:
            out = out.withColumn("_shown", F.col("_g"))
        return out.select(F.col("_shown").alias(by.name), *names)

    def _groups(self, by: GroupBy, filters: dict[str, Column], ranks: DataFrame | None) -> DataFrame:
        """Every group of ``by`` with its label rank, for measures that the grouping doesn't reach."""
        dim = self.restricted(by.table, filters)
        if ranks is None:
            return dim.select(by.key().alias("_g"), F.lit(None).cast("int").alias("_label")).distinct()
        keyed = with_name_rank(dim.select(by.key().alias("_g"), by.label().alias("_l")), ranks, "_g", "_l")
        return keyed.groupBy("_g").agg(F.min("_label").alias("_label"))

    def _aggregate_home(self, home: str, ms: list[Measure], by: GroupBy | None, filters, ranks=None):
        """Aggregate one home table's measures; returns (result, grouped?).

        ``_g`` is the group key; ``_label`` the smallest label rank seen in
        the group (or the key itself when the grouping has no label).
        """
        df = self.restricted(home, filters)
        parts = {}
        for m in ms:
            parts.update(m.parts)
        finals = [m.final().cast(m.output_type).alias(m.name) if m.output_type else m.final().alias(m.name) for m in ms]
        path = None if by is None else self._path(home, by.table)
        if path is None:
            return df.agg(*[agg().alias(k) for k, (agg, _) in parts.items()]).select(*finals), False

        def group_columns(dim: DataFrame, keep: list[str]) -> DataFrame:
            keyed = dim.select(*keep, by.key().alias("_g"), *([by.label().alias("_l")] if ranks is not None else []))
            if ranks is None:
                return keyed.withColumn("_lr", F.lit(None).cast("int"))
            return with_name_rank(keyed, ranks, "_g", "_l").withColumnRenamed("_label", "_lr").drop("_l")

        def label_agg() -> Column:
            return F.min("_lr").alias("_label") if ranks is not None else F.lit(None).cast("int").alias("_label")

        if home == by.table:
            df = group_columns(df, df.columns)
            agg = df.groupBy("_g").agg(label_agg(), *[a().alias(k) for k, (a, _) in parts.items()])
            return agg.select("_g", "_label", *finals), True
        mergeable = all(merge is not None for _, merge in parts.values())
        if mergeable:
            # partial aggregation on the fact side: one row per first-hop key
            first_fk = path[0][0]
            df = df.groupBy(first_fk).agg(*[a().alias(k) for k, (a, _) in parts.items()])
        for fk, parent, pk in path:
            parent_df = self.restricted(parent, filters)
            if parent == by.table:
                parent_df = group_columns(parent_df, [pk])
            else:
                parent_df = parent_df.select(pk, *[f for f, _, _ in RELATIONSHIPS[parent]])
            df = df.join(parent_df.withColumnRenamed(pk, fk) if pk != fk else parent_df, fk, "left")
            if mergeable and parent != by.table:
                # and one row per next key before that join, so that no key stands for many rows
                next_fk = path[path.index((fk, parent, pk)) + 1][0]
                df = df.groupBy(next_fk).agg(*[m().alias(k) for k, (_, m) in parts.items()])
        if mergeable:
            aggs = [m().alias(k) for k, (_, m) in parts.items()]
        else:
            aggs = [a().alias(k) for k, (a, _) in parts.items()]
        agg = df.groupBy("_g").agg(label_agg(), *aggs)
        return agg.select("_g", "_label", *finals), True

    # -- several grouping columns, with subtotals ------------------------------
    def matrix(self, measures: Sequence[str], by: Sequence[GroupBy], filters: dict[str, Column] | None = None) -> DataFrame:
        """Measures by several columns, with recomputed subtotals from the last column to the first.

        ``Level`` is the number of columns a row is grouped by; the others are
        NULL in it.  The total (level 0) is always there.  A group shows the
        smallest label that its whole table has for it.  Every column must be
        reachable from every measure's table.
        """
        filters = filters or {}
        homes: dict[str, list[Measure]] = {}
        for m in measures:
            homes.setdefault(MEASURES[m].home, []).append(MEASURES[m])
        unreachable = [(h, g.name) for h in homes for g in by if self._path(h, g.table) is None]
        if unreachable:
            raise ValueError(f"no relationship leads from {unreachable[0][0]} to {unreachable[0][1]}")
        keys, names = [f"_g{i}" for i in range(len(by))], [MEASURES[m].name for m in measures]
        level = F.lit(len(by)) - F.bit_count(F.grouping_id())
        spark = next(iter(self.tables.values())).sparkSession
        stacked = spark.range(1).select(F.lit(0).alias("Level"))
        for home, ms in homes.items():
            parts = {name: part for m in ms for name, part in m.parts.items()}
            rows = self._with_groups(home, by, filters, parts)
            sums = rows.rollup(*keys).agg(level.alias("Level"), *[merge().alias(name) for name, (_, merge) in parts.items()])
            stacked = stacked.unionByName(sums.select("Level", *keys, *[m.final().cast(m.output_type).alias(m.name) for m in ms]), allowMissingColumns=True)
        # each measure comes from one table, so a group has one value of it
        out = stacked.groupBy("Level", *keys).agg(*[F.max(n).alias(n) for n in names])
        out = out.where((F.col("Level") == 0) | F.coalesce(*[F.col(n).cast("string") for n in names]).isNotNull())
        for key, g in zip(keys, by, strict=True):
            shown = g.label() if g.label is not None else g.key()
            labels = self.tables[g.table].groupBy(g.key().alias("_key")).agg(F.min(shown).alias(g.name)).where("_key IS NOT NULL")
            out = out.join(labels, F.col(key) == F.col("_key"), "left").drop("_key")
        return out.select(F.col("Level").cast("int"), *[g.name for g in by], *names)

    def _with_groups(self, table: str, by: Sequence[GroupBy], filters: dict[str, Column], parts: dict | None = None) -> DataFrame:
        """Rows of ``table`` with all group keys that it leads to.

        With ``parts``, rows are first summed up per reference, so that a fact
        table is small before it meets its dimensions.
        """
        rows = self.restricted(table, filters)
        own = [(i, g) for i, g in enumerate(by) if g.table == table]
        parents = [r for r in RELATIONSHIPS[table] if any(self._path(r[1], g.table) is not None for g in by)]
        rows = rows.withColumns({f"_g{i}": g.key() for i, g in own}) if own else rows
        if parts is not None:
            rows = rows.groupBy(*[fk for fk, _, _ in parents], *[f"_g{i}" for i, _ in own]).agg(*[a().alias(name) for name, (a, _) in parts.items()])
        for fk, parent, pk in parents:
            above = self._with_groups(parent, by, filters)
            above = above.select(F.col(pk).alias("_parent"), *[c for c in above.columns if c.startswith("_g")])
            rows = rows.join(above, F.col(fk) == F.col("_parent"), "left").drop("_parent")
        return rows
