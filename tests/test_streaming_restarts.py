"""Streams survive stops and restarts, repeated rows and late requests.

Each test splits an extract into several files, streams part of them, stops,
adds the rest (including repeated rows and out-of-order requests) and
restarts on the same folder.  The final table must equal the batch result.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from helpers import  rows_of
from spokes.sources.schemas import CUSTOMER_ACCOUNTS
from spokes.streaming.order_state import order_version_deltas

FOLDER = "sf0.01"


def _write_parts(table: pa.Table, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for name, idx in parts:
        pq.write_table(table.take(pa.array(idx, type=pa.int64())), os.path.join(folder, f"{name}.parquet"))


def test_one_call_keeps_the_versions_of_many_orders():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def deltas(*rows):
        columns = ["Place", "ModifiedDate", "OrderDay", "Revenue"]
        found = [f for f in order_version_deltas((0,), iter([pd.DataFrame(rows, columns=columns)]), state)]
        return sorted(tuple(r) for f in found for r in f.itertuples(index=False))

    state, hour = State(), lambda k: pd.Timestamp(2024, 1, 1, k)
    a, b = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert deltas((1, hour(5), a, D(10)), (2, hour(5), a, D(20)), (1, hour(4), b, D(11))) == [(a, 1, D(10)), (a, 1, D(20))]
    # order 1 moves to another day, order 2 gets a late old revision and a repeat, order 3 is new
    assert deltas((1, hour(6), b, D(12)), (2, hour(3), b, D(21)), (2, hour(5), a, D(20)), (3, hour(1), b, D(30))) == [
        (a, -1, D(-10)), (b, 1, D(12)), (b, 1, D(30))
    ]
    assert deltas((3, hour(1), b, D(30))) == []


def _customer_rows(df):
    cols = [c for c in CUSTOMER_ACCOUNTS.column_names if c not in ("rowguid", "ModifiedDate")]
    return rows_of(df, cols)
