"""State of the daily revenue stream: the current version of every order, run by Python workers.

Orders are kept in blocks of consecutive numbers, so that a call works on
many orders at once and a batch touches only the blocks of its own orders.

The function only needs pandas, and this module is pickled by value, so
executors can run it without the package being installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

#: Order numbers in a block.  They bound what one call and one entry of the state hold.
BLOCK = 1000


def order_version_deltas(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the current version of a block's orders; emit -old/+new day deltas of those that change.

    Rows are (Place, ModifiedDate, OrderDay, Revenue), where ``Place`` tells
    the orders of a block apart.  A row no newer than the stored version (a
    repeat, or an older revision arriving late) changes nothing.
    """
    stored = {version[0]: version for version in zip(*state.get, strict=True)} if state.exists else {}
    changed: dict[int, tuple] = {}
    for rows in batches:
        for version in zip(*(rows[c].tolist() for c in ("Place", "ModifiedDate", "OrderDay", "Revenue")), strict=True):
            known = changed.get(version[0]) or stored.get(version[0])
            if known is None or version[1] > known[1]:
                changed[version[0]] = version
    if not changed:
        return
    out = [(day, -1, -revenue) for place, _, day, revenue in stored.values() if place in changed]
    out += [(day, 1, revenue) for _, _, day, revenue in changed.values()]
    state.update(tuple(map(list, zip(*(stored | changed).values(), strict=True))))
    yield pd.DataFrame(out, columns=["OrderDay", "dOrders", "dRevenue"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
