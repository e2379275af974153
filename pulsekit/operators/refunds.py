"""Matching refunds to the charges they reverse.

Refunds are taken in order of time and each uses up part of a charge, so the
money rows of one user and product have to be read in order. Spark brings them
together and sorts them; a task then reads them as a stream and holds nothing
but the charges of the current user and product that still have money left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.quality import canonical_label

_MATCH = "refund_id bigint, user_id bigint, refund_day int, refund_cents bigint, charge_id bigint, charge_day int, left_cents bigint"
_MATCH_SCHEMA = pa.schema(
    [("refund_id", pa.int64()), ("user_id", pa.int64()), ("refund_day", pa.int32()), ("refund_cents", pa.int64()), ("charge_id", pa.int64()), ("charge_day", pa.int32()), ("left_cents", pa.int64())]
)


class OpenCharges:
    """Charges with money left, the latest one of each remaining amount first."""

    def __init__(self):
        self.amounts: list[int] = []
        self.latest: dict[int, list[tuple[int, int]]] = {}

    def add(self, day: int, charge: int, left: int) -> None:
        if left not in self.latest:
            insort(self.amounts, left)
            self.latest[left] = []
        heappush(self.latest[left], (-day, -charge))

    def refund(self, size: int) -> tuple[int, int, int] | None:
        """Takes ``size`` from the latest charge that has as much left: its id, day and what is left then."""
        fitting = self.amounts[bisect_left(self.amounts, size) :]
        if not fitting:
            return None
        amount = min(fitting, key=lambda a: self.latest[a][0])
        day, charge = heappop(self.latest[amount])
        if not self.latest[amount]:
            del self.latest[amount]
            self.amounts.remove(amount)
        if amount > size:
            self.add(-day, -charge, amount - size)
        return -charge, -day, amount - size


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, charges = None, OpenCharges()
    for batch in batches:
        found = []
        for user, product, day, cents, transaction in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (user, product) != group:
                group, charges = (user, product), OpenCharges()
            if cents > 0:
                charges.add(day, transaction, cents)
            else:
                match = charges.refund(-cents) if day is not None else None
                found.append((transaction, user, day, -cents, *(match or (None, None, None))))
        columns = list(zip(*found, strict=True)) or [()] * len(_MATCH_SCHEMA)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MATCH_SCHEMA, strict=True)], schema=_MATCH_SCHEMA)


def refund_matching(payments: DataFrame) -> DataFrame:
    """One row per refund with the charge it reverses, and what is left of that charge.

    A refund goes whole to the latest earlier charge of the same user and
    product that still has as much money left; a charge of the same day counts
    as earlier. Without such a charge, or without a date, the charge's columns
    are null. Copies of a transaction count once. Only users with refunds take
    part in the sort.
    """
    day = F.date_diff("payment_date", F.lit("1970-01-01").cast("date"))
    refunded = payments.where("amount < 0").select("user_id").distinct()
    money = payments.where("amount < 0 OR (amount > 0 AND payment_date IS NOT NULL)").join(refunded, "user_id", "left_semi").dropDuplicates(["transaction_id"])
    rows = money.select(
        "user_id", canonical_label(F.col("product_type")).alias("product"), day.alias("day"), (F.col("amount") * 100).cast("bigint").alias("cents"), "transaction_id"
    )
    ordered = rows.repartition("user_id", "product").sortWithinPartitions("user_id", "product", "day", F.col("cents") < 0, "transaction_id")
    date = lambda days: F.date_add(F.lit("1970-01-01").cast("date"), F.col(days))
    money_of = lambda cents: (F.col(cents).cast("decimal(18,0)") / 100).cast("decimal(18,2)")
    return ordered.mapInArrow(_match, _MATCH).select(
        "refund_id",
        "user_id",
        date("refund_day").alias("refund_date"),
        money_of("refund_cents").alias("refund_amount"),
        "charge_id",
        date("charge_day").alias("charge_date"),
        (F.col("refund_day") - F.col("charge_day")).alias("days_to_refund"),
        money_of("left_cents").alias("charge_left"),
    )
