"""The numeric step of a battery schedule: one site's day, inside a task."""

from bisect import insort
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

OFFER_FIELDS = ("can_store", "cost", "can_release", "gain")
CHARGE_SCHEDULE_TYPE = "array<struct<change: double, held: double>>"


def optimize_daily_schedule(
    offers: Sequence[Sequence[float]], capacity: float
) -> list[float]:
    """The most profitable change of charge in each quarter, starting from an empty battery.

    A quarter offers to store `can_store` at `cost` per kWh, or to release `can_release` for `gain`,
    which is never above its cost. Going through the day, `lots` holds the cheapest ways to have
    energy in the battery right now, at most its capacity in all: storing earlier, or calling off
    an earlier release. A quarter releases the lots that cost less than it gains. This solves the
    linear programme exactly, since `lots` is the slope of its value as a function of the charge.
    """
    change = [0.0] * len(offers)
    lots, in_lots = [], 0.0
    for now, (can_store, cost, can_release, gain) in enumerate(offers):
        while lots and can_release > 0 and lots[0][0] < gain:
            source, taken = _take(lots, 0, can_release)
            change[source] += taken
            change[now] -= taken
            can_release -= taken
        if change[now] < 0:
            insort(lots, (gain, now, -change[now]))
        if can_store > 0:
            insort(lots, (cost, now, can_store))
            excess = in_lots + can_store - capacity
            in_lots = min(in_lots + can_store, capacity)
            while lots and excess > 0:
                excess -= _take(lots, -1, excess)[1]
    return change


def _take(lots: list[tuple], index: int, wanted: float) -> tuple[int, float]:
    """Take up to `wanted` out of a lot, and return the lot's quarter and the amount taken."""
    price, quarter, amount = lots[index]
    if amount > wanted:
        lots[index] = (price, quarter, amount - wanted)
    else:
        del lots[index]
    return quarter, min(amount, wanted)


def best_moves(days: pa.Array, capacities: pa.Array) -> pa.Array:
    """`plan_day` for a batch of site-days: each quarter's `change`, and what is `held` after it."""
    quarters = days.flatten()
    offers = np.column_stack([quarters.field(name).to_numpy() for name in OFFER_FIELDS])
    offsets = np.r_[0, days.value_lengths().to_numpy().cumsum()]
    change, held = np.zeros((2, len(quarters)))
    for (start, stop), capacity in zip(pairwise(offsets), capacities.to_pylist()):
        if capacity:
            change[start:stop] = optimize_daily_schedule(
                offers[start:stop].tolist(), capacity
            )
            held[start:stop] = change[start:stop].cumsum().clip(0, capacity)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([change, held], ["change", "held"])
    )
