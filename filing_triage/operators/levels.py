"""Days on which a team's backlog moved to a new level."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.operators import extract, history
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import ship_package

LEAST_DAYS = 7
#: What a split costs, in multiples of the usual change from one day to the next.
SPLIT_COST = 10


def _spreads(values: list[int]) -> Iterator[tuple[int, int]]:
    """For the first 1, 2, ... values, twice their median and their summed distance from it."""
    ordered: list[int] = []
    total = low = 0  # low: the sum of the smaller half, without a middle value
    for value in values:
        half, odd = divmod(len(ordered), 2)
        if odd:
            low += min(value, ordered[half])
        elif ordered and value < ordered[half - 1]:
            low += value - ordered[half - 1]
        insort(ordered, value)
        total += value
        half, odd = divmod(len(ordered), 2)
        yield ordered[half] + ordered[half - 1 + odd], total - 2 * low - odd * ordered[half]


def find_levels(totals: list[int]) -> list[tuple[int, int]]:
    """Where each level of a series begins, and twice its median.

    Levels last ``LEAST_DAYS`` days or more. The series is cut where the summed
    distances from the levels' medians and the costs of the splits are smallest;
    of equal ones, that with the fewest splits counts, then the earliest.
    """
    n = len(totals)
    steps = sorted(abs(a - b) for a, b in zip(totals, totals[1:])) or [0]
    split = SPLIT_COST * max(2, steps[len(steps) // 2] + steps[(len(steps) - 1) // 2])
    # For the series from each day on: its cost, number of splits, next level's begin and first median.
    best: list[tuple[int, int, int, int] | None] = [None] * n + [(0, 0, n, 0)]
    for begin in range(n - LEAST_DAYS, -1, -1):
        options = []
        for end, (median, spread) in enumerate(_spreads(totals[begin:]), begin + 1):
            rest = best[end]
            if end - begin >= LEAST_DAYS and rest:
                more = end < n
                options.append((2 * spread + more * split + rest[0], more + rest[1], end, median))
        best[begin] = min(options)
    found, at = [], 0
    while at < n and best[at]:
        found.append((at, best[at][3]))
        at = best[at][2]
    return found


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day")
    levels = find_levels(series["total"].tolist())
    return pd.DataFrame([(series["staff_grouping"].iloc[0], series["day"].iloc[at], before / 2, after / 2)
                         for (_, before), (at, after) in zip(levels, levels[1:])],
                        columns=["staff_grouping", "shift_day", "level_before", "level_after"])


def backlog_shifts(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per team, the days on which its unreconciled backlog moved to a new level and stayed there.

    A team's series has one value per day, so a task holds no more than that.
    """
    ship_package(snapshots.sparkSession)
    rows = history.latest_loads(extract.current_rows_by_day(snapshots, rules),
                                ["staff_grouping", *history.STOCK_COLUMNS])
    totals = rows.groupBy("staff_grouping", "day").agg(F.sum(C.four_stock_backlog()).alias("total"))
    return totals.groupBy("staff_grouping").applyInPandas(
        _shifts, "staff_grouping string, shift_day date, level_before double, level_after double")
