"""Joining rows to figures of their group, where one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows in ``size``.

    Groups with more than a thousandth of all rows are broadcast: there are fewer than a thousand, so
    no task gathers a large group.  The others meet in an ordinary join.  Both tables are read twice;
    store them first if they are costly to compute.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * MOST_LARGE_GROUPS > total
    large = F.broadcast(groups.filter(is_large))
    rest = rows.join(large.select(key), key, "left_anti").join(groups.filter(~is_large), key)
    return rows.join(large, key).unionByName(rest)
