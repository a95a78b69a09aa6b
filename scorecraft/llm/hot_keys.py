"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000                           # a key is hot if it has more than one row in this many


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str, how: str = "inner", total: int | None = None) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``; no key gathers its rows in one task.

    ``size`` is the column of ``table`` that counts the key's rows in ``rows``; it is left out of the result. Hot
    keys hold more than a thousandth of all counted rows, so there are fewer than a thousand of them at any data
    size. Every task gets those few; only rows of the other keys move. ``how`` is "inner" or "left".
    ``total``: the number of counted rows or more, if known.
    """
    total = table.agg(F.sum(size)).first()[0] or 0 if total is None else total
    hot = table.where(F.col(size) * SHARE > total)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return (rows.join(F.broadcast(hot.drop(size)), key)
            .unionByName(rest.join(table.where(F.col(size) * SHARE <= total).drop(size), key, how)))
