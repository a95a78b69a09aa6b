"""Filters that keep texts from being shuffled when few of them are wanted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26                  # 8 MB, whatever the number of documents


def only_with_ids(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id occurs in ``members``, and few others, without moving any text.

    The ids' hashes are marked in a bit map of fixed size, which every task gets.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    page, bit = F.floor(place / 32768), (place % 32768).cast("bigint")
    marks = members.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    octet = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = octet.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return (docs.withColumn("page", page).join(F.broadcast(marks), "page").where(marked).drop("page", "marks"))
