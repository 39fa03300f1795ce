"""Telling rows that are surely not in a long list of values from those that may be.

Joining texts with a list too long to broadcast shuffles every text. A bitmap of
the listed values' hashes never takes more than 16 MB, whatever the length of the
list, so it can go to every executor; then only rows whose bit is set need moving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values are hashed to 2**27 bits.
HASH_BITS = 27
#: Bits of one bitmap, as bitmap_construct_agg makes them.
BITMAP_BITS = 1 << 15


def _place(value: Column) -> Column:
    return F.xxhash64(value).bitwiseAND(F.lit((1 << HASH_BITS) - 1).cast("long"))


def _marked(rows: DataFrame, value: Column, listed: DataFrame) -> DataFrame:
    """Each row as the column row, so that its own columns can have any names, and maybe_listed."""
    places = listed.select(_place(F.col(listed.columns[0])).alias("place")).select(
        F.floor(F.col("place") / BITMAP_BITS).alias("part"), (F.col("place") % BITMAP_BITS).alias("bit")
    )
    # At most 4096 bitmaps of 4 KB.
    bitmaps = F.broadcast(places.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    placed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), _place(value).alias("place"))
    bit = (F.col("place") % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = placed.withColumn("part", F.floor(F.col("place") / BITMAP_BITS)).join(bitmaps, "part", "left")
    return marked.select("row", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)).alias("maybe_listed"))


def maybe_listed(rows: DataFrame, value: Column, listed: DataFrame) -> DataFrame:
    """rows with the boolean column maybe_listed, false only for values that listed lacks.

    listed: one column of the value's type. A value that isn't listed can still
    be marked true; its chance grows with the length of the list.
    """
    return _marked(rows, value, listed).select("row.*", "maybe_listed")


def without_listed(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """rows, with all their columns, whose value in column isn't in the same column of listed; rows without a value stay."""
    marked = _marked(rows, F.col(column), listed.select(column))
    found = listed.select(F.col(column).alias("listed_value"))
    checked = marked.filter("maybe_listed").join(found, F.col("row")[column] == F.col("listed_value"), "left_anti")
    return marked.filter("not maybe_listed").select("row.*").union(checked.select("row.*"))
