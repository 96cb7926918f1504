"""A small filter that keeps the rows whose key occurs in another table.

Stored tables grow with every run while a run touches few of their keys. Before
the two are joined, the keys are marked in a bitmap of fixed size by their hash,
and the bitmap is broadcast. Stored rows whose place is unmarked are dropped
where they are read, so what is shuffled follows the size of the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 27  # 16 MB of bits, however many keys there are


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PLACES)) + 1


def maybe_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` occurs in ``keys``, and a few others.

    Others pass by chance: one in a hundred when ``keys`` has a million distinct
    keys, most of them beyond a few hundred million. A join must follow.
    """
    marks = (keys.select(_place(key).alias("_place"))
             .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")))
    bit = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.expr("substring(_marks, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumns({"_bucket": F.bitmap_bucket_number(_place(key)), "_bit": bit})
            .join(F.broadcast(marks), "_bucket")
            .where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
            .drop("_bucket", "_bit", "_marks"))
