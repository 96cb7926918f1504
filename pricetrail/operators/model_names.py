"""One clean make-and-model name per listing, learnt from all titles.

Sellers write titles freely: in capitals, with trims and with slogans. A name
begins as the first word and takes in the next one as long as enough titles go
on alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def canonical_models(listings: DataFrame, least_titles: int = 5, least_percent: int = 10) -> DataFrame:
    """The name of each listing and the number of listings that bear it.

    The next word joins a name while at least ``least_titles`` titles, and at
    least ``least_percent`` of a hundred that start with the name so far, start with
    the longer name. Words are lower-cased and parted by Unicode white space. Titles
    without words, and NULL ones, have the name ''.

    The beginnings of a title are told apart by the running sum of the hashes of
    their words and places, so the rows that are counted stay small and as many
    as there are words, however long a title is.

    Columns: id, name, listings.
    """
    words = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), r"(?U)\s+"), lambda w: w != "")
    titled = listings.select("id", words.alias("words")).withColumn("title", F.md5(F.array_join("words", " ")))
    titles = titled.groupBy("title").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))

    so_far = Window.partitionBy("title").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word_hash = F.xxhash64("place", "word").cast("decimal(20,0)")
    begun = (titles.select("title", "n", F.posexplode("words").alias("place", "word"))
             .select("title", "n", "place", F.sum(word_hash).over(so_far).alias("begin"), word_hash.alias("last")))
    longer = begun.groupBy("place", "begin").agg(
        F.sum("n").alias("titles"), F.first(F.col("begin") - F.col("last")).alias("shorter"))
    before = longer.select((F.col("place") + 1).alias("place"), F.col("begin").alias("shorter"),
                           F.col("titles").alias("of"))
    ends = (longer.join(before, ["place", "shorter"])
            .where((F.col("titles") < least_titles) | (100 * F.col("titles") < least_percent * F.col("of")))
            .select("place", "begin"))
    lengths = begun.join(ends, ["place", "begin"]).groupBy("title").agg(F.min("place").alias("length"))

    named = titled.join(lengths, "title", "left").select("id", F.array_join(
        F.slice("words", 1, F.coalesce("length", F.size("words"))), " ").alias("name"))
    return named.join(named.groupBy("name").agg(F.count(F.lit(1)).alias("listings")), "name").select(
        "id", "name", "listings")
