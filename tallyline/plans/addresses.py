"""Different spellings of one delivery address, found by the words and numbers they share."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.linked import linked_groups

_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
# A shorter address says too little to be taken for part of a longer one.
LEAST_SHARED_WORDS = 3


def address_words(addresses: pd.Series) -> pd.Series:
    """The words of each address in order: compatibility form, lower case, without punctuation."""
    return addresses.map(lambda a: _WORD.findall(unicodedata.normalize("NFKC", a).lower()))


def contained_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of rows where all words of ``a`` are among those of the larger ``b``.

    ``sets`` has ``name``, ``block`` and ``words``; only rows of one block are
    compared. A set can only lie in sets that hold its rarest word, so it is
    looked up under that word alone.
    """
    words = sets.select("name", "block", "words", F.explode("words").alias("word"))
    often = words.groupBy("block", "word").agg(F.count("*").alias("n"))
    small = (words.where(F.size("words") >= LEAST_SHARED_WORDS).join(often, ["block", "word"])
             .groupBy("name", "block", "words").agg(F.min_by("word", F.struct("n", "word")).alias("word"))
             .select(F.col("name").alias("a"), "block", "word", F.col("words").alias("inner")))
    return (small.join(words, ["block", "word"])
            .where((F.size("inner") < F.size("words")) & (F.size(F.array_except("inner", "words")) == 0))
            .select("a", F.col("name").alias("b")))


def address_groups(addresses: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per address with its group's smallest address and the deliveries of both.

    Addresses match if they hold the same numbers in the same order and the same
    words, or if one only adds words to the other, such as a note to the courier.
    ``delivered`` has the ``address`` of each delivery.
    """
    number = F.filter("all_words", lambda w: w.rlike(r"\p{Nd}"))
    in_order = F.pandas_udf(address_words, "array<string>")
    read = addresses.select("address", in_order("address").alias("all_words")).select(
        "address", F.to_json(number).alias("block"), F.array_sort(F.array_distinct("all_words")).alias("words"))
    # Spellings with equal words are one set, named by its smallest address; without words each stands alone.
    alone = F.when(F.size("words") == 0, F.col("address"))
    names = read.groupBy("block", "words", alone.alias("alone")).agg(F.min("address").alias("name"))
    links = contained_sets(names.where(F.size("words") > 0).select("name", "block", "words"))
    leaders = linked_groups(links).select(F.col("member").alias("name"), "leader")
    named = (read.withColumn("alone", F.coalesce(alone, F.lit(""))).join(
        names.withColumn("alone", F.coalesce("alone", F.lit(""))), ["block", "words", "alone"])
        .join(leaders, "name", "left").select("address", F.coalesce("leader", "name").alias("group_address")))
    counts = delivered.where(F.col("address").isNotNull()).groupBy("address").agg(F.count("*").alias("deliveries"))
    counted = named.join(counts, "address", "left").select(
        "address", "group_address", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"))
    totals = counted.groupBy("group_address").agg(F.sum("deliveries").alias("group_deliveries"))
    return counted.join(totals, "group_address").select("address", "group_address", "deliveries", "group_deliveries")
