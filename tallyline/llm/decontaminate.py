"""Benchmark decontamination by templates.

Numbers, names and units of a text become typed placeholders, so a benchmark
question is found again when its figures or names were replaced. Windows of
template words are hash-joined with those of the benchmark; then the values
behind the placeholders are compared: each value of the question must stand for
the same value throughout the document's copy.

Names are told by their capitals, and a template of few plain words says too
little. So windows of the words as they stand, whatever their case, are joined
as well, and a window of the question counts if either is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import read_table, stored

UNITS = ("%|mm|cm|km|m|mg|kg|g|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?"
         "|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|degrees?")
NUMBER = r"(?<!\p{Nd})\p{Nd}++(?:[.,]\p{Nd}++)*+"
# A capitalised word that does not begin a sentence.
NAME = r"(?<=[^.!?:\s]\s)\p{Lu}\p{Ll}+(?![\p{L}])"
TOKEN = r"(<[a-z]+:[^>]*>|\p{L}+|%)"
PLAIN_TOKEN = rf"({NUMBER}|\p{{L}}+|%)"

WINDOW_WORDS = 8
# Windows with fewer plain words are matched with their values only.
LEAST_PLAIN_WORDS = 4
# Items of fewer words occur in texts that never saw the benchmark.
LEAST_ITEM_WORDS = 3
# Benchmarks up to this many windows are sent to every task whole; larger ones are shuffled by hash.
BROADCAST_WINDOWS = 2_000_000


def _folded(text: Column) -> Column:
    """Lower case, with the one letter that upper case writes as two."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _unmarked(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), "<>", "  ")


def template_tokens(text: Column, values: bool) -> Column:
    """The words of a text, with typed placeholders that hold the value they replace if ``values`` is set."""
    kept = (lambda group: f"${group}") if values else (lambda group: "")
    marked = F.regexp_replace(_unmarked(text), f"({NAME})", f"<name:{kept(1)}>")
    marked = F.regexp_replace(marked, rf"({NUMBER})\s?({UNITS})(?![\p{{L}}])", f"<num:{kept(1)}> <unit:{kept(2)}>")
    # A number before ">" has its placeholder.
    marked = F.regexp_replace(marked, rf"({NUMBER})(?!>)", f"<num:{kept(1)}>")
    return F.regexp_extract_all(_folded(marked), F.lit(TOKEN))


def plain_tokens(text: Column) -> Column:
    """The same words without placeholders."""
    return F.regexp_extract_all(_folded(_unmarked(text)), F.lit(PLAIN_TOKEN))


def _positions(tokens: Column, words: int) -> Column:
    last = F.size(tokens) - words + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _window_hashes(text: Column, lengths: list[int]) -> Column:
    """Hash of each window of template words and of plain words, once each."""
    # The outer transform derives the words once for all windows.
    hashes = F.transform(F.array(template_tokens(text, values=False), plain_tokens(text)), lambda tokens: F.concat(*[
        F.transform(_positions(tokens, n), lambda at: F.xxhash64(F.slice(tokens, at, n))) for n in lengths]))
    return F.array_distinct(F.flatten(hashes))


def valued_windows(rows: DataFrame, key: str, lengths: list[int], whole: bool = False) -> DataFrame:
    """``key``, ``at``, ``hash`` and the placeholder ``slots`` of each window of words.

    A window with placeholders has a second row for its plain words, without
    slots. ``strong`` tells whether its template has enough plain words to be
    matched without the values. With ``whole``, a text shorter than a window is
    one window, and only the longest of ``lengths`` is used.
    """
    def windows(tokens: Column, words: Column | int) -> Column:
        return F.transform(_positions(tokens, words), lambda at: F.struct(at.alias("at"), F.slice(tokens, at, words).alias("words")))

    found = F.transform(F.array(template_tokens(F.col("text"), values=True)), lambda tokens: (
        windows(tokens, F.greatest(F.lit(1), F.least(F.size(tokens), F.lit(max(lengths))))) if whole
        else F.concat(*[windows(tokens, n) for n in lengths])))[0]
    slots = F.filter("words", lambda w: w.startswith("<"))
    parts = (rows.select(key, F.explode(found).alias("window")).select(key, "window.at", "window.words")
             .select(key, "at", "words", slots.alias("slots"), (F.size("words") - F.size(slots) >= F.least(
                 F.size("words"), F.lit(LEAST_PLAIN_WORDS))).alias("strong")))
    template = F.transform("words", lambda w: F.regexp_replace(w, ":.*>", ":>"))
    plain = F.transform("words", lambda w: F.regexp_replace(w, "^<[a-z]+:(.*)>$", "$1"))
    forms = F.array(F.when(F.col("strong"), F.struct(F.xxhash64(template).alias("hash"), F.col("slots").alias("slots"))),
                    F.when(F.size("slots") > 0, F.struct(F.xxhash64(plain).alias("hash"), F.array().cast("array<string>").alias("slots"))))
    return (parts.select(key, "at", "strong", F.size("words").alias("length"), F.explode(F.array_compact(forms)).alias("form"))
            .select(key, "at", "strong", "length", "form.hash", "form.slots"))


def _standing_alone(text: Column) -> Column:
    """A pattern for texts that have an item's words, whatever its values, as sentences or lines of their own."""
    words = F.transform(template_tokens(text, values=False), lambda word: (
        F.when(word.startswith("<num"), F.lit(r"\p{Nd}+(?:[.,]\p{Nd}+)*")).when(word.startswith("<"), F.lit(r"(?:\p{L}+|%)")).otherwise(word)))
    return F.concat(F.lit(r"(?:^|[.!?:;\n])[^\p{L}\p{Nd}]*"), F.array_join(words, r"[^\p{L}\p{Nd}]*"),
                    F.lit(r"[^\p{L}\p{Nd}]*?(?:[.!?\n]|$)"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.2) -> DataFrame:
    """Documents that contain a benchmark item, with replaced figures or names or without.

    Returns ``doc_id``, ``item_id``, ``matched_windows`` and ``share``, the part
    of the item's windows that the document holds with consistent values, for
    each pair whose share is at least ``least_share``. Windows that are only
    found with their own values are left out of the share where that raises it.
    Case and punctuation do not count. An item shorter than a window is one
    window and counts only where it stands alone, as sentences or lines of its
    own; one of one or two words is not looked for. Null and empty texts and
    rows without an id match nothing; rows that repeat an id count as one document.
    """
    items = valued_windows(benchmark.select("item_id", "text"), "item_id", [WINDOW_WORDS], whole=True).where(F.col("length") >= LEAST_ITEM_WORDS)
    items = stored(items.withColumnRenamed("slots", "item_slots").withColumnRenamed("at", "item_at"), "items")
    # No more than WINDOW_WORDS rows.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [WINDOW_WORDS]
    known = items.select("hash").distinct()
    small = items.count() <= BROADCAST_WINDOWS
    hits = docs.select("doc_id", F.explode(_window_hashes(F.col("text"), lengths)).alias("hash"))
    suspects = stored(hits.join(F.broadcast(known) if small else known, "hash", "left_semi")
                      .select("doc_id").where("doc_id is not null").distinct(), "suspects")

    found = valued_windows(docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi"), "doc_id", lengths)
    # Where the same words recur in a document, one occurrence of each set of values is enough.
    found = found.groupBy("doc_id", "hash", "slots").agg(F.min("at").alias("at"))
    pairs = stored(found.join(F.broadcast(items) if small else items, "hash"), "pairs")

    # What each value of the item became in the document: the value it most often meets there.
    pair = ["doc_id", "item_id"]
    bound = (pairs.select(*pair, F.explode(F.arrays_zip("item_slots", "slots")).alias("slot"))
             .groupBy(*pair, F.col("slot.item_slots").alias("item_value"), F.col("slot.slots").alias("value"))
             .agg(F.count("*").alias("n"))
             .groupBy(*pair, "item_value").agg(F.max_by("value", F.struct("n", "value")).alias("value"))
             .groupBy(*pair).agg(F.map_from_entries(F.collect_list(F.struct("item_value", "value"))).alias("became")))
    agreed = F.forall(F.arrays_zip("item_slots", "slots"),
                      lambda slot: F.element_at("became", slot["item_slots"]) == slot["slots"])
    windows, strong = F.count_distinct("item_at"), F.count_distinct(F.when(F.col("strong"), F.col("item_at")))
    matched = (pairs.join(bound, pair, "left").where((F.size("slots") == 0) | agreed)
               .groupBy(*pair).agg(windows.alias("matched_windows"), strong.alias("matched_strong")))
    totals = items.groupBy("item_id").agg(windows.alias("windows"), strong.alias("strong_windows"), F.max("length").alias("length"))
    share = F.greatest(F.col("matched_windows") / F.col("windows"),
                       F.when(F.col("strong_windows") > 0, F.col("matched_strong") / F.col("strong_windows")))
    leaks = (matched.join(totals, "item_id").withColumn("share", share).where(F.col("share") >= least_share)
             .select("doc_id", "item_id", "matched_windows", "share", "length"))
    if min(lengths) == WINDOW_WORDS:
        return leaks.drop("length")
    leaks = stored(leaks, "leaks")
    patterns = benchmark.select("item_id", _standing_alone(F.col("text")).alias("pattern"))
    alone = (docs.select("doc_id", "text").join(leaks.where(F.col("length") < WINDOW_WORDS), "doc_id").join(patterns, "item_id")
             .where(F.rlike(_folded(_unmarked(F.col("text"))), F.col("pattern"))).select(*leaks.columns).distinct())
    return leaks.where(F.col("length") == WINDOW_WORDS).unionByName(alone).drop("length")


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.2) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = stored(leaked_items(docs, benchmark, least_share).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus that contains a benchmark item, and the item."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
