"""Mixing sources to target weights.

The words of each source form one stream that is packed into blocks of fixed
length. The mix is a sequence of slots, dealt to output shards in order. A
pseudorandom permutation of all slots gives each its source, so every shard's
source counts are a multinomial draw given the corpus-wide totals, which come
out exactly. A second permutation per source gives each slot its block, so a
source is used up evenly before any of it repeats. Slots and documents then
join by source and block number; nothing is sorted or gathered as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import WORD, read_table, stored

# No document is taken more often than this.
MOST_REPEATS = 3
PERMUTATION_ROUNDS = 16


@dataclass(frozen=True)
class SourcePlan:
    """What the mix takes of one source, in words and in blocks."""

    source: str | None
    number: int
    size: int
    target: float
    blocks: int
    slots: int


def targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Share the total size by weight; what exceeds a source's repeats is shared among the others by weight."""
    total, found = float(sum(sizes)), [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        left = total - sum(found[i] for i in range(len(sizes)) if i not in free)
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most_repeats * sizes[i]}
        for i in full or free:
            found[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / weight
        free = free - full if full else set()
    return found


def plan_mix(sized: DataFrame, weights: tuple[float, ...], block_words: int) -> list[SourcePlan]:
    """One entry per source, in code point order with null last; ``weights`` repeat over them.

    Sources are what the weights are set for, so there is one small row each.
    """
    rows = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                  key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))])
    plans = []
    for i, (row, size, target) in enumerate(zip(rows, sizes, wanted)):
        blocks = -(-size // block_words)
        # The last block of a source may be short, so slots are counted in blocks of mean length.
        slots = min(MOST_REPEATS * blocks, round(target * blocks / size)) if size else 0
        plans.append(SourcePlan(row["source"], i, size, target, blocks, slots))
    return plans


def permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``.

    In each round an index and its mirror image about a random point swap or
    stay, as a hash of the pair decides.
    """
    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        return F.when(F.xxhash64(key, turn, F.greatest(at, mirror)) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), swap)


def drawn_slots(spark: SparkSession, plans: list[SourcePlan], shard_slots: int, seed: int) -> DataFrame:
    """``shard``, ``slot``, ``source_no`` and ``block`` of every slot of the mix."""
    total, ends = sum(p.slots for p in plans), []
    for p in plans:
        ends.append((ends[-1] if ends else 0) + p.slots)
    place = permuted(F.col("id"), F.lit(max(1, total)), F.lit(seed))
    slots = spark.range(total).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / shard_slots).alias("shard"), place.alias("place"))
    end_of = F.array(*[F.lit(e).cast("long") for e in ends]) if ends else F.array().cast("array<long>")
    slots = slots.withColumn("source_no", F.size(F.filter(end_of, lambda e: e <= F.col("place"))))
    known = spark.createDataFrame([(p.number, end - p.slots, max(1, p.blocks)) for p, end in zip(plans, ends)],
                                  "source_no int, first_place long, blocks long")
    turn = F.col("place") - F.col("first_place")
    block = permuted(turn % F.col("blocks"), F.col("blocks"), F.col("source_no") + F.lit(seed + 1))
    return slots.join(F.broadcast(known), "source_no").select("shard", "slot", "source_no", block.alias("block"))


def word_streams(docs: DataFrame, plans: list[SourcePlan], rows: int) -> DataFrame:
    """Give each document its place ``first_word`` in its source's stream of words.

    Documents are numbered within about as many hash buckets as a bucket has
    documents, and buckets within their source, so a source of any size is
    spread over many tasks.
    """
    spark = docs.sparkSession
    buckets = max(1, round(rows**0.5))
    numbers = spark.createDataFrame([(p.source, p.number) for p in plans], "name string, source_no int")
    placed = (docs.join(F.broadcast(numbers), docs["source"].eqNullSafe(numbers["name"])).drop("name")
              .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(buckets))))
    before = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .withColumn("bucket_start", F.sum("words").over(
                  Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")).drop("words"))
    within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("in_bucket", F.sum("size").over(within) - F.col("size"))
            .join(before, ["source_no", "bucket"])
            .withColumn("first_word", F.col("in_bucket") + F.col("bucket_start")).drop("in_bucket", "bucket_start"))


def _blocks_of(block_words: int) -> Column:
    """Numbers of the blocks that a document's words fall into."""
    first, size = F.col("first_word"), F.col("size")
    return F.sequence(F.floor(first / block_words), F.floor((first + size - 1) / block_words))


def _overlap(block: Column, block_words: int) -> tuple[Column, Column]:
    """First word, counted in the document, and number of words that a block holds of it."""
    start = F.greatest(block * block_words - F.col("first_word"), F.lit(0))
    end = F.least((block + 1) * block_words - F.col("first_word"), F.col("size"))
    return start, end - start


def _one_row_each(marked: DataFrame, counted: DataFrame, document: list[str]) -> DataFrame:
    """``marked`` with one row for rows that are alike in the columns of ``document``."""
    repeated = stored(counted.groupBy(*document).count().where("count > 1").drop("count"), "repeated")
    if repeated.isEmpty():
        return marked
    alike = repeated.select(*[F.col(c).alias(f"repeated_{c}") for c in document])
    same = [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in document]
    return (marked.join(alike, same, "left_anti")
            .unionByName(marked.join(alike, same, "left_semi").dropDuplicates(document)))


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block_words: int = 128,
               shard_slots: int = 8192, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns ``doc_id``, ``size`` (words of the text, 0 for null), the
    ``source_size`` and ``target`` of its source, and ``taken``. A null source
    is a source of its own. Repeated rows each get a row and are each taken.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    plans = plan_mix(sized, weights, block_words)
    times = (drawn_slots(spark, plans, shard_slots, seed)
             .groupBy("source_no", "block").agg(F.count("*").alias("times")))
    streams = word_streams(sized.where("size > 0"), plans, sized.count())
    pieces = streams.withColumn("block", F.explode(_blocks_of(block_words)))
    pieces = pieces.withColumn("words", _overlap(F.col("block"), block_words)[1])
    taken = (pieces.join(times, ["source_no", "block"], "left")
             .groupBy("source", "source_no", "bucket", "doc_id", "first_word", "size")
             .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken")))
    empty = sized.where("size = 0").select("source", "doc_id", "size", F.lit(0).cast("long").alias("taken"))
    rows = taken.select("source", "doc_id", "size", "taken").unionByName(empty)
    known = spark.createDataFrame([(p.source, p.size, p.target) for p in plans],
                                  "name string, source_size long, target double")
    return (rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["name"]))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block_words: int = 128,
                shard_slots: int = 8192, seed: int = 7) -> DataFrame:
    """The mix itself: one row per slot and document that fills part of it.

    ``shard`` and ``slot`` give the place in the output, ``first_word`` the
    order within the slot, ``text`` the words taken, joined by single spaces.
    Null and empty texts have no words to take; repeated rows are each taken.

    Places are worked out for rows without their texts. Each document then gets
    the list of its places, so the texts are shuffled once.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    marked = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
    counted = stored(marked.select("doc_id", "source", "text_hash", size.alias("size")).where("size > 0"), "sizes")
    plans = plan_mix(counted, weights, block_words)
    start, length = _overlap(F.col("block"), block_words)
    place = F.struct("shard", "slot", F.greatest(F.col("first_word"), F.col("block") * block_words).alias("first_word"),
                     (start + 1).cast("int").alias("start"), length.cast("int").alias("length"))
    document = ["doc_id", "source", "text_hash"]
    places = (word_streams(counted, plans, counted.count()).withColumn("block", F.explode(_blocks_of(block_words)))
              .join(drawn_slots(spark, plans, shard_slots, seed), ["source_no", "block"])
              .select(*document, "source_no", F.col("first_word").alias("stream_at"), place.alias("place"))
              # One list for each row of the corpus, as long as the row's text at most.
              .groupBy(*document, "source_no", "stream_at").agg(F.collect_list("place").alias("places"))
              .select(*[F.col(c).alias(f"placed_{c}") for c in document], "places"))

    same = [marked[c].eqNullSafe(places[f"placed_{c}"]) for c in document]
    placed = _one_row_each(marked, counted, document).join(places, same)
    # The outer transform splits the text once for all of its places.
    pieces = F.transform(F.array(F.regexp_extract_all("text", F.lit(f"({WORD})"))), lambda words: F.transform(
        "places", lambda p: p.withField("text", F.array_join(F.slice(words, p["start"], p["length"]), " "))))[0]
    return (placed.select("doc_id", "source", F.explode(pieces).alias("piece"))
            .select("piece.shard", "piece.slot", "piece.first_word", "doc_id", "source", "piece.text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    return mix_counts(read_table(spark, folder, "documents"))
