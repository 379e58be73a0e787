"""Perplexity of documents under a class-based bigram model.

Exchange clustering sorts frequent words into classes so that a word's class
predicts the class of the next. Every other word of the training texts then
moves to the class that most raises the likelihood, from the classes counted
beside it; only words that training never saw join a class by their ending. A
text's probability is the product of the class transitions and of each word's
share of its class, both smoothed.

All counts come from the whole corpus, those behind the clustering too; only the
table of which frequent word follows which reaches Spark's driver. To score,
documents are dealt into blocks, a block asks for the counts and classes of its
own words, and the answer meets the block's texts in one task. So no task needs
the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import ROWS_AT_A_TIME, count_in_texts, id_remainder, read_table, stored

# The end of a document as a token; no word is empty.
END = b""
UNSEEN = 0.1
# Weight of a class's overall share against the transitions counted.
TRANSITION_PRIOR = 5.0
BLOCK_BYTES = 32 << 20
# Words whose neighbour counts are laid out at once.
WORDS_AT_A_TIME = 4096
# What the class of its ending counts for when a word is placed, in units of log-likelihood.
ENDING_PRIOR = 6.0


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


@dataclass(frozen=True)
class WordClasses:
    """Class of each frequent word and of each known ending; the end has class 0 to itself.

    ``others`` has the ``word`` and ``placed`` class of every other training word.
    """

    words: dict[bytes, int]
    endings: dict[bytes, int]
    count: int
    others: DataFrame | None = None

    def of(self, word: bytes) -> int:
        """Class of a frequent word, or the one that a word's ending suggests."""
        found = self.words.get(word)
        for size in (4, 3, 2, 1):
            if found is None:
                found = self.endings.get(word[-size:])
        return 1 if found is None else found


def exchange(pairs: np.ndarray, classes: int, rounds: int = 6) -> np.ndarray:
    """Cluster words by moving one at a time to the class that most raises the bigram likelihood.

    ``pairs[a, b]`` counts word ``b`` after word ``a``. Word 0 keeps class 0.
    """
    n = len(pairs)
    label = np.concatenate([[0], 1 + np.arange(n - 1) % max(1, classes - 1)])
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    for _ in range(rounds):
        moved = 0
        for w in range(1, n):
            after, before, itself = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = label[w]
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            # Likelihood of the table with the word in each class, up to what all share.
            rows, columns = table.sum(1) + before, table.sum(0) + after
            change = ((gain(table + after) - gain(table)).sum(1) + (gain(table.T + before) - gain(table.T)).sum(1))
            own = np.diag(table)
            change += (gain(own + after + before + itself) - gain(own + after) - gain(own + before) + gain(own))
            change -= gain(rows + after.sum() + itself) - gain(rows) + gain(columns + before.sum() + itself) - gain(columns)
            change[0] = -np.inf
            new = int(change.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            if new != old:
                label[w] = new
                member[w] = np.eye(classes)[new]
                moved += 1
        if not moved:
            break
    return label


def learn_classes(docs: DataFrame, classes: int = 40, frequent: int = 1000) -> WordClasses:
    """Cluster the ``frequent`` commonest words of all documents by the words around them.

    ``frequent`` squared bounds what reaches Spark's driver.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    common = (count_in_texts(texts, lambda rows: Counter(chain.from_iterable((t or b"").lower().split() for t in rows)), "binary")
              .orderBy(F.desc("n"), "value").limit(frequent).collect())
    if not common:
        return WordClasses({END: 0}, {}, classes)
    words = [END, *[bytes(r["value"]) for r in common]]
    number = {w: i for i, w in enumerate(words)}

    def count_pairs(rows: list) -> dict[int, int]:
        # A text begins after the end of another.
        seen = np.array([0, *[number.get(w, -1) for t in rows for w in tokens(t)]])
        pairs = (seen[:-1] * len(number) + seen[1:])[(seen[:-1] >= 0) & (seen[1:] >= 0)]
        return dict(zip(*np.unique(pairs, return_counts=True)))

    pairs = count_in_texts(texts, count_pairs, "long").toPandas()
    table = np.zeros(len(words) ** 2)
    table[pairs["value"].to_numpy(np.int64)] = pairs["n"]
    label = exchange(table.reshape(len(words), -1), classes)

    votes: dict[bytes, np.ndarray] = {}
    for word, cluster in zip(words[1:], label[1:].tolist()):
        for size in (1, 2, 3, 4):
            if len(word) > size:
                votes.setdefault(word[-size:], np.zeros(classes))[cluster] += 1
    known = WordClasses(dict(zip(words, label.tolist())), {e: int(v.argmax()) for e, v in votes.items()}, classes)
    member = np.eye(classes)[label]
    return replace(known, others=place_words(texts, known, member.T @ table.reshape(len(words), -1) @ member))


def place_words(texts: DataFrame, known: WordClasses, moves: np.ndarray) -> DataFrame:
    """``word`` and its ``placed`` class for each word of ``texts`` that is not among the frequent ones.

    ``moves[a, b]`` counts class ``b`` after class ``a``. A word adds to the
    likelihood of a class in proportion to how often it stands before and after
    each other class, so these counts, at most twice the classes for a word, are
    all that its place depends on.
    """
    classes = known.count
    smooth = moves + 0.5
    after = np.log(smooth / smooth.sum(1, keepdims=True)).T
    before = np.log(smooth / smooth.sum(0, keepdims=True))
    gain = np.concatenate([after, before])
    sides = [f"side_{i}" for i in range(2 * classes)]

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4 * ROWS_AT_A_TIME):
                vocabulary: dict[bytes, int] = {END: 0}
                numbers, lengths = _numbered(batch.column(0).slice(start, 4 * ROWS_AT_A_TIME).to_pylist(), vocabulary)
                kind = np.fromiter(map(known.of, vocabulary), np.int64, len(vocabulary))
                rare = np.array([w not in known.words for w in vocabulary])
                row, seen, chosen = np.cumsum(rare) - 1, kind[numbers], rare[numbers]
                first = row[numbers[chosen]] * 2 * classes
                # Every text ends with the end, so a word always has a next token.
                keys = np.concatenate([first + np.roll(seen, -1)[chosen], first + classes + _previous(seen, lengths)[chosen]])
                word, side = np.divmod(np.sort(keys), 2 * classes)
                names = pa.array([*vocabulary], pa.binary()).filter(pa.array(rare))
                # The table of words and sides is mostly zeros, so it is laid out for a few words at a time.
                for top in range(0, len(names), WORDS_AT_A_TIME):
                    some = slice(*np.searchsorted(word, [top, top + WORDS_AT_A_TIME]))
                    n = min(WORDS_AT_A_TIME, len(names) - top)
                    counts = np.bincount(side[some] * n + word[some] - top, minlength=2 * classes * n).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([names.slice(top, n), *map(pa.array, counts.reshape(-1, n))],
                                                     names=["word", *sides])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, *counts = batch.columns
            total = np.stack([c.to_numpy() for c in counts], axis=1) @ gain
            total[np.arange(len(word)), np.fromiter(map(known.of, word.to_pylist()), np.int64, len(word))] += ENDING_PRIOR
            total[:, 0] = -np.inf
            yield pa.RecordBatch.from_arrays([word, pa.array(total.argmax(1), pa.int32())], names=["word", "placed"])

    # One row a word, mostly zeros, takes far less room in the shuffle than a row for each word and neighbour.
    counted = (texts.mapInArrow(beside, ", ".join(["word binary", *[f"{c} int" for c in sides]]))
               .groupBy("word").agg(*[F.sum(c).alias(c) for c in sides]))
    return stored(counted.mapInArrow(choose, "word binary, placed int"), "word-classes")


def _numbered(texts: list, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts one after another, and the number of tokens of each; new words are added."""
    numbers, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = tokens(text)
        lengths[i] = len(words)
        numbers.append(np.fromiter([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64, len(words)))
    return np.concatenate([np.zeros(0, np.int64), *numbers]), lengths


def _previous(kind: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Class before each token; a text begins after the end of another."""
    before = np.roll(kind, 1)
    before[np.cumsum(lengths) - lengths] = 0
    return before


def _block_words(blocks: DataFrame, classes: WordClasses) -> DataFrame:
    """Each block's words with the class their form suggests and their count in training texts."""
    def count(table: pa.Table) -> pa.Table:
        vocabulary: dict[bytes, int] = {}
        numbers, lengths = _numbered(table.column("text").to_pylist(), vocabulary)
        learnt = np.repeat(~table.column("held_out").to_numpy(), lengths)
        n = len(vocabulary)
        return pa.table({
            "block": pa.array(np.full(n, table.column("block")[0].as_py()), pa.int64()),
            "word": pa.array([*vocabulary], pa.binary()),
            "kind": pa.array(np.fromiter(map(classes.of, vocabulary), np.int64, n), pa.int32()),
            "n": pa.array(np.bincount(numbers[learnt], minlength=n), pa.int64())})

    return blocks.groupBy("block").applyInArrow(count, "block long, word binary, kind int, n long")


def _class_moves(blocks: DataFrame, known: DataFrame, classes: int, id_type: str) -> DataFrame:
    """Each document's token counts, its words' summed weight, and its class transitions in order.

    A transition is the class before times the number of classes plus the class itself.
    """
    def walk(texts: pa.Table, answers: pa.Table) -> pa.Table:
        vocabulary = {w: i for i, w in enumerate(answers.column("word").to_pylist())}
        n, kind = answers.column("n").to_numpy(), answers.column("kind").to_numpy()
        numbers, lengths = _numbered(texts.column("text").to_pylist(), vocabulary)
        seen, ends = kind[numbers], np.cumsum(lengths)
        moves = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                         pa.array(_previous(seen, lengths) * classes + seen, pa.int32()))
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(lengths),
                         "n_known": np.add.reduceat((n > 0)[numbers].astype(np.int64), ends - lengths),
                         "weight": np.add.reduceat(np.log10(n + UNSEEN)[numbers], ends - lengths), "moves": moves})

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        walk, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, weight double, moves array<int>")


def _count_moves(documents: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one in ``documents``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes**2, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=classes**2)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["move", "n"])

    moves = np.zeros(classes**2)
    for r in documents.select("moves").mapInArrow(count, "move int, n long").groupBy("move").agg(F.sum("n").alias("n")).collect():
        moves[r["move"]] = r["n"]
    return moves.reshape(classes, classes)


def score_documents(docs: DataFrame, held_out, classes: WordClasses) -> DataFrame:
    """Log10 probability of every document under the word and the class model.

    ``held_out`` is a condition on ``docs``; what it marks is scored but not
    learned from. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words alone),
    ``score`` and its ``perplexity``. Null texts consist of the end alone, and
    repeated rows each count.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", held_out.alias("held_out"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 + total // BLOCK_BYTES))
    blocks = rows.select(dealt.alias("block"), "doc_id", "held_out", "text")

    # Tasks get the small tables only.
    found, kind = _block_words(blocks, replace(classes, others=None)), F.col("kind")
    if classes.others is not None:
        found, kind = found.join(classes.others, "word", "left"), F.coalesce("placed", "kind")
    everywhere = Window.partitionBy("word")
    known = stored(found.select(
        "block", "word", kind.alias("kind"), F.sum("n").over(everywhere).alias("n"),
        (F.min("block").over(everywhere) == F.col("block")).alias("first")), "known-words")
    of_class, words_of = np.zeros(classes.count), np.zeros(classes.count)
    for r in known.where("first and n > 0").groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        of_class[r["kind"]], words_of[r["kind"]] = r["n"], r["words"]
    trained = int(of_class.sum())

    id_type = docs.schema["doc_id"].dataType.simpleString()
    walked = stored(_class_moves(blocks, known.select("block", "word", "kind", "n"), classes.count, id_type), "class-moves")
    moves = _count_moves(walked.where("not held_out"), classes.count)
    share = (of_class + UNSEEN) / (of_class + UNSEEN).sum()
    step = np.log10((moves + TRANSITION_PRIOR * share) / (moves.sum(1, keepdims=True) + TRANSITION_PRIOR))
    # A token counts its class transition and its share of the class.
    value = (step - np.log10(of_class + UNSEEN * (words_of + 1))).ravel()
    in_all = float(np.log10(trained + UNSEEN * (words_of.sum() + 1)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = batch.column(batch.num_columns - 1)
            ends = np.cumsum(taken.value_lengths().to_numpy())
            sums = np.add.reduceat(value[taken.flatten().to_numpy()], np.append(0, ends[:-1])) if len(ends) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums)], names=[*batch.schema.names[:-1], "by_class"])

    fields = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, weight double"
    return walked.mapInArrow(add_up, f"{fields}, by_class double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("weight") - F.col("n_tokens") * F.lit(in_all)).alias("base_score"),
        (F.col("weight") + F.col("by_class")).alias("score"),
        F.pow(F.lit(10.0), -(F.col("weight") + F.col("by_class")) / F.col("n_tokens")).alias("perplexity"))


# One document in ten is kept out of training, to measure the model on.
HOLD_OUT_ONE_IN = 10


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus with a model of the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", HOLD_OUT_ONE_IN) == 0
    return score_documents(docs, held_out, learn_classes(docs.where(~held_out)))
