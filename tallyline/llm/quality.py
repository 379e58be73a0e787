"""Quality classifier: histogram gradient-boosted trees over statistics of each document's text.

The trees are fitted on the driver from a bounded sample of labelled documents
and flattened into arrays, so a task scores a batch by walking all trees at
once with numpy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import id_remainder, keep_rows, map_texts, read_table

FEATURES = (
    "chars", "words", "letters_per_word", "distinct_words", "distinct_pairs", "distinct_lines",
    "words_per_line", "upper", "digits", "stops", "symbols", "non_ascii", "ending_symbols",
)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?'\"()-"))
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_BLANK = (_BYTES <= 32)
_HIGH = _BYTES >= 128
_SYMBOL = ~(_UPPER | _DIGIT | _STOP | _LOWER | _BLANK | _HIGH)
_CLASSES = np.stack([_UPPER, _DIGIT, _STOP, _SYMBOL, _HIGH], axis=1).astype(np.float64)


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of FEATURES per text; null and empty texts give zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.split()
        n = max(1, len(words))
        lines = raw.split(b"\n")
        shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / len(raw)
        out[i] = (
            np.log1p(len(raw)), np.log1p(len(words)), sum(map(len, words)) / n,
            len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
            len(set(lines)) / len(lines), np.log1p(n / len(lines)), *shares,
            sum(w[-1] in b"!#$%&*|" for w in words) / n,
        )
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in arrays: node ``k`` has children ``2k+1`` and ``2k+2``."""

    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray       # trees x leaves, in log-odds

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.base)
        if trees:
            rows, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
            node = np.zeros((len(x), trees), np.int64)
            while node[0, 0] < inner if len(x) else False:
                right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
                node = 2 * node + 1 + right
            total += self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.12, ridge: float = 1.0, least_weight: float = 4.0) -> BoostedTrees:
    """Newton boosting of the logistic loss over binned features.

    Without rows the model scores 0.5 everywhere; with one label only it scores
    that label's smoothed share everywhere.
    """
    inner = 2**depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    none = np.zeros((0, inner))
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = node - first
            best = np.full(width, 1e-9)
            cut = np.full(width, bins)
            for f, column in enumerate(binned.T):
                slot = at * bins + column
                g = np.bincount(slot, slope, width * bins).reshape(width, bins)
                h = np.bincount(slot, weight, width * bins).reshape(width, bins)
                gl, hl = g.cumsum(1), h.cumsum(1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                gain = (gl**2 / (hl + ridge) + gr**2 / (hr + ridge)
                        - gl[:, -1:] ** 2 / (hl[:, -1:] + ridge))
                gain[(hl < least_weight) | (hr < least_weight)] = 0
                top = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), top] > best):
                    best[k], cut[k] = gain[k, top[k]], top[k]
                    feature[t, first + k] = f
                    threshold[t, first + k] = edges[f][top[k]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[t, node]] > cut[at])
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (h + ridge)
        margin += leaf[t, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def fit_quality_model(docs: DataFrame, labels: DataFrame, eligible: Column,
                      sample_rows: int = 20_000) -> BoostedTrees:
    """Fit the classifier on labelled documents.

    ``eligible`` is a condition on ``labels`` that says which rows may be
    learned from. At most ``sample_rows`` of them are used, chosen by a hash of
    the id, which bounds what reaches the driver; fewer are all used. A
    repeated label counts once, and null ids and labels are left out.
    """
    chosen = (labels.where(eligible & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_texts(texts, F.col("text"), [F.col("quality_label")],
                     lambda t: {"statistics": list(text_statistics(t))}, "statistics array<double>").toPandas()
    x = np.array(rows["statistics"].tolist()).reshape(-1, len(FEATURES))
    y = rows["quality_label"].to_numpy(np.float64)
    order = np.lexsort([*x.T, y])  # the fit does not depend on the order in which tasks finish
    return fit_trees(x[order], y[order])


def score_documents(docs: DataFrame, model: BoostedTrees, keep: Sequence[Column]) -> DataFrame:
    """``keep`` columns and ``score``, the probability that the document is of good quality.

    Null texts score like empty ones. Rows are scored one by one, so repeated
    rows and repeated ids each get a row.
    """
    return map_texts(docs, F.col("text"), keep,
                     lambda t: {"score": model.scores(text_statistics(t))}, "score double")


def good_documents(docs: DataFrame, model: BoostedTrees, least_score: float = 0.3) -> DataFrame:
    """The documents scored at least ``least_score``, with all their columns."""
    return keep_rows(docs, "text", lambda t: model.scores(text_statistics(t)) >= least_score)


# Labels of one id in five are never learned from, to measure the classifier on.
HOLD_OUT_ONE_IN = 5


def quality_scores(spark: SparkSession, folder: str, least_score: float = 0.3) -> DataFrame:
    """Score every document of the corpus and say whether it passes the quality threshold."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", HOLD_OUT_ONE_IN) == 0
    model = fit_quality_model(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = score_documents(docs, model, [F.col("doc_id"), held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
