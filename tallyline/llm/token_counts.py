"""Number of tokens that a unigram tokenizer makes of each text, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming keeps the best score up to there and how many
pieces it took. Pieces hold blanks only in front, so words are counted one by
one and a word that comes again is looked up.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import map_texts, read_table

BLANK = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0
WORDS_REMEMBERED = 1_000_000
_PART = re.compile(" *[^ ]+| +$")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log scores; ``least`` is the lowest score of any piece, special ones included."""

    pieces: tuple[tuple[str, float], ...]
    least: float

    @classmethod
    def read(cls, path: str) -> UnigramVocabulary:
        """The vocabulary of a SentencePiece model file, whose unknown characters fall back to bytes."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        return cls(tuple((model.id_to_piece(i), model.get_score(i)) for i in ids if not special[i]),
                   min(map(model.get_score, ids)))


class TokenCounter(dict):
    """Counts tokens; as a dictionary it remembers the counts of words seen."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self.unknown = vocabulary.least - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # A piece with a blank behind other characters would join words.
        self.by_word = not any(BLANK in piece.lstrip(BLANK) for piece, _ in vocabulary.pieces)

    def __missing__(self, part: str) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[part] = count = self.best_count(part.replace(" ", BLANK))
        return count

    def best_count(self, text: str) -> int:
        """Pieces on the best-scoring path; of equal paths the one whose last piece is longer, as tokenizers choose."""
        score, count = [0.0] + [None] * len(text), [0] * (len(text) + 1)
        done = 0

        def settle(upto: int) -> None:
            # A character that is no piece by itself may be unknown; it becomes its bytes.
            nonlocal done
            while done < upto:
                done += 1
                if not single[done]:
                    unknown = score[done - 1] + self.unknown
                    if score[done] is None or unknown > score[done]:
                        score[done], count[done] = unknown, count[done - 1] + len(text[done - 1].encode("utf-8", "replace"))

        single = [False] * (len(text) + 1)
        start_of = [0] * (len(text) + 1)
        for last, (size, gain) in self.automaton.iter(text):
            end, start = last + 1, last + 1 - size
            settle(last)
            if size == 1:
                single[end] = True
            total = score[start] + gain
            if score[end] is None or total > score[end] or (total == score[end] and start < start_of[end]):
                score[end], count[end], start_of[end] = total, count[start] + 1, start
        settle(len(text))
        return count[len(text)]

    def tokens(self, text: str | None) -> int:
        """Tokens of a text with a blank put in front; none for null or empty texts."""
        if not text:
            return 0
        spaced = " " + text.replace(BLANK, " ")
        return sum(map(self.__getitem__, _PART.findall(spaced))) if self.by_word else self[spaced]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row."""
    made: list[TokenCounter] = []

    def compute(texts: list) -> dict:
        if not made:
            made.append(TokenCounter(vocabulary))
        return {"n_tokens": [made[0].tokens(t) for t in texts]}

    return map_texts(docs, F.col("text"), [F.col("doc_id")], compute, "n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document of the corpus; the vocabulary is looked for in ``TOKENIZER_DIR`` unless given."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), UnigramVocabulary.read(path))
