import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import token_counts as tc

PIECES = (("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -1.5), ("aba", -2.5), ("▁▁", -4.0))
BYTES = [(f"<0x{b:02X}>", 0.0) for b in range(256)]


def reference(pieces):
    return tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *pieces, *BYTES], 0, True))


@settings(max_examples=300, deadline=None)
@given(st.text("ab é漢", max_size=25))
def test_counts_equal_the_tokenizer(text):
    counter = tc.TokenCounter(tc.UnigramVocabulary(PIECES, min(s for _, s in PIECES)))
    expected = len(reference(PIECES).encode("▁" + text.replace(" ", "▁")).ids) if text else 0
    assert counter.tokens(text) == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_corpus_counts(spark, small_dir):
    vocabulary = tc.UnigramVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = reference(vocabulary.pieces)
    counts = {r["doc_id"]: r["n_tokens"] for r in tc.document_token_counts(spark, small_dir).collect()}
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect():
        assert counts[r["doc_id"]] == len(tokenizer.encode("▁" + r["text"].replace(" ", "▁")).ids)


def test_odd_rows(odd_docs, no_docs):
    vocabulary = tc.UnigramVocabulary(PIECES, -4.0)
    rows = tc.count_tokens(odd_docs, vocabulary).collect()
    assert len(rows) == odd_docs.count() and {r["n_tokens"] for r in rows if r["doc_id"] in (2, 3)} == {0}
    assert tc.count_tokens(no_docs, vocabulary).count() == 0
