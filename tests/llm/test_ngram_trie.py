"""Probabilities of the trigram model. All texts are made up."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import ngram_trie
from sluice.llm.words import hash_words


@pytest.mark.parametrize("context", ["a", "a b", "c a"])
def test_chances_of_all_next_words_add_up_to_one(spark, context):
    texts = ["a b c", "a b d", "a b d", "c a", "a c a d"]
    model = ngram_trie.NgramModel(spark.createDataFrame([(t,) for t in texts], "text string"))
    # every known word, one word for all unseen ones, and the end of the text
    after = [f"{context} {word}".strip() for word in ["a", "b", "c", "d", "new", ""]]
    tokens, rows = ngram_trie._tokens(next(hash_words(pa.array(after))))
    _, scores = model.token_scores(tokens, rows)
    at = len(context.split())
    total = sum(10 ** scores[rows == k][at] for k in range(len(after)))
    assert total == pytest.approx(1, abs=0.002)


def test_scores_equal_a_plain_trigram_model(spark, monkeypatch):
    # small slices and parts, so that n-grams are counted and looked up across many of them
    monkeypatch.setattr(ngram_trie, "SLICE_BYTES", 300)
    monkeypatch.setattr(ngram_trie, "PART_BYTES", 500)
    texts = [" ".join(f"w{(k * j + j * j) % (5 + k % 9)}" for j in range(k % 17)) for k in range(90)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    learned = [t for k, t in enumerate([*texts, ""]) if k % 4]
    counts = Counter(tuple(words[i:i + n]) for t in learned for words in [[*t.split(), None]]
                     for n in (1, 2, 3) for i in range(len(words) - n + 1))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    unseen = (sum(n == 1 for gram, n in counts.items() if len(gram) == 1) + 1) / (total + 2)

    def score(words):
        result = 0
        for i, word in enumerate(words):
            n = counts[word,]
            chance = (1 - unseen) * n / total if n else unseen
            for size, weight in ((1, 0.3), (2, 0.5)):
                context = tuple(words[i - size:i])
                if i >= size and counts[context]:
                    chance = (weight * counts[*context, word] / counts[context]
                              + (1 - weight) * chance)
            result += math.log10(chance)
        return result

    model = ngram_trie.NgramModel(docs, docs.doc_id % 4 != 0)
    for found in (model.score(), model.score(docs)):
        rows = found.collect()
        assert sorted(r.doc_id for r in rows) == list(range(91))
        for r in rows:
            words = [*([*texts, ""][r.doc_id]).split(), None]
            assert r.score == pytest.approx(score(words), abs=0.0006 * len(words))


def test_more_parts_do_not_repeat_the_words_sent():
    words = [f"w{k * k % 9973}" for k in range(60_000)]
    tokens, rows = ngram_trie._tokens(next(hash_words(pa.array([" ".join(words)]))))
    docs = pa.table({"doc_id": [1], "learn": [True], "asks": [True], "n_tokens": [len(tokens)]})
    row = ngram_trie._pack_slice(0, docs, tokens)

    def sent(parts):
        texts = ngram_trie.Slice(row, parts)
        numbers = np.arange(len(texts.words))
        return texts.ask_words().nbytes + ngram_trie.Grams(texts).ask(numbers).nbytes

    assert sent(32) < 1.3 * sent(2)
