"""Token links against loops over all pairs of tokens. All texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sluice.llm import token_links

SCHEMA = "doc_id long, text string, n_a string, block string, pair string"
TEXTS = [None, "", " ", "one", "the cat sat on the mat", "The  Cat\tsat\n\non the mat.",
         "unbelievably antidisestablishmentarian", "has ▁ in it", "é 你好 🙂\x00 naïve", "a" * 300,
         "<|endoftext|> is plain <s> text", " leading and trailing  ", "12345 + 67890 = 80235",
         "the cat sat on the mat " * 400]


def _plain(texts):
    """Per text: the columns of the operator, from all pairs of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    found = []
    for text in texts:
        whole = " " + (text or "")
        a, b = (a_model.encode(whole, add_special_tokens=False).ids, b_model.encode(text)
                ) if text else ([], [])
        pa = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        pb = [bytes([b_model.id_to_piece(i) and int(b_model.id_to_piece(i)[3:5], 16)])
              if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
              for i in b]
        if b"".join(pa) != whole.encode() or b"".join(pb) != whole.encode():
            a, b, pa, pb = [], [], [], []
        ends_a, ends_b = [*accumulate(map(len, pa))], [*accumulate(map(len, pb))]
        links = [(x, y) for x, ex, px in zip(a, ends_a, pa) for y, ey, py in zip(b, ends_b, pb)
                 if ex - len(px) < ey and ey - len(py) < ex]
        groups, last = [], 0
        for cut in sorted({*ends_a} & {*ends_b}):
            groups.append([[i for i, e in zip(ids, ends) if last < e <= cut]
                           for ids, ends in ((a, ends_a), (b, ends_b))])
            last = cut
        found.append((a, b, groups, links))
    count = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    for a, b, groups, links in found:
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        yield (len(a), len(b), len(groups), len(links),
               sum(count[x, y] == most[x] for x, y in links), sum(count[p] for p in links),
               hashlib.sha256(shown.encode()).hexdigest() if a else "",
               sum(len(x) * len(y) for x, y in groups))


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_links_equal_all_pairs_of_tokens(spark, files):
    texts = [*TEXTS, TEXTS[4], TEXTS[4]]
    ids = [*range(len(TEXTS)), 4, None]
    docs = spark.createDataFrame([(k, t, "x", "y", "z") for k, t in zip(ids, texts)], SCHEMA)
    got = token_links.align_tokens(docs.repartition(3), *files).collect()
    assert Counter(map(tuple, got)) == Counter((k, *row) for k, row in zip(ids, _plain(texts)))
    assert token_links.align_tokens(docs.limit(0), *files).count() == 0


def test_long_texts_are_multiplied_in_pieces(files, monkeypatch):
    tokenizers = token_links.load_tokenizers(*files)
    texts = [t or "" for t in TEXTS]
    whole = token_links._link_texts(texts, tokenizers)
    monkeypatch.setattr(token_links, "PRODUCT_BYTES", 16)
    assert token_links._link_texts(texts, tokenizers) == whole
