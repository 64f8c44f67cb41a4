"""Dictionary segmentation against a plain left-to-right scanner."""

import random
from collections import Counter

import regex
from pyspark.sql import functions as F

from sluice.operators.terms import fine_terms, segment, segment_pattern, smart_terms, trie_pattern
from sluice.plans.phrases import count_phrases

WORDS = ["运行", "运行在", "spark应用", "spark", "数据", "数据流", "a.b", "流处理"]
STOPS = ["的", "the"]


def scan(text, words, stops):
    """Longest dictionary word at each position, else an ASCII letter-digit run, else one Han
    character; anything else skipped; stop words dropped."""
    s = text.lower()
    vocab = set(words)
    longest = max(len(w) for w in words)
    out, i = [], 0
    while i < len(s):
        hit = next((k for k in range(min(longest, len(s) - i), 0, -1) if s[i:i + k] in vocab), 0)
        if hit:
            out.append(s[i:i + hit])
            i += hit
            continue
        m = regex.match(r"[a-z0-9]+|\p{Han}", s[i:])
        if m:
            out.append(m.group(0))
            i += len(m.group(0))
        else:
            i += 1
    return [t for t in out if t not in set(stops)]


def test_smart_example(spark):
    df = spark.createDataFrame([("运行在spark应用",)], "t string")
    words = ["运行", "运行在", "spark应用"]
    got = df.select(smart_terms(F.col("t"), words, []).alias("x")).first().x
    assert got == ["运行在", "spark应用"]


def test_trie_pattern_prefers_longer_words():
    p = regex.compile(trie_pattern(["ab", "abc", "b"]))
    assert p.match("abcd").group(0) == "abc"
    assert p.match("abd").group(0) == "ab"


def test_smart_matches_scanner_on_random_text(spark):
    rnd = random.Random(11)
    alphabet = list("运行在数据流处理的 spark应用 THE the a.b ab1 _-,。\t　Hi")
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    texts += ["SPARK应用运行在运行", "spark应用s", "a.b.c", "数据流处理流"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(smart_terms(F.col("t"), WORDS, STOPS).alias("x")).collect()]
    for t, g in zip(texts, got):
        assert g == scan(t, WORDS, STOPS), t


def test_segment_pattern_quotes_special_characters(spark):
    df = spark.createDataFrame([("a.b axb a|b",)], "t string")
    pattern = segment_pattern(["a.b", "a|b"])
    got = df.select(F.regexp_extract_all("t", F.lit(pattern), 0).alias("x")).first().x
    assert got == ["a.b", "axb", "a|b"]


def test_fine_mode_adds_every_dictionary_word(spark):
    df = spark.createDataFrame([("运行在spark应用 x1",), (None,)], "t string")
    words = ["运行", "运行在", "spark应用", "行在"]
    rows = df.select(fine_terms(F.col("t"), words, []).alias("x")).collect()
    assert rows[0].x == ["运行在", "运行", "行在", "spark应用", "x1"]
    assert rows[1].x is None


def test_a_dictionary_joined_as_a_table_cuts_like_a_pattern(spark):
    rnd = random.Random(3)
    alphabet = list("运行在数据流处理的 spark应用 THE the a.b ab1 _-,。\t　Hi𠀀")
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "数据流处理流", "数据流处理流", "SPARK应用运行在运行", "𠀀的运行在"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    entries = [("word", w) for w in [*WORDS, "的", " Spark "]] + [("stop", s) for s in STOPS]
    dictionary = spark.createDataFrame(entries, "kind string, term string")
    for mode in ("smart", "fine"):
        by_pattern, by_join = ({r.id: r.terms for r in segment(rows, "t", dictionary, mode, limit)
                                .collect()} for limit in (100, 0))
        assert by_join == by_pattern
        assert len(by_join) == len(texts) and by_join[200] is None
    nothing = segment(rows, "t", dictionary.limit(0)).where("id = 202").first()
    assert nothing.terms == list("数据流处理流")


def test_a_joined_dictionary_sends_no_pieces_through_the_driver(spark, tmp_path, capsys):
    stored = str(tmp_path / "texts")
    spark.createDataFrame([("数据流处理",), ("运行的spark应用",)], "t string").write.parquet(stored)
    rows = spark.read.parquet(stored)  # stored tables have a size, by which Spark chooses joins
    dictionary = spark.createDataFrame([("word", w) for w in WORDS], "kind string, term string")
    segment(rows, "t", dictionary, pattern_words=0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_phrases_repeated_in_texts_become_terms(spark, tmp_path):
    # made-up messages: one phrase across two texts, one twice within a text, one overlapping itself
    texts = ["您的订单已发货", "订单已取消 ok", "哈哈哈", "订单已取消 ok", None, "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "content string")
    dictionary = spark.createDataFrame([("word", "发货"), ("stop", "的")], "kind string, term string")
    got = count_phrases(rows, "content", dictionary, str(tmp_path / "dictionary"))
    distinct = {t for t in texts if t}
    seen = Counter(t[i:i + k] for t in distinct for k in (2, 3, 4) for i in range(len(t) - k + 1)
                   if regex.fullmatch(r"\p{Han}+", t[i:i + k]))
    words = [p for p, n in seen.items() if n > 1] + ["发货"]
    cut = [scan(t, words, ["的"]) for t in distinct]
    assert {r.term: (r.n, r.n_texts) for r in got.collect()} == {
        term: (sum(c.count(term) for c in cut), sum(term in c for c in cut))
        for c in cut for term in c}
    learned = spark.read.parquet(str(tmp_path / "dictionary"))
    assert {r.term for r in learned.where("kind = 'word'").collect()} == set(words)
