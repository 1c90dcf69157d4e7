"""Operators that judge each text by itself, against plain versions of the same rules."""

import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedway.llm import contamination, language, pieces, repetition, secrets, site_style, url_rules
from feedway.llm.text import words
from feedway.session import ensure_importable


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, secrets string").drop("secrets")


def longest_repeats(parts):
    def common(i, j):
        n = 0
        while max(i, j) + n < len(parts) and parts[i + n] == parts[j + n]:
            n += 1
        return n

    return [max((common(i, j) for j in range(len(parts)) if i != j), default=0) for i in range(len(parts))]


def test_repeat_lengths_equal_a_plain_search():
    rnd = random.Random(1)
    for _ in range(150):
        texts = ["".join(rnd.choice("ab c\n\t ") for _ in range(rnd.randint(0, 40))) for _ in range(5)]
        codes, bounds, vocabulary = words(pa.array(texts))
        assert [vocabulary[c] for c in codes] == [w for t in texts for w in t.split()]
        assert repetition.repeat_lengths(codes, bounds).tolist() == [n for t in texts for n in longest_repeats(t.split())]


def test_few_texts_are_sorted_at_once(monkeypatch):
    sizes, sort = [], repetition.repeat_lengths
    monkeypatch.setattr(repetition, "repeat_lengths", lambda codes, bounds: sizes.append(len(codes)) or sort(codes, bounds))
    text = " ".join(f"w{k:06}" for k in range(20_000))
    profile = repetition._profile(pa.array([text] * 20)).to_pylist()
    assert profile == 20 * [{"n_words": 20_000, "n_repeat_words": 0, "n_long_repeat_words": 0, "longest_repeat": 0}]
    assert max(sizes) <= 140_000


def test_repetitive_short_and_missing_texts_are_rejected(spark):
    ensure_importable(spark)
    clean = " ".join(f"w{k}" for k in range(80))
    texts = [clean, "again and again " * 40, None, "", clean + "\nw1 w2\nw1 w2\n\n", "few words"]
    r = repetition.repetition(F.col("text"))
    rows = table(spark, texts).select("doc_id", repetition.acceptable(r).alias("kept"), r["n_words"].alias("n"),
                                      *[c.alias(n) for n, c in repetition.line_and_character_counts(F.col("text")).items()]).collect()
    assert [x.kept for x in rows] == [True, False, False, False, True, False]
    assert [x.n for x in rows] == [80, 120, 0, 0, 84, 2]
    assert rows[4].n_dup_lines == 1 and rows[2].word_chars == 0


@pytest.fixture(scope="module")
def proto():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return pieces.model_bytes()


def test_pieces_equal_the_library(proto):
    decoder = pieces.Decoder(proto)
    own, library, rnd = pieces.Encoder(proto), sentencepiece.SentencePieceProcessor(model_proto=proto), random.Random(2)
    parts = ["a", "e", " ", "  ", "\n", "\t", "é", "▁", "①", "the", "ing", "😀", "\0", "ﬁ", "<s>", "tion", "0", ".", ",", "!!", "　", "\xa0", "中", "²."]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        ids = own.encode(text).tolist()
        assert ids == library.encode(text) + [library.eos_id()]
        assert decoder.texts(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_pieces_as_columns(spark, proto):
    ensure_importable(spark)
    rows = table(spark, ["a text", None, "", "  x "]).select(pieces.encode(F.col("text"), proto).alias("ids")).select("ids", pieces.decode(F.col("ids"), proto).alias("t")).collect()
    assert [r.t for r in rows] == ["a text", "", "", "  x "]
    assert rows[1].ids == rows[2].ids == [2]


def test_secrets_equal_a_plain_search(spark):
    """The credentials here are made up for the test."""
    either = lambda w: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
    names = "|".join([*map(either, ("password", "passwd", "secret", "token")), either("api") + "_?" + either("key")])
    plain = [("assign", re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]

    def search(text):
        found = [(m.start(), k, m.end()) for k, (_, r, group, least) in enumerate(plain) for m in r.finditer(text or "") if len(m[group]) >= least]
        return [(plain[k][0], start, end) for start, k, end in sorted(found)]

    rnd = random.Random(3)
    parts = ["password", "Token", "SECRET", "api_key", "apikey", "=", ":", " ", "'", '"', "abcdef", "12345", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "😀", "é", "\n", "ſecret"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25))) for _ in range(1500)] + [None, ""]
    for r in secrets.scan(table(spark, texts)).collect():
        assert [(x.kind, x.start, x.end) for x in r.secrets if x.kind in secrets.BASE] == search(texts[r.doc_id])


def test_secrets_without_id_and_masks(spark):
    """The credential is made up for the test."""
    docs = spark.createDataFrame([(None, "a token=abcdefgh é"), (1, "x"), (1, "token=abcdefgh")], "doc_id bigint, text string")
    found = secrets.scan(docs).select(secrets.masked(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert sorted(r.t for r in found) == ["[secret]", "a [secret] é", "x"]


def test_tiles_catch_reordered_passages():
    assert contamination.tiles([7, 8, 9, 10, 11, 12, 99, 1, 2, 3, 4, 5, 6], list(range(1, 13))) == [(0, 6, 6), (7, 0, 6)]
    assert contamination.tiles([1, 2, 3], list(range(1, 13))) == []


def test_contaminated_documents(spark):
    item = [f"w{k}" for k in range(20)]
    docs = table(spark, ["before " + " ".join(item) + " after", " ".join([*item[10:], "and", *item[:10]]), " ".join(item[:6]), None, "", "W0, w1! " + " ".join(item[2:])])
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in contamination.contaminated(docs, benchmark).collect()} == {(0, 5, 1), (1, 5, 2), (5, 5, 1)}
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_half_an_item_counts_though_its_words_repeat(spark):
    half = "to be or not to be or not to be".split()
    benchmark = spark.createDataFrame([(5, " ".join([*half, *(f"w{k}" for k in range(10))]))], "item_id bigint, text string")
    found = contamination.contaminated(table(spark, [" ".join(half), " ".join(half[:9])]), benchmark).collect()
    assert [(r.doc_id, r.covered) for r in found] == [(0, 0.5)]


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
            "<article><h1>Head &amp; line</h1><p><b>One\n two<br><p>Three</p><div class=comments>me too</div></article><footer>&copy;</footer></body></html>")
    rows = site_style.main_text(spark.createDataFrame([("http://a/x", page), (None, None), ("b", "")], "url string, html string")).collect()
    assert sorted(r.main_text for r in rows) == ["", "", "Head & line\n\nOne two\n\nThree"]


def test_site_style_removes_what_pages_of_a_host_repeat(spark):
    pages = [(f"http://h/{k}", f"<body><div class=x1>Same line everywhere</div><div class=x2>Text number {k}</div></body>") for k in range(8)]
    rows = site_style.main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.main_text for r in rows} == {f"Text number {k}" for k in range(8)}


def test_site_style_works_inside_articles(spark):
    page = lambda text: f"<body><article><h1>About {text}</h1><p>Text {text}</p><div class=x1><p>Read on in our app</p></div></article></body>"
    pages = [(f"http://h/{k}", page(k)) for k in range(8)] + [(f"http://copies/{k}", page("one")) for k in range(8)]
    rows = site_style.main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.main_text for r in rows} == {f"About {k}\n\nText {k}" for k in range(8)} | {"About one\n\nText one\n\nRead on in our app"}


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1", "http://x.net", "http://x.net/", "https://example.com/de/1?q", "http://q.org/fr/", "no scheme", None, "http://notnet/"]
    labelled = spark.createDataFrame([(f"http://h{k}.com/{'casino' if k % 2 else 'news'}/{k}", bool(k % 2)) for k in range(60)], "url string, bad boolean")
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*urls, "http://z.com/casino/7"])], "page_id int, url string")
    got = {r.page_id: (r.verdict.host, r.verdict.path, r.verdict.rule, r.verdict.verdict) for r in url_rules.judge(pages, labelled).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("x.net", "", None, "allow"), 2: ("x.net", "/", "net/", "block"),
                   3: ("example.com", "/de/1", "example.com/de/", "block"), 4: ("q.org", "/fr/", "org/fr/", "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("notnet", "/", None, "allow"), 8: ("z.com", "/casino/7", None, "block")}


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs.where(held_out), docs.where(~held_out))
    right, n = found.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("double")), F.count("*")).first()
    assert n > 100 and right > 0.97
    odd = language.identify(table(spark, [None, "", "123 ..."]), docs).select("language.lang").collect()
    assert {r.lang for r in odd} == {"und"}
