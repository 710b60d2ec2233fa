"""Tokens, page texts, quality and toxicity, against plain versions. All texts are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adflow.llm import bpe, html, quality, token_files, toxicity
from adflow.llm.shared_files import reading

DOCS = "doc_id long, text string, source string, ids string, row long"
ODD = ["", None, " ", "one", "It's 'll  <|endoftext|> don't\n\n x ", "é\x85　日本 ²½ \U0001F600", "a" * 5000, "ab ab ab " * 300, "İ. Σ, ﬁ"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def docs(spark):
    random.seed(7)
    letters = "ab  \n\t'stlre.,é١²_-"
    texts = ODD + ["".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(300)]
    # Columns beside doc_id, text and source have names that the operators use themselves.
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "x", k) for k, t in enumerate(texts)] + [(3, "one", "s0", "x", 3)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_bpe_equals_the_tokenizer_and_decodes(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = sorted(bpe.encode_documents(docs, path, decode=True).collect())
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == [
        (k, model.encode(t, add_special_tokens=False).ids) for k, t in texts
    ]
    assert [r.decoded for r in got] == [t for _, t in texts]
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_sections_of_long_texts_encode_alike():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        model = bpe.Codec(file.read())
    text = "some words, and  more 'll words\n" * 50
    parts = list(bpe.sections(text, most=100))
    assert len(parts) > 5 and "".join(parts) == text
    assert np.concatenate([model.encode([p])[0] for p in parts]).tolist() == model.encode([text])[0].tolist()


def test_token_files_round_trip(docs, spark):
    path = tokenizer_path("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, end_id=2, frame_tokens=50)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    expected = [[*model.encode(t, add_special_tokens=False).ids, 2] for _, t in texts]
    assert [(r.doc_id, r.n_tokens) for r in got] == [(k, len(e)) for (k, _), e in zip(texts, expected, strict=True)]
    assert [r.start for r in got] == [sum(map(len, expected[:k])) for k in range(len(expected))]
    found = []
    for r in files.collect():
        with reading(r.path) as source:
            found += [ids.tolist() for ids in token_files.TokenFileReader(source).find(7)]
    assert found == [expected[[k for k, _ in texts].index(7)]]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path, end_id=2)).count() == 0


def test_a_damaged_frame_is_refused():
    sink = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(sink)
    writer.add(1, np.arange(1000))
    writer.close()
    data = bytearray(sink.getvalue().to_pybytes())
    reader = token_files.TokenFileReader(pa.BufferReader(bytes(data)))
    assert reader.at(0).tolist() == list(range(1000))
    reader.table[0, 2] ^= 1
    reader.unpacked = None
    with pytest.raises(ValueError, match="damaged"):
        reader.at(0)


PAGE = """<html><head><title>T</title><script>var a="</p><p>x";</script></head><body>
<header><a href=/>Home</a></header><div class="cookie-notice">We use cookies, a great many of them, on every page.</div>
<nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><!-- <p>no</p> -->
<article><h1>Head &amp; tail</h1><p>First   long <b>paragraph</b> of the text,<br>with more.<p>So.
<aside>An aside that is quite long but does not belong to the article at all.</aside>
<p>1 &lt; 2 and a < b, the last paragraph of this text.</article>
<form><label>Your name</label><input><button>Send</button></form>
<section id="comments"><p>First! A reader says a lot here, in one long and winding comment.</p></section>
<footer>&copy; us</footer>"""


def test_page_text(spark):
    text = "Head & tail\nFirst long paragraph of the text, with more.\nSo.\n1 < 2 and a < b, the last paragraph of this text."
    pages = [(1, None, PAGE, "x"), (2, "u", None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x"), (5, "u", "<nav>x</nav>", "x")]
    got = html.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in got} == {1: text, 2: "", 3: "", 4: "", 5: ""}


@pytest.mark.parametrize(
    "before, after",
    [
        ('<div class="layout has-sidebar"><article>', "</article>{}</div>"),
        ('<article class="post category-search comments-open">', "</article>{}"),
        ('<div class="page with-sidebar"><div>', "</div>{}</div>"),
    ],
)
def test_words_of_a_wrapper_do_not_hide_the_text(before, after):
    text = [f"Paragraph {k} of a text that goes on for a while, so that it is plainly what the page is about." for k in range(6)]
    beside = '<div class="sidebar"><p>Other things to read, none of which belong to the text.</p></div>'
    comments = '<div id="comments"><p>A reader says something long and winding about the text here.</p></div>'
    page = f"<body><nav><a href=/>Home</a></nav>{before}<p>{'<p>'.join(text)}{after.format(beside)}<footer>us</footer>"
    assert html.main_text(page) == "\n".join(text)
    assert html.main_text(f"<body><article><p>{'<p>'.join(text)}</article>{beside}{comments * 20}") == "\n".join(text)


def test_minimum_cut_equals_brute_force():
    rng = random.Random(5)
    for _ in range(40):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 1) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(labels, scores=scores, edges=edges):
            wrong = sum(abs(s) for s, keep in zip(scores, labels, strict=True) if keep != (s > 0))
            return wrong + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html.minimum_cut(scores, edges)) == pytest.approx(best)


def test_repeated_windows_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        assert quality.repeated_window_words(words) == len(covered)


def test_shared_lines_are_taken_off(spark):
    def own(k):
        return " ".join(f"w{k}x{i}" for i in range(25))

    rows = [(k, "h", f"{own(k)}\nAccept  all cookies\n{own(-k - 1)}") for k in range(12)]
    rows += [(100 + k, "h", "\n".join([f"a{k}", *["Accept all cookies"] * 9, f"b{k}"])) for k in range(12)]
    rows += [(200 + k, "h", own("copy") + "\n" + own("same")) for k in range(12)]  # copies aren't boilerplate
    rows += [(300, "h", None), (301, None, own(7)), (302, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in quality.judge_documents(docs, max_repeat_percent=100, max_line_documents=10).collect()}
    kept = {k for k, r in got.items() if r.kept}
    assert kept == {*range(12), *range(200, 212), 301}
    assert got[0].left_words == 50 and not got[100].base_failed
    assert quality.judge_documents(docs.limit(0)).count() == 0


def test_every_line_of_a_shared_footer_is_taken_off(spark):
    footer = "\n".join(" ".join(f"{name}{i}" for i in range(30)) for name in ("terms", "contact", "imprint", "owner"))
    rows = [(k, "h", f"own{k} text{k} here{k}\n{footer}") for k in range(12)]
    rows += [(100 + k, "few", f"own{k} text{k} here{k}\n{footer}") for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.left_words, r.kept) for r in quality.judge_documents(docs, max_line_documents=10).collect()}
    assert got == {k: (3, False) for k in range(12)} | {100 + k: (123, True) for k in range(10)}


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where("doc_id % 3 <> 1"))
    scored = toxicity.score_documents(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id")
    r = scored.agg(
        F.avg(F.expr("case when toxic = 1 then int(score >= 0.7) end")), F.avg(F.expr("case when toxic = 0 then int(score >= 0.7) end"))
    ).first()
    assert r[0] > 0.7 and r[1] < 0.01


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()]
    assert len(scores) == 3 and max(scores) < 0.5


def test_word_pattern_reads_all_white_space():
    assert re.fullmatch(r"[\x20\x09-\x0D]+", " \t\n\v\f\r") and quality.WHITE == " \t\n\v\f\r"


def test_cut_by_parts_is_the_cheapest():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randint(1, 9)
        scores = [rng.choice([-3.0, -1.0, -0.4, 0.3, 0.9, 2.5]) + rng.random() / 100 for _ in range(n)]
        edges = {(a, b): rng.choice([0.3, 0.7, 1.0]) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4}

        def cost(side):
            parted = sum(w for (a, b), w in edges.items() if side[a] != side[b])
            return parted + sum(abs(s) for s, content in zip(scores, side) if content != (s > 0))

        best = min((tuple(bool(m >> k & 1) for k in range(n)) for m in range(1 << n)), key=cost)
        assert abs(cost(html.minimum_cut(scores, edges)) - cost(best)) < 1e-9


def test_no_text_is_lost_to_wrappers_and_open_elements():
    line = "The harbour wall was built by hand in nine years and still keeps the sea out. "
    article = f"<article><p>{line * 4}</p></article>"
    for page in (f"<form id=page><nav>Home About</nav>{article}</form>", f"<nav><button>Menu</nav>{article}", f"<video src=x>{article}<svg>"):
        assert html.main_text(page) == (line * 4).strip()
    assert html.main_text(f"{article[:-14]}So <math><mi>a</mi><mo>=</mo><mn>3</mn></math> holds.</p></article>").endswith("So a=3 holds.")
    cells = "".join(f"<td>{'word ' * (k % 70)}</td>" for k in range(60_000))
    assert len(html.main_text(f"<article>{article}<table><tr>{cells}</table></article>")) > 1_000_000
