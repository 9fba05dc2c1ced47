"""Personal data, page text, toxicity and language-model scores."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomflow.llm import language_model
from roomflow.llm.main_text import blocks_of, extracted, kept_text, main_text, minimum_cut
from roomflow.llm.private_data import KINDS, find_spans, masked, plain_spans
from roomflow.llm.toxicity import ToxicityModel, score_texts

# Made-up contact data.
DISGUISED = {
    "write john at example dot com now": ["john at example dot com"],
    "a.b [at] ex-ample (dot) org": ["a.b [at] ex-ample (dot) org"],
    "plus one two one two five five five zero one two three four": ["plus one two one two five five five zero one two three four"],
    "jоhn@example.com": ["jоhn@example.com", "hn@example.com"],
    "ping 192[.]168[.]1[.]1 now": ["192[.]168[.]1[.]1"],
    "ask ann@site[.]org now": ["ann@site[.]org"],
    "ask ann(@)site.org now": ["ann(@)site.org"],
    "host one nine two dot one six eight dot one dot one": ["one nine two dot one six eight dot one dot one"],
    "host 192 dot 168 dot one dot 1 nine": ["192 dot 168 dot one dot 1 nine"],
    "card 4111 1111 1111 one one one one.": ["4111 1111 1111 one one one one"],
    "call plus 1 (two one two) 555 zero one 23 today": ["plus 1 (two one two) 555 zero one 23"],
    "call +1 212 555 0123. One of us answers": ["+1 212 555 0123"],
    "write ann @ site . org today": ["ann @ site . org"],
    "we met at noon dot matrix printers": [],
    "look at the dot com": [],
    "one two three, at last": [],
}


@pytest.mark.parametrize("text", DISGUISED)
def test_disguised_data_maps_back_to_the_source(text):
    assert [text[a:b] for _, a, b, _ in find_spans(text)] == DISGUISED[text]


def test_plain_spans_equal_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choices("a1.@-_ ", k=rng.randint(1, 24)))
        found = plain_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == 1] == [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


def test_numbers_of_any_length():
    zeros = "0" * 5000
    assert plain_spans(f"{zeros}1.2.3.{zeros}") == [(1, 0, 10006)] and plain_spans(f"{zeros}256.2.3.4") == []


def test_masking_keeps_the_rest(spark):
    rows = spark.createDataFrame([("x@y.org, +1 (212) 555-0123, 4111 1111 1111 1111, 10.0.0.1 end",), (None,), ("",), ("4111 1111 1111 1112",)], "text string")
    assert [r[0] for r in rows.select(masked(F.col("text"))).collect()] == ["[EMAIL], [PHONE], [CARD], [IP] end", None, "", "4111 1111 1111 1112"]
    assert KINDS == ("email", "ip", "card", "phone")


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = 6
        leanings, edges = list(rng.normal(size=n)), {(i, j): float(rng.random()) for i in range(n) for j in range(i) if rng.random() < 0.5}
        cost = lambda keep: sum(abs(x) for x, k in zip(leanings, keep, strict=True) if (x > 0) != k) + sum(c for (i, j), c in edges.items() if keep[i] != keep[j])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(minimum_cut(leanings, edges)) == pytest.approx(best)


def test_main_text_of_odd_pages(spark):
    page = "<title>T</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First <b>li</b>ne.<p>Second\n line.</article><div class='comments'><p>I agree!</p></div><footer>&copy; me</footer>"
    assert main_text(page) == "A & B First line. Second line."
    rows = spark.createDataFrame([(None,), ("",), ("<article>x",), ("<script>never closed",)], "html string")
    assert [r[0] for r in rows.select(extracted(F.col("html"))).collect()] == ["", "", "x", ""]
    assert len(main_text("<p" * 300_000)) == 600_000


# Made-up pages whose wrappers have names that often mark boilerplate.
@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article><div class=sidebar><p>More</div></div>",
    "<div class='sidebar-layout'><article>{}</article></div>",
    "<article class='post comments-open'>{}</article><div class=comments><article class=comment-body><p>I agree with all of this!</article></div>",
    "<div class='page sidebar-right'><div>{}</div></div><footer>me</footer>",
])
def test_names_of_wrappers_do_not_lose_the_text(page):
    text = "The first paragraph tells at length what the page is about, with all the words that it takes to make it a long one, and then some more."
    assert main_text("<nav><a href=/>Home</a></nav>" + page.format(f"<h1>Title</h1><p>{text}<p>{text}")).removeprefix("Title ") == f"{text} {text}"


PARAGRAPH = "A paragraph tells at length what the page is about, with all the words that it takes to make it a long one, and then a few more."


@pytest.mark.parametrize("name", ["newsletter", "comments", "sponsored-ad", "cookie-notice", "related", "sidebar"])
def test_boilerplate_inside_an_article_goes(name):
    page = f"<article><h1>Title</h1><p>{PARAGRAPH}</p><div class='{name}'><p>{PARAGRAPH.upper()}</p></div><p>{PARAGRAPH}</p></article>"
    assert main_text(page) == f"Title {PARAGRAPH} {PARAGRAPH}"


def test_hidden_is_an_attribute_not_a_word():
    for start in ("<article title='A hidden gem'>", "<main class='flex hidden md:block'>", "<article data-x=\"it's hidden\">"):
        assert main_text(f"{start}<p>{PARAGRAPH}") == PARAGRAPH
    assert main_text(f"<article><p>{PARAGRAPH}</p><div hidden>x</div><div class=a style='color:red; display: none'>y</div>") == PARAGRAPH


def test_pages_of_comments_or_notices_have_no_main_text():
    assert main_text(f"<div class=comments><p>{PARAGRAPH}<p>{PARAGRAPH}</div>") == main_text(f"<div id='cookie-notice'>{PARAGRAPH}</div>") == ""


def test_long_pages_take_little_time():
    page = "".join(f"<div><p>{'word ' * (i % 40)}{'.' * (i % 2)}</p><a href=x>link {i}</a></div>" for i in range(6000))
    start = time.perf_counter()
    kept_text(blocks := blocks_of(page))
    assert len(blocks) >= 11_000 and time.perf_counter() - start < 5


def test_toxicity_of_texts_not_learnt_from(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("mora", "tilu", "sande", "korve", "belin") for b in ("s", "ta", "nor", "", "le")]
    # Made-up insults: a stem with changing endings marks the toxic texts.
    text = lambda toxic: " ".join(rng.choices(words, k=30) + (["grubzak" + rng.choice(["", "en", "ol", "ig"])] * 2 if toxic else []))
    rows = spark.createDataFrame([(i, text(i % 4 == 0), 9.0) for i in range(400)] + [(400, None, 1.0), (401, "", 1.0)], "id int, text string, label double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None), (9999, 1)], "id int, toxic int")
    model = ToxicityModel.learn(rows, labels, "id", "text", "toxic")
    scored = {r.id: r.score for r in score_texts(rows, model, "text", "score").collect()}
    assert len(scored) == 402 and all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400))
    assert scored[400] == scored[401] < 0.5
    assert score_texts(rows.limit(0), model, "text", "score").count() == 0


def test_language_model_counts_and_beats_word_frequencies(spark):
    rng = random.Random(5)
    phrases = ["red fish swims", "Old dog sleeps", "green bird sings"]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(60)] + [None, "", "unseen words"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "red fish", "x")], "id int, text string, score string")
    scored = {r.id: r for r in language_model.score_texts(rows, "id", "text", F.col("id") < 50).collect()}
    train = [w for t in texts[:50] for w in [*t.lower().split(), ""]]
    known = set(train)
    for key, row in scored.items():
        tokens = [*(("red fish" if key is None else texts[key]) or "").lower().split(), ""]
        base = sum(np.log10((train.count(w) + 1) / (len(train) + len(known) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in known for w in tokens), len(train))
        assert row.base_score == pytest.approx(base) and row.held_out == (key is None or key >= 50)
    assert sum(scored[i].score for i in range(50, 60)) > 0.6 * sum(scored[i].base_score for i in range(50, 60))


def test_every_previous_word_is_a_context_of_its_own(spark):
    # After a word always comes its partner; contexts that mixed several words would have to guess among partners.
    rows = spark.createDataFrame([(i, f"left{i} right{i} " * 100) for i in range(600)], "id int, text string")
    scored = language_model.score_texts(rows, "id", "text", F.lit(True)).agg(F.sum("score"), F.sum("n_tokens")).first()
    assert scored[0] / scored[1] > np.log10(0.7)


def test_pairs_of_a_frequent_word_are_shared_by_buckets():
    rng = np.random.default_rng(5)
    names, known = np.arange(50) * 8 + 3, np.full(50, 10)
    known[7] = 4 * language_model.PART_TOKENS
    tokens = rng.integers(0, 50, 5000).astype(np.uint32)
    word, context, bucket, pair_of = language_model._pairs(tokens, names, known, 8)
    assert (word[pair_of] == tokens).all() and (context[pair_of] == np.roll(tokens, 1)).all()
    assert set(bucket[word != 7]) == {3} and len(set(bucket[word == 7])) == 5


def test_predicted_probabilities_sum_to_one():
    rng = np.random.default_rng(5)
    words, classes = 30, 8
    pairs = np.sort(rng.choice(words * classes, 90, replace=False))
    word_of, contexts, counts = np.unique(pairs // classes, return_inverse=True)[1], pairs % classes, rng.integers(1, 50, 90)
    words = word_of.max() + 1
    seats = language_model.sample(word_of, contexts, counts, words, classes, 1, 0)
    totals = {"customers": np.bincount(contexts, weights=counts, minlength=classes), "known_words": words, **seats}
    for context in range(classes):
        # All known words and, last, an unknown one.
        own = np.zeros(words + 1)
        own[word_of[contexts == context]] = seats["own"][contexts == context]
        parent = np.pad(seats["parent"], ((0, 0), (0, 1)))
        chances = language_model.predicted(own, parent, np.arange(words + 1), np.full(words + 1, context), totals)
        assert (chances > 0).all() and abs(chances.sum() - 1) < 1e-9
