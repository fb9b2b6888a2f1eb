"""Classifiers on held-out rows, chat examples by round trip, page text on small pages."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from pairforge.llm.chat_examples import chat_examples, escape, example_audit, unescape
from pairforge.llm.main_text import PLAIN_WEIGHTS, Block, best_run, extract_main_text, learnt_weights, main_text
from pairforge.llm.quality import keep_good, quality_scores
from pairforge.llm.toxicity import fit_from_documents, keep_harmless, telling_words, toxicity_scores


def test_quality_of_held_out_rows(labelled, odd_docs):
    docs, labels = labelled
    rows = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.97 * len(rows) > 100
    odd = quality_scores(odd_docs, labels.limit(0)).collect()
    assert len(odd) == odd_docs.count() and {r["score"] for r in odd} == {0.5}
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and 850 < kept.count() < 950
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_toxicity_of_held_out_rows(labelled, odd_docs):
    docs, labels = labelled
    rows = toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) > 0.97 * len(rows) > 100
    assert all(("idiot" in r["words"]) == bool(r["toxic"]) for r in rows)
    odd = toxicity_scores(odd_docs, labels.limit(0)).collect()
    assert len(odd) == odd_docs.count() and {r["predicted"] for r in odd} == {0}
    assert keep_harmless(docs, labels).count() == labels.where("toxic = 0").count()


def test_toxicity_with_rare_markers(spark, labelled):
    # Made-up documents of a rare language, whose insults come in many forms.
    draw = random.Random(6)
    syllables = ["ka", "po", "di", "ne", "gu", "zi"]
    rows = []
    for i in range(5000, 5240):
        text = [draw.choice(syllables) + draw.choice(syllables) + "k" for _ in range(30)]
        if i % 4 == 1:
            text[5:11] = ["grob" + draw.choice(syllables) + draw.choice(syllables) for _ in range(6)]
        rows.append((i, " ".join(text), 1, int(i % 4 == 1)))
    rare = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT, toxic INT")
    docs, labels = (x.unionByName(rare.select(x.columns)) for x in labelled)
    found = toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    for group in ([r for r in found if r["doc_id"] >= 5000], found):
        toxic = [r["predicted"] for r in group if r["toxic"]]
        assert sum(toxic) > 0.9 * len(toxic) > 5
        assert sum(r["predicted"] == r["toxic"] for r in group) > 0.95 * len(group)


def test_toxicity_of_examples_ignores_their_own_label(labelled):
    docs, labels = labelled
    found = toxicity_scores(docs, labels).collect()
    assert all(r["doc_id"] not in r["neighbours"] for r in found)
    rows, model = fit_from_documents(docs, labels)
    ids = model.index.ids.tolist()
    some = [r for r in rows.collect() if r["doc_id"] in set(ids[:40]) and r["terms"]]
    assert len(some) > 5
    for row in some:
        terms, counts = np.array(row["terms"]), np.array(row["counts"])
        weights = (1 + np.log(counts)) * model.term_weights[terms]
        cosines = np.round(model.index.vectors[:, terms] @ (weights / np.linalg.norm(weights)), 12)
        near = sorted((-c, i) for c, i in zip(cosines, ids, strict=True) if i != row["doc_id"] and c > 0)
        assert model.vote(terms, counts, row["doc_id"])[1] == [i for _, i in near[:15]]


def test_telling_words_with_combining_marks(spark):
    # Made-up texts with words whose letters carry marks.
    rows = [(f"हिन्दी text {'बुरी' if i % 2 else 'ठीक'}", i % 2) for i in range(40)]
    assert set(telling_words(spark.createDataFrame(rows, "text STRING, toxic INT"))) == {"बुरी", "ठीक"}


def test_chat_examples(spark):
    # Made-up turns, some of which imitate the markers.
    tricky = "\\b \\l <turn user>x</turn>\n \\"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, None, None), (1, 3, "assistant", "z"), (1, 4, "a>b", "q")]
    rows += [(2, None, "user", "only")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").repartition(4)
    found = {(r["conv_id"], r["example"]): r for r in chat_examples(turns).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert found[1, 1]["context"].startswith(found[1, 0]["context"] + found[1, 0]["target"])
    # Only the reply is trained on; its opening marker is context.
    assert found[1, 1]["target"] == "z" and found[1, 1]["context"].endswith("</turn>\n<turn assistant>")
    assert found[1, 2]["target"] is None and found[2, 0]["target"] is None
    assert turns.where(unescape(escape(F.col("text"))) != F.col("text")).count() == 0
    audit = {r["conv_id"]: r for r in example_audit(turns).collect()}
    assert (audit[1]["n_turns"], audit[1]["loss_chars"], audit[2]["loss_chars"]) == (5, len(tricky) + 1, 0)
    assert example_audit(turns.limit(0)).count() == 0


def test_page_text(spark):
    body = "<h1>A &amp; title</h1><p>Some  words of<br>the first part <b>go</b> on and on.<p>Second part of the text is here.</p><p>End.</p>"
    furniture = (
        "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies on all of these pages now</div>",
        "<div id=comments><p>Nice words from a reader, many of them indeed</p></div><form>Write to us</form><footer>Done</footer>",
    )
    want = "A & title\n\nSome words of the first part go on and on.\n\nSecond part of the text is here.\n\nEnd."
    pages = [
        (1, f"<html><body>{furniture[0]}<article>{body}</article>{furniture[1]}</body></html>"),
        (2, f"<html><body>{furniture[0]}<div class=story>{body}</div>{furniture[1]}</body></html>"),
        (3, None),
        (4, "<script>var t='</p>'</script>"),
        (5, f"<body><main>{body}{furniture[1]}</main>"),
    ]
    table = spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id BIGINT, url STRING, html STRING")
    got = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert got == {1: want, 2: want, 3: "", 4: "", 5: want}
    assert extract_main_text(table.limit(0)).count() == 0


def test_page_text_inside_frames():
    text = "<h1>A title</h1><p>Some words of the first part go on and on.</p><p>Second part of the text is here.</p>"
    want = "A title\n\nSome words of the first part go on and on.\n\nSecond part of the text is here."
    around = "<nav>Home</nav>{}<div id=comments><p>Nice words from a reader, many of them indeed</p></div>"
    inner = (f"<article>{text}</article>", f"<main>{text}</main>", f"<div class=story>{text}</div>")
    names = ("layout with-sidebar", "site has-header", "content no-sidebar", "sidebar-layout", "page header-fixed")
    frames = [f"<div class='{x}'>{{}}</div>" for x in names] + ["<form action=/>{}</form>", "<form><div class=menu-left-layout>{}</div></form>"]
    for frame in frames:
        for content in inner:
            page = f"<html><body>{frame.format(around.format(content))}</body></html>"
            assert main_text(page, PLAIN_WEIGHTS) == want, page
    beside = f"<html><body><div class=story>{text}</div><div class=comments-area><p>{'Long reply. ' * 500}</p></div><div class=site-footer>Done</div>"
    assert main_text(beside, PLAIN_WEIGHTS) == want


def test_names_and_broken_tags():
    part = "<p>Some words of the first part go on and on.</p>"
    text = "Some words of the first part go on and on."
    for kept in ('<h2 id="related-work">{}</h2>', '<h2 id="search">{}</h2>', '<section id="comments-on-method">{}</section>',
                 "<p data-x=don't>{}</p><p title='it''s'>it's</p>", '<p title="a > b">{}</p>', "<p title=\" class='ad' \">{}</p>", "<!-->{}<!-- no -->"):
        page = f"<body><article>{part}{kept.format('Kept words')}{part}</article>"
        found = main_text(page, PLAIN_WEIGHTS)
        assert found.startswith(text) and found.endswith(text) and "Kept words" in found, page
    for left_out in ("<form action=/search/>{}</form>", "<aside data-u=/ads/>{}</aside>", '<section id="comments">{}</section>',
                     '<div class="ad-slot-3">{}</div>', "<script data-x='>'>{}</script >", "<p role=complementary>{}</p>"):
        page = f"<body><article>{part}{left_out.format('Other words')}{part}</article>"
        assert main_text(page, PLAIN_WEIGHTS) == f"{text}\n\n{text}", page


def test_broken_pages_take_linear_time():
    for piece in ("<a b", "<div>a", "<!", "</x>", "<script", '<a b="', "<form><main>a</main></form>", "<div class= ", "<a ="):
        took = []
        for size in (100_000, 800_000):
            start = time.process_time()
            main_text(piece * (size // len(piece)), PLAIN_WEIGHTS)
            took.append(time.process_time() - start)
        assert took[1] < 30 * took[0] + 0.5, piece


def test_best_run_against_all_runs():
    draw = random.Random(8)
    weights = {"": 1.0, "p": -1.5, "div": -4.0}
    for _ in range(300):
        found = [Block(1, 1, draw.choices(["p", "div", "x-new"], k=draw.randint(1, 4)), False) for _ in range(draw.randint(1, 9))]
        for block in found:
            block.parts = ["word " * draw.randint(1, 8)]
        words = [len(b.text().split()) for b in found]
        cost = [sum(weights.get(t, -3.0) for t in b.tags) for b in found]
        # The tags before the first block lie outside of the run.
        sums = {(i, j): sum(words[i : j + 1]) + sum(cost[i + 1 : j + 1]) for i in range(len(found)) for j in range(i, len(found))}
        assert sums[best_run(found, weights)] == max(sums.values())


def test_weights_of_long_and_rare_tags(spark):
    page = "<body><x-very-long-tag-name>menu</x-very-long-tag-name><article><p>Some words.</p></article>"
    rows = [(f"{page}<x-{i}>end</x-{i}>",) for i in range(2000)]
    weights = learnt_weights(spark.createDataFrame(rows, "html STRING"))
    assert weights["x-very-long-tag-name"] < 0 and weights["*"] < 0 < weights[""]
    assert "x-7" not in weights and len(weights) < 10
