"""Toxicity, page text and personal data.  All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from loadsmith.llm import html_text, pii, toxicity


def test_toxicity_finds_held_out_and_disguised_insults(spark):
    rng = random.Random(6)
    clean = ["".join(rng.choice(["ta", "ri", "no", "el", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    insults = ["grumbwit", "dorkfizz", "blockjaw"]
    rows = []
    for i in range(600):
        words = [rng.choice(clean) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.3) == (label == 1) for i, _, label in rows[400:]) >= 195
    odd = spark.createDataFrame([("g-r-u-m-b-w-i-t",), ("g r u m b w i t",), ("grummbwit",), ("",), (None,), ("ta" * 50_000,)], "text string")
    assert [r.score >= 0.3 for r in toxicity.score_toxicity(odd, model).collect()] == [True, True, True, False, False, False]
    assert toxicity.train(docs, labels.where("toxic = 0")) is None


def test_insults_of_every_script_are_learnt():
    rng = random.Random(3)
    scripts = {
        "cyrillic": (["та", "ри", "но", "ель", "су", "жда"], ["грымбвут", "дуркфиз"], " "),
        "han": (list("天地人山水火木金土日月星"), ["愚蠢", "混蛋"], ""),
    }
    for syllables, insults, space in scripts.values():
        texts, toxic = [], []
        for i in range(500):
            words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(20)]
            if i % 8 == 0:
                words[rng.randrange(20)] = rng.choice(insults)
            texts.append(space.join(words))
            toxic.append(int(i % 8 == 0))
        model = toxicity.fit(texts[:250], toxic[:250])  # 32 toxic texts
        best = toxicity._best([toxicity._units(t) for t in texts[250:]], model.letters, model.weights, model.harmless, {})
        said = model.slope * best + model.shift > -0.847  # a score of 0.3
        assert sum(s == bool(y) for s, y in zip(said, toxic[250:], strict=True)) >= 245


def test_copies_of_toxic_texts_do_not_make_their_other_words_toxic():
    rng = random.Random(5)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt", "ea", "ti", "to", "st", "tion", "ing"]
    texts, toxic = [], []
    for i in range(600):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["trash", "moron", "scum", "clown"])
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:400] + texts[:12:4] * 20, toxic[:400] + [1] * 60)
    best = toxicity._best([toxicity._units(t) for t in texts[400:]], model.letters, model.weights, model.harmless, {})
    said = model.slope * best + model.shift > -0.847  # a score of 0.3
    assert sum(s == bool(y) for s, y in zip(said, toxic[400:], strict=True)) >= 195


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/a">Menu</a></ul></nav>
<{tag}><h1>Head {n}</h1><p>First &amp; <b>second</b>   line, with some length to it.<br>More.<p>Last words of the {n}th text, a long one.</{tag}>
<div class="{box}">Buy now</div><footer>&copy; us</footer><script>var t="</p>";</script></body></html>"""


def test_page_text_of_marked_and_unmarked_pages(spark):
    boxes = ["ad", "sidebar", "user comments"]
    rows = [(i, PAGE.format(tag="article" if i < 60 else "div", n=i, box=boxes[i % 3])) for i in range(64)] + [(64, None), (65, ""), (66, "<nav>x")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train(pages)).collect()}
    for i in range(64):
        assert got[i] == f"Head {i}\nFirst & second line, with some length to it. More.\nLast words of the {i}th text, a long one."
    assert got[64] == got[65] == got[66] == ""
    trees = html_text.train(pages)
    odd = "<nav><a href=/>Menu</a></nav><article><p title=it's>Hello there, it's fine</p><section id=\"discussion\"><h2 id='related-work'>Related work</h2><p>Others said so, at length.</p></section></article>"
    [text] = html_text.extract_text(spark.createDataFrame([(odd,)], "html string"), trees).collect()
    assert text.text == "Hello there, it's fine\nRelated work\nOthers said so, at length."


def test_markup_is_parsed_as_browsers_do():
    def texts(page):
        return [(n.text, n.linked) for n in html_text.parse(page) if n.text is not None]

    assert texts('<p title="a>b" data-x=\'<p>\'>one</p>') == [("one", 0)]
    assert texts("<p class=it's>one</p><p '>two</p>") == [("one", 0), ("two", 0)]
    assert texts('<p>A long sentence with <a href="/x">one link</a> in it.</p>') == [("A long sentence with one link in it.", 8)]
    assert texts('<a href="/x"><div>all &amp; of it</div></a><a name="top"><p>none') == [("all & of it", 11), ("none", 0)]
    assert texts("1 < 2 and <a <b>x</b>") == [("1 < 2 and <a x", 0)]
    marks = [(n.marked, n.id_marked) for n in html_text.parse('<div id="comments"><section id="discussion"><div class="ad" data-id="menu">') if n.text is None]
    assert marks == [(False, False), (True, True), (False, True), (True, False)]
    assert len(html_text.parse("<a b=" * 50_000)) == 2  # never closed


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice("a.@-_+1 2(é)5") for _ in range(rng.randint(0, 40)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        found = pii.pattern_spans(text)
        assert [[s[:2] for s in found if s[2] == k] for k in (0, 1, 3)] == [mails, ips, phones], text
    long = "a" * 300 + "@b.cd"
    assert pii.pattern_spans(long) == [(0, 305, 0)]
    assert [s[2] for s in pii.pattern_spans("4111 1111 1111 1111 and 4111 1111 1111 1112")] == [2]


def test_repeated_numbers_are_found_without_their_prefix(spark):
    texts = [f"call +1 202 555 {i:04d} today" for i in range(50)] + [f"order {i:09d} left" for i in range(50)]
    later = " word" * 200
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, "+1 202 555 0142" + later + " 202 555 0142"), (101, None), (102, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = pii.train(docs)
    got = {r.doc_id: r for r in pii.find_pii(docs, field).collect()}
    assert got[100].n_phone == 1 and got[100].spans == f"phone:0:15,phone:{15 + len(later) + 1}:{15 + len(later) + 13}"
    assert got[60].spans == got[101].spans == got[102].spans == ""
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs, field).collect()}
    assert masked[100] == "[PHONE]" + later + " [PHONE]" and masked[101] is None and masked[102] == "nothing"


def test_every_repeat_of_a_number_is_found():
    field = pii.fit([f"call +1 202 555 {i:04d} today" for i in range(50)] + [f"order {i:09d} left" for i in range(50)])
    for between in (" word" * 40, " or "):
        text = "+1 202 555 0142" + (between + " 202 555 0142") * 50
        nodes = pii._nodes(text, pii.pattern_spans(text))
        other = pii._nodes("order 000000007 left, order 000000008 left", [])
        odds = pii.infer(field, [other, nodes])
        assert len(odds) == 53 and (odds[2:, 4] >= pii.MIN_PROBABILITY).all() and (odds[:2, 0] > 0.5).all()
        assert (odds[2:] == pii.infer(field, [nodes])).all()
