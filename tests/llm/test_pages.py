"""Address verdicts and text extraction on pages made up for the test."""

from __future__ import annotations

import itertools
import time

import pytest

from tests.llm.handmade_pages import handmade_pages
from tests.llm.joined_hosts import TO_ALLOW, TO_BLOCK
from tillwatch.llm import html_extract, url_filter
from tillwatch.llm.html_blocks import leaf_blocks
from tillwatch.llm.labelled_pages import MARK, labelled_pages


@pytest.fixture(scope="module")
def field():
    return html_extract.default_field()


def test_joined_words_are_split():
    model = url_filter.default_model()
    assert model.segment("freecasinobonus") == ["free", "casino", "bonus"]
    assert model.segment("zzgrbl") == ["zzgrbl"]
    assert "".join(model.segment("thecheapqqqpills")) == "thecheapqqqpills"
    assert model.score("cheappills.example.com", "/en/buy") > 0.5 > model.score("www.city-library.example.com", "/en/books")


def test_accuracy_on_joined_hosts():
    model = url_filter.default_model()
    right = sum(model.score(h, "/en/") >= 0.5 for h in TO_BLOCK) + sum(model.score(h, "/en/") < 0.5 for h in TO_ALLOW)
    assert right / len(TO_BLOCK + TO_ALLOW) > 0.8
    for word in ("gambling", "nude", "warez", "malware"):
        assert model.score(f"www.{word}.com", "/en/") > 0.5


def test_words_of_all_texts_split_hosts(spark):
    texts = spark.createDataFrame([("A wild PARTY, a wild night.",), ("Party!",), (None,), ("",)], "text string")
    often = url_filter.word_frequencies(texts)
    assert often == {"party": 0.4, "wild": 0.4, "night": 0.2}
    assert list(url_filter.word_frequencies(texts, 1)) == ["party"]
    model = url_filter.default_model(often)
    assert model.segment("wildcasinoparty") == ["wild", "casino", "party"]
    assert model.score("wildcasinoparty.com", "/en/") > 0.5
    assert url_filter.word_frequencies(texts.limit(0)) == {}


def test_verdicts(spark):
    urls = {
        1: ("http://WWW.Example.NET/en/a?b#c", "www.example.net", "/en/a", "example.net/en/", "allow"),
        2: ("https://x.example.net/fr/", "x.example.net", "/fr/", "net/", "block"),
        3: ("https://net", "net", "", None, "allow"),
        4: ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        5: ("http://best-casino-bets.org?x=/fr/", "best-casino-bets.org", "", None, "block"),
        6: (None, "", "", None, "allow"),
        7: ("no address", "", "", None, "allow"),
        8: ("http://É.org/fr/é", "É.org", "/fr/é", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in urls.items()], "page_id long, url string, host string")
    got = url_filter.judge_addresses(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: u[1:] for i, u in urls.items()}
    assert url_filter.judge_addresses(pages.limit(0)).count() == 0


def test_formulas_run_inside_their_paragraph():
    formula = "<math><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mspace/><mtable><mtr><mtd>4</mtd></mtr></mtable></mrow></math>"
    assert [b.text for b in leaf_blocks(f"<p>So {formula} holds.</p><p>Next.</p>")] == ["So x2=4 holds.", "Next."]


def test_layouts_not_seen_in_training(field):
    right = total = 0
    for page in labelled_pages(150, seed=77):
        blocks = leaf_blocks(page)
        labels = [b.text.startswith(MARK) for b in blocks]
        for b in blocks:
            b.text = b.text.replace(MARK, "") or "."
        right += sum(bool(g) == w for g, w in zip(field.decode(html_extract.page_features(blocks)), labels))
        total += len(blocks)
    assert right / total > 0.97


def test_subheadings_lists_and_captions_stay(field):
    text = "The committee met again on Tuesday to settle the matter of the bridge. Nobody had expected a decision."
    parts = "".join(f"<h{k}>Part {k}</h{k}><p>{text}</p>" for k in (3, 4, 5, 6))
    lists = "<ol><li>First step</li></ol><dl><dt>Term</dt><dd>Its meaning here</dd></dl><figure><img src=a><figcaption>The old bridge</figcaption></figure>"
    page = f"<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><div><h1>The bridge</h1><p>{text}</p>{parts}{lists}</div><footer>&copy; 2020 us</footer></body>"
    kept = [line for line in html_extract.main_text(page, field).split("\n") if line != text]
    assert kept == ["The bridge", "Part 3", "Part 4", "Part 5", "Part 6", "First step", "Term", "Its meaning here", "The old bridge"]


def test_extraction(spark, field):
    page = (
        "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>A &amp; B</h1><p><b>Unclosed  bold\n text.<br><p>Second &lt;one&gt; here.</p><!-- <p>no</p> --></article>"
        "<div class='comments'><p>Nice words, thank you!</p></div><footer>&copy; 2020 someone</footer>"
    )
    rows = [(1, "u", page, "t"), (2, None, None, "t"), (3, "u", "", "t"), (None, "u", "<p", "t"), (4, "u", "<article><p>" + "word " * 200_000, "t"), (5, "u", "<a" * 50_000, "t")]
    got = {r.page_id: r for r in html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), field).collect()}
    assert got[1].text == "A & B\nUnclosed bold text.\nSecond <one> here."
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "")
    assert got[4].n_chars == 5 * 200_000 - 1 and len(got) == len(rows)


def test_pages_written_by_hand(field):
    """Layouts that the training pages don't have: nine blocks of ten are told right."""
    right = total = 0
    for html, marks in handmade_pages():
        blocks = leaf_blocks(html)
        assert len(blocks) == len(marks)
        right += sum(label == (mark == "+") for label, mark in zip(field.decode(html_extract.page_features(blocks)), marks))
        total += len(marks)
    assert total > 100 and right / total > 0.9


def test_labels_are_the_best_of_all(field):
    """Viterbi search finds the sequence with the highest score of all sequences."""
    for html, _ in handmade_pages():
        items = html_extract.page_features(leaf_blocks(html))[:9]

        def score(labels):
            own = sum(y * (field.bias + sum(field.weights.get(f, 0.0) for f in item)) for y, item in zip(labels, items))
            return own + sum(field.steps[a][b] for a, b in zip(labels, labels[1:]))

        assert score(field.decode(items)) == pytest.approx(max(map(score, itertools.product((0, 1), repeat=len(items)))))


@pytest.mark.parametrize("markup", ["<div>text ", "<li><div class='a'>x", "<span>x", "<ul><li>x"])
def test_deep_nesting_takes_little_time(markup):
    start = time.process_time()
    leaf_blocks(markup * 20_000)
    assert time.process_time() - start < 10


def test_tools_inside_headings_are_left_out():
    html = "<h2>History<span class='mw-editsection'>[<span><a href=e>edit</a></span>]</span> of it</h2><p>Text</p>"
    assert [b.text for b in leaf_blocks(html)] == ["History of it", "Text"]
