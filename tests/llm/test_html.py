"""Main text of pages: the given pages against their markup, and layouts made up for these tests."""

import html
import re
import time

import numpy as np
import pytest

from verdictflow.llm.html import BlockModel, blocks_of, extract_main_text, extract_pages, fit_blocks, main_text

SENTENCE = "This sentence belongs to the article and is long enough to be read as prose by everyone who sees it."


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_blocks([r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect()])


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = extract_pages(spark, folder).collect()
    assert len(found) == len(pages)
    for r in found:
        article = re.search(r"(?s)<article>(.*?)</article>", pages[r.page_id].html)[1]
        blocks = [html.unescape(re.sub(r"</?b>|<br>", "", b)) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(" ".join(b.split()) for b in blocks if b.strip())
        assert (r.url, r.n_chars) == (pages[r.page_id].url, len(r.text))


def test_surroundings_are_left_out(model):
    page = f"""<body><header><h2>Site name</h2></header><div class="cookie-notice">We use cookies.</div>
    <div id="sidebar"><p>{SENTENCE}</p></div><article class=post><header><h1>Title &amp; more</h1></header><p>{SENTENCE}
    <p>Second   paragraph<br>with <a href="x">a link</a> in it, long enough to count as text.<div class="ad">Buy now!</div>
    <ul><li>First item</li><li>Second item</ul><form><p>{SENTENCE}</p></form><!-- <p>no</p> --><section class="comments"><p>{SENTENCE}</p></section>
    </article><aside>{SENTENCE}</aside><footer>&copy; 2025</footer><script>if (a < b) "<p>x</p>"</script></body>"""
    assert main_text(page, model).split("\n") == [
        "Title & more", SENTENCE, "Second paragraph with a link in it, long enough to count as text.", "First item", "Second item"]


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', "form action=/", 'div id="page-with-comments"'])
def test_wrappers_of_whole_pages_are_no_furniture(model, wrapper):
    page = f"""<{wrapper}><nav><a href="/">Home</a></nav><article><h1>Title</h1><p>{SENTENCE}</p><div class="comments"><p>{SENTENCE}</p></div></article>
    <div class="related"><article><p>Another story</p></article></div><aside><p>{SENTENCE}</p></aside></{wrapper.split()[0]}>"""
    assert main_text(page, model) == f"Title\n{SENTENCE}"
    comments = f'<div class="comments"><article><p>{SENTENCE}</p></article></div>'
    assert main_text(f"<div><p>{SENTENCE * 3}</p></div>{comments}", model) == SENTENCE * 3


def test_blocks_in_marked_regions_keep_their_other_features():
    item, prose = blocks_of(f"<main><li>Item</li><p>{SENTENCE}</p></main>")
    assert item.features != prose.features and item.region == prose.region


def test_pages_without_marks_are_judged_by_their_text(model):
    menu = "".join(f'<li><a href="{i}">Menu {i}</a></li>' for i in range(6))
    text = " ".join([SENTENCE] * 3)
    assert main_text(f"<div><ul>{menu}</ul></div><div><p>{text}</p><p>{text}</p></div>", model) == f"{text}\n{text}"


def test_odd_pages(spark, model):
    pages = [None, "", "<", "<p", "plain", "<article>" + "<p>word word</p>" * 20_000, "<script>never closed <p>x", "<a title='>'>&#128578;</a>", '<p class="open']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_main_text(df, model).collect()}
    assert found[0] == found[1] == found[6] == "" and found[5] == "\n".join(["word word"] * 20_000)
    assert extract_main_text(df.limit(0), model).count() == 0
    assert main_text(pages[5], fit_blocks([])) == found[5]


def test_viterbi_finds_the_best_chain():
    draw = np.random.default_rng(1)
    for _ in range(20):
        m = BlockModel(draw.normal(size=19), draw.normal(size=(2, 2)))
        chain = [tuple(draw.integers(0, 19, 4).tolist()) for _ in range(7)]

        def score(labels, m=m, chain=chain):
            return sum(m.weights[list(f)].sum() for f, on in zip(chain, labels, strict=True) if on) + sum(m.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max((score([i >> j & 1 for j in range(7)]) for i in range(128)))
        assert score([int(x) for x in m.label(chain)]) == pytest.approx(best)


def test_blocks_end_at_block_tags_only():
    assert [b.text for b in blocks_of("a<b>b</b><i> c</i><div>d<span>e</span></div>f&nbsp;g")] == ["ab c", "de", "f g"]


@pytest.mark.parametrize("icon", ['<svg class="i"/>', '<svg><path d="M0"/></svg>', '<button>Share<i></i></button>', "<svg><g>", '<iframe src="x" />', "<noscript><div><p>No</p></div></noscript>"])
def test_hidden_elements_hide_only_themselves(icon):
    texts = [b.text for b in blocks_of(f"<div><p>One {icon}</p><p>Two</p></div><p>Three</p><svg></svg>")]
    assert texts == ["One", "Two", "Three"]


def test_text_around_hidden_elements_stays_one_block():
    assert [b.text for b in blocks_of("<p>Press <svg><title>x</title><path/></svg>play <select><option>A<option>B</select>now</p>")] == ["Press play now"]


@pytest.mark.parametrize("name,kept", [("share-price", True), ("form-factor", True), ("shareButtons", False), ("search-form", False), ("social", False), ("menu-item", False)])
def test_words_that_describe_others_mark_no_furniture(model, name, kept):
    text = " ".join([SENTENCE] * 3)
    page = f'<div><p>{text}</p><div class="{name}"><p>{text}</p></div></div>'
    assert main_text(page, model) == "\n".join([text] * (1 + kept))


@pytest.mark.parametrize("broken", ['<a "', "<a '>", "<!-", "<p class=", "<script", '<a "\'>', "<svg>", "</p", "<svg></c>", "<div></c>"])
def test_broken_tags_take_linear_time(broken):
    started = time.process_time()
    blocks_of(broken * (1_000_000 // len(broken)))
    assert time.process_time() - started < 20
