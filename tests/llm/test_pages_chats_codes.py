"""Pages, conversations and binary codes on small rows that the tests build; all content is made up."""

import random
import time

import pandas as pd
import pytest

from areaframe.llm.binary_codes import _meeting, nearest_codes, sign_codes
from areaframe.llm.perspectives import TURNS, rotate_perspectives
from areaframe.llm.site_templates import extract_main_text, main_text_of

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header>Site <b>name</b></header><nav><ul><li><a href="/">Home</a></ul></nav>
<article><h1>A &amp; B</h1><p>First  <i>para</i>graph.<br>Second<p>Third &lt;p&gt;<!-- no <p>note</p> --></article>
<section class="comments"><p>Nice!</p></section><aside>More</aside><footer>&copy; us</footer>"""


def test_articles_keep_all_their_text_and_nothing_else():
    assert main_text_of(PAGE, set()) == "A & B First paragraph. Second Third <p>"
    assert main_text_of(None, set()) == main_text_of("", set()) == main_text_of("<p", set()).replace("<p", "") == ""
    plain = '<body><div class="cookie-notice">Accept</div><form>Name <input></form><div><p>Text &eacute;.</p></div></body>'
    assert main_text_of(plain, set()) == "Text é."


def test_anchors_made_from_titles_mark_no_boilerplate():
    sections = '<section id="related-work"><h2 id="search">Search</h2><p>Trees.</p></section><div id="notice-periods">Weeks.</div>'
    assert main_text_of(f'<article>{sections}<div class="related">More</div></article>', set()) == "Search Trees. Weeks."
    assert main_text_of('<body><h2 id="search">Search</h2><div id="menu">Home</div><p>Trees.</p></body>', set()) == "Search Trees."


def test_marked_elements_within_a_line_go_without_splitting_words():
    page = '<article><p>un<span class="sponsored">Buy <span>now</span></span>believable <a class="share" href="/">Share</a>'
    assert main_text_of(page + "<math><mi>x</mi></math> <code class='hljs-comment'># note</code></article>", set()) == "unbelievable x # note"
    assert main_text_of('<p>One <ins class="ad">never closed</p><p>two</p>', set()) == "One two"


def test_broken_and_nested_pages_are_read_in_one_pass():
    start = time.process_time()
    many = 60_000
    for page in ("<div ", "<div>", "<p>x<", "<!x", "</script", "<a b='", "<div>a", "<i class=ad>", "<ul><li>"):
        main_text_of(page * many, set())
    main_text_of("<div>a" * many + "</b></i></table>" * many, {1})
    assert time.process_time() - start < 60  # reading anew from every tag takes hours
    assert main_text_of("<b>1 < 2</b> and <p class='x\">3</p>", set()).startswith("1 < 2 and")


def test_columns_of_any_name_pass_through(spark):
    rows = [(i, "https://a.example/", f"<p>Page {i}</p>", "kept", 3, "old") for i in range(3)]
    pages = spark.createDataFrame(rows, "page long, url string, html string, host string, template int, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page", "url", "html", "host", "template", "text"]
    assert sorted((r.page, r.host, r.text) for r in out.collect()) == [(i, "kept", f"Page {i}") for i in range(3)]
    assert extract_main_text(pages.limit(0), keep=["page"]).columns == ["page", "text"]


def test_subtrees_that_a_site_repeats_are_removed(spark):
    page = "<body><div><p>Call us on weekdays</p></div><div><p>Story {0} is long enough to tell pages apart</p></div></body>"
    rows = [(i, f"https://one.example/{i}", page.format(i)) for i in range(8)]
    rows += [(20, "https://two.example/", page.format(1)), (21, None, None), (22, "no url", "")]
    rows += [(30 + i, "https://copies.example/", page.format("copied")) for i in range(9)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Story {i} is long enough to tell pages apart" for i in range(8))
    assert out[20].startswith("Call us") and out[21] == out[22] == ""
    assert all("copied" in out[30 + i] and out[30 + i].startswith("Call us") for i in range(9))


def test_long_notices_do_not_make_pages_look_alike(spark):
    notice = "<div><p>" + "This notice is far longer than any story on the site. " * 5 + "</p></div>"
    page = "<body><div><p>The story of number {0} is short</p></div>" + notice + "<div><p>Read {1} times</p></div></body>"
    rows = [(i, f"https://long.example/{i}", page.format(i, 7)) for i in range(8)]
    rows += [(10 + i, "https://copies.example/", page.format("one", i)) for i in range(8)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"The story of number {i} is short" for i in range(8))
    assert all(out[10 + i].startswith("The story of number one is short") for i in range(8))


def test_each_speaker_is_the_assistant_once(spark):
    rows = [("c", 0, "system", "Be kind"), ("c", 1, "ann", "Hi"), ("c", 2, "bob", None), ("c", 2, "bob", None), ("c", 3, None, "Hm")]
    rows += [("long", i, "ann" if i % 2 else "bob", str(i)) for i in range(TURNS + 5)] + [("s", 0, "system", "alone")]
    out = rotate_perspectives(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    short = {r.perspective: r for r in out if r.conv_id == "c"}
    assert set(short) == {"ann", "bob", "unknown"}
    ann = short["ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\nHm<|im_end|>\n"
    )
    assert [ann.text[a:b] for a, b in ann.spans] == ["Hi<|im_end|>"]
    assert [m.learn for m in ann.messages] == [False, True, False, False]
    parts = sorted((r.part, len(r.messages)) for r in out if r.conv_id == "long" and r.perspective == "ann")
    assert parts == [(0, TURNS), (1, 5)] and not [r for r in out if r.conv_id == "s"]


def test_nearest_codes_equal_a_full_comparison(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)]
    codes = [rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 20))) for _ in range(600)] + [centres[0]] * 200
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    rows = spark.createDataFrame(signed + [(3, signed[3][1]), (None, 1), (9999, None)], "id long, code long")
    found = {}
    for r in nearest_codes(rows.where("id % 100 = 0"), rows, 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.id)
    assert set(found) == set(range(0, 800, 100))
    for query, nearest in found.items():
        want = sorted(((codes[query] ^ c).bit_count(), i) for i, c in enumerate(codes))[:10]
        assert [nearest[k + 1] for k in range(10)] == want
    few = nearest_codes(rows.where("id = 1"), rows.where("id < 3"), 10)
    assert few.count() == 3 and nearest_codes(rows.limit(0), rows, 10).count() == 0


def test_changed_segments_are_not_gathered_on_one_machine(spark):
    pending = spark.createDataFrame([(5, 64)], "code long, within int")
    index = spark.createDataFrame([(0, 7, 7, [1])], "n int, value long, found long, ids array<long>")
    met = _meeting(pending, index, 1)
    assert [tuple(r) for r in met.collect()] == [(5, 1, 1)]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_codes_of_odd_vectors():
    codes = sign_codes(pd.Series([None, [], [1.0, -1.0, None, 2.0], [-1.0] * 64, [1.0] * 64]))
    assert codes.tolist() == [0, 0, 9, 0, -1]


def test_turns_without_numbers_are_dealt_into_slices(spark):
    # made-up turns: half have lost their number and conversation, the others are in order
    lost = [(None, None, "ab"[i % 2], f"lost {i}") for i in range(20 * TURNS)]
    rows = lost + lost[:50] + [("c", i, "ab"[i % 2], f"turn {i}") for i in range(10)]
    out = rotate_perspectives(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    for name in "ab":
        own = [r for r in out if r.perspective == name]
        assert [[m.content for m in r.messages] for r in own if r.slice == 0] == [[f"turn {i}" for i in range(10)]]
        slices = [[m.content for m in r.messages] for r in own if r.slice > 0]
        assert sorted(sum(slices, [])) == sorted(r[3] for r in lost)
        assert max(map(len, slices)) < 2 * TURNS


def test_codes_hold_every_sign_or_fail():
    codes = sign_codes(pd.Series([[1.0, -1.0, 0.5], None, [None, 2.0], [-1.0] * 63 + [1.0]]))
    assert codes.tolist() == [5, 0, 2, -(1 << 63)]
    with pytest.raises(ValueError, match="65 numbers"):
        sign_codes(pd.Series([[1.0] * 65]))
