"""Page, archive, pseudonym and vector operators on small invented rows."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from loanscope.llm import main_text, pseudonyms, vector_search, warc
from loanscope.llm.storage import shared_folder


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("<html><body><nav><li>Menu</li><article><h1>A &amp; B</h1><p>x<br>\n y<p>z</article><footer>no</footer>", "A & B\nx y\nz"),
    ("<main><div class='cookie-notice'><div>no</div></div><p>yes<script>var a='<p>no</p>'</script></p><section id=comments><p>no</p></section></main>", "yes"),
    (f"<p><a href=/>Home</a></p><h2>Title</h2><p>{'long ' * 30}</p><p>end</p><ul class=menu><li>no</ul>", f"Title\n{('long ' * 30).strip()}\nend"),
    ("<p>short", "short"),
    ("<div class='has-sidebar'><div class=overflow-hidden><p aria-hidden=false>yes</p><p hidden>no</p><p style='color:red;display:none'>no</p></div></div>", "yes"),
    ("<article class='post tag-search'><p>yes</p></article>", "yes"),
    ("<form id=page><div class=widget><article class=share><p>yes</p></article></div></form><div id=comments><article><p>no</p></article></div>", "yes"),
    ("<div class=widget><article>one</article></div><div class=widget><article>two</article></div><div class='site-footer'>no</div>", "one\ntwo"),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("sizes", [(500, 10, 10, 10, 10), (30, 15, 10, 500), (10, 10, 10, 10, 300, 10, 10, 10, 10)])
def test_main_text_keeps_short_blocks_around_the_core(sizes):
    blocks = ["x" * size for size in sizes]
    menu = "<p><a href=/>Home</a></p><p><a href=/a>About</a></p><p><a href=/b>Contact</a></p>"
    page = "".join(f"<p>{block}</p>" for block in blocks)
    assert main_text.main_text(menu + page + menu) == "\n".join(blocks)
    assert main_text.main_text(f"<article>A teaser</article>{menu}{page}") == "\n".join(blocks), "the mark is not around the core"
    assert main_text.main_text(f"<p>{'before ' * 9}</p><article>{page}</article><p>after</p>") == "\n".join(blocks)


def test_archives_return_what_was_written(spark):
    rng = np.random.default_rng(0)
    large = "".join(map(chr, rng.integers(97, 123, 17 << 20)))  # a record of over 16 MiB ends differently
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\n"), (6, "u", large)]
    path = shared_folder(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    for number, _, html in pages:
        data = (html or "").encode()
        assert (got[number].payload_bytes, got[number].payload_digest) == (len(data), warc.digest(data))
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    with pytest.raises(ValueError):
        list(warc.read_records(memoryview(warc.record(1, "u", b"page", None, "now")[:-9])))


def test_pseudonyms_keep_format_and_links():
    # All values are made up for this test.
    names = pseudonyms.Pseudonyms(b"key")
    text = "call +1 (318) 555-6422 or ab.1@mail.example, card 4785380592391139, born 1980-02-29, from 10.20.30.40, on 31.13.1999"
    new, count = names.replace(text)
    assert count == 5 and names.replace(text)[0] == new and "31.13.1999" in new and len(new.split()) == len(text.split())
    assert not any(x in new for x in ("555-6422", "ab.1@", "4785380592391139", "1980-02-29", "10.20.30.40"))
    card = re.search(r"\d{16}", new)[0]
    assert names.replace(card)[1] == 1, "the new number is valid too"
    assert sorted(names.number(k, 500, "test") for k in range(500)) == list(range(500))
    assert pseudonyms.Pseudonyms(b"other").replace(text)[0] != new


@pytest.mark.parametrize("value, after", [
    ("ES9121000418450200051332", " was paid"), ("ES91 2100 0418 4502 0005 1332", " paid today"), ("AT611904300234573201", " from 4111"),
    ("BE68539007547034", " due"), ("4111 1111 1111 1111", " 12/27"), ("4111-1111-1111-1111", " 123"), ("4111111111111111", " 10.20"),
])
def test_pseudonyms_leave_what_follows_a_number(value, after):
    # The numbers are published examples, not real accounts.
    names = pseudonyms.Pseudonyms(b"key")
    new, count = names.replace(f"no. 12 {value}{after}, {value}")
    first, second = new.removeprefix("no. 12 ").split(f"{after}, ")
    assert count == 2 and first == second != value and len(first) == len(value)
    assert names.replace("4111 1111 1111 1112 and ES91 2100 0418 4502 0005 1333 was")[1] == 0, "invalid numbers stay"


def test_top_products_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-40, 40, (900, 6)) * rng.integers(1, 9, (900, 1)), np.tile([[50, 3, 0, 0, 0, 1]], (300, 1)), np.zeros((3, 6), int)])
    monkeypatch.setattr(vector_search, "BUCKET", 64)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None)], "vec_id long, vector array<long>")
    got = [tuple(r) for r in vector_search.top_products(table, table.where("vec_id % 50 = 0"), 7).collect()]
    want = []
    for q in range(0, len(vectors), 50):
        order = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:7]
        want += [(q, rank, k, -score) for rank, (score, k) in enumerate(order, 1)]
    assert sorted(got) == want


@pytest.mark.parametrize("broken", ["<a ", "<script ", "<! ", "<a =\"", "<a ='\" ", "<a '", "</a "])
def test_pages_of_unclosed_tags_are_read_once(broken):
    """Pages of this kind are made up for the test; reading them twice per tag would take minutes."""
    start = time.perf_counter()
    lines = main_text.lines_of("<p>Before</p>" + broken * (1_000_000 // len(broken)))
    assert [text for text, *_ in lines] == ["Before"] and time.perf_counter() - start < 5


def test_stray_quotes_end_with_their_tag():
    assert [text for text, *_ in main_text.lines_of("<p title=\"a>b\" \">One</p><p class='x''>Two</p>")] == ["One", "Two"]
