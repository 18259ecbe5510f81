"""Web archives, page texts, personal data and the quality model."""

import re

import numpy as np
from pyspark.sql import functions as F

from orderpulse.llm.page_text import extract_main_text, main_text
from orderpulse.llm.personal_data import find_spans, mask_personal_data, personal_data
from orderpulse.llm.quality_model import learn_quality, quality_score
from orderpulse.llm.shared import new_folder
from orderpulse.llm.web_archives import payload_digest, read_archives, with_payloads, write_archives

from .builders import ODD_TEXTS, documents, prose


def test_archives_store_repeated_payloads_once(spark):
    html = [*ODD_TEXTS, "<p>one</p>", "<p>one</p>", "a", *["<p>many</p>"] * 40, "<p>line\r\n\r\nWARC/1.1</p>"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"https://site.test/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for least in (0, 5):
        folder = new_folder(spark, "archives")
        read = read_archives(spark, folder, write_archives(pages.repartition(4), folder, "2026-01-01T00:00:00Z", min_bytes=least))
        rows = {r.page_id: r for r in with_payloads(read).collect()}
        assert sorted(rows) == list(range(len(html)))
        first = {}
        for i, text in enumerate(html):
            data, r = (text or "").encode(), rows[i]
            origin = first.setdefault(data, i) if len(data) >= least else i
            assert (r.payload_bytes, r.payload_digest, bytes(r.payload)) == (len(data), payload_digest(data), data)
            assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", origin))
    assert write_archives(pages.limit(0), new_folder(spark, "archives"), "2026-01-01T00:00:00Z") == []


PAGE = """<!doctype html><html><head><title>Site</title><style>p {}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li>News<li>Sport</ul></nav><div class="cookie-notice">We use cookies to serve you.</div>
<article><h1>Rivers &amp; lakes</h1><p>The river   rose by two
metres in <b>one</b> night, and the old bridge was closed.</p><p>Short.</p><script>var x = "<p>no</p>";</script>
<div class="advert">Buy boots today, half price for all readers.</div><ul><li>First point</li><li>Second&nbsp;point</li></ul></article>
<section class="comments"><p>I do not agree with this article at all, it is far too long for a comment.</p></section>
<aside>Related stories of the week</aside><form><label>Mail</label><input></form><footer>All rights reserved</footer></body></html>"""


def test_main_text_of_a_page(spark):
    expected = "Rivers & lakes The river rose by two metres in one night, and the old bridge was closed. Short. First point Second point"
    assert main_text(PAGE) == expected
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "<nav>Menu</nav>", "old"), (4, "<p", "old")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} | {4: ""} == {1: expected, 2: "", 3: "", 4: ""}


def test_pages_without_an_article_keep_short_paragraphs():
    parts = [prose(i, 60 if i in (0, 9) else 8) for i in range(10)]
    text = "<div id=text>" + "".join(f"<div>{p}</div>" for p in parts) + "</div>"
    assert main_text(f"<body><div class=top>Home</div>{text}<div>Imprint</div></body>") == " ".join(parts)
    assert " ".join(parts) in main_text(f"<body>{text}<article><p>{prose(20, 30)}</p></article></body>")


def test_articles_without_prose_beside_the_main_one_are_left_out():
    posts = "<article><p>Yes.</p></article>"
    page = f"<body><div><article><p>{prose(1, 90)}</p></article>{posts}</div><div>{posts * 3}</div></body>"
    assert main_text(page) == prose(1, 90)
    thread = f"<body><div><article><p>{prose(1, 90)}</p></article>{posts}<article><p>{prose(2, 90)}</p></article></div></body>"
    assert main_text(thread) == f"{prose(1, 90)} Yes. {prose(2, 90)}"


def test_titles_in_ids_do_not_drop_sections():
    body = f"<p>{prose(1, 60)}</p><section id='side-effects'><h2 id='related-work'>Work</h2><p class='search-result'>Found.</p></section>"
    assert main_text(f"<article>{body}<div class='box share'>Share</div></article>") == f"{prose(1, 60)} Work Found."
    assert main_text(f"<div>{body.replace('search-result', 'x')}</div><section id=comments>No.</section>") == f"{prose(1, 60)} Work Found."


def test_elements_end_without_end_tags():
    one, two = prose(1, 60), prose(2, 60)
    assert main_text(f"<article><p>{one}<p class=ad>Buy boots.<p>{two}</article>") == f"{one} {two}"
    items = f"<ul><li>{one}<li class=share>Share<ul><li>Mail<li>Chat</ul><li>{two}</ul>"
    assert main_text(f"<article>{items}</article>") == f"{one} {two}"
    cells = f"<table><tr><td>{one}<td class=ad>Boots<tr class=ad><td>More boots<tr><td>{two}</table>"
    assert main_text(f"<article>{cells}</article>") == f"{one} {two}"
    terms = f"<dl><dt>Rain<dd>{one}<dt class=ad>Boots<dd>{two}</dl>"
    assert main_text(f"<article>{terms}</article>") == f"Rain {one} {two}"


def test_names_of_layouts_and_of_small_parts():
    text = prose(1, 60)
    for name in ("has-sidebar", "page with-sidebar", "fixed-header"):
        assert main_text(f"<body><div class='{name}'><article><p>{text}</p></article></div></body>") == text
    for name in ("comment-list", "comments-area", "cookie-notice", "ad-slot"):
        assert main_text(f"<article><p>{text}</p><div class='{name}'>{prose(2, 30)}</div></article>") == text


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def base_spans(text):
    """The plain patterns, searched one after the other."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fine[kind]:
                out.append((kind, *m.span()))
    return out


#: Made-up personal data, none of it real.
PEOPLE = [
    "Write to ann.lee@mail.test or @bob@site.test, a@b@c.test, x@y, é@z.test. and _a%b+c@d-e.f.g",
    "Hosts 10.0.0.255, 1.2.3.4.5.6.7.8, 300.1.1.1, 001.002.003.004 and 9.9.9",
    "Card 4111 1111 1111 1111, 4111-1111-1111-1112, 5500000000000004 12, 4111111111111111",
    "Call +1 (202) 555-0143 or +44 20 7946 0958 now, +12, + 1 202 555 0143, +1234567890123456",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "My social security number is 123-45-6789",
    "Please phone (202) 555-0143",
    "Order 123-45-6789 and release (202) 555-0143",
]


def test_base_spans_match_plain_patterns(spark, data_dir):
    rng, parts = np.random.default_rng(3), ["1", "23", "456", ".", "-", " ", "@", "a.b", "+", "(", ")", "4111 1111", "é", "x"]
    texts = [*PEOPLE, *(t or "" for t in ODD_TEXTS), *("".join(rng.choice(parts, 40)) for _ in range(3000))]
    texts += [r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    for text in texts:
        found = [s[:3] for s in find_spans(text) if s.kind in ("email", "ip", "card", "phone")]
        assert found == base_spans(text), text[:200]


def test_accounts_end_before_words_in_capitals():
    text = "Pay BE68 5390 0754 7034 EUR GB82 WEST 1234 5698 7654 32 NOW, not BE68 5390 0754 7035 EUR"
    assert [text[s.start : s.end] for s in find_spans(text)] == ["BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"]


def test_checksums_and_context_decide(spark):
    found = [[(s.kind, text[s.start : s.end]) for s in find_spans(text)] for text in PEOPLE[4:]]
    assert found == [
        [("iban", "GB82 WEST 1234 5698 7654 32")],
        [("identity_number", "123-45-6789")],
        [("national_phone", "(202) 555-0143")],
        [],
    ]
    docs = documents(spark, [*PEOPLE, *ODD_TEXTS])
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0].startswith("Write to <EMAIL> or @<EMAIL>,") and texts[8] is None and texts[9] == ""
    assert {r.doc_id: r.masked for r in personal_data(docs).collect()} == texts


def test_quality_is_learned_without_bad_labels(spark):
    good = [prose(i, 60 + i % 90).capitalize().replace("7 ", ". The ") for i in range(400)]
    bad = [" ".join(["BUY NOW!!! $$$ >>"] * (5 + i % 9)) + f" #{i}" for i in range(400)]
    docs = documents(spark, good + bad + [None, ""])
    known = docs.filter("doc_id < 400 and doc_id % 2 = 0")
    model = learn_quality(docs, known, docs.filter("doc_id % 2 = 0"))
    score = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(model, F.col("text")).alias("s")).collect()}
    held_out = [i for i in range(800) if i % 2]
    assert np.mean([(score[i] >= 0.3) == (i < 400) for i in held_out]) > 0.95
    assert 0 <= score[800] == score[801] <= 1
    none = learn_quality(docs, docs.limit(0), docs)
    assert docs.limit(3).select(quality_score(none, F.col("text")).alias("s")).distinct().collect() == [(0.5,)]
