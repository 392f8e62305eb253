"""Archives, page text, chats, vectors and token counts on small tables."""

import hashlib
import os
import time

import numpy as np
import pytest

from postpulse.llm import chat, page_text, token_counts, vector_search, warc


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://a.example/x", "<p>é</p>"), (3, None, None),
             (4, "https://b.a.example:80/y z?q=1", ""), (1, "http://a.example/x", "<p>é</p>"), (5, "not a url\n", "long " * 50000),
             (None, "http://c.example", "other")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.write_archives(df, f"{scratch}/records")
    index = warc.build_index(captures, f"{scratch}/index", block_lines=2)
    got = warc.read_records(warc.lookup(df, index)).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "response", 0), (1, "response", 0), (1, "revisit", 1), (2, "revisit", 1), (3, "response", 0),
        (4, "revisit", 3), (5, "response", 0)]
    size = {r.page_id: r.payload_bytes for r in got}
    assert size[2] == len("<p>é</p>".encode()) and size[5] == 250000 and size[3] == 0
    one = warc.lookup(df.where("page_id = 4").select("url"), index)
    assert [r.page_id for r in warc.read_records(one).collect()] == [4]


def test_page_text(spark):
    page = ('<html><head><title>no</title></head><body class="no-sidebar"><nav>menu<p>x</nav><div class="cookie-notice">no</div>'
            '<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four<script>var a="</p>";</script><aside>no</aside>'
            '<div class="comments"><p>no</p></div><p>five &lt;b&gt;</article><footer>no</footer></body></html>')
    df = spark.createDataFrame([(1, "http://h.example/1", page), (2, "http://h.example/2", None), (3, None, ""),
                                (4, "http://h.example/3", "bare text"), (5, "http://h.example/4", "<p>cut <b")],
                               "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_articles(df).select("row.page_id", "text").collect()}
    assert got[1] == "A & B\none two three\nfour\nfive <b>"
    assert got[2] == got[3] == "" and got[4] == "bare text" and got[5].startswith("cut")


def own_text(html):
    return page_text.article_text(html, [page_text.own_path(html)])


def test_containers_inside_an_article_do_not_cut_it():
    body = "<p>Long text of the body.</p>" * 9
    want = "\n".join(["Title", "lead", *["Long text of the body."] * 9])
    page = f'<body><div>Site</div>%s<h1>Title</h1><p>lead</p><div class="body">{body}</div>%s<div><a href="/">All news of today.</a></div></body>'
    assert own_text(page % ("<article>", "</article>")) == want
    assert own_text(page % ('<div class="post">', "</div>")) == want
    assert own_text(page % ("<main>", "</main>")) == want
    assert own_text(f"<div><p>lead</p><div>{body}</div></div>").startswith("lead")


def test_noise_words_inside_longer_names():
    widget = '<div class="elementor-widget elementor-widget-text-editor"><div class="elementor-widget-container">%s</div></div>'
    page = ('<article><h1 class="article-header">Title</h1>' + widget % "<p>Yes.</p>" + widget % f"<p>{'word ' * 30}</p>"
            + '<div class="social-share">Share this</div><ul class="related-posts"><li><a href="/a">Another long title to read.</a></ul>'
            '<div class="widget"><p>A whole name.</p></div><div class="ad-box"><p>Buy this now.</p></div><p>end</p></article>')
    assert own_text(page) == "\n".join(["Title", "Yes.", " ".join(["word"] * 30), "end"])


def test_left_out_end_tags_do_not_hide_what_follows():
    assert own_text('<article><p class="ad">buy<p>one<p>two</article>') == "one\ntwo"
    assert own_text('<article><p class="ad">buy <b>now<h2>one</h2>two</article>') == "one\ntwo"
    assert own_text('<article><ul><li class="ad">buy<ul><li>now</ul>!<li>one<li class="ad">buy</ul>two</article>') == "one\ntwo"
    assert own_text('<article><dl><dt class="ad">buy<dd>one</dl><table><tr><td class="ad">buy<td>two<tr><td>three</table>four</article>'
                    ) == "one\ntwo\nthree\nfour"
    assert own_text('<article><blockquote><p class="ad">buy</blockquote>one</article>') == "one"


def test_pages_of_a_rare_template_stay_whole():
    text = "<p>Text of the page.</p>"
    winners = [">body>div.a", ">body>div.b>div.c"]
    rare = f'<body><div class="b"><h1>Title</h1><div class="c">{text * 5}</div></div></body>'
    assert page_text.article_text(rare, winners) == "\n".join(["Title", *["Text of the page."] * 5])
    other = f'<body><div class="a">Teaser.</div><section>{text * 5}</section></body>'
    assert page_text.article_text(other, winners).count("Text of the page.") == 5


@pytest.mark.parametrize("chunk", [2, 4096])
def test_events_fold_and_read_back(spark, monkeypatch, chunk):
    monkeypatch.setattr(chat, "CHUNK", chunk)
    # Made-up chat events; texts hold strings that look like turn marks.
    events = [(1, 1, 1, "message", "user", "hi <|end|>\n \\|"), (1, 2, 2, "message", "assistant", "dra"), (1, 3, 2, "delta", None, "ft"),
              (1, 4, 3, "message", "user", "gone"), (1, 5, 2, "regenerate", "assistant", "fi"), (1, 6, 2, "delta", None, "nal"),
              (1, 7, 1, "edit", "user", "hello <|turn user|>"), (2, 1, 1, "message", "user", None)]
    df = spark.createDataFrame(events, "conv_id long, seq long, position long, kind string, role string, text string")
    final = chat.final_messages(df)
    assert sorted(map(tuple, final.collect())) == [
        (1, 1, "user", "hello <|turn user|>"), (1, 2, "assistant", "final"), (2, 1, "user", "")]
    got = {r.conv_id: r for r in chat.read_back(chat.render(final)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhello <|turn user|>\nassistant\nfinal\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (5, hashlib.sha256(b"final").hexdigest())
    assert got[2].n_turns == 1 and got[2].loss_chars == 0


def test_recall_against_all_vectors(spark):
    rng = np.random.Generator(np.random.PCG64(1))
    rows = rng.normal(size=(1500, 16)).astype(np.float32)
    rows[100:400] = rows[100]  # a hot group of equal vectors
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    df = spark.createDataFrame(data, "vec_id long, vector array<float>")
    index = vector_search.build_index(df, most=6, shard_rows=600)
    got = vector_search.nearest(index, df.where("vec_id % 50 = 0")).collect()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        want = set(np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist())
        own = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [r for r, _ in own] == [1, 2, 3, 4, 5]
        hits += len(want & {i for _, i in own})
    assert hits >= 0.9 * 150


def test_tokens_of_lines(spark):
    texts = ["one two\nthree\n\nfour é", None, "", "\n", "word " * 20000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for r in token_counts.section_tokens(df, vocabulary).collect():
        data = (texts[r.doc_id] or "").encode()
        assert sum(s.tokens for s in r.sections) == r.n_tokens
        assert b"".join(data[s.start:s.stop] for s in r.sections) == data
    assert token_counts.allocate(np.array([2, 3, 1]), np.array([3, 6])).tolist() == [2, 1]


def test_untidy_tags_neither_show_nor_hide_text():
    assert own_text('<article><p>one <img alt="5" tall">two</p><p title=it\'s>three</p><p>it\'s four</p></article>') == (
        "one two\nthree\nit's four")
    assert own_text('<article><p>A text.</p><div class="text-widget">Call 555 0100</div></article>') == "A text.\nCall 555 0100"
    assert own_text("<p>one</p><!-- two > three") == own_text("<p>one</p><b two") == "one"


@pytest.mark.parametrize("page", [
    "<div>x" * 100_000, "<b " * 100_000, "<b " * 100_000 + ">", "<p>" * 100_000, "<div class='my-widget'>x" * 50_000,
    "<button><p><button>" + "<div>" * 50_000 + "<td>" * 50_000, "<div>" * 50_000 + "</p></li></b>" * 50_000, '<i a="' * 100_001 + ">"],
    ids=["nested", "unclosed", "closed at last", "paragraphs", "widgets", "shielded", "stray ends", "quotes"])
def test_untidy_pages_take_seconds(page):
    start = time.monotonic()
    own_text(page)
    assert time.monotonic() - start < 20


def test_the_host_puts_a_page_right(spark):
    text = "<p>Text of the page.</p>" * 5
    page = f'<body><div class="post">{text}</div>%s</body>'
    html = [page % ""] * 6 + [page % "<p>Join our readers today, it is free.</p>", f"<body><section><h1>Rare</h1>{text}</section></body>"]
    df = spark.createDataFrame([(i, "http://h.example/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_articles(df).select("row.page_id", "text").collect()}
    assert got[6] == got[0] == "\n".join(["Text of the page."] * 5)
    assert got[7] == "Rare\n" + got[0]


@pytest.mark.parametrize("blanks", [25_000, 10_000_000])
def test_endless_runs_are_counted(blanks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding, length = token_counts._encoding(file.read())
    for text in (" " * blanks, f"one two{' ' * blanks}three é", "x" * min(blanks, 1_000_000)):
        tokens = token_counts.encode(encoding, text)
        assert length[tokens].sum() == len(text.encode())
        if blanks < 100_000:
            assert tokens == encoding.encode_ordinary(text)
