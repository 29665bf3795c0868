"""The web archive and page texts, on invented pages."""

import hashlib
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from contactflow.llm.page_templates import extract_main_text, main_text
from contactflow.llm.warc_archive import original_records, read_archive, write_archive

PAGES = "page_id long, url string, html string"


def test_archive_gives_every_record_back(spark, scratch_dir):
    long = "<p>é" + "x" * 200
    htmls = {5: long, 3: long, 9: long, 1: "short", 2: "short", 7: None, 8: "", 4: "y" * 100, 6: "y" * 100}
    rows = [(i, None if i == 5 else f"http://a.example/{i}\r\nEvil: 1", html) for i, html in htmls.items()]
    path = f"{scratch_dir}/archive"
    write_archive(spark.createDataFrame(rows, PAGES), path)
    got = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    for i, html in htmls.items():
        data = (html or "").encode()
        assert (bytes(got[i].payload), got[i].payload_bytes) == (data, len(data))
        assert got[i].payload_digest == hashlib.sha256(data).hexdigest()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 3, 9: 3, 6: 4}
    for row in original_records(spark, path).collect():
        head, _, content = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(content) == int(fields[b"Content-Length"]) + 4 and b"Evil" not in fields
    stored = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other"))
    stored.write.parquet(f"{scratch_dir}/damaged/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{scratch_dir}/damaged/records")
    with pytest.raises(Exception, match="Damaged payload"):
        read_archive(spark, f"{scratch_dir}/damaged").collect()
    write_archive(spark.createDataFrame([], PAGES), f"{scratch_dir}/empty")
    assert read_archive(spark, f"{scratch_dir}/empty").count() == 0


def test_archive_keeps_repeated_and_missing_ids(spark, scratch_dir):
    long = "z" * 150
    rows = [(1, "u", "a" * 150)] * 3 + [(2, "u", "b" * 150), (2, "u", "c" * 150), (None, "u", "d" * 150), (None, "v", "d" * 150)]
    rows += [(None, "u", long), (3, "u", long), (4, "u", None), (None, "u", None)]
    path = f"{scratch_dir}/archive"
    write_archive(spark.createDataFrame(rows, PAGES), path)
    got = read_archive(spark, path).collect()
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(((r.page_id, bytes(r.payload).decode()) for r in got), key=key) == sorted(((i, html or "") for i, _, html in rows), key=key)
    assert spark.read.parquet(f"{path}/payloads").count() == 6
    assert all("WARC-Record-ID: <urn:uuid:" in r.header for r in got)


def test_only_the_article_is_left(spark):
    frame = (
        "<html><head><title>T</title><style>p{{}}</style><body><nav><a>Home</a></nav><div class='cookie-notice'>We bake</div>"
        "<script>var t='</p>';</script><article><header><h1>Title {0}</h1></header><p>One&nbsp;<b>b</b>old &amp; &lt;x&gt;<br>two"
        "<!-- no --><aside>Ad</aside><form>Name<input></form><div id=comments>First!</div></article><footer>&copy;</footer>"
    )
    plain = "<body><div>Menu of the house</div><div><h2>Own {0}</h2><p>text<span>s</span> {0}</div><div>All rights</div></body>"
    rows = [(i, "http://a.example/x", frame.format(i)) for i in range(3)]
    rows += [(10 + i, "https://B.example:80/y", plain.format(i)) for i in range(6)]
    rows += [(20 + i, "http://copies.example", plain.format(0)) for i in range(6)]
    rows += [(30, None, None), (31, "", ""), (32, "no url", "a < b <p>c"), (33, "x", "<script>never closed"), (34, "x", "<div " + "<" * 5000)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[2].text == "Title 2 One bold & <x> two" and got[2].n_chars == len(got[2].text)
    assert got[13].text == "Own 3 texts 3"  # what all pages of the host say is its template
    assert got[20].text == "Menu of the house Own 0 texts 0 All rights"  # unless nothing else is there
    assert [got[i].text for i in (30, 31, 32, 33)] == ["", "", "a < b c", ""]
    assert len(got) == len(rows) and extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_fixed_texts_inside_articles_are_left_out(spark):
    page = "<body><main><div>Menu of the house</div><p>Own {0}</p><div>All rights</div></main></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Own {i}" for i in range(6)}


def test_odd_pages_and_sections_do_not_hide_the_template(spark):
    page = "<body><div>Menu of the house</div>{1}<p>Own {0} text of some length</p><div>All rights</div></body>"
    news = "<div>News</div><ul>Latest</ul>"
    rows = [(i, "http://a.example/x", page.format(i, news if i < 6 else "")) for i in range(20)]
    rows += [(20, "http://a.example/x", None), (21, "http://a.example/x", ""), (22, "http://a.example/x", "<p>Not found")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Own {i} text of some length" for i in range(20)} | {20: "", 21: "", 22: "Not found"}


def test_copied_articles_are_no_template(spark):
    copy = "<article><h1>Title {0}</h1><div>A long story that</div><div>many pages copy</div></article>"
    rows = [(i, "http://a.example/x", copy.format(i) if i < 6 else f"<article>Own {i}</article>") for i in range(20)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[3] == "Title 3 A long story that many pages copy" and got[9] == "Own 9"


def test_articles_keep_what_other_articles_say_too(spark):
    page = (
        "<body><main><h2>Kitchen blog</h2><div>Menu of the house</div><h1>Own {0}</h1><h2>Ingredients</h2><h3>For the dough</h3>"
        "<ul><li>Salt</li><li>{0} eggs</li></ul><h2>Method</h2><p>Stir {0} times</p><h2>Newsletter</h2><p>Hear from us</p></main></body>"
    )
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Own {i} Ingredients For the dough Salt {i} eggs Method Stir {i} times" for i in range(6)}


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><div class='related-work'>Work</div><section class=search-method>Method</section></article>", "Work Method"),
        ("<article>Own<div class='siteFooter wide'>x</div><div class='box ad-slot-3'>x</div><div id=user_comments>x</div></article>", "Own"),
        ("<p>wor<img src=x>d <ruby>a<rt>b</rt></ruby>c<own-element>d</own-element>e<td>f", "word abcde f"),
        ("""<p title="a > b">one<p class="a"">two<p title='x>three</p><p id=">four""", "one two three four"),
        ("<svg/>one<select-box>two</select-box></nav></div>three", "onetwo three"),
    ],
)
def test_markup_is_read_as_browsers_do(page, text):
    assert main_text(page, set(), set()) == text


@pytest.mark.parametrize("markup", ["<div>", "<div><nav>", "<p a\" b'>x", '<p =">"x', "<a ", "<svg ", "<!--", "</nav>", "<script ", "<"])
def test_broken_markup_takes_time_in_proportion_to_its_length(markup):
    def seconds(length):
        start = time.process_time()
        main_text(markup * (length // len(markup)) + "</div>" * 1000, set(), set())
        return time.process_time() - start

    # Growth with the square of the length would be 64 times.
    assert seconds(800_000) < 20 * seconds(100_000) + 1


def test_texts_filled_into_a_template_come_back(spark):
    """Invented texts, filled into templates without an article element."""
    random = Random(3)
    words = lambda count: " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(count))
    rows, expected = [], {}
    for host in range(4):
        menu, notice, end = (f"<div><span>{words(3)}</span><ul><li>{words(1)}</li><li>{words(2)}</li></ul></div>" for _ in range(3))
        for number in range(12):
            blocks = [(random.choice(["h2", "p", "blockquote", "pre"]), words(random.randint(1, 30))) for _ in range(random.randint(1, 9))]
            body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
            rows.append((100 * host + number, f"https://host{host}.example/{number}", f"<body>{menu}{notice}<div>{body}</div>{end}</body>"))
            expected[rows[-1][0]] = " ".join(text for _, text in blocks)
    assert {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()} == expected
