"""Main text of web pages, with the template of each host deduced from its pages.

Pages of one host are filled from a template, so the template's texts occur equally often
on each page.  A token is a text together with the elements around it.  Tokens with the same
occurrences over all pages of a host form an equivalence class.  The class of the pages'
own frame, together with the classes nested in it, is the template; texts that belong to it
are fixed, and what is left between its tokens are the slots that pages fill.  Some nested
classes are on part of the pages only, such as the menu of a section.  Slots in menus,
adverts and other surroundings are then left out by the elements around them.

An article may say the same as others of its host without that being template: a fixed
heading stays if it leads to text of the page's own, and so does a fixed item of a list or
table that holds others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from contactflow.sources.scratch import Scratch

#: A host needs this many pages before a text can be told to be fixed.
MIN_PAGES = 5

#: A section of a host has at least this share of its pages.
MIN_SECTION_SHARE = 0.02

#: A single text may be on several pages by chance; this many on just the same pages are not.
MIN_SECTION_TEXTS = 2

#: A quote counts only after "=", so that a stray one does not hide the markup behind it.
_ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?!svg\b[^>]*/>)(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[/!?][^>]*(?:>|\Z)"
    r"|(?P<text><?[^<]*)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_WHITE = re.compile(r"\s+")

#: Elements that make up the frame of a page; all others are part of its text.
_FRAME = set(
    "html head body article main section div nav header footer aside form dialog menu button figure table ul ol dl".split()
)
#: Elements that part texts, besides the frame; all others, also unknown ones, lie within a line.
_BLOCKS = set(
    "address blockquote br caption center col colgroup dd details dir dt fieldset figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li link meta "
    "optgroup option p pre search summary tbody td tfoot th thead title tr".split()
)
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_LISTS = {"ul", "ol", "dl", "table"}
_CONTENT = {"article", "main"}
_SURROUNDINGS = {"head", "nav", "footer", "aside", "form", "dialog", "menu", "button"}
#: Words in a class, id or role that mark surroundings, if its other words are only about layout.
_SURROUNDING_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
    "popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar widget footer masthead "
    "topbar toolbar comment comments disqus replies respond share sharing social related recommended search contentinfo complementary".split()
)
_LAYOUT_WORDS = set(
    "area articles bar block body bottom box button buttons center col column container content fixed global group header home icons inner "
    "item items js large left links list main message middle mobile module outer overlay page panel post posts primary right row secondary "
    "section site slot small stories sub text thread title top unit user wrap wrapper".split()
)


@dataclass(frozen=True)
class Slot:
    """Text between two frame tokens: where it is, what it says and whether it may count."""

    token: int
    text: str
    in_content: bool
    surrounding: bool
    heading: int  # level, 0 for other texts
    list_number: int  # of the innermost list or table on the page, 0 outside of any


def _names_surroundings(name: str) -> bool:
    """Whether a whole class name says so: ``cookie-notice`` does, ``search-method`` does not."""
    words = set(re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
    return not words.isdisjoint(_SURROUNDING_WORDS) and words <= _SURROUNDING_WORDS | _LAYOUT_WORDS


def _is_surrounding(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in _SURROUNDINGS or (tag == "header" and not in_content):
        return True
    if tag in _CONTENT or tag in ("html", "body") or not attributes:
        return False
    names = " ".join(part for found in _NAMES.findall(attributes) for part in found)
    return any(map(_names_surroundings, names.split())) or bool(_HIDDEN.search(attributes))


def page_slots(page: str) -> list[Slot]:
    """The texts of a page in order, white space joined and references decoded.

    Elements left open end with the element around them.  Takes time in proportion to the
    length of the page, whatever its markup.
    """
    slots: list[Slot] = []
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]  # tag, path, content, surrounding, list
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    heading = lists = 0

    def finish() -> None:
        text = _WHITE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            _, path, in_content, surrounding, list_number = stack[-1]
            slots.append(Slot(_hash(text, path), text, in_content, surrounding, heading, list_number))

    def leave(depth: int) -> None:
        while len(stack) > depth:
            is_open[stack.pop()[0]] -= 1

    for token in _TOKEN.finditer(page):
        if token["text"] is not None:
            parts.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag not in _FRAME and tag not in _BLOCKS:
            continue
        finish()
        if tag != "br":
            heading = 0 if token["close"] else _HEADINGS.get(tag, 0)
        if tag not in _FRAME:
            continue
        if token["close"]:
            while is_open[tag]:
                closed = stack[-1][0]
                leave(len(stack) - 1)
                if closed == tag:
                    break
            continue
        if tag == "body":  # a head that was never closed ends here
            leave(1 + (len(stack) > 1 and stack[1][0] == "html"))
        _, path, in_content, surrounding, list_number = stack[-1]
        attributes = token["attributes"]
        surrounding = surrounding or _is_surrounding(tag, attributes, in_content)
        if tag in _LISTS:
            lists += 1
            list_number = lists
        if not attributes.rstrip().endswith("/"):
            stack.append((tag, _hash(tag, path), in_content or tag in _CONTENT, surrounding, list_number))
            is_open[tag] += 1
    finish()
    return slots


def _hash(text: str, path: int = 0) -> int:
    """Of a text or element below ``path``, the hash of the elements around it."""
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), path + (1 << 63)) - (1 << 63)


FRAME_TOKEN = _hash("page")


def _page_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs on each page: the page itself, and texts that may be fixed.

    Pages without text, such as failed downloads, have no tokens.
    """
    for batch in batches:
        hosts, pages, tokens, counts = [], [], [], []
        for host, page_id, page in zip(*(batch[name].to_pylist() for name in ("host", "page_id", "html"))):
            slots = page_slots(page or "")
            found = Counter([FRAME_TOKEN] if slots else [])
            found.update(slot.token for slot in slots if not slot.surrounding)
            hosts += [host] * len(found)
            pages += [page_id] * len(found)
            tokens += found.keys()
            counts += found.values()
        yield pa.record_batch(
            {
                "host": pa.array(hosts, pa.string()),
                "page_id": pa.array(pages, pa.int64()),
                "token": pa.array(tokens, pa.int64()),
                "times": pa.array(counts, pa.int64()),
            }
        )


def fixed_texts(pages: DataFrame) -> DataFrame:
    """``host`` with the hashes of its template's texts: ``fixed`` and ``sections``.

    An occurrence vector is kept as its support and a hash over pages, so a host of any
    size is summed up by partial aggregates.  A class nests in the frame if its texts occur
    equally often on each page that has them.  It is ``fixed`` if most pages have it, so
    that a few odd pages do not matter, and else belongs to a section if it has several
    texts.  As each class needs a share of the pages, a host's lists stay short.
    """
    tokens = pages.mapInArrow(_page_tokens, "host string, page_id long, token long, times long")
    scratch = Scratch(pages.sparkSession, "page-tokens")
    counted = tokens.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("support"),
        F.bit_xor(F.xxhash64("page_id")).alias("vector"),
        F.min("times").alias("least"),
        F.max("times").alias("most"),
    )
    counted = scratch.store(counted.where((F.col("token") == FRAME_TOKEN) | (F.col("support") >= MIN_PAGES)))
    frame = counted.where(F.col("token") == FRAME_TOKEN).select("host", F.col("support").alias("pages"))
    nested = counted.where((F.col("token") != FRAME_TOKEN) & (F.col("least") == F.col("most"))).join(frame, "host")
    share = F.col("support") / F.col("pages")
    classes = nested.where(share >= MIN_SECTION_SHARE).groupBy("host", "pages", "support", "vector").agg(F.collect_list("token").alias("texts"))
    on_most = share > 0.5
    section = ~on_most & (F.size("texts") >= MIN_SECTION_TEXTS)
    return (
        classes.where(on_most | section)
        .groupBy("host")
        .agg(
            F.flatten(F.collect_list(F.when(on_most, F.col("texts")))).alias("fixed"),
            F.flatten(F.collect_list(F.when(section, F.col("texts")))).alias("sections"),
        )
    )


def _without(slots: list[Slot], template: set[int]) -> list[Slot]:
    """``slots`` without texts of the template, but with what belongs to the page's own.

    A heading belongs to the text after it, across headings of lower levels, and an item to
    the other items of its list or table.
    """
    own_lists = {slot.list_number for slot in slots if slot.token not in template} - {0}
    kept = []
    led = 0  # headings of a level above this number lead to no text of the page's own
    for slot in reversed(slots):
        own = slot.token not in template or slot.list_number in own_lists
        if own or (slot.heading and slot.heading <= led):
            kept.append(slot)
            led = slot.heading - 1 if slot.heading else len(_HEADINGS)
        elif not slot.heading:
            led = 0
    return kept[::-1]


def main_text(page: str, fixed: set[int], sections: set[int]) -> str:
    """The page's own text: what fills the slots of its article, or else of its body.

    Where texts of sections outweigh the rest, pages are copies of each other rather than
    filled from a template, and keep them.
    """
    slots = [slot for slot in page_slots(page) if not slot.surrounding]
    slots = [slot for slot in slots if slot.in_content] or slots
    slots = _without(slots, fixed) or slots
    own = _without(slots, sections)
    if 2 * sum(len(slot.text) for slot in own) >= sum(len(slot.text) for slot in slots):
        slots = own
    return " ".join(slot.text for slot in slots)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Blocks follow in page order,
    joined by a space.  A null or empty page has empty text.  Where a page marks its
    article, only that counts.  Texts fixed on most pages of the host, or in a section of
    it, are left out, inside articles too, unless nothing else is there or a section's
    texts are most of the page.  Headings of a page's own text stay, however many pages
    have them, and so do items of its own lists and tables.  Pages without a host share one template.
    """
    scratch = Scratch(pages.sparkSession, "page-templates")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.col("html"), host.alias("host"))
    fixed = scratch.store(fixed_texts(pages))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page or "", set(fixed or ()), set(sections or ()))
                for page, fixed, sections in zip(*(batch[name].to_pylist() for name in ("html", "fixed", "sections")))
            ]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array([len(text) for text in texts], pa.int64()),
                }
            )

    rows = pages.join(fixed, "host", "left").select("page_id", "url", "html", "fixed", "sections")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
