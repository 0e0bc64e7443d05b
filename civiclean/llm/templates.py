"""Main text of web pages, found through the template that the pages of a host share.

A page is a sequence of tokens: the places where its containers open, each
named by its path from the root, and the texts in between. Tokens that occur
equally often on every page of a host form an equivalence class. Classes that
hold on at least half of the pages are the template. Their containers nest, as
their paths do, and cut a page into slots; their texts are the same on page
after page and are no part of an article. Containers that come and go between
pages belong to the slot around them.

Slots whose text is mostly links don't hold an article. Names such as "comments"
decide only where there is enough text without the containers they mark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.text import read
from civiclean.operators.skew import join_in_slices
from civiclean.session import materialize

# Elements whose content is never text to read.
HIDDEN = r"script|style|noscript|template|svg|iframe|textarea|select|head"
CONTAINERS = set("html body div nav header footer aside article main section form ul ol dl table figure details dialog menu fieldset".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption summary thead tbody tfoot".split())
ARTICLE = {"article", "main"}
# Tag names and words of class, id and role that mark what is not part of an article.
ASIDE = set("""
    nav menu navbar navigation breadcrumb breadcrumbs pagination footer aside sidebar form search login button dialog modal popup
    ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie cookies consent notice notices alert
    newsletter subscribe subscription share sharing social related recommended widget toolbar comment comments replies respond disqus
    """.split())
# These count only outside an article, which can have a heading of its own.
PAGE_HEAD = {"header", "masthead", "topbar"}
# Elements that no name sets aside, and elements that are never an article whatever they hold.
WHOLE = {"html", "body"} | ARTICLE
NEVER = {"nav", "footer", "aside", "menu", "dialog"}
# A text that fewer pages have may be an article published twice.
REPEATED_ON = 3
# A name is wrong if the marked container has more than this many times the text that is left without it. Where only the
# page at hand shows the container, the name counts for less.
DOUBT, DOUBT_ON_ONE_PAGE = 10, 1

_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)",
                    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    """A block of text: the path of its container, and how much of the text is in links."""

    path: str
    text: str
    link_chars: int


class _Container(NamedTuple):
    tag: str
    path: str


class _Slot(NamedTuple):
    """A container with the text in it, that of containers inside included."""

    path: str
    chars: int
    link_chars: int


def _names(attributes: str) -> list[str]:
    return [word for groups in _NAMES.findall(attributes) for word in re.findall(r"[a-z]+", "".join(groups).lower())] if "=" in attributes else []


def _above(path: str) -> str:
    return path.rpartition(">")[0]


@lru_cache(1 << 16)
def _tags(path: str) -> str:
    return re.sub(r"\.[^>]*", "", path) + ">"


def _in_article(path: str) -> bool:
    return ">article>" in _tags(path)


def _in_main(path: str) -> bool:
    return ">main>" in _tags(path)


@lru_cache(1 << 16)
def _marks(path: str) -> tuple[str, ...]:
    """The containers on a path, from the root on, that their names mark as no part of an article."""
    if not path:
        return ()
    tag, *names = path.rpartition(">")[2].split(".")
    words = {tag, *names}
    marked = tag not in WHOLE and (words & ASIDE or words & PAGE_HEAD and not _in_article(path) and not _in_main(path))
    return (*_marks(_above(path)), path) if marked else _marks(_above(path))


def _never(path: str) -> bool:
    return path.rpartition(">")[2].split(".")[0] in NEVER


def read_page(html: str | None) -> tuple[list[Block], Counter[str]]:
    """The blocks of a page in order, and how often each container path opens. A page that breaks off ends there."""
    html = html or ""
    blocks, opened = [], Counter([""])
    stack = [_Container("", "")]
    parts, links, in_link, marked, at = [], 0, False, "", 0

    def close() -> None:
        nonlocal parts, links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(marked or stack[-1].path, text, min(links, len(text))))
        parts, links = [], 0

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        links += len(text) if in_link else 0

    for match in _TOKEN.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[2], (match[3] or "").lower(), match[4] or ""
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            in_link, marked = False, ""
            names = [] if closing else _names(attributes)
            path = f"{stack[-1].path}>{'.'.join([tag, *names])}"
            if tag not in CONTAINERS:
                # A paragraph or the like is a container of its own only if its names may matter.
                if names and _marks(path)[-1:] == (path,):
                    marked = path
                    opened[path] += 1
            elif not closing:
                stack.append(_Container(tag, path))
                opened[path] += 1
            elif any(container.tag == tag for container in stack):
                while stack.pop().tag != tag:
                    pass
    add(html[at:])
    close()
    return blocks, opened


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _text_token(block: Block) -> int:
    """A hash of a text and the elements around it, whose names may differ from page to page."""
    return _hash(f"{_tags(block.path)}{block.text}")


def _slots(blocks: Iterable[Block], opened: Iterable[str]) -> list[_Slot]:
    chars, links = Counter(), Counter()
    for block in blocks:
        chars[block.path] += len(block.text)
        links[block.path] += block.link_chars
    paths = sorted(opened, key=len, reverse=True)
    for path in paths:
        if path:
            chars[_above(path)] += chars[path]
            links[_above(path)] += links[path]
    return [_Slot(path, chars[path], links[path]) for path in paths]


def _nearest(path: str, slots: Set[str] | Mapping[str, object]) -> str:
    while path and path not in slots:
        path = _above(path)
    return path


def _set_aside(text: Mapping[str, int], judged: Set[str], doubt: float) -> set[str]:
    """The paths in ``text`` (characters by path) that lie in containers marked by name, where the text bears the names out.

    If next to nothing is left without a marked container, its name is wrong. ``judged`` are containers whose names don't count.
    """
    marks = {path: [mark for mark in _marks(path) if mark not in judged] for path in text}
    aside = {path for path, found in marks.items() if any(map(_never, found))}
    wrong = set()
    while True:
        left, held = 0, Counter()
        for path, found in marks.items():
            if path not in aside:
                mark = next((mark for mark in found if mark not in wrong), None)
                if mark is None:
                    left += text[path]
                else:
                    held[mark] += text[path]
        largest = max(held, key=held.__getitem__, default=None)
        if largest is None or held[largest] <= doubt * left:
            return aside | {path for path, found in marks.items() if any(mark not in wrong for mark in found)}
        wrong.add(largest)


def judge_slots(slots: Iterable[_Slot], repeated: Iterable[_Slot], n_pages: int) -> tuple[set[str], set[str]]:
    """The template containers whose own text is no part of an article, and the others.

    ``repeated`` has the texts of the template, which don't count. Inside an article it takes several pages to tell a list of
    links that belongs to the template from one that the author wrote.
    """
    slots = list(slots)
    chars, links = ({slot.path: slot[i] for slot in slots} for i in (1, 2))

    def take_out(place: str, inner: _Slot) -> None:
        around = _nearest(place, chars)
        chars[around] -= inner.chars
        links[around] -= inner.link_chars

    for slot in slots:
        if slot.path:
            take_out(_above(slot.path), slot)
    linked = {path for path in chars if 2 * links[path] > chars[path] and (n_pages >= REPEATED_ON or not (_in_article(path) or _in_main(path)))}
    for text in repeated:
        take_out(text.path, text)
    aside = linked | _set_aside({path: max(0, n) for path, n in chars.items() if path not in linked}, set(), DOUBT)
    return aside, set(chars) - aside


def main_text(html: str | None, aside_slots: Set[str], text_slots: Set[str], repeated: Set[int] = frozenset()) -> str:
    """The article of a page, a line for each block, given the slots and the repeated texts of its host's template.

    Without slots the page is its own template. If a page has nothing but repeated texts, they are its article.
    """
    blocks, opened = read_page(html)
    if not aside_slots and not text_slots:
        aside_slots, text_slots = judge_slots(_slots(blocks, opened), [], 1)
    slots = aside_slots | text_slots
    blocks = [block for block in blocks if _nearest(block.path, slots) not in aside_slots]
    if repeated:
        blocks = [block for block in blocks if _text_token(block) not in repeated] or blocks
    text = Counter()
    for block in blocks:
        text[block.path] += len(block.text) - block.link_chars
    aside = _set_aside(text, slots, DOUBT_ON_ONE_PAGE)
    blocks = [block for block in blocks if block.path not in aside]
    size = lambda some: sum(len(block.text) - block.link_chars for block in some)
    # Articles can be the text of a page or teasers beside it.
    articles = [block for block in blocks if _in_article(block.path)]
    others = [block for block in blocks if not _in_article(block.path)]
    if articles and 2 * size(articles) >= size(blocks):
        blocks = [block for block in blocks if _in_article(block.path) or _in_main(block.path)]
    else:
        main = [block for block in others if _in_main(block.path)]
        blocks = main if main and 2 * size(main) >= size(others) else others
    return "\n".join(block.text for block in blocks)


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page, host, html in zip(batch.page, batch.host, batch.html, strict=True):
            blocks, opened = read_page(html)
            rows += [(page, host, _hash(slot.path), False, slot.path, opened[slot.path], slot.chars, slot.link_chars) for slot in _slots(blocks, opened)]
            texts = {}
            for block in blocks:
                texts.setdefault(_text_token(block), []).append(block)
            rows += [(page, host, token, True, same[0].path, len(same), sum(len(block.text) for block in same), sum(block.link_chars for block in same))
                     for token, same in texts.items()]
        yield pd.DataFrame(rows, columns=["page", "host", "token", "is_text", "path", "n", "chars", "link_chars"])


def _judge_hosts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, n_pages, tokens in zip(batch.host, batch.all_pages, batch.tokens, strict=True):
            slots = [_Slot(token["path"], token["chars"], token["link_chars"]) for token in tokens if not token["is_text"]]
            # A text belongs to the template if it comes as often, page by page, as one of its containers.
            nested = {token["occurrence"] for token in tokens if not token["is_text"]}
            texts = [token for token in tokens if token["is_text"] and token["occurrence"] in nested]
            aside, others = judge_slots(slots, [_Slot(text["path"], text["chars"], text["link_chars"]) for text in texts], n_pages)
            rows.append((host, sorted(aside), sorted(others), [text["token"] for text in texts]))
        yield pd.DataFrame(rows, columns=["host", "aside_slots", "text_slots", "repeated"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, aside_slots, text_slots, repeated``: the template of each host, as ``main_text`` takes it.

    ``pages`` has ``page`` (a number), ``host`` and ``html``. Tokens are counted host by host, and only those on at least half
    of the pages come together, of which there are at most twice as many as on a page.
    """
    found = pages.mapInPandas(_tokens, "page long, host string, token long, is_text boolean, path string, n long, chars long, link_chars long")
    counted = found.groupBy("host", "token", "is_text").agg(
        F.count(F.lit(1)).alias("n_pages"), F.bit_xor(F.xxhash64("page", "n")).alias("occurrence"), F.min("path").alias("path"),
        F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    tokens = materialize(counted.where(~F.col("is_text") | (F.col("n_pages") >= REPEATED_ON)), "page-tokens")
    sizes = tokens.where("path = '' and not is_text").select("host", F.col("n_pages").alias("all_pages"))
    template = join_in_slices(tokens, sizes, "host", ["token"]).where("2 * n_pages >= all_pages")
    hosts = template.groupBy("host").agg(F.first("all_pages").alias("all_pages"), F.collect_list(
        F.struct("token", "is_text", "occurrence", "path", "chars", "link_chars")).alias("tokens"))
    return hosts.mapInPandas(_judge_hosts, "host string, aside_slots array<string>, text_slots array<string>, repeated array<long>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All rows of ``pages`` (``page_id, url, html``) with ``text``, the article of the page; empty if there is none.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by line
    feeds. Pages without a readable address share one template. A null html counts as empty.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*pages.columns).alias("page"), F.xxhash64("page_id", "html").alias("key"), host.alias("host"))
    templates = host_templates(rows.select(F.col("key").alias("page"), "host", "page.html"))

    @F.pandas_udf("string")
    def text(htmls: pd.Series, aside: pd.Series, others: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([main_text(*page) for page in zip(htmls, map(set, aside), map(set, others), map(set, repeated), strict=True)], dtype=object)

    columns = [F.col(f"page.`{name}`") for name in pages.columns if name != "text"]
    return join_in_slices(rows, templates, "host", ["key"]).select(*columns, text("page.html", "aside_slots", "text_slots", "repeated").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
