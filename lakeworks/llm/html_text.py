"""Main text of web pages, found with a wrapper inferred for each host.

All pages of a host are read as streams of block tags and texts and aligned one after the other into one pattern
without alternatives. Where they differ, the pattern gets an optional part, a repeated part or a slot for text. The part with most of the
text that differs between pages holds the article; it is taken from every page in full, without the sentences that stand on all
pages of the host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from lakeworks.llm.storage import stored, with_python
from lakeworks.llm.url_filters import host

LONGEST_GROUP = 4
MERGE_FAN_IN = 64
# Elements nested deeper than this become neighbours, as in browsers.
DEEPEST = 200
# More parts in one element than this are no longer told apart by their place, only by their key.
WIDEST = 200
# Sentences on all pages are a host's own if it has so many pages, and if they are a small part of the article.
PAGES_TO_COMPARE, LARGEST_FIXED_SHARE = 4, 0.2

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    # A quote counts only at the start of a value. Nothing here is tried twice, so the time grows with the page's length.
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol option p pre section select summary table tbody td "
    "textarea tfoot th thead title tr ul".split())
# Elements that end where the next one of their kind, or any block in the case of p, begins.
ENDED_BY_NEXT = frozenset("dd dt li option td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())

# Elements and names in class, id or role that mark what is not part of an article.
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form head menu nav option select textarea title".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header menu modal nav navbar navigation newsletter notice notification popup promo promotion related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_TAGS, MAIN_NAMES = ("article", "main"), frozenset("article content main post story".split())


@dataclass
class Part:
    """A block of one or many pages: its tag and names, and the parts in it."""

    key: str
    parts: list[Part] = field(default_factory=list)
    text: str | None = ""  # None: a slot, where pages have different texts
    chars: int = 0
    repeated: bool = False
    optional: bool = False

    def aside(self) -> bool:
        tag, *names = self.key.split(".")
        return tag in ASIDE_TAGS or (tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(names))


def block_key(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role, without digits."""
    found = " ".join("".join(values) for values in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    return ".".join([tag, *re.findall(r"[a-z]+", found)])


def texts(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The blocks of text of a page in order, each with the keys of the elements around it."""
    around: list[str] = []
    tags: list[str] = []
    text: list[str] = []

    def finished() -> Iterator[tuple[tuple[str, ...], str]]:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            yield tuple(around), joined

    def close(tag: str) -> None:
        last = len(tags) - 1 - tags[::-1].index(tag)
        del tags[last:], around[last:]

    for token in _TOKEN.finditer(html):
        if token["text"]:
            text.append(unescape(token["text"]))
            continue
        tag = (token["tag"] or "").lower()
        if tag in ("br", "hr", "img"):
            text.append(" ")
        if tag not in BLOCKS:
            continue
        yield from finished()
        if token["end"]:
            if tag in tags:
                close(tag)
            continue
        if tags and tags[-1] in HEADINGS:
            close(tags[-1])
        if (tag in ENDED_BY_NEXT and tags and tags[-1] == tag) or len(tags) == DEEPEST:
            close(tags[-1])
        tags.append(tag)
        around.append(block_key(tag, token["attributes"]))
    yield from finished()


def page_pattern(blocks: list[tuple[tuple[str, ...], str]]) -> Part:
    """The pattern of one page: its blocks as nested parts, with repeated runs folded."""
    top, open_parts = Part(""), []
    for around, text in blocks:
        same = 0
        while same < min(len(around) - 1, len(open_parts)) and open_parts[same].key == around[same]:
            same += 1
        del open_parts[same:]
        for key in around[same:]:
            part = Part(key)
            (open_parts[-1] if open_parts else top).parts.append(part)
            open_parts.append(part)
        holder = open_parts[-1] if open_parts else top
        holder.text, holder.chars = (text if not holder.text else None), holder.chars + len(text)
    return fold(top)


def fold(part: Part) -> Part:
    """Replace equal neighbouring runs of parts by one repeated run, at every depth."""
    parts: list[Part] = []
    for inner in part.parts:
        parts.append(fold(inner))
        for size in range(1, min(LONGEST_GROUP, len(parts) // 2) + 1):
            before, last = parts[-2 * size:-size], parts[-size:]
            if [p.key for p in before] == [p.key for p in last]:
                parts[-2 * size:] = [merge(a, b) for a, b in zip(before, last)]
                for p in parts[-size:]:
                    p.repeated = True
                break
    if len(parts) > WIDEST:
        by_key: dict[str, Part] = {}
        for p in parts:
            by_key[p.key] = merge(by_key[p.key], p) if p.key in by_key else p
            by_key[p.key].repeated = True
        parts = list(by_key.values())
    part.parts = parts
    return part


def merge(a: Part, b: Part) -> Part:
    """The pattern that fits both: what only one has is optional, and differing texts become a slot."""
    parts: list[Part] = []
    for same, i, j, k, m in SequenceMatcher(None, [p.key for p in a.parts], [p.key for p in b.parts], False).get_opcodes():
        if same == "equal":
            parts += map(merge, a.parts[i:j], b.parts[k:m])
        else:
            known = {p.key: p for p in a.parts[i:j]}
            for p in b.parts[k:m]:  # the same part at another place
                if p.key in known:
                    known[p.key] = merge(known[p.key], p)
                else:
                    known[p.key] = p
            for p in known.values():
                p.optional = True
            parts += known.values()
    return Part(a.key, parts, a.text if a.text == b.text else None, a.chars + b.chars, a.repeated or b.repeated,
                a.optional or b.optional)


def to_json(part: Part) -> str:
    return json.dumps(part, default=lambda p: [p.key, p.parts, p.text, p.chars, p.repeated, p.optional])


def from_json(data: str | list) -> Part:
    key, parts, *rest = json.loads(data) if isinstance(data, str) else data
    return Part(key, [from_json(p) for p in parts], *rest)


@dataclass
class Wrapper:
    """What all pages of a host have in common: their pattern and hashes of the sentences that stand on each."""

    pattern: Part
    pages: int
    fixed: set[int]

    @classmethod
    def of_page(cls, html: str) -> Wrapper:
        blocks = list(texts(html))
        return cls(page_pattern(blocks), 1, {xxhash.xxh64_intdigest(text) for _, text in blocks})

    def joined(self, other: Wrapper) -> Wrapper:
        return Wrapper(merge(self.pattern, other.pattern), self.pages + other.pages, self.fixed & other.fixed)

    def to_json(self) -> str:
        return json.dumps([to_json(self.pattern), self.pages, sorted(self.fixed)])

    @classmethod
    def from_json(cls, data: str) -> Wrapper:
        pattern, pages, fixed = json.loads(data)
        return cls(from_json(pattern), pages, set(fixed))


def article_part(pattern: Part) -> list[str]:
    """The keys from the top of the pattern to the part that holds the article.

    That is the innermost part with most of the text that differs between the pages. An element for articles or main content
    comes first, if it has a fair share of that text. A single page has no differences; there all text counts.
    """
    def slots(part: Part) -> int:
        return part.chars * (part.text is None) + sum(map(slots, part.parts))

    compared = slots(pattern) > 0
    sizes: dict[int, int] = {}

    def size(part: Part) -> int:
        if id(part) not in sizes:
            own = part.chars if part.text is None or not compared else 0
            sizes[id(part)] = 0 if part.aside() else own + sum(map(size, part.parts))
        return sizes[id(part)]

    marked: list[tuple[tuple[str, ...], Part]] = []
    waiting = [((), pattern)]
    while waiting:
        path, part = waiting.pop()
        for p in part.parts:
            if not p.aside():
                waiting.append(((*path, p.key), p))
                names = p.key.split(".")
                if names[0] in ARTICLE_TAGS or names[0] in ("div", "section", "td") and not MAIN_NAMES.isdisjoint(names[1:]):
                    marked.append(waiting[-1])
    if marked:
        path, part = max(marked, key=lambda m: (m[1].key.split(".")[0] == "article", size(m[1]), -len(m[0])))
        if 4 * size(part) >= size(pattern):
            return list(path)
    path, part = (), pattern
    while part.parts:
        largest = max(part.parts, key=size)
        if part.chars and part.text is None or 2 * size(largest) <= size(part) or largest.key.split(".")[0] in HEADINGS:
            break
        path, part = (*path, largest.key), largest
    return list(path)


def article_text(html: str, path: list[str], fixed: set[int]) -> str:
    """The text of a page below ``path``, without what is set aside there and ``fixed`` sentences, one line for each block.

    A page that lacks this part is judged by its own pattern.
    """
    blocks = list(texts(html))
    wanted = tuple(path)
    if not any(around[:len(wanted)] == wanted for around, _ in blocks):
        wanted = tuple(article_part(page_pattern(blocks)))
    kept: dict[tuple[str, ...], bool] = {}
    lines = []
    for around, text in blocks:
        if around not in kept:
            kept[around] = around[:len(wanted)] == wanted and not set_aside(around, len(wanted))
        if kept[around]:
            lines.append(text)
    own = [line for line in lines if xxhash.xxh64_intdigest(line) not in fixed] if fixed else lines
    return "\n".join(own if sum(map(len, own)) >= (1 - LARGEST_FIXED_SHARE) * sum(map(len, lines)) else lines)


def set_aside(around: tuple[str, ...], depth: int) -> bool:
    """Whether a text with these elements around it is no part of the article that ``depth`` of them enclose.

    A header counts as one of the page unless it lies in an article, where it holds the headline.
    """
    tags = [key.split(".")[0] for key in around]
    page_header = "header" in tags and not {"article", "main", "section"} & set(tags[:tags.index("header")])
    return page_header or any(Part(key).aside() for key in around[depth:])


def host_patterns(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``host``, ``path``, the way to the article, and ``fixed``, hashes of sentences on all pages, inferred for each host.

    ``pages`` has a column ``host``. Every task aligns its own pages of a host first; the results of many tasks are
    aligned in groups of bounded size, so a host with most of the pages doesn't end in one task.
    """
    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Wrapper] = {}
        for batch in batches:
            for name, html in zip(batch["host"], batch["html"]):
                page = Wrapper.of_page(html)
                wrappers[name] = wrappers[name].joined(page) if name in wrappers else page
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [w.to_json() for w in wrappers.values()]}, dtype=object)

    def together(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(Wrapper.from_json, group["wrapper"].sort_values())
        for other in others:
            first = first.joined(other)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [first.to_json()]}, dtype=object)

    columns = "host string, wrapper string"
    wrappers = with_python(pages).select("host", F.col(html_col).alias("html")).where("html IS NOT NULL").mapInPandas(of_pages, columns)
    salt = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_FAN_IN))
    merged = wrappers.groupBy("host", salt).applyInPandas(lambda group: together(group), columns)
    whole = merged.groupBy("host").applyInPandas(lambda group: together(group), columns)

    @F.pandas_udf("path array<string>, fixed array<string>")
    def learned(found: pd.Series) -> pd.DataFrame:
        hosts = [Wrapper.from_json(w) for w in found]
        return pd.DataFrame({"path": [article_part(w.pattern) for w in hosts],
                             "fixed": [[str(h) for h in w.fixed] if w.pages >= PAGES_TO_COMPARE else [] for w in hosts]}, dtype=object)

    return whole.select("host", learned("wrapper").alias("learned")).select("host", "learned.*")


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``article``, the main text of each whole page; a column of that name is replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, comments and markup are left out. Character
    references are decoded, white space within a block becomes one space, and blocks are joined by line breaks. A null or
    empty page has an empty text. Pages without a host are aligned with each other. Repeated rows get equal texts.
    """
    patterns = stored(host_patterns(pages.select(host(url_col).alias("host"), html_col), html_col), "page-patterns")

    @F.pandas_udf("string")
    def article(html: pd.Series, path: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, list(p) if p is not None else [], set(map(int, f)) if f is not None else set())
                          for h, p, f in zip(html, path, fixed)], dtype=object)

    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), host(url_col).alias("host"))
    found = packed.join(patterns, "host", "left")
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c.lower() != "article"]
    return found.select(*kept, article(F.coalesce(F.col("page").getField(html_col), F.lit("")), "path", "fixed").alias("article"))
