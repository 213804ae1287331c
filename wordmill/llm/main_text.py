"""Extract the main text of HTML pages by the text statistics of tag paths.

A page's blocks of text are grouped by tag path, the chain of block elements from the
root down. For each path the text length and punctuation per block are measured,
smoothed with the path's container, and fused into one ratio. Article text gives long,
punctuated paths; menus and notices give short ones full of links. Paths whose ratio
holds up against the best one are the content, and so is all else in their section: a
heading, a short paragraph or a list of sources stays, however long its neighbours are.
Only lists of very short links, and rows of links outside any list or paragraph, go as menus. An ``<article>`` or ``<main>`` adds the ratio of all its text to
its paths: a weight in their favour that teasers are too short to gain from.

Elements that never hold article text (scripts, menus, forms, footers and such), and
containers named as adverts, sidebars or reader comments, are left out beforehand.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Share of the best ratio that some path of a section must reach.
THRESHOLD = 0.25
# Blocks of links are menus if they have fewer characters on average, or stand in no list or paragraph.
MENU_LABEL = 8

# Every alternative matches from its first characters on, to the end of the page if need be, so
# that broken tags are read once. A tag with an unclosed quote ends at the next bracket.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_SKIPPED = _RAW | {"head", "nav", "footer", "aside", "form", "select", "button", "svg", "dialog", "menu", "object"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CLOSES = {  # elements that an opening tag of the same kind ends
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_NAMED = re.compile(r"(?i)(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
# Whole class, id and role names; a longer name such as "social-impact" can be a chapter's.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that names don't remove: roots of the content, and headings, whose ids are link targets.
_NEVER_ASIDE = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that structure the text of a section and don't make one of their own.
_IN_SECTION = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th blockquote figure figcaption pre".split())
_MARKS = re.compile(r"[.,;:!?…。，；：！？、]")


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(tag path, text, characters inside links) of each block of text, in page order.

    Unclosed and misnested tags are taken as browsers do: a new paragraph ends the open
    one, and a closing tag ends everything opened since its opening tag.
    """
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    path: list[str] = []
    parts: list[str] = []
    skipped_from = None  # depth of the outermost skipped element
    in_link = linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((tuple(path), text, linked))
        parts.clear()
        linked = 0

    def close_to(depth: int) -> None:
        nonlocal skipped_from
        end_block()
        del path[depth:]
        if skipped_from is not None and depth <= skipped_from:
            skipped_from = None

    at = 0
    while at < len(page):
        tag = _TOKEN.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and skipped_from is None:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) * (in_link > 0)
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _VOID or name in _INLINE:
            if name == "a":
                in_link = 0 if tag["close"] else 1
            elif name in ("br", "hr", "img"):
                parts.append(" ")
            continue
        if tag["close"]:
            if name in path:
                close_to(len(path) - 1 - path[::-1].index(name))
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            end_block()
            continue
        ended = _CLOSES.get(name, {"p"})
        if path and path[-1] in ended:
            close_to(len(path) - 1)
        end_block()
        in_link = 0
        named = {n for value in _NAMED.findall(tag["attributes"]) for n in value.strip("\"'").lower().split()}
        aside = name in _SKIPPED or name == "header" and not {"article", "main"} & set(path)
        if skipped_from is None and (aside or name not in _NEVER_ASIDE and named & _ASIDE_NAMES):
            skipped_from = len(path)
        path.append(name)
    end_block()
    return blocks


def _ratios(
    blocks: list[tuple[tuple[str, ...], str, int]], group: Callable[[tuple[str, ...]], tuple[str, ...]]
) -> dict[tuple[str, ...], float]:
    """Unlinked characters times punctuation per block, for each group of paths."""
    sums: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, text, linked in blocks:
        own = sums[group(path)]
        own[0] += 1
        own[1] += max(0, len(text) - linked)
        own[2] += len(_MARKS.findall(text))
    return {path: (chars / n) * (1 + marks / n) for path, (n, chars, marks) in sums.items()}


def _article(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the innermost article or main element around a path; empty without one."""
    return path[: max((i + 1 for i, name in enumerate(path) if name in ("article", "main")), default=0)]


def _section(path: tuple[str, ...]) -> tuple[str, ...]:
    """The part of a page that a block belongs to: its article, else the innermost container."""
    if _article(path):
        return _article(path)
    last = len(path)
    while last and path[last - 1] in _IN_SECTION:
        last -= 1
    return path[:last]


def main_text(page: str | None) -> str:
    """The page's article text, a line per block; empty if it has none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    own = _ratios(blocks, lambda path: path)
    container = _ratios(blocks, lambda path: path[:-1])
    article = _ratios(blocks, _article)
    sizes: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, linked in blocks:
        sizes[path][0] += len(text)
        sizes[path][1] += linked
        sizes[path][2] += 1
    fused = {}
    for path, (size, linked, _) in sizes.items():
        fused[path] = (own[path] + container[path[:-1]]) / 2
        if _article(path):  # lists of links gain nothing from standing in an article
            fused[path] += article[_article(path)] * max(0, 1 - linked / size)
    least = THRESHOLD * max(fused.values())
    chosen = {_section(path) for path, ratio in fused.items() if ratio >= least}
    menus = {
        path
        for path, (size, linked, n) in sizes.items()
        if 2 * linked > size and (size < MENU_LABEL * n or path == _section(path))
    }
    return "\n".join(text for path, text, _ in blocks if _section(path) in chosen and path not in menus)


@F.pandas_udf(StringType())
def main_text_of(page: pd.Series) -> pd.Series:
    """The main text of a column of HTML pages; empty for null pages."""
    return page.map(main_text)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every page: the article without anything around it.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line feed. ``text`` is empty, not null, for null and empty
    pages and for pages without text. Repeated rows are extracted each.
    """
    return pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), main_text_of(F.col(html)).alias("text")
    )
