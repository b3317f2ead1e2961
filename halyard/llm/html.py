"""Main text of web pages by tag-path ratios.

A page becomes a list of text blocks, each with its path of block-level tags
from the root.  Per path, the text length and the punctuation of its blocks are
averaged, smoothed over the paths next to it in page order, fused into one score
and compared with a threshold.  The smallest element that holds the chosen paths
is the article; page furniture inside it (menus, notices, comments and the like,
told by tag and by class name) is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from halyard.llm.words import slices

TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"'=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden|style)\s*=?\s*("[^"]*"|'[^']*'|[^\s"'>]*)""", re.I)

#: Elements whose content is text to the tokenizer and never shown as prose.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stay inside a line of text; all others begin a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "ruby", "rb", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: Elements that close an open paragraph.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "ul",
}
#: Elements that close an open one of their own kind, up to the element that holds them.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
#: Elements that are never part of an article.
FURNITURE = {
    "head", "nav", "footer", "aside", "form", "button", "select", "menu", "noscript", "template", "svg", "canvas",
    "object", "audio", "video", "dialog", "fieldset",
}
#: Names in class, id and role values that mark page furniture.
MARKED = re.compile(
    r"(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor(?:ed|s)?|promos?|promotions?|banners?|"
    r"cookies?|consent|gdpr|notices?|notifications?|alerts?|popups?|modals?|overlays?|newsletters?|subscribe|subscriptions?|"
    r"signup|login|paywall|nav|navs|navbar|navigation|menus?|breadcrumbs?|toc|pagination|pager|sidebars?|side|rail|widgets?|"
    r"footers?|masthead|topbar|toolbar|comments?|commentlist|respond|replies|reply|disqus|discussion|reviews?|related|"
    r"recommended|recommendations|trending|popular|share|sharing|social|copyright|legal|disclaimer|search|complementary|"
    r"contentinfo|hidden|skip|print)",
    re.I,
)
#: Words that may stand beside those in one name, as in sidebar-left; any other makes it the name of something else.
BESIDE = set(
    "area bar block body bottom box button buttons container form group header icon icons inner item items left link links list "
    "main outer page panel post posts primary right secondary section site slot space text top unit wrap wrapper".split()
)
#: Blocks that hold text rather than other blocks; one of them is never the whole article.
LONE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "tr", "td", "th", "figure", "figcaption", "center", "address"}
HEADING = re.compile("h[1-6]#")
PUNCTUATION = re.compile(r"[,.;:!?،。、！？；：…]")


def _is_furniture(tag: str, attributes: str, path: tuple[str, ...]) -> bool:
    if tag in FURNITURE or tag == "header" and not any(x.startswith(("article", "main")) for x in path):
        return True
    if tag in ("html", "body") or not attributes:
        return False
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def _is_marked(attributes: str) -> bool:
    """Whether a whole name in the class, id or role of an element is one of page furniture."""
    for name, value in NAMES.findall(attributes):
        for token in value.strip("\"'").split() if name.lower() in ("class", "id", "role") else ():
            parts = re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", token))
            marks = [bool(MARKED.fullmatch(x)) for x in parts]
            if any(marks) and all(mark or x.lower() in BESIDE for mark, x in zip(marks, parts, strict=True)):
                return True
    return False


def _misnamed(blocks: list[tuple[tuple[str, ...], str, bool]], marked: set[str]) -> set[str]:
    """Marked elements that hold the article or most of its text, and so are no furniture.

    The article is the article or main element with the most punctuated text, or
    the whole page if there is none.
    """
    sizes: dict[str, int] = {}
    paths: dict[str, tuple[str, ...]] = {}
    total = 0
    for path, text, furniture in blocks:
        if furniture or not PUNCTUATION.search(text):
            continue
        total += len(text)
        for depth, element in enumerate(path):
            sizes[element] = sizes.get(element, 0) + len(text)
            paths[element] = path[: depth + 1]
    holders = [x for x in paths if x.startswith(("article#", "main#")) and x not in marked]
    article = max(holders, key=lambda x: (sizes[x], len(paths[x])), default=None)
    if article is None:
        return {x for x in marked if 2 * sizes.get(x, 0) > total}
    return {x for x in marked if x in paths[article] or article in paths.get(x, ()) and 2 * sizes[x] > sizes[article]}


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """Each block of text in page order: its tag path with element numbers, its text and whether it is furniture.

    Tags need not be closed or nested well.  An unfinished tag or comment ends the page.
    """
    blocks: list[tuple[tuple[str, ...], str, bool]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, tag with its number on the page, furniture
    words: list[str] = []
    marked: set[str] = set()
    number = at = 0

    def flush() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            blocks.append((tuple(x[1] for x in stack), text, bool(stack) and stack[-1][2]))
        words.clear()

    def close(tags: set[str], until: set[str] | None) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                flush()
                del stack[i:]
                return
            if until and stack[i][0] in until:
                return

    while found := TOKEN.search(html, at):
        words.append(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        if found["close"]:
            flush()
            close({tag}, None if tag != "p" else CLOSES_P - {"p"})
            continue
        flush()
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag in CLOSES_P:
            close({"p"}, CLOSES_P - {"p"})
        if tag in SIBLINGS:
            close({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, SIBLINGS[tag])
        if tag == "body":
            close({"head"}, None)
        number += 1
        furniture = bool(stack) and stack[-1][2] or _is_furniture(tag, found["attributes"], tuple(x[1] for x in stack))
        stack.append((tag, f"{tag}#{number}", furniture))
        if not furniture and tag not in ("html", "body") and found["attributes"] and _is_marked(found["attributes"]):
            marked.add(stack[-1][1])
    tail = html[at:]
    words.append(tail)
    flush()
    if marked:
        marked -= _misnamed(blocks, marked)
    return [(path, text, furniture or not marked.isdisjoint(path)) for path, text, furniture in blocks]


def main_text(html: str, threshold: float = 0.5) -> str:
    """The article of a page: blocks joined by an empty line, white space inside a block as one blank."""
    blocks = text_blocks(html)
    prose = [i for i, block in enumerate(blocks) if not block[2]]
    if not prose:
        return ""
    kinds = [tuple(x.partition("#")[0] for x in blocks[i][0]) for i in prose]
    index = {kind: n for n, kind in enumerate(dict.fromkeys(kinds))}
    which = np.array([index[kind] for kind in kinds])
    counts = np.bincount(which)
    ratios = [
        np.bincount(which, weights=[measure(blocks[i][1]) for i in prose]) / counts
        for measure in (len, lambda text: len(PUNCTUATION.findall(text)))
    ]
    fused = np.sqrt(ratios[0] * (1 + ratios[1]))  # of each path
    near = np.convolve(np.pad(fused, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    chosen = near >= threshold * np.average(near, weights=counts * ratios[0])
    # The smallest element that holds the text of the chosen paths, but for stray blocks outside an article or main element.
    sizes: dict[tuple[str, ...], int] = {}
    for i, kind in zip(prose, which.tolist(), strict=True):
        path, text, _ = blocks[i]
        for depth in range(len(path) + 1) if chosen[kind] else ():
            sizes[path[:depth]] = sizes.get(path[:depth], 0) + len(text)
    article = max((path for path, size in sizes.items() if size >= 0.7 * sizes[()]), key=len)
    tags = [x.partition("#")[0] for x in article]
    if holders := {"article", "main"}.intersection(tags):
        article = article[: max(i for i, tag in enumerate(tags) if tag in holders) + 1]
    else:
        article = max((path for path, size in sizes.items() if size == sizes[()]), key=len)  # no section may be lost
        while article:  # widen while that adds only headings, or the element is a lone block of text
            added = [path for path in (blocks[i][0] for i in prose) if path[: len(article) - 1] == article[:-1] and path[: len(article)] != article]
            if article[-1].partition("#")[0] not in LONE and (not added or not all(HEADING.match(path[-1]) for path in added)):
                break
            article = article[:-1]
    return "\n\n".join(blocks[i][1] for i in prose if blocks[i][0][: len(article)] == article)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the html column by the main text of each page, which is empty if there is none or the html is null.

    Other columns and repeated rows stay as they are; a column named like the new one is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = pa.array([main_text(x) if x else "" for x in part.column(html).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), texts], names=[*kept, text])

    return pages.mapInArrow(run, T.StructType([pages.schema[c] for c in kept]).add(text, T.StringType()))
