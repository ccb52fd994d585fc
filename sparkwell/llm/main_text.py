"""The main text of web pages.

A page is read into a tree without menus, scripts and the like. Elements whose names speak of
comments, sidebars or similar go too, unless they enclose the article. Every paragraph earns
points for its length and its commas and passes them to its ancestors, in full to the nearest
and by half to the next. What a container earned is discounted by the share of its text that
lies in links. The best container and its siblings are the article, without those that are
marked as surroundings or consist largely of links and earned little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
DROPPED = set("script style noscript template svg math iframe object canvas head title nav footer aside button "
              "select textarea input menu dialog".split())
#: Elements that start and end a block of text.
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 "
             "h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Words in a class, id or role that mark what surrounds an article, or a wrapper that has such parts.
AROUND = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
             "complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr masthead menu modal "
             "nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related "
             "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
             "widget".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}
_WORD = re.compile(r"[a-z]+")
_TAG = re.compile(r"<[a-zA-Z/!?]")
#: A marked element with more than this share of the page's paragraph text is a wrapper. A name that is nothing but
#: such a word ("comments") mostly tells what the element is, a longer one ("no-comments") often what the page has.
WRAPPER_SHARE, NAMED_WRAPPER_SHARE = 0.5, 0.9
#: Text of other blocks counts as a paragraph from this many characters on.
PARAGRAPH_CHARS = 100


class Element:
    __slots__ = ("tag", "parent", "container", "content", "skipped", "wrapper_share", "points", "chars", "linked")

    def __init__(self, tag: str, parent: "Element | None", skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        # The nearest block around it, or the page.
        self.container = parent if parent is None or parent.parent is None or parent.tag in BLOCKS else parent.container
        self.wrapper_share: float | None = None
        self.content: list[Element | str] = []
        self.points = 0.0
        self.chars = self.linked = 0


class _Tree(HTMLParser):
    """Builds the tree and lists its elements in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = Element("html", None, False)
        self.elements = [self.open]
        self.stack = [self.open]
        # Where in the stack the open elements of each name are; the page itself cannot be closed.
        self.depths: dict[str, list[int]] = {}

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if x]>`` are comments in HTML and end at the next ``>``."""
        return self.parse_bogus_comment(i)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment that the page does not end goes on to its end."""
        end = self.rawdata.find("-->", i + 2)
        return end + 3 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        for opened, starts in ENDS.items():
            if tag in starts:
                self._close({opened}, {"ul", "ol", "dl", "table", "select"})
        element = Element(tag, self.open, self.open.skipped or self._is_dropped(tag, attrs))
        if tag not in ("html", "body", "article", "main"):
            element.wrapper_share = _wrapper_share(tag, attrs)
        self.elements.append(element)
        self.open.content.append(element)
        if tag not in VOID:
            self.open = element
            self.depths.setdefault(tag, []).append(len(self.stack))
            self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in BLOCKS else {"td", "th", "article", "body"})

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.open.content.append(data)

    def _close(self, tags: set[str], walls: set[str]) -> None:
        """Close the nearest open element of ``tags`` unless one of ``walls`` is nearer."""
        nearest = self._nearest(tags)
        if nearest and nearest >= self._nearest(walls):
            while len(self.stack) > nearest:
                self.depths[self.stack.pop().tag].pop()
            self.open = self.stack[-1]

    def _nearest(self, tags: set[str]) -> int:
        """How deep the innermost open element of ``tags`` is, 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header" and not self._nearest({"article", "main"}):
            return True
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and "display:none" in value.replace(" ", ""):
                return True
        return False


def _wrapper_share(tag: str, attrs: list[tuple[str, str | None]]) -> float | None:
    """The share of text above which an element marked as surroundings is a wrapper; None without a mark."""
    names = [name for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
    if not AROUND.isdisjoint(names):
        return NAMED_WRAPPER_SHARE
    if tag == "form" or any(not AROUND.isdisjoint(_WORD.findall(name)) for name in names):
        return WRAPPER_SHARE
    return None


def _leave_out_surroundings(elements: list[Element]) -> None:
    """Skip the marked elements, except wrappers: they hold all articles or most of the paragraph text."""
    inline: dict[int, int] = {}
    prose: dict[int, int] = {}
    articles: dict[int, int] = {}
    for element in reversed(elements):
        if element.skipped:
            continue
        chars = len("".join("".join(c for c in element.content if isinstance(c, str)).split()))
        chars += inline.get(id(element), 0)
        above = element.parent
        if element.tag not in BLOCKS and above is not None:
            inline[id(above)] = inline.get(id(above), 0) + chars
        elif element.tag in ("p", "pre", "blockquote") or chars >= PARAGRAPH_CHARS:
            prose[id(element)] = prose.get(id(element), 0) + chars
        articles[id(element)] = articles.get(id(element), 0) + (element.tag in ("article", "main"))
        if above is not None:
            prose[id(above)] = prose.get(id(above), 0) + prose.get(id(element), 0)
            articles[id(above)] = articles.get(id(above), 0) + articles[id(element)]
    page = id(elements[0])
    for element in elements:
        if element.parent is not None and element.parent.skipped:
            element.skipped = True
        elif element.wrapper_share is not None and not element.skipped:
            wraps = articles[id(element)] and articles[id(element)] == articles[page]
            element.skipped = not wraps and prose.get(id(element), 0) <= element.wrapper_share * prose.get(page, 0)
        if element.skipped:
            element.content = []


def _measure(elements: list[Element]) -> None:
    """Text and link lengths of all elements, then the points of the containers."""
    commas: dict[int, int] = {}
    for element in reversed(elements):
        own = "".join(c for c in element.content if isinstance(c, str))
        own_chars = len("".join(own.split()))
        element.chars += own_chars
        commas[id(element)] = commas.get(id(element), 0) + own.count(",")
        if element.tag == "a":
            element.linked = element.chars
        above = element.parent
        if above is not None:
            above.chars += element.chars
            above.linked += element.linked
            if element.tag not in BLOCKS:
                commas[id(above)] = commas.get(id(above), 0) + commas[id(element)]
        # A paragraph, or a container with text of its own.
        if element.chars and above is not None and (element.tag in ("p", "pre", "blockquote") or own_chars and element.tag in BLOCKS):
            points = (1 + commas[id(element)] + min(element.chars / 100, 3)) * (1 - element.linked / element.chars)
            nearest = element.container
            nearest.points += points
            if nearest.parent is not None:
                nearest.parent.points += points / 2
    for element in elements:
        if element.chars:
            element.points *= 1 - element.linked / element.chars


def _with_siblings(inner: Element, kept: list[Element | str], best: Element) -> list[Element | str]:
    """``kept``, which stands for ``inner``, between those siblings of ``inner`` that belong to the article.

    Beside the best container these are all with few links, or with enough points. Further
    out a part needs as much text as a paragraph.
    """
    # Text and inline elements between two blocks belong together.
    parts: list[list[Element | str]] = [[]]
    for sibling in inner.parent.content:
        if isinstance(sibling, str) or sibling.tag not in BLOCKS and sibling is not inner:
            parts[-1].append(sibling)
        else:
            parts += [[sibling], []]
    found: list[Element | str] = []
    for part in parts:
        if inner in part:
            found.extend(kept)
            continue
        chars = sum(len("".join(x.split())) if isinstance(x, str) else x.chars for x in part)
        linked = sum(x.linked for x in part if isinstance(x, Element))
        marked = any(isinstance(x, Element) and x.chars and x.wrapper_share is not None for x in part)
        earned = any(isinstance(x, Element) and x.points >= 0.2 * best.points for x in part)
        if chars >= (1 if inner is best else PARAGRAPH_CHARS) and not marked and (earned or linked / chars < 0.25):
            found.extend(part)
    return found


def _article(elements: list[Element]) -> list[Element | str]:
    """The outermost article around the best container, or the container with what belongs to it."""
    able = [e for e in elements if not e.skipped and e.chars and e.tag in BLOCKS | {"html"}]
    if not able:
        return []
    best = max(able, key=lambda e: e.points)
    article, above = None, best
    while above is not None:
        if above.tag in ("article", "main"):
            article = above
        above = above.parent
    if article is not None:
        return [article]
    kept: list[Element | str] = [best]
    inner = best
    while inner.parent is not None:
        kept = _with_siblings(inner, kept, best)
        inner = inner.parent
    return kept


def _blocks(roots: list[Element]) -> Iterator[str]:
    """The blocks of text below ``roots``, white space in each turned into single spaces."""
    text: list[str] = []
    stack: list[Element | str | None] = list(reversed(roots))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            text.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            yield " ".join("".join(text).split())
            text = []
        if part is None or part.skipped:
            continue
        if part.tag == "br":
            text.append(" ")
        if part.tag in BLOCKS:
            stack.append(None)
        stack.extend(reversed(part.content))
    yield " ".join("".join(text).split())


def article_text(html: str | None) -> str:
    """The article of a page, its blocks separated by an empty line; empty if there is none."""
    html = html or ""
    # A tag that the page does not finish is no text, nor is what follows.
    unfinished = _TAG.search(html, html.rfind(">") + 1)
    tree = _Tree()
    tree.feed(html[:unfinished.start()] if unfinished else html)
    tree.close()
    _leave_out_surroundings(tree.elements)
    _measure(tree.elements)
    return "\n\n".join(block for block in _blocks(_article(tree.elements)) if block)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, and ``n_chars``, its code points.

    Null, empty and broken pages give what can be read of them, if nothing an empty text.
    Repeated rows come back as often as they occur; columns of the two names are replaced.
    """
    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return values.map(article_text)

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return (pages.withColumn("_main", extracted(F.col(html)))
            .select(*kept, F.col("_main").alias("text"), F.length("_main").cast("long").alias("n_chars")))
