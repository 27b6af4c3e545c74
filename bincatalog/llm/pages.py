"""The main text of web pages, by paths that the pages of a host agree on.

Each page scores its containers by the running text in them, widens the best one to the whole article
around it, and votes for the result, named by its path of tags and classes without numbers. Spark counts the votes per host. Each page's text is then taken
from the containers on its host's winning path, so a page with little text of its own, or a long
comment section, is read like its siblings. A page without that path is read by its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import read_table, stored, text_column, text_slices
from bincatalog.work import ship_by_value

ship_by_value(__name__)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup, up to their end tag.
RAW = frozenset("script style textarea title iframe noembed noframes noscript xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div td center form".split())
BESIDE_TEXT = frozenset("nav header footer aside button select option menu dialog template svg canvas object audio video head".split())
BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar toolbar".split())
#: Names that start the class or id of what stands beside a text.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login menu modal nav navbar navigation "
    "newsletter notice notification pagination pager popup promo promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand before such a name, as in ``site-header``.
BEFORE_NAMES = frozenset("article blog bottom entry global left main page post right site top".split())
#: What belongs to these people, as in ``reader-opinions``, is comments.
READERS = frozenset("reader readers user users visitor visitors".split())
COMMENT_NAMES = READERS | frozenset("comment comments disqus replies reply respond".split())
#: Names that parts of an article have too, as in ``related-work``; what follows them tells.
DOUBTFUL_NAMES = frozenset("alert notice related search share".split())
COLLECTIONS = frozenset("area articles bar block box btn button buttons container content form icons items links list message news pages panel posts products reading section stories topics videos widget wrapper".split())
#: These hold a page's text whatever their class says.
ALWAYS_READ = frozenset("html body main article".split())
#: End tags that an opening tag implies.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold a whole article by their meaning.
WHOLE = frozenset({"article", "main"})
#: Characters of a block outside links that make it running text.
RUNNING = 40
#: Blocks of running text that advertisements and notices do not have.
WRAPPED_BLOCKS = 3
#: Beside the text directly in a page's body stand small prints too, so there it takes this share of the text found.
BODY_SHARE = 0.1

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|</[^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


@dataclass(slots=True)
class Element:
    tag: str
    #: A hash of the tags and classes from the root to here, as paths may be long.
    path: str
    beside: bool
    chosen: bool
    parent: Element | None = None
    #: The innermost element, from here outwards, that looks as if it stood beside the text, by its name or as a form.
    suspect: Element | None = None
    comments: bool = False
    #: Whether this is, or is in, an article or main element.
    article: bool = False


def opened(tag: str, attributes: str, parent: Element, path: str | None) -> Element:
    """A new element below ``parent``; it is ``chosen`` if it or an element around it is on ``path``."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    classes = found.get("class", "").lower().split()
    beside = parent.beside or tag in BESIDE_TEXT or "hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in BESIDE_ROLES
    label = ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in classes)])
    here = xxhash.xxh3_128_hexdigest(f"{parent.path}/{label}")
    element = Element(tag, here, beside, parent.chosen or here == path, parent, parent.suspect, article=parent.article or tag in WHOLE)
    if not beside and tag not in ALWAYS_READ:
        names = [re.split(r"[-_]+", name) for name in [*classes, found.get("id", "").lower()]]
        if tag in INLINE:  # a link in a line may be styled like one of a menu
            names = [parts for parts in names if len(parts) == 1 or parts[-1] in COLLECTIONS]
        if tag == "form" or any(map(beside_name, names)):
            element.suspect = element
            element.comments = any(parts[0] in COMMENT_NAMES or parts[-1] in COMMENT_NAMES for parts in names)
    return element


def beside_name(parts: list[str]) -> bool:
    """Whether a class or id, cut at its hyphens, names something beside the text."""
    first, last = parts[0], parts[-1]
    if first in DOUBTFUL_NAMES and len(parts) > 1:
        return last in COLLECTIONS or last in BESIDE_NAMES
    return first in BESIDE_NAMES or (len(parts) > 1 and (first in READERS or (first in BEFORE_NAMES and last in BESIDE_NAMES)))


def without_suspects(found: list[tuple[str, int, Element, bool, Element]]) -> list[tuple[str, int, Element, bool]]:
    """The blocks that no suspect holds, where one with most of the page's running text is no suspect.

    Such an element is a wrapper around the page if it also has a headline or an article in it, or several
    blocks of running text. Comments may be all that too, but for the headline.
    """
    total, held, several, whole, headed = 0, defaultdict(int), defaultdict(int), set(), set()
    for _, running, _, headline, element in found:
        running = running if running >= RUNNING else 0
        # Text in comments says nothing about what the other elements are.
        suspects, e = [], element.suspect
        while e is not None:
            suspects.append(e)
            e = e.parent.suspect
        if not any(e.comments for e in suspects):
            total += running
        for e in suspects:
            held[id(e)] += running
            several[id(e)] += running > 0
            if headline:
                headed.add(id(e))
            if element.article and not e.article:
                whole.add(id(e))

    def wraps(e: Element) -> bool:
        return 2 * held[id(e)] > total and (id(e) in headed or (not e.comments and (id(e) in whole or several[id(e)] >= WRAPPED_BLOCKS)))

    def stays(e: Element | None) -> bool:
        while e is not None and wraps(e):
            e = e.parent.suspect
        return e is None

    return [(text, running, around, headline) for text, running, around, headline, element in found if stays(element.suspect)]


def blocks(html: str, path: str | None = None) -> list[tuple[str, int, Element, bool]]:
    """The text blocks of a page in order, without what stands beside the text.

    Each comes with the number of its characters outside links, the innermost container around it, and
    whether it is a headline.
    White space is one space and character references are decoded.
    """
    root = Element("page", "page", False, path == "page")
    stack, found, pieces, linked, at = [root], [], [], 0, 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                around = next((e for e in reversed(stack) if e.tag in CONTAINERS), root)
                found.append((text, len(text) - min(linked, len(text)), around, stack[-1].tag == "h1", stack[-1]))
            pieces.clear()
        linked = 0

    def text(start: int, stop: int) -> None:
        nonlocal linked
        if stop > start and not stack[-1].beside:
            pieces.append(html[start:stop])
            if links:
                linked += stop - start

    links = 0
    while tag := TAG.search(html, at):
        text(at, tag.start())
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            pieces.append(" ")
        if tag[1] or tag[4]:
            if name == "a":
                links = max(0, links - 1)
            if name in INLINE:
                continue
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == name:
                    del stack[k:]
                    break
            continue
        if name == "a":
            links += 1
        if name in RAW:
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name not in VOID and name not in INLINE:
            links = 0
            if stack[-1].tag == "p":
                stack.pop()
            if stack[-1].tag in CLOSED_BY.get(name, ()):
                stack.pop()
            stack.append(opened(name, tag[3] or tag[6] or "", stack[-1], path))
        elif name in INLINE and name not in VOID and (tag[3] or tag[6]) and not stack[-1].beside and ((e := opened(name, tag[3] or tag[6], stack[-1], None)).beside or e.suspect is e):
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)  # such as a share button within a line
            at = close.end() if close else at
    text(at, len(html))
    end_block()
    return without_suspects(found)


def whole_article(found: list[tuple[str, int, Element, bool]], best: Element) -> Element:
    """The container around ``best`` that holds the whole article.

    That is the outermost article or main element. Without one, it is the outermost container that adds a
    headline or running text to what the containers on the path of ``best`` hold.
    """
    around = [best]
    while (parent := around[-1].parent) is not None:
        around.append(parent)
    if marked := [e for e in around if e.tag in WHOLE]:
        return marked[-1]
    # For each element: how far up it meets the elements around ``best``; 0 if it lies on the same path.
    level = {id(e): k for k, e in enumerate(around)}
    inside, headline, running, most = 0, [False] * len(around), [0] * len(around), [0] * len(around)
    for _, n, element, is_headline in found:
        below = []
        while id(element) not in level and element.path != best.path:
            below.append(id(element))
            element = element.parent
        k = level.get(id(element), 0)
        level.update(dict.fromkeys(below, k))
        if k:
            headline[k] |= is_headline
            running[k] += n if n >= RUNNING else 0
            most[k] = max(most[k], n)
        else:
            inside += n
    wide = 0
    for k in range(1, len(around)):
        least = BODY_SHARE * inside if around[k].tag in ("body", "html", "page") else 0
        if headline[k] or (most[k] >= RUNNING and running[k] >= least):
            wide = k
    return around[wide]


def best_path(found: list[tuple[str, int, Element, bool]]) -> str | None:
    """The path of the whole article around the containers with most running text.

    A container counts half of what its children have.
    """
    scores: dict[str, float] = defaultdict(float)
    named: dict[str, Element] = {}
    for _, running, around, _ in found:
        for element, share in ((around, 1), (around.parent, 0.5)):
            if element is not None:
                scores[element.path] += running * share
                named.setdefault(element.path, element)
    return whole_article(found, named[max(scores, key=lambda p: (scores[p], p))]).path if scores else None


def main_text(html: str, path: str | None) -> str:
    """Blocks of the containers on ``path``, or on the page's own best path, joined by empty lines."""
    found = blocks(html, path)
    if found and not any(e.chosen for _, _, e, _ in found):
        found = blocks(html, best_path(found))
    return "\n\n".join(text for text, _, e, _ in found if e.chosen)


def _host(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: for each host the container path that most of its pages vote for."""

    @F.arrow_udf("string")
    def vote(html: pa.Array) -> pa.Array:
        rows = text_slices(iter([pa.RecordBatch.from_arrays([html], ["html"])]), "html")
        return pa.array([best_path(blocks(h)) for part in rows for h in text_column(part, "html").to_pylist()], pa.string())

    votes = pages.select(_host("url").alias("host"), vote("html").alias("path")).where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; other columns are not read.

    The text is empty for NULL or empty html and for pages without running text. Pages with a NULL url,
    or one without a host, are taken as one host. Repeated rows are extracted each.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array, path: pa.Array) -> pa.Array:
        rows = text_slices(iter([pa.RecordBatch.from_arrays([html, path], ["html", "path"])]), "html")
        return pa.array([main_text(h, p) for part in rows for h, p in zip(text_column(part, "html").to_pylist(), part.column("path").to_pylist(), strict=True)], pa.string())

    read = pages.select("page_id", "url", "html", _host("url").alias("host"))
    return read.join(stored(host_paths(pages), "host-paths"), "host", "left").select("page_id", "url", extract("html", "path").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` and its number of characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
