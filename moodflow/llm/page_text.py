"""Main text of web pages, by wrappers inferred from pages of the same host.

A wrapper is a regular expression without alternatives over the tags of a page:
elements in order, each of them plain, optional or repeated, with slots where
texts differ.  It starts as the first page; every further page is aligned with
it, level by level.  Elements that one side lacks become optional, runs of like
elements become repeated groups, differing texts become slots.  The wrapper then
shows where the host's pages keep their own text, as against menus, notices and
other parts around it, and that region is taken from every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import read_table

PAGES_PER_WRAPPER = 200
MAX_DEPTH = 100  # what is nested deeper joins its ancestor at this depth; no text is lost

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
MARKS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements by how they behave: without content, with raw text, ended by their next sibling, inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr img".split())
CONTAINERS = frozenset("html body form div section main article center table tbody tr td".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())

# Elements and class, id or role names that mark parts around the main text.
ASIDE_TAGS = RAW | frozenset("head nav footer aside button select dialog svg object".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar".split())
# Elements whose ids are often made from a title, as targets of links: "related-work" is no list of related pages.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section a span dt".split())


def _names_aside(name: str) -> bool:
    """Whether a class, id or role begins or ends with the name of a side part."""
    words = re.split("[-_]", name)
    return bool({name, words[0]} & ASIDE_NAMES or words[-1] in ASIDE_NAMES and not re.match("(has|with|no)[-_]", name))


class Element:
    """An element of a page: its key (tag and marks) and its texts and elements in order."""
    __slots__ = ("tag", "key", "aside", "children")

    def __init__(self, tag: str, marks: str = "", ids: str = "", inside_main: bool = False):
        self.tag = tag
        self.key = " ".join(filter(None, (tag, marks, ids)))
        names, ids = marks.lower().split(), ids.lower().split()
        if tag not in TITLED and "section" not in names:
            names += ids
        elif tag == "section" and not inside_main:
            names += ASIDE_NAMES.intersection(ids)  # a whole name, such as "comments"
        self.aside = (tag in ASIDE_TAGS or tag == "header" and not inside_main
                      or tag not in ("html", "body", "main", "article") and any(map(_names_aside, names)))
        self.children: list[Element | str] = []

    def texts(self) -> Iterator[str]:
        """The pieces of text between tags, without those of side parts."""
        for child in self.children:
            if isinstance(child, str):
                yield child.strip()
            elif not child.aside:
                yield from child.texts()


def _judge_forms(root: Element, forms: list[Element]) -> None:
    """Forms are side parts, unless one holds most of the page's text, as where the whole body is a form."""
    whole = sum(map(len, root.texts()))
    for form in forms:
        form.aside = form.aside or 2 * sum(map(len, form.texts())) <= whole


def parse(html: str) -> Element:
    """The tree of a page.  Missing end tags are added and stray ones ignored."""
    root = Element("")
    stack, at, deeper, forms = [root], 0, [], []
    while tag := TAG.search(html, at):
        if tag.start() > at:
            stack[-1].children.append(unescape(html[at:tag.start()]))
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if deeper:
                if deeper[-1] == name:
                    deeper.pop()
            elif any(e.tag == name for e in stack[1:]):
                while stack.pop().tag != name:
                    pass
            continue
        ended = SIBLINGS.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ended:
                del stack[depth:]
                break
            if stack[depth].tag in CONTAINERS or stack[depth].tag in ("ul", "ol", "dl", "select"):
                break
        marks = MARKS.findall(tag[3]) if tag[3] else []
        ids = " ".join(a or b or c for kind, a, b, c in marks if kind.lower() == "id")
        marks = " ".join(a or b or c for kind, a, b, c in marks if kind.lower() != "id")
        element = Element(name, marks, ids, any(e.tag in ("article", "main") for e in stack))
        if name == "form":
            forms.append(element)
        stack[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            if len(stack) < MAX_DEPTH:
                stack.append(element)
            else:
                deeper.append(name)
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    if forms:
        _judge_forms(root, forms)
    return root


class Wrapper:
    """One element of the wrapper, with everything aligned with it so far."""
    __slots__ = ("tag", "key", "aside", "optional", "repeated", "fixed", "slot_chars", "parts")

    def __init__(self, element: Element):
        self.tag, self.key, self.aside = element.tag, element.key, element.aside
        self.optional = self.repeated = False
        self.fixed: str | None = None
        self.slot_chars = 0
        self.parts: list[Wrapper] = []
        self.align(element, first=True)

    def align(self, element: Element, first: bool = False) -> None:
        self.aside = self.aside and element.aside
        text = " ".join(" ".join(c for c in element.children if isinstance(c, str)).split())
        if first:
            self.fixed = text
        elif self.fixed != text:
            self.slot_chars += len(self.fixed or "")
            self.fixed = None
        if self.fixed is None:
            self.slot_chars += len(text)
        if self.aside:
            return
        groups: list[list[Element]] = []
        for child in element.children:
            if isinstance(child, Element):
                if groups and groups[-1][0].key == child.key:
                    groups[-1].append(child)
                else:
                    groups.append([child])
        if first:
            self.parts = [Wrapper(g[0]) for g in groups]
            for part, group in zip(self.parts, groups):
                part._take(group[1:], len(group) > 1)
            return
        old, new = [p.key for p in self.parts], [g[0].key for g in groups]
        if old == new:
            for part, group in zip(self.parts, groups):
                part._take(group, len(group) > 1)
            return
        parts: list[Wrapper] = []
        for same, a, b, c, d in SequenceMatcher(None, old, new, autojunk=False).get_opcodes():
            if same == "equal":
                for part, group in zip(self.parts[a:b], groups[c:d]):
                    part._take(group, len(group) > 1)
                parts += self.parts[a:b]
                continue
            added = [Wrapper(g[0]) for g in groups[c:d]]
            for part, group in zip(added, groups[c:d]):
                part._take(group[1:], len(group) > 1)
            for part in self.parts[a:b] + added:
                part.optional = True
                parts.append(part)
        self.parts = parts

    def _take(self, group: list[Element], repeated: bool) -> None:
        self.repeated |= repeated
        for element in group:
            self.align(element)

    def own_text(self, fixed: bool) -> int:
        """Characters without side parts: in slots and in parts that some pages lack, and with ``fixed`` all others."""
        if self.aside:
            return 0
        fixed = fixed or self.optional
        return self.slot_chars + fixed * len(self.fixed or "") + sum(p.own_text(fixed) for p in self.parts)

    def region(self, fixed: bool) -> list[str]:
        """Keys from the root down to the element that holds the main text.

        That is the outermost article or main, or what lies above it if pages have text of their own beside it.
        ``fixed`` tells whether text that is the same on all pages is their own too.
        """
        path, here = [], self
        while here.tag not in ("article", "main"):
            fixed = fixed or here.optional
            sizes = [(p.own_text(fixed), p) for p in here.parts if p.tag in CONTAINERS and not p.aside]
            size, best = max(sizes, key=lambda s: s[0], default=(0, None))
            if not size or size < here.own_text(fixed):
                break
            path.append(best.key)
            here = best
        return path


def mostly_equal(trees: list[Element]) -> bool:
    """Whether at least half of the text is the same on all pages, as for one page or copies; it is no frame then."""
    texts = [set(t.texts()) for t in trees]
    return 2 * sum(map(len, set.intersection(*texts))) >= max(sum(map(len, t)) for t in texts)


def region_text(page: Element, path: list[str]) -> str:
    """The text of all elements at ``path``, blocks joined by one space, parts around the main text left out."""
    here = [page]
    for key in path:
        here = [c for e in here for c in e.children if isinstance(c, Element) and c.key == key]
    out: list[str] = []
    stack: list[Element | str] = here[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        elif not node.aside:
            if node.tag in INLINE:
                stack.extend(reversed(node.children))
            else:
                stack.append(" ")
                stack.extend(reversed(node.children))
                out.append(" ")
    return " ".join("".join(out).split())


def main_texts(pages: list[str]) -> list[str]:
    """Main text of each of some pages of one host."""
    trees = [parse(html) for html in pages]
    wrapper = Wrapper(trees[0])
    for tree in trees[1:]:
        wrapper.align(tree)
    path = wrapper.region(mostly_equal(trees))
    # A page without the region, such as one of another layout, is its own wrapper.
    return [region_text(t, path) or region_text(t, Wrapper(t).region(True)) for t in trees]


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``(row, text)`` for every row of ``pages``.

    ``row`` has the input columns but the html, as a struct.  Character
    references are decoded, white space inside a block becomes one space and
    blocks are joined by one space in page order.  A null or empty html and a
    page without main text give an empty text; pages without url are taken as
    one host.  Pages are sorted by host over evenly sized partitions, so a
    large host is spread, and a wrapper is inferred for every
    ``PAGES_PER_WRAPPER`` pages and applied to those pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_col])
    packed = pages.select(row.alias("row"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_host = (packed.withColumn("spread", F.xxhash64("html"))
               .repartitionByRange(partitions, "host", "spread").sortWithinPartitions("host", "spread"))

    def run(batches):
        for batch in batches:
            hosts, html = batch.column("host").to_pylist(), batch.column("html").to_pylist()
            start = 0
            while start < len(hosts):
                end = start + 1
                while end < len(hosts) and hosts[end] == hosts[start] and end - start < PAGES_PER_WRAPPER:
                    end += 1
                yield pa.record_batch([batch.column("row").slice(start, end - start),
                                       pa.array(main_texts(html[start:end]), pa.string())], names=["row", "text"])
                start = end

    kind = packed.schema["row"].dataType.simpleString()
    return by_host.select("row", "host", "html").mapInArrow(run, f"row {kind}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("row.page_id", "row.url", "text",
                                           F.char_length("text").cast("long").alias("n_chars"))
