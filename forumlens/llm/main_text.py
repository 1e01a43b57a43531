"""Main text of web pages by composite text density.

A page is parsed into a tree without the parts that are never content. Each node
gets its characters per tag, scaled down by the links among them. The node whose
children have the highest sum of densities holds the text. Of what stands beside the
way from it up to the body, lists of links are left out, unless they are at least as
dense as the thinnest node on that way: a short closing paragraph is text, a menu isn't.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import map_batches

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>|\Z)|[^>]*+)(?:>|\Z)""", re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""")
VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
#: Elements whose content is no markup.
RAW = {*"script style textarea title noscript iframe xmp noembed noframes".split()}
BLOCKS = {
    *"address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3".split(),
    *"h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split(),
}
#: Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Lists and tables keep the open elements around them.
HOLDERS = {*"ul ol dl table div section article body".split()}
NEVER_CONTENT = {
    *"head nav aside footer form button select datalist menu dialog template svg canvas object applet audio video map".split(), *RAW,
}
#: Names in class and id that mark parts around the content; "has-sidebar" and the like tell of a part inside.
AROUND = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|nav\w*|menus?|breadcrumbs?|\w*sidebar|cookies?|consent|notices?|alerts?"
    r"|popup|modal|newsletter|subscri\w+|signup|login|shar(?:e|ing)|social|related|recommend\w*|comments?|disqus\w*|repl(?:y|ies)"
    r"|respond|widgets?|pagination|pager|footer|masthead|toolbar)(?:$|[\s_-])"
)
ROLES = {*"navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar toolbar".split()}
ARTICLES = {"article", "main"}
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus\w*|repl(?:y|ies)|respond)(?:$|[\s_-])")
#: Text is a site's name or slogan unless it has so many words or stands in a paragraph or heading.
RUNNING_WORDS, WRITTEN = 10, {"p", "h1", "h2", "h3"}


class Page:
    """The content tree of a page: nodes in page order, each after its parent, and their text."""

    def __init__(self, html: str):
        self.tags, self.parents = ["body"], [-1]
        #: (node, text), and (node, None) wherever a block begins or ends.
        self.texts: list[tuple[int, str | None]] = []
        self._open, self._names = [0], Counter(["body"])
        self._left_out = 0  # open elements from the outermost left-out one on
        self._articles: dict[str, int] = {}  # the first main element, and the first article in it or else on the page
        #: Nodes whose class or id marks them as around the content, and whether as comments.
        self._named: dict[int, bool] = {}
        at = 0
        while (found := MARKUP.search(html, at)) is not None:
            self._text(html[at : found.start()])
            at = found.end()
            if (name := found[2]) is None:
                continue
            name = name.lower()
            if found[1]:
                self._end(name)
            else:
                self._start(name, found[3])
                if name in RAW:
                    close = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, at)
                    at = close.start() if close else len(html)
        self._text(html[at:])
        if self._named:
            self._leave_out_named()

    def _text(self, text: str) -> None:
        if text and not self._left_out:
            self.texts.append((self._open[-1], unescape(text)))

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name in BLOCKS:
            self._close({"p"}, HOLDERS)
        if name in ENDS:
            self._close(ENDS[name], {"ul", "ol", "dl", "table"})
        if name == "br":
            self._text("\n")
        if name in VOID:
            return
        node = len(self.tags)
        self.tags.append(name)
        self.parents.append(self._open[-1])
        self._open.append(node)
        self._names[name] += 1
        if self._left_out or self._is_around(name, attributes, node):
            self._left_out += 1
        elif name == "main" and "main" not in self._articles:
            self._articles = {"main": node}
        elif name == "article" and ("main" not in self._articles or self._names["main"]):
            self._articles.setdefault("article", node)
        if name in BLOCKS:
            self.texts.append((node, None))

    def _is_around(self, name: str, attributes: str, node: int) -> bool:
        if name in NEVER_CONTENT:
            return True
        if name == "header":
            return not any(self._names[tag] for tag in ARTICLES)
        if name in ARTICLES or not attributes.strip():
            return False
        given = {key.lower(): value.strip("\"'").lower() for key, value in ATTRIBUTE.findall(attributes)}
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        if hidden or given.get("role") in ROLES:
            return True
        names = [given.get(key, "") for key in ("class", "id")]
        if any(map(AROUND.search, names)):
            self._named[node] = any(map(COMMENTS.search, names))
        return False

    def _leave_out_named(self) -> None:
        """Drop the text of elements named as around the content, whatever its length, but not of those that hold it.

        These have the page's main element or first article in them; later articles can be
        comments or teasers. If all running text of a page lies within such elements, the
        ones around the least enclosed of it are wrappers with a layout's name, and comments
        come last.
        """
        holders = set()
        for node in self._articles.values():
            while node > 0:
                holders.add(node)
                node = self.parents[node]
        around = {node: 1 + len(self.tags) * comments for node, comments in self._named.items() if node not in holders}
        depth, in_link, is_written = ([x] * len(self.tags) for x in (0, False, False))
        for node in range(1, len(self.tags)):
            parent, tag = self.parents[node], self.tags[node]
            depth[node] = depth[parent] + around.get(node, 0)
            in_link[node] = in_link[parent] or tag == "a"
            is_written[node] = is_written[parent] or tag in WRITTEN
        running = [
            node for node, text in self.texts if text and text.strip() and not in_link[node]
            and (is_written[node] or len(text.split(None, RUNNING_WORDS)) >= RUNNING_WORDS)
        ]
        least = min((depth[node] for node in running), default=0)
        if least and not holders:
            for node in {node for node in running if depth[node] == least}:
                while node > 0:
                    around.pop(node, None)
                    node = self.parents[node]
        out = [False] * len(self.tags)
        for node in range(1, len(out)):
            out[node] = node in around or out[self.parents[node]]
        self.texts = [(node, text) for node, text in self.texts if text is None or not out[node]]

    def _pop(self) -> None:
        node = self._open.pop()
        self._names[self.tags[node]] -= 1
        self._left_out = max(0, self._left_out - 1)
        if self.tags[node] in BLOCKS:
            self.texts.append((node, None))

    def _close(self, names: set[str], within: set[str]) -> None:
        """End the nearest open element of ``names`` and all in it, unless one of ``within`` lies between."""
        if not any(self._names[name] for name in names):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in names:
                while len(self._open) > depth:
                    self._pop()
                return
            if tag in within:
                return

    def _end(self, name: str) -> None:
        if name == "p" or name not in BLOCKS:
            self._close({name}, BLOCKS - {name, "p"})
        else:
            self._close({name}, set())

    def densities(self) -> tuple[list[float], list[bool]]:
        """Composite text density of every node, and whether more than half of its text are links."""
        n = len(self.tags)
        chars, tags, linked, links = [0] * n, [0] * n, [0] * n, [0] * n
        in_link = [False] * n
        for node in range(1, n):
            in_link[node] = self.tags[node] == "a" or in_link[self.parents[node]]
        for node, text in self.texts:
            if text:
                size = len("".join(text.split()))
                chars[node] += size
                linked[node] += size * in_link[node]
        for node in range(n - 1, 0, -1):
            parent = self.parents[node]
            chars[parent] += chars[node]
            linked[parent] += linked[node]
            tags[parent] += tags[node] + 1
            links[parent] += links[node] + (self.tags[node] == "a")
        found = []
        for c, t, lc, lt in zip(chars, tags, linked, links):
            t, lt = max(t, 1), max(lt, 1)
            base = log(c * lc / max(c - lc, 1) + linked[0] * c / max(chars[0], 1) + e)
            found.append(c / t * max(log(max(c * t / (max(lc, 1) * lt), 1)), 0) / base)
        return found, [2 * lc > c for c, lc in zip(chars, linked)]

    def beside_text(self) -> set[int]:
        """The blocks at the top of what isn't main text."""
        density, mostly_links = self.densities()
        sums = [0.0] * len(density)
        for node in range(1, len(density)):
            sums[self.parents[node]] += density[node]
        best = max(range(len(sums)), key=sums.__getitem__)
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        threshold = min(density[node] for node in path)
        above, way = {*path[1:], 0}, {*path}
        return {
            node for node in range(1, len(density))
            if self.parents[node] in above and node not in way and self.tags[node] in BLOCKS
            and mostly_links[node] and density[node] < threshold
        }

    def main_text(self) -> str:
        """Blocks of the main text in page order, one a line, white space in them made single spaces."""
        beside = self.beside_text()
        chosen = [True] * len(self.tags)
        for node in range(1, len(chosen)):
            chosen[node] = node not in beside and chosen[self.parents[node]]
        blocks, block = [], []
        for node, text in [*self.texts, (0, None)]:
            if text is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif chosen[node]:
                block.append(text)
        return "\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is empty for a null or empty page and for one without content. Broken
    and cut-off markup is read as far as it goes. Repeated rows and null ids come out
    as they went in, an empty table gives no rows, and other columns are ignored.
    """

    def make():
        return lambda ids, urls, pages: (ids, urls, [Page(html).main_text() if html else "" for html in pages])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(rows, make, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
