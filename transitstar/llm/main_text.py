"""The main text of web pages, by two passes of rules over their text blocks.

The first pass decides blocks that are clear by themselves: by the part of the
page they lie in, their share of link text, their length and their density of
stop words. The second pass gives short, undecided blocks the label of the nearest
decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.llm.tokens import in_slices

#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in is that it for on with as was are be this by at from or an have not they which you his her
    der die das und ist nicht von zu den mit ein eine auf für im dem des sich als auch es an werden aus er hat dass
    le la les de des du et un une est que qui dans en pour pas sur au par avec ce il elle ne se plus
    el los las del y que una por con para no su al lo como más pero sus o este
    """.split()
)
#: Elements whose content is never text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "title")
#: Parts of a page around its main text.
AROUND = frozenset("nav footer aside form button dialog menu header".split())
#: Class names and ids of such parts. The first ones say so wherever they stand in a name, as in site-footer. The
#: others have further meanings, as in market-share, and count only at its beginning.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:advert(?:s|isement|ising)?|breadcrumbs?|comments?|cookies?|disqus|footer|menu|navbar|navigation|newsletter"
    r"|popup|sidebar|sponsor(?:s|ed)?)(?=$|[\s_-])"
    r"|(?<!\S)(?:ads?|banner|consent|nav|notices?|promo(?:s|tion)?|related|replies|share|sharing|social|subscribe|widgets?)(?=$|[\s_-])",
    re.I,
)
#: Class names that tell how a page is laid out, such as has-sidebar.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:\S+[_-])?(?:has|with|without|no)[_-]\S+", re.I)
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of these ends an open one of the same kind.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: What may stand in a tag after its name. A tag that never ends stops at the next one.
_REST = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<silent>" + "|".join(SILENT) + rf")\b(?P<inside>{_REST})>"
    rf"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/<>]*)(?P<rest>{_REST})>|<[!?/][^<>]*>",
    re.I | re.S,
)
#: A self-closed element. A slash right after an unquoted value belongs to that value.
SELF_CLOSED = re.compile(r"(?:^|[\s\"']|\s[\w-]+)/\Z")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

LONG_WORDS, SHORT_WORDS = 30, 10
MAX_LINKED, STOP_LOW, STOP_HIGH = 0.33, 0.08, 0.2


@dataclass
class Block:
    """A run of text with no block boundary inside."""

    text: str
    linked: int
    around: bool
    article: bool
    heading: bool


class _Surroundings:
    """The elements of a page that look like surroundings, as a tree in page order."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.above: list[int] = []
        self.wrappers: set[int] = set()

    def add(self, name: str, above: int) -> int:
        self.names.append(name)
        self.above.append(above)
        return len(self.names) - 1

    def hold_article(self, mark: int) -> None:
        """What holds the first article is a wrapper of the page, unless its element says otherwise."""
        while mark >= 0:
            if self.names[mark] == "form" or self.names[mark] not in AROUND:
                self.wrappers.add(mark)
            mark = self.above[mark]

    def _under(self, chosen: list[bool]) -> list[bool]:
        """Whether each element or one that holds it is chosen; the last entry is for blocks outside of all."""
        found: list[bool] = []
        for mark, above in enumerate(self.above):
            found.append(chosen[mark] or above >= 0 and found[above])
        return [*found, False]

    def judge(self, marks: list[int], lengths: list[int]) -> list[bool]:
        """Whether each block, given its innermost element here or -1, belongs to the surroundings.

        A form that holds most of the text outside other surroundings is a wrapper, too.
        """
        plain = self._under([name != "form" and k not in self.wrappers for k, name in enumerate(self.names)])
        held, total = [0] * (len(self.names) + 1), 0
        for mark, length in zip(marks, lengths, strict=True):
            if not plain[mark]:
                held[mark] += length
                total += length
        for mark in range(len(self.names) - 1, -1, -1):
            if self.above[mark] >= 0:
                held[self.above[mark]] += held[mark]
            if self.names[mark] == "form" and 2 * held[mark] > total:
                self.wrappers.add(mark)
        around = self._under([k not in self.wrappers for k in range(len(self.names))])
        return [around[mark] for mark in marks]


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space joined."""
    found: list[Block] = []
    text: list[str] = []
    linked = 0
    # Open elements, each with the innermost one of the surroundings; and how many are open of each name.
    stack: list[tuple[str, int]] = []
    open_names: Counter[str] = Counter()
    around, within = _Surroundings(), []
    article_seen = False

    def close() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            article = open_names["article"] + open_names["main"] > 0
            found.append(Block(joined, linked, False, article, any(open_names[h] for h in HEADINGS)))
            within.append(stack[-1][1] if stack else -1)
        text.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            plain = html.unescape(raw)
            text.append(plain)
            if open_names["a"]:
                linked += len(plain.strip())

    at, tag = 0, MARKUP.search(page)
    while tag:
        add(page[at : tag.start()])
        at = tag.end()
        if tag["silent"]:
            if not SELF_CLOSED.search(tag["inside"]):
                end = re.compile(rf"</{tag['silent']}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            tag = MARKUP.search(page, at)
            continue
        name = (tag["name"] or "").lower()
        if name and name not in INLINE:
            close()
        elif name == "br":
            text.append(" ")
        if name and (name not in INLINE or name == "a"):
            if tag["end"]:
                while open_names[name]:
                    closed = stack.pop()[0]
                    open_names[closed] -= 1
                    if closed == name:
                        break
            elif name not in VOID and not tag["rest"].endswith("/"):
                if name in CLOSED_BY_NEXT and stack and stack[-1][0] == name:
                    open_names[stack.pop()[0]] -= 1
                mark, article = stack[-1][1] if stack else -1, name in ("article", "main")
                if article and not article_seen:
                    article_seen = True
                    around.hold_article(mark)
                named = any(AROUND_NAMES.search(LAYOUT_NAMES.sub("", "".join(x))) for x in NAMED.findall(tag["rest"]))
                header = name == "header" and open_names["article"] + open_names["main"] > 0
                if named and not article and name not in ("html", "body") or name in AROUND and not header:
                    mark = around.add(name, mark)
                stack.append((name, mark))
                open_names[name] += 1
        tag = MARKUP.search(page, at)
    add(page[at:])
    close()
    for block, outside in zip(found, around.judge(within, [len(b.text) for b in found]), strict=True):
        block.around = outside
    return found


def labels(found: list[Block]) -> list[bool]:
    """Whether each block is main text."""
    first: list[bool | None] = []
    for block in found:
        words = block.text.lower().split()
        stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
        if block.around or block.linked > MAX_LINKED * len(block.text) and not block.article:
            first.append(False)
        elif block.article and block.linked <= MAX_LINKED * len(block.text):
            first.append(True)
        elif len(words) < SHORT_WORDS or block.heading:
            first.append(None)
        elif stops >= STOP_HIGH or len(words) >= LONG_WORDS and stops >= STOP_LOW:
            first.append(True)
        else:
            first.append(None if stops >= STOP_LOW else False)
    following: list[int | None] = [None] * len(first)
    after = None
    for k in range(len(first) - 1, -1, -1):
        following[k] = after
        after = k if first[k] is not None else after
    kept, before = [], None
    for k, label in enumerate(first):
        after = following[k]
        if label is not None:
            before = k
        elif before is None or after is None:
            nearest = after if before is None else before
            label = nearest is not None and first[nearest]
        elif found[k].heading:
            label = first[after]
        else:
            label = first[before] and first[after] or first[before if k - before < after - k else after]
        kept.append(bool(label))
    return kept


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks; empty if there is none."""
    found = blocks(page or "")
    return "\n".join(b.text for b, keep in zip(found, labels(found), strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Null, empty and textless pages give an empty text. Repeated rows stay; other
    columns are ignored.
    """

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            text = pa.array([main_text(page) for page in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text], ["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long"), "url", "html")
    return source.mapInArrow(extracted, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    found = extract_main_text(spark.read.parquet(f"{landing_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
