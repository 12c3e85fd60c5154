"""The main text of web pages, by two passes over each page's blocks of text.

A page is read into blocks: stretches of text between block-level tags. Blocks in regions
that are marked as something else, by tag, role or class name, are left out first: menus,
page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments. If
the page marks an article or a main part, only blocks inside it go on.

The first pass decides blocks by themselves. Mostly links: not part of the article. Long, and
with the share of stop words that running text has: part of it. The others, short blocks such
as headings and long ones with few stop words, are ambiguous. The second pass gives those the
label of their nearest decided neighbours, the one in the same parent element if the two
differ. Without any decided neighbour a block stays in.

Pages are read one by one, whole, in time proportional to their length and without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has he in is it not of on or that the this to was were which with you
    als am auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie und von zu
    au aux avec ce dans de du elle en est et il la le les ne pas par pour que qui se sur un une
    al como con del el ella lo los las más no para pero por se sin su sus una y
    """.split()
)
#: Letters of a block from which on it is judged by its words, the least share of stop words in
#: running text, and the share of letters in links above which a block is a list of links.
LONG, LEAST_STOP_SHARE, MOST_LINK_SHARE = 70, 0.15, 0.5

#: Elements that start a new block.
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul
    """.split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of the article.
OTHER_TAGS = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Elements that the start of another one of the listed kinds ends.
ENDED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}

#: Words in class names and ids of regions that are not part of an article.
OTHER_NAMES = re.compile(
    r"(?:^|[-_])(?:ads?|adsense|adverts?|advertisements?|advertising|banner|breadcrumbs?|captcha|comments?|commentlist|consent|cookies?|copyright"
    r"|disqus|dropdown|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pager|pagination|popup|promo|promotion"
    r"|recommended|related|replies|search|share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe|subscription|toolbar|widget)(?:$|[-_])"
)
#: Class names that only describe the page around them.
ABOUT_PAGE = re.compile(r"^(?:has|is|no|with|without)[-_]")


class Block(NamedTuple):
    text: str
    linked: int  # letters inside links
    parent: int  # number of the innermost element around it that starts a block
    region: str  # "article", "main" or ""


class _Element(NamedTuple):
    tag: str
    other: int  # 2: not part of the article; 1: neither, unless the article itself is inside
    region: str
    number: int


def _other(tag: str, attrs: dict[str, str | None], region: str) -> int:
    """Whether an element is marked as something else than the article, as in ``_Element``."""
    if tag in OTHER_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return 2
    if tag in ("html", "body", "main", "article") and not region:
        return 0
    if (attrs.get("role") or "").lower() in OTHER_ROLES or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return 2
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    spaced = (re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower() for name in names)
    if any(OTHER_NAMES.search(name) and not ABOUT_PAGE.match(name) for name in spaced):
        return 2
    return int(tag == "form" or (tag == "header" and not region))


class _Blocks(HTMLParser):
    """Collects the blocks of a page that are not marked as something else."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack = [_Element("", 0, "", 0)]
        self.open: Counter[str] = Counter()
        self.count = 0
        self.words: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.stack[-1].number, self.stack[-1].region))
        self.words, self.linked = [], 0

    def _leave(self, size: int) -> None:
        for element in self.stack[size:]:
            self.open[element.tag] -= 1
        del self.stack[size:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            at = len(self.stack) - 1
            while at and self.stack[at].tag not in BLOCK_TAGS:
                at -= 1
            if tag in ENDED_BY.get(self.stack[at].tag, ()):
                self._leave(at)
        if tag == "br":
            self.words.append(" ")
        if tag in VOID_TAGS:
            return
        around, attrs = self.stack[-1], dict(attributes)
        enters = tag in ("article", "main") and around.region != "article"
        other = max(_other(tag, attrs, around.region), 0 if enters and around.other == 1 else around.other)
        self.count += tag in BLOCK_TAGS
        self.open[tag] += 1
        self.stack.append(_Element(tag, other, tag if enters else around.region, self.count if tag in BLOCK_TAGS else around.number))

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        at = len(self.stack) - 1
        while self.stack[at].tag != tag:
            at -= 1
        if any(element.tag in BLOCK_TAGS for element in self.stack[at:]):
            self.end_block()
        self._leave(at)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].other:
            self.words.append(data)
            if self.open["a"] > 0:
                self.linked += sum(map(len, data.split()))


def decide(block: Block) -> bool | None:
    """Whether a block is part of the article, judged by itself; None if that isn't clear."""
    words = block.text.split()
    letters = len(block.text) - len(words) + 1
    if block.linked > MOST_LINK_SHARE * letters:
        return False
    stops = sum(word.strip(".,;:!?\"'()").lower() in STOP_WORDS for word in words)
    return True if letters >= LONG and stops >= LEAST_STOP_SHARE * len(words) else None


def _neighbours(labels: list[bool | None]) -> list[int | None]:
    """For each block, the nearest decided one before it."""
    last, found = None, []
    for i, label in enumerate(labels):
        found.append(last)
        last = last if label is None else i
    return found


def article_text(html: str | None) -> str:
    """The article's blocks in page order, joined by spaces; "" if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    regions = {block.region for block in page.blocks}
    inside = next((region for region in ("article", "main") if region in regions), "")
    blocks = [block for block in page.blocks if block.region == inside]
    labels = [decide(block) for block in blocks]
    after = [None if i is None else len(blocks) - 1 - i for i in reversed(_neighbours(labels[::-1]))]
    kept = []
    for i, (block, label, low, high) in enumerate(zip(blocks, labels, _neighbours(labels), after)):
        if label is None:
            near = sorted((k for k in (low, high) if k is not None), key=lambda k: (blocks[k].parent != block.parent, abs(k - i), not labels[k]))
            label = labels[near[0]] if near else True
        if label:
            kept.append(block.text)
    return " ".join(kept)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(html) for html in batch["html"].to_pylist()]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the main text, for each row of ``pages``.

    ``pages`` has page_id, url and html; other columns are ignored. Character references are
    decoded, white space is one space, and nothing of the article is cut off. A page that is
    null, empty or has no article gets "". Repeated rows are kept, and an empty table gives an
    empty one.
    """
    rows = pages.select("page_id", "url", "html")
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string"
    return rows.mapInArrow(_extract_batches, schema)
