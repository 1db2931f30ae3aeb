"""Main text of HTML pages by a graphical model on the element tree.

Every block element is a node whose text is all main text, none of it, or some.
Its tag, class words, link density and text length speak for one of the three,
and each parent speaks for its children: below a menu there is no main text.  One pass of messages up the tree and one down
give every node's probability; the text of probable nodes is the result.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import ship_package

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog
dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li
main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr
ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template iframe object svg math textarea title "
                   "canvas audio video".split())
RAW = "script|style|textarea|title|iframe|noscript"
#: An opening tag that ends an open element of these kinds, up to a boundary.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
        "tbody": ({"tbody", "thead"}, {"table"}), "tfoot": ({"tbody", "thead"}, {"table"})}

#: What follows a tag's name.  A new "<" outside quotes ends the search for ">", and what
#: has matched is never tried again, so unclosed tags take no longer than others.
REST = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b{REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<attributes>{REST})>"
    r"|<[!?/][^<>]*+>", re.S | re.I)
CUES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDES = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)


@dataclass
class Node:
    parent: int
    tag: str
    cues: frozenset[str]
    chars: int = 0
    linked: int = 0
    last: str = ""


@dataclass
class Page:
    """Block elements in page order (node 0 is the root), and the text blocks
    with the number of their element."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "root", frozenset())])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The block tree of a page; unclosed and stray tags are tolerated."""
    page = Page()
    open_tags: list[tuple[str, int]] = []  # tag, number of the enclosing block element after it
    places: dict[str, list[int]] = defaultdict(list)  # where in open_tags each tag is
    pieces: list[str] = []
    links = hidden = linked = 0

    def node() -> int:
        return open_tags[-1][1] if open_tags else 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((node(), text))
            own = page.nodes[node()]
            own.chars += len(text)
            own.linked += min(linked, len(text))
            own.last = text[-1]
        linked = 0

    def close(upto: int) -> None:
        nonlocal links, hidden
        if any(tag in BLOCKS for tag, _ in open_tags[upto:]):
            flush()
        for tag, _ in open_tags[upto:]:
            places[tag].pop()
            links -= tag == "a"
            hidden -= tag in HIDDEN or tag == "hidden"
        del open_tags[upto:]

    def begin(tag: str, own: int) -> None:
        places[tag].append(len(open_tags))
        open_tags.append((tag, own))

    def end_open(tags: set[str], stops: set[str]) -> None:
        last, stop = (max((places[t][-1] for t in some if places[t]), default=-1) for some in (tags, stops))
        if last > stop:
            close(last)

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            pieces.append(text)
            linked += len(text.strip()) if links > 0 else 0

    at = 0
    for m in MARKUP.finditer(source):
        add(source[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag, attributes = m["tag"].lower(), m["attributes"]
        if m["end"]:
            if tag == "br":
                add(" ")
            end_open({tag}, {"table"} if tag != "table" else set())
            continue
        if tag in BLOCKS:
            end_open({"p"}, {"td", "th", "button", "table"})
        if tag in ENDS:
            end_open(*ENDS[tag])
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            flush() if tag == "hr" else add(" ")
            continue
        own = node()
        if tag in BLOCKS:
            flush()
            cues = " ".join(x for found in CUES.findall(attributes) for x in found)
            page.nodes.append(Node(own, tag, frozenset(w.lower() for w in WORD.findall(cues))))
            own = len(page.nodes) - 1
        begin(tag, own)
        links += tag == "a"
        hidden += tag in HIDDEN
        if tag not in HIDDEN and attributes and HIDES.search(attributes):
            begin("hidden", own)
            hidden += 1
    add(source[at:])
    flush()
    return page


def evidence(page: Page, i: int) -> Iterator[str]:
    """What speaks for or against node i: each item is one feature."""
    own = page.nodes[i]
    yield "tag " + own.tag
    for cue in own.cues:
        yield "cue " + cue
    if own.chars:
        yield f"linked {min(3, 4 * own.linked // own.chars)}"
        yield f"length {min(4, own.chars.bit_length() // 2)}"
        yield "sentence" if own.last in ".!?:;\"”»…" else "fragment"


#: The states of a node: none of its text is main text, all of it, or some.
NONE, ALL, SOME = STATES = (0, 1, 2)


@dataclass
class PageModel:
    """Log potentials: features[f][state], edges[parent][child] and start[state]."""

    features: dict[str, tuple[float, ...]]
    edges: list[tuple[float, ...]]
    start: tuple[float, ...]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def marginals(page: Page, model: PageModel) -> list[float]:
    """Each node's probability of being all main text, by sum-product messages."""
    n, e = len(page.nodes), model.edges
    up = []
    for i in range(n):
        found = [model.features[f] for f in evidence(page, i) if f in model.features]
        up.append([sum(x[y] for x in found) for y in STATES])
    sent: list[list[float]] = [[]] * n
    for i in range(n - 1, 0, -1):  # children come after their parent
        sent[i] = [_log_sum([e[x][y] + up[i][y] for y in STATES]) for x in STATES]
        parent = up[page.nodes[i].parent]
        for y in STATES:
            parent[y] += sent[i][y]
    belief = [[up[0][y] + model.start[y] for y in STATES]] + [[]] * (n - 1)
    for i in range(1, n):
        above = belief[page.nodes[i].parent]
        rest = [above[x] - sent[i][x] for x in STATES]
        belief[i] = [up[i][y] + _log_sum([rest[x] + e[x][y] for x in STATES]) for y in STATES]
        total = _log_sum(belief[i])
        belief[i] = [b - total for b in belief[i]]
    total = _log_sum(belief[0])
    return [math.exp(min(0.0, b[ALL] - (0.0 if i else total))) for i, b in enumerate(belief)]


def main_text(source: str | None, model: PageModel) -> str:
    """The text blocks of probable nodes, one a line; empty if there are none."""
    page = parse(source or "")
    likely = marginals(page, model)
    return "\n".join(text for i, text in page.blocks if likely[i] > 0.5)


def label_nodes(page: Page, main: str) -> list[int]:
    """The state of each node, given the page's main text (one block a line);
    -1 for nodes without text.  A heading may be the start of a line."""
    lines = {" ".join(x.split()) for x in main.split("\n")}
    starts = {x[:len(t)] for _, t in page.blocks if len(t) >= 20 for x in lines}
    good, all_blocks = [0] * len(page.nodes), [0] * len(page.nodes)
    for i, text in page.blocks:
        all_blocks[i] += 1
        good[i] += text in lines or text in starts
    for i in range(len(page.nodes) - 1, 0, -1):
        good[page.nodes[i].parent] += good[i]
        all_blocks[page.nodes[i].parent] += all_blocks[i]
    return [-1 if not a else ALL if g == a else SOME if g else NONE
            for g, a in zip(good, all_blocks)]


def count_page(page: Page, labels: list[int]) -> Iterator[tuple[str, int]]:
    """(statistic, state) pairs that the potentials are estimated from."""
    for i, y in enumerate(labels):
        if y < 0:
            continue
        yield "node", y
        if i:
            yield f"under {labels[page.nodes[i].parent]}", y
        for f in evidence(page, i):
            yield f, y


def train_page_model(labelled: DataFrame) -> PageModel:
    """Estimate the potentials from pages with known main text.

    ``labelled`` has html and main (one block a line); rows with NULL are left
    out.  Spark sums the counts, whose number depends on the tags and class
    words in use, not on the number of pages; words on fewer than two nodes
    are dropped.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, int], int] = {}
            for source, main in zip(batch["html"], batch["main"]):
                page = parse(source)
                for key in count_page(page, label_nodes(page, main)):
                    seen[key] = seen.get(key, 0) + 1
            yield pd.DataFrame([(k, y, n) for (k, y), n in seen.items()],
                               columns=["name", "state", "n"])

    counts = (labelled.select("html", "main").dropna()
              .mapInPandas(count, "name string, state int, n long")
              .groupBy("name").agg(*(F.sum(F.when(F.col("state") == y, F.col("n")).otherwise(0))
                                     .alias(f"s{y}") for y in STATES))
              .where("s0 + s1 + s2 >= 2").collect())
    table = {name: tuple(n) for name, *n in counts}
    total = table.pop("node", (0, 0, 0))
    edges = []
    for parent in STATES:
        seen = [n + 0.01 for n in table.pop(f"under {parent}", (0, 0, 0))]
        edges.append(tuple(math.log(n / sum(seen)) for n in seen))
    features = {name: tuple(math.log((n + 0.5) / (all_n + 1)) for n, all_n in zip(own, total))
                for name, own in table.items()}
    return PageModel(features, edges, (math.log(0.1), math.log(0.1), math.log(0.8)))


def extract_pages(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url, main text and its length for every page.  A NULL or empty
    page, or one without main text, has empty text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, model) for s in sources], dtype=object)

    return pages.select("page_id", "url", text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
