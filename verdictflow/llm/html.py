"""Main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: the text between two block-level tags.  Each
block has features of its ancestors and of its text, and the field labels the
whole chain of a page's blocks as article or not, decoded by Viterbi.  Pages
that mark their regions (``<article>``, ``<nav>`` and the like) label
themselves and serve as the training sample.  Every training page is used a
second time without these marks, so that the model also learns to judge blocks
by their text, tags and links, and a third time with the texts of other blocks,
so that it learns to trust a mark more than a text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.batches import with_text_batches

#: Elements whose content is never text of the page.  Tags inside the first kind are text to a browser, those inside the second are tags.
RAW = "script|style|iframe|textarea|title"
HIDDEN = frozenset("noscript template svg select object canvas button datalist".split())
OPENING = re.compile(rf"<(?:(?P<comment>!--)|(?P<raw>{RAW})(?=[\s/>])|(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)|[!?])", re.I)
#: The rest of a tag; a quoted value may hold the sign that ends tags.
ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
SELF_CLOSED = re.compile(r"""(?:^|["'\s])/$""")  # a slash that doesn't belong to an unquoted value
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW.split("|")}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")
#: Inline elements don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that are furniture only as the subject of a name or beside words for parts of a page: share-buttons, but not share-price.
WEAK_WORDS = frozenset("form menu notice search share social".split())
PART_WORDS = frozenset(
    "area bar block box btn button buttons container content control field fields group icon icons inner input item items left link links list main"
    " media panel right row section this tools top wrap wrapper".split()
)
#: Elements and words in class, id or role that mark what surrounds an article.
FURNITURE_TAGS = frozenset("nav aside footer form dialog menu fieldset".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion"
    " footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related"
    " recommended replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements that never wrap a page's own article.
CLOSED_TAGS = FURNITURE_TAGS - {"form", "fieldset"}
ARTICLE_WORDS = frozenset("article main".split())
UNMARKED, ARTICLE, FURNITURE = 0, 1, 2

#: Feature names.  A block has one of each group.
FEATURES = (
    ["region " + x for x in ("unmarked", "article", "furniture")]
    + ["tag " + x for x in ("p", "heading", "item", "cell", "other")]
    + ["links " + x for x in ("none", "some", "most")]
    + ["words " + x for x in ("1-4", "5-11", "12-29", "30+")]
    + ["end " + x for x in ("open", "sentence")]
    + ["sign " + x for x in ("plain", "copyright")]
)
GROUPS = np.cumsum([3, 5, 3, 4, 2]).tolist()  # where each group after the region starts


@dataclass
class Block:
    """The text between two block-level tags, its region, and the features of its text."""

    text: str
    region: int
    traits: tuple[int, ...]

    @property
    def features(self) -> tuple[int, ...]:
        return (self.region, *self.traits)


def telling_words(name: list[str]) -> list[str]:
    """The words of a name without weak ones that only describe another word."""
    return [w for i, w in enumerate(name) if w not in WEAK_WORDS or all(x in PART_WORDS or x in FURNITURE_WORDS for x in name[i + 1 :])]


def tags_of(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; what holds no text comes without a name.

    Takes linear time on broken tags too: once a quote stays open to the end of
    the page, every later tag ends at the next ``>``.
    """
    at, last, quoted = 0, page.rfind(">"), True
    while (m := OPENING.search(page, at)) and m.start() < last:
        start, at = m.start(), m.end()
        if m["comment"]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, "", False, ""
            continue
        rest = ATTRIBUTES.match(page, at) if quoted else None
        if rest:
            attributes, at = rest[1], rest.end()
        else:
            quoted, end = False, page.find(">", at)
            attributes, at = page[at:end], end + 1
        if m["raw"] and not SELF_CLOSED.search(attributes):
            end = RAW_ENDS[m["raw"].lower()].search(page, at)
            at = end.end() if end else len(page)
        yield start, at, (m["tag"] or "").lower(), bool(m["end"]), attributes


def region_of(tag: str, attributes: str, outer: int) -> int:
    """The region that an element opens inside the region ``outer``; furniture stays furniture."""
    if outer == FURNITURE or tag in FURNITURE_TAGS:
        return FURNITURE
    words: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for m in NAMED.finditer(attributes):
            for name in (m[1] or m[2] or m[3] or "").split():
                words.update(telling_words([w.lower() for w in WORDS.findall(name)]))
    if tag in ARTICLE_TAGS:
        return FURNITURE if words & {"comment", "comments", "reply"} else ARTICLE
    if tag == "header" or words & FURNITURE_WORDS:  # an article's own header holds its title
        return outer if outer == ARTICLE and (tag == "header" or words <= {"header", *ARTICLE_WORDS}) else FURNITURE
    return ARTICLE if words & ARTICLE_WORDS else outer


def blocks_of(page: str) -> list[Block]:
    """The leaf blocks of a page in order; blocks without text are left out.

    Names such as ``has-sidebar`` and forms can also wrap a whole page.  Where
    the only article or main elements stand inside furniture, and the longest
    has more text than all unmarked blocks, what surrounds it is no furniture.
    """
    blocks, enclosed = cut_blocks(page)
    if enclosed and not any(b.region == ARTICLE for b in blocks):
        length, wrappers = max(enclosed, key=lambda found: found[0])
        if length > sum(len(b.text) for b in blocks if b.region == UNMARKED):
            return cut_blocks(page, wrappers)[0]
    return blocks


def cut_blocks(page: str, wrappers: frozenset[int] = frozenset()) -> tuple[list[Block], list[tuple[int, frozenset[int]]]]:
    """The blocks of a page, and its article and main elements inside furniture.

    Each of these has the length of its text and the places of the tags around
    it.  The elements that start at ``wrappers`` mark no region.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, int, int]] = [("", UNMARKED, -1, -1)]  # tag, region, place, number of the enclosed article
    lengths: list[int] = []
    around: list[frozenset[int]] = []
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    opened: Counter[str] = Counter()  # tags on the stack
    hidden, inside = "", Counter()  # the hidden element that is open, and the tags open in it

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag, region, _, enclosed = stack[-1]
            if enclosed >= 0:
                lengths[enclosed] += len(text)
            kind = 0 if tag == "p" else 1 if re.fullmatch("h[1-6]", tag) else 2 if tag in ("li", "dt", "dd") else 3 if tag in ("td", "th") else 4
            share = linked / len(text)
            n = text.count(" ") + 1
            values = (kind, 0 if not share else 1 if share < 0.6 else 2, 0 if n < 5 else 1 if n < 12 else 2 if n < 30 else 3,
                      int(text[-1] in ".!?…:;\"'”»)"), int("©" in text or "all rights reserved" in text.lower()))
            blocks.append(Block(text, region, tuple(g + v for g, v in zip(GROUPS, values, strict=True))))
        pieces, linked = [], 0

    def take(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if in_link:
            linked += len(text)

    for start, end, tag, closes, attributes in tags_of(page):
        if start > at and not hidden:
            take(page[at:start])
        at = end
        if not tag or tag in INLINE and hidden:
            continue
        if hidden and closes and not inside[tag] and opened[tag]:
            hidden = ""  # never closed, so it ends with the element around it
        elif hidden or tag in HIDDEN:
            if closes:
                inside[tag] -= inside[tag] > 0
                hidden = hidden if inside[hidden] else ""
            elif tag not in VOID and not SELF_CLOSED.search(attributes):
                hidden, inside = (hidden, inside) if hidden else (tag, Counter())
                inside[tag] += 1
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not closes
            continue
        end_block()
        in_link = False
        if closes:
            while opened[tag]:
                ended = stack.pop()[0]
                opened[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID:
            if stack[-1][0] == "p" or (tag == stack[-1][0] and tag in ("li", "td", "th", "tr", "dt", "dd", "option")):
                opened[stack.pop()[0]] -= 1  # these end where the next one begins
            _, outer, _, enclosed = stack[-1]
            region = UNMARKED if start in wrappers else region_of(tag, attributes, outer)
            if (tag in ARTICLE_TAGS and outer == FURNITURE and enclosed < 0 and region_of(tag, attributes, UNMARKED) == ARTICLE
                    and not any(x[0] in CLOSED_TAGS for x in stack)):
                enclosed = len(lengths)
                lengths.append(0)
                around.append(frozenset(x[2] for x in stack))
            stack.append((tag, region, start, enclosed))
            opened[tag] += 1
    if at < len(page) and not hidden:
        take(page[at:])
    end_block()
    return blocks, list(zip(lengths, around, strict=True))


@dataclass
class BlockModel:
    """Weights for the label article: of each feature, and of each step between labels."""

    weights: np.ndarray
    steps: np.ndarray  # [label before, label]

    def label(self, chain: list[tuple[int, ...]]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        emission = lru_cache(None)(lambda features: float(sum(self.weights[f] for f in features)))
        off, on, back = 0.0, 0.0, []
        for i, features in enumerate(chain):
            if i:
                stay, leave, enter, keep = off + s00, on + s10, off + s01, on + s11
                back.append((leave > stay, keep > enter))
                off, on = max(stay, leave), max(enter, keep)
            on += emission(features)
        labels = [on > off]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def fit_blocks(pages: list[str], longest: int = 80, steps: int = 300, rate: float = 0.1, ridge: float = 1e-3) -> BlockModel:
    """Fit the field by gradient ascent on its log-likelihood.

    Pages without a marked article teach nothing.  Of each page the first
    ``longest`` blocks are used.
    """
    chains = [blocks_of(page)[:longest] for page in pages]
    chains = [c for c in chains if any(b.region == ARTICLE for b in c)]
    if not chains:  # judge by marks alone
        weights = np.zeros(len(FEATURES))
        weights[: 3] = 0.0, 4.0, -4.0
        return BlockModel(weights, np.zeros((2, 2)))
    n, t = len(chains), max(map(len, chains))
    x, y, real = np.zeros((3 * n, t, len(FEATURES))), np.zeros((3 * n, t), int), np.zeros((3 * n, t), bool)
    for i, chain in enumerate(chains):
        for j, block in enumerate(chain):
            x[i, j, list(block.features)] = 1
            x[n + i, j, [UNMARKED, *block.traits]] = 1
            x[2 * n + i, j, [block.region, *chain[-1 - j].traits]] = 1
        y[[i, n + i, 2 * n + i], : len(chain)] = [b.region == ARTICLE for b in chain]
        real[[i, n + i, 2 * n + i], : len(chain)] = True
    w, a = np.zeros(len(FEATURES)), np.zeros((2, 2))
    moment = [np.zeros(w.size + 4), np.zeros(w.size + 4)]
    pair = real[:, 1:, None, None] * (np.eye(2)[y[:, :-1]][..., None] * np.eye(2)[y[:, 1:]][..., None, :])
    for step in range(1, steps + 1):
        score = np.stack([np.zeros((3 * n, t)), x @ w], -1)
        forward, backward = np.empty_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for j in range(1, t):
            new = np.logaddexp(forward[:, j - 1, :1] + a[0], forward[:, j - 1, 1:] + a[1]) + score[:, j]
            forward[:, j] = np.where(real[:, j, None], new, forward[:, j - 1])
        for j in range(t - 2, -1, -1):
            ahead = backward[:, j + 1] + score[:, j + 1]
            backward[:, j] = np.where(real[:, j + 1, None], np.logaddexp(a[:, 0] + ahead[:, :1], a[:, 1] + ahead[:, 1:]), 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        on = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
        both = np.exp(forward[:, :-1, :, None] + a + (score + backward)[:, 1:, None, :] - total[:, None, None, None])
        gradient = np.concatenate([np.einsum("ntf,nt->f", x, y * real - on), (pair - both * real[:, 1:, None, None]).sum((0, 1)).ravel()]) / n
        gradient -= ridge * np.concatenate([w, a.ravel()])
        moment = [0.9 * moment[0] + 0.1 * gradient, 0.99 * moment[1] + 0.01 * gradient**2]
        move = rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        w, a = w + move[: w.size], a + move[w.size :].reshape(2, 2)
    return BlockModel(w, a)


def main_text(page: str, model: BlockModel) -> str:
    """The article of one page: its blocks joined by line feeds."""
    blocks = blocks_of(page)
    labels = model.label([b.features for b in blocks]) if blocks else []
    return "\n".join(b.text for b, article in zip(blocks, labels, strict=True) if article)


def training_pages(pages: DataFrame, key: str, page: str, count: int = 300, characters: int = 50_000) -> list[str]:
    """About ``count`` pages, the same ones in every run, each with its first ``characters``."""
    share = min(1.0, count / max(1, pages.count()))
    drawn = pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)).where(F.col(page).isNotNull())
    return sorted(r[0] for r in drawn.select(F.substring(page, 1, characters)).collect())


def extract_main_text(pages: DataFrame, model: BlockModel, page: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page; it is empty for a null page or one without an article."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    extract = F.arrow_udf(lambda found: pa.array([main_text(x.as_py() or "", shared.value) for x in found], pa.string()), "string")
    return with_text_batches(pages).withColumn(name, extract(F.col(page)))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    model = fit_blocks(training_pages(pages, "page_id", "html"))
    return extract_main_text(pages, model).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
