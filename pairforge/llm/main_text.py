"""Main text of web pages: the best-scoring run of words and tags.

Words score positive and tags negative; the contiguous run with the highest
sum is the content. The weights come from pages that mark their content
themselves, with an article or main element. The run then grows to whole
blocks, as far as its own container reaches.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.workers import prepare_workers
from pairforge.session import checkpoint_root

WHOLE = {"html", "body"}
MARKED = {"article", "main"}
# Elements whose text is never part of an article.
LEFT_OUT = set(
    "head script style noscript template nav header footer aside form button select textarea "
    "iframe svg object dialog menu title".split()
)
RAW = "script|style|textarea|title|iframe|noscript"
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words that name page furniture in a class, id or role, and words that only say which piece of it.
FURNITURE = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup "
    "modal newsletter subscribe sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs footer "
    "header masthead comment comments reply replies disqus share sharing social related recommended login search "
    "complementary contentinfo".split()
)
PIECE = set(
    "area bar block bottom box button buttons center container desktop form global group inner item items left "
    "link links list middle mobile outer overlay page panel primary right row secondary section side site slot "
    "sub thread top unit wrap wrapper js".split()
)
# A form holds this many times the text that is left outside of furniture: it is a frame around the page.
FRAME = 9
# Each part of a tag takes all it can and gives nothing back, and the end of the
# page closes whatever is open, so time is linear on any input.
REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+|))*+"""
TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({RAW})(?=[\s/>]){REST}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({REST})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"'][^\s]*+)))?""")
# Used while no page marks its content.
PLAIN_WEIGHTS = {"": 1.0}
UNKNOWN_TAG = -3.0
# Tags with a smaller share of all tags have one weight together, so at most 1000 have their own.
OWN_SHARE = 0.001
RARE = "*"


class Block:
    """One run of text between block-level tags.

    ``depth`` counts the block-level elements around it inside the body,
    ``shared`` those of them that were around the block before it too.
    """

    __slots__ = ("parts", "depth", "shared", "tags", "marked")

    def __init__(self, depth: int, shared: int, tags: list[str], marked: bool):
        self.parts, self.depth, self.shared, self.tags, self.marked = [], depth, shared, tags, marked

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def names_furniture(tag: str, attributes: list[re.Match[str]]) -> bool:
    """Whether a class, id or role names page furniture, and nothing but furniture.

    'site-footer' does; 'with-sidebar' and 'related-work' don't. The id of a
    heading names its section, so it never counts.
    """
    for attribute in attributes:
        kind = attribute[1].lower()
        if kind not in ("class", "id", "role") or kind == "id" and tag in HEADINGS:
            continue
        for name in (attribute[2] or attribute[3] or attribute[4] or "").lower().split():
            words = {w for w in re.split(r"[\W_]+", name) if w and not w.isdigit()}
            if words & FURNITURE and words <= FURNITURE | PIECE:
                return True
    return False


def blocks(page: str) -> tuple[list[Block], list[str]]:
    """The page's blocks outside of furniture, each with the tags before it; and the tags after the last.

    A form is furniture, unless nearly all text or a main element lies in it:
    then it is a frame around the page.
    """
    frames: set[int] = set()
    while True:
        out, tags, held = _scan(page, frames)
        most = max(held.values(), default=0)
        if not held or most <= FRAME * sum(len(x.text()) for x in out):
            return out, tags
        # All forms with a main element at once, else the largest: few scans are enough.
        largest = [form for form, size in held.items() if size == most]
        frames.update(largest if most == math.inf else largest[:1])


def _scan(page: str, frames: set[int]) -> tuple[list[Block], list[str], dict[int, float]]:
    """Blocks and last tags, with the forms numbered in ``frames`` shown; and how much text each other form hides."""
    held: dict[int, float] = {}
    out: list[Block] = []
    open_tags: list[tuple[str, bool]] = []  # name, and whether it is left out
    n_open: Counter[str] = Counter()
    form, n_forms = 0, 0  # the open form that hides text; forms can't be nested
    hidden, depth, shared, at = 0, 0, 0, 0
    current, tags = None, []

    def say(text: str) -> None:
        nonlocal current, tags, shared
        if form and hidden == 1 and text.strip():
            held[form] = held.get(form, 0) + len(text.strip())
        if hidden or not text:
            return
        if current is None:
            if not text.strip():
                return
            current = Block(depth, shared, tags, any(n_open[x] for x in MARKED))
            tags, shared = [], depth
            out.append(current)
        current.parts.append(html.unescape(text))

    def close() -> str:
        nonlocal hidden, depth, shared, form
        name, left_out = open_tags.pop()
        n_open[name] -= 1
        hidden -= left_out
        if name == "form":
            form = 0
        if name not in INLINE | WHOLE:
            depth -= 1
            shared = min(shared, depth)
        return name

    for token in TOKEN.finditer(page):
        say(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            say(" ")
        if not hidden:
            tags.append(name)
        if name not in INLINE:
            current = None
        attributes = list(ATTRIBUTE.finditer(token[4])) if token[4] else []
        # A slash at the end of an unquoted value belongs to the value.
        closes_itself = token[4].endswith("/") and not (attributes and attributes[-1].end() == len(token[4]))
        if token[2]:
            while n_open[name] and close() != name:
                pass
        elif name not in EMPTY and not closes_itself and not (name == "form" and n_open["form"]):
            if name not in INLINE:  # a paragraph ends where the next block starts
                while open_tags and open_tags[-1][0] in INLINE | {"p"}:
                    close()
                depth += name not in WHOLE
            left_out = name in LEFT_OUT or name not in MARKED | WHOLE and names_furniture(name, attributes)
            if name == "form":
                n_forms += 1
                left_out = n_forms not in frames
                form = n_forms if left_out and not hidden else 0
            if name == "main" and form and hidden == 1:
                held[form] = math.inf
            open_tags.append((name, left_out))
            n_open[name] += 1
            hidden += left_out
    say(page[at:])
    return out, tags, held


def best_run(found: list[Block], weights: dict[str, float]) -> tuple[int, int]:
    """First and last block of the run of words and tags with the highest sum."""
    rare = weights.get(RARE, UNKNOWN_TAG)
    best, total, start, span = -math.inf, 0.0, 0, (0, 0)
    for i, block in enumerate(found):
        total += sum(weights.get(t, rare) for t in block.tags)
        if total <= 0:
            total, start = 0.0, i
        total += weights[""] * len(block.text().split())
        if total > best:
            best, span = total, (start, i)
    return span


def main_text(page: str, weights: dict[str, float]) -> str:
    """The page's main text: blocks joined by an empty line."""
    found, _ = blocks(page)
    if not found:
        return ""
    first, last = best_run(found, weights)
    # Elements around the whole run; a single block's own element isn't its container.
    around = min([found[first].depth - (first == last), *(b.shared for b in found[first + 1 : last + 1])])
    if around > 0:  # short blocks at the edges of the container belong to it
        while found[first].shared >= around:
            first -= 1
        while last + 1 < len(found) and found[last + 1].shared >= around:
            last += 1
    return "\n\n".join(x for x in (b.text() for b in found[first : last + 1]) if x)


def learnt_weights(pages: DataFrame) -> dict[str, float]:
    """Log-odds of words ("") and tags being inside marked content, over all marked pages."""
    prepare_workers(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                found, rest = blocks(page)
                for block in found:
                    seen["", block.marked] += len(block.text().split())
                    # The tags before a block are its border: outside unless both sides are marked.
                    seen.update((t, block.marked and i > 0) for i, t in enumerate(block.tags))
                seen.update((t, False) for t in rest)
        yield pa.RecordBatch.from_pydict(
            {
                "tag": pa.array([k[0] for k in seen], pa.string()),
                "inside": pa.array([k[1] for k in seen], pa.bool_()),
                "n": pa.array(list(seen.values()), pa.int64()),
            }
        )

    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html")
    checkpoint_root(pages.sparkSession)
    counts = marked.mapInArrow(count, "tag string, inside boolean, n long")
    counts = counts.groupBy("tag", "inside").agg(F.sum("n").alias("n")).checkpoint()
    n_tags = counts.where("tag <> ''").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    own = counts.groupBy("tag").agg(F.sum("n").alias("all")).where((F.col("tag") == "") | (F.col("all") >= OWN_SHARE * n_tags))
    counts = counts.join(own, "tag", "left").withColumn("tag", F.when(F.col("all").isNull(), RARE).otherwise(F.col("tag")))
    inside, outside = (F.coalesce(F.sum(F.when(F.col("inside") == x, F.col("n"))), F.lit(0)) for x in (True, False))
    rows = counts.groupBy("tag").agg(inside, outside).collect()
    if "" not in {r[0] for r in rows}:
        return PLAIN_WEIGHTS
    all_in, all_out = (sum(r[i] for r in rows) + len(rows) for i in (1, 2))
    odds = {r[0]: math.log((r[1] + 1) / all_in) - math.log((r[2] + 1) / all_out) for r in rows}
    return {k: max(v, 0.1) if k == "" else min(v, -0.1) for k, v in odds.items()}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; the text is empty if there is none.

    Character references are decoded and white space inside a block is one
    space. A null page counts as empty; other columns are ignored.
    """
    weights = learnt_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x or "", weights) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for the whole pages table."""
    pages = extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
