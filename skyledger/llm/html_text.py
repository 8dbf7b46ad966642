"""The main text of web pages, without markup and the host's boilerplate."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import pieces

#: Tokens of the shortest run that counts as boilerplate, the fewest different pages of a host and the
#: least share of them that it stands on, the same within marked articles, and pages compared at a time.
RUN_TOKENS, RUN_PAGES, RUN_SHARE, ARTICLE_SHARE, BLOCK_PAGES = 8, 3, 0.2, 0.5, 2_000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|title|svg|iframe)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.I | re.S)
LABELS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements without an end tag, elements within a line of text, and elements that hold no article text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
ASIDE = frozenset("head nav header footer aside form button select dialog menu".split())

#: Words in an element's class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_LABELS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notification popup promo related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())

#: Words that turn such a label into one of the whole page's layout, as in "with-sidebar" and "no-sidebar".
LAYOUT_LABELS = frozenset("has layout no with without".split())

#: Classes, ids and roles of article elements that are not the page's article.
MINOR_ARTICLES = frozenset("comment comments reply replies teaser teasers preview related".split())


def names_aside(labels: str) -> bool:
    """Whether one of an element's labels, each taken as a whole, marks it as no part of the article."""
    parts = (set(re.split(r"[^a-z]+", label)) for label in labels.lower().split())
    return any(p & ASIDE_LABELS and not p & LAYOUT_LABELS for p in parts)


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Blocks of text outside menus and the like, and whether the page marks its article.

    It does if one article or main element holds at least half of that text, so that a few teasers
    don't count as the article. Then only the blocks within such elements count. An article that
    is marked so counts even if the label of an element around it reads like that of a sidebar.
    """
    blocks: list[tuple[str, int]] = []  # with the outermost article or main element around each, 0 if none
    text: list[str] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # open elements, whether left out (1: only by a label, 2: surely), and the same
    labelled = [0]  # for each article or main element, whether a label around it would leave it out

    def close_block() -> None:
        if text and (block := " ".join(html.unescape("".join(text)).split())):
            blocks.append((block, stack[-1][2]))
        text.clear()

    at = 0
    for tag in MARKUP.finditer(page):
        _, left_out, article = stack[-1]
        if not left_out:
            text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if tag[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID and not tag[4].endswith("/"):
            labels = " ".join(m[1] for m in LABELS.finditer(tag[4])) if tag[4] else ""
            minor = bool(labels) and not MINOR_ARTICLES.isdisjoint(re.split(r"[\s\"']+", labels.lower()))
            if name == "article":
                left_out = 2 if minor else left_out
            elif name in ASIDE:
                left_out = 2
            elif name not in ("html", "body", "main") and tag[4]:
                if HIDDEN.search(tag[4]):
                    left_out = 2
                elif names_aside(labels):
                    left_out = max(left_out, 2 if minor or article else 1)
            if name in ("article", "main") and not article and left_out < 2:
                labelled.append(left_out)
                article, left_out = len(labelled) - 1, 0
            stack.append((name, left_out, article))
    if not stack[-1][1]:
        text.append(page[at:])
    close_block()
    sizes = np.bincount([a for _, a in blocks], [len(b) for b, _ in blocks], len(labelled))
    largest = 1 + int(np.argmax(sizes[1:])) if len(labelled) > 1 else 0
    marked = bool(largest and sizes[largest] and 2 * sizes[largest] >= sizes.sum())
    most = labelled[largest] if marked else 0
    return [b for b, a in blocks if labelled[a] <= most and (a or not marked)], marked


def repeated_tokens(streams: list[list[str]], page: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Which tokens of the joined streams lie in a long run that enough of the pages share.

    A stream is a block of text and ``page`` rises with its page; runs don't go on into the next block.
    ``share`` is for each stream the least share of all pages that counts as enough.

    Sorts all suffixes by their first tokens, doubling how many count until the run's length is
    reached. Suffixes that agree on a whole run are then neighbours in the suffix array.
    """
    stream = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    rank = pa.array([t for s in streams for t in s], pa.string()).dictionary_encode().indices.to_numpy()
    width, n = 1, len(rank)
    while width < RUN_TOKENS:
        step = min(width, RUN_TOKENS - width)
        later = np.full(n, -1)
        same = stream[step:] == stream[:-step] if n > step else np.zeros(0, bool)
        later[:max(n - step, 0)] = np.where(same, rank[step:], -1)
        _, rank = np.unique(rank.astype(np.int64) * (n + 2) + later + 1, return_inverse=True)
        width += step
    last = np.searchsorted(stream, stream, "right")
    whole = np.flatnonzero(np.arange(n) + RUN_TOKENS <= last)
    order = whole[np.lexsort([stream[whole], rank[whole]])]  # the suffix array, by page within equal runs
    new_run = np.ones(len(order), bool)
    new_run[1:] = rank[order[1:]] != rank[order[:-1]]
    new_page = new_run.copy()
    new_page[1:] |= page[stream[order[1:]]] != page[stream[order[:-1]]]
    run = np.cumsum(new_run) - 1
    least = np.maximum(RUN_PAGES, share * len(np.unique(page)))
    shared = order[np.bincount(run, new_page)[run] >= least[stream[order]]] if len(order) else order
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, shared, 1)
    np.add.at(change, shared + RUN_TOKENS, -1)
    return np.cumsum(change[:-1]) > 0


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (page_id, url, html), one row for each.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out
    by their elements and labels. Where an article or main element holds most of a page, only that can be
    the text. Runs of tokens that a fifth of the host's pages share, and at least three, are boilerplate
    too: the token streams of the pages are joined, a suffix array finds the runs, and the others are
    kept. Within marked articles, where passages may be quoted, it takes half of the pages. Pages with
    the same text count once, so copies of an article don't remove it. A host with very many pages is compared in evenly mixed blocks of about
    ``BLOCK_PAGES``, on each of which boilerplate has about the same share.

    Returns page_id, url, text (blocks in page order joined by one space) and n_chars. A null or
    empty page has an empty text; pages without a url are compared with each other. Repeated rows
    are returned each. Other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    # Only hosts that need several blocks are listed, so at most one for every BLOCK_PAGES pages.
    large = pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PAGES).alias("blocks")).where("blocks > 1")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            found = [page_blocks(page or "") for page in piece.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                piece.column("page_id"), piece.column("url"), piece.column("host"),
                pa.array(["\n".join(b) for b, _ in found], pa.string()), pa.array([m for _, m in found])],
                names=["page_id", "url", "host", "text", "marked"])

    def keep_unique(table: pa.Table) -> pa.Table:
        texts, marked = table.column("text").to_pylist(), table.column("marked").to_pylist()
        articles = {t for t, m in zip(texts, marked, strict=True) if m}
        different = list(dict.fromkeys(texts))
        blocks = [t.split("\n") for t in different]
        counts = [len(b) for b in blocks]
        share = np.repeat([ARTICLE_SHARE if t in articles else RUN_SHARE for t in different], counts)
        streams = [b.split(" ") for own in blocks for b in own]
        repeated = repeated_tokens(streams, np.repeat(np.arange(len(blocks)), counts), share)
        ends, streams = np.cumsum([len(s) for s in streams])[np.cumsum(counts) - 1], iter(streams)
        kept = {}
        for text, own, gone in zip(different, blocks, np.split(repeated, ends[:-1]), strict=True):
            words = [w for _ in own for w in next(streams)]
            kept[text] = " ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if gone.any() else text.replace("\n", " ")
        texts = [kept[t] for t in texts]
        return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    parsed = pages.mapInArrow(parse, "page_id long, url string, host string, text string, marked boolean")
    dealt = parsed.join(F.broadcast(large), "host", "left").withColumn(
        "block", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("blocks", F.lit(1))))
    return dealt.groupBy("host", "block").applyInArrow(keep_unique, "page_id long, url string, text string, n_chars long")
