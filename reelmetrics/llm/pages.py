"""Main text of web pages, by the templates that pages of a host share.

A page is read as a sequence of tokens: containers, each named by its path of tags and
class words, and the blocks of text outside article elements. A token's occurrence vector says how
often each page of its host has it. Tokens with equal vectors, on at least ``LEAST_PAGES`` pages,
form a class. Classes are nested by their order on the page: a class that has a container and
text of the page's own between its tokens is the frame of a layout, and its texts belong to the
template, however few of the host's pages have that layout. Any other class lies in a slot of a frame.
It is an optional part of the template if at least half of the frame's pages have it, and
else text that happens to be repeated, such as a copied article. What the template leaves are
the page's slots. If one article or main element holds at least half of their text, only slots in
such elements are returned, and else all, as the element may be a teaser beside the main text.

Vectors are compared by a hash combined over pages, so that a host with very many pages is
summed up before the shuffle and never gathered. Pages with the same containers look up their
classes together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices

LEAST_PAGES = 4
SALTS = 64
HIDDEN = "script style noscript template title textarea select svg iframe object canvas"
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<svg\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>|<(?P<skip>" + HIDDEN.replace(" ", "|") + r")\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=skip)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = set("html body div section article main nav header footer aside form ul ol dl table fieldset dialog menu figure details".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th br hr pre blockquote address figcaption caption tbody thead tfoot summary center option button".split())
ARTICLE = {"article", "main"}
# Tags, and words in class, id or role, of containers that are not part of an article.
ASIDE_TAGS = set("nav header footer aside form menu dialog".split())
ASIDE_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside ad ads advert adverts advertisement "
    "advertising banner promo sponsor sponsored cookie cookies consent notice comment comments respond replies disqus share sharing social "
    "related recommended newsletter subscribe subscription signup login popup modal widget pagination skip search contentinfo complementary".split())


# Of these, the ones that hold texts of their own, which can be longer than the article.
OTHER_TEXTS = set("comment comments respond replies disqus related recommended".split())


class Block(NamedTuple):
    text: str
    path: str
    in_article: bool
    aside: bool


def _is_aside(tag: str, names: list[str]) -> bool:
    """Whether a container is no part of an article, whatever it holds.

    Names of a whole page or article often list what it has or is about ("has-sidebar",
    "tag-social"), so there only a full name counts, and on the page's root none does.
    """
    if tag in ("html", "body"):
        return False
    if not ASIDE_WORDS.isdisjoint(names) or tag in ASIDE_TAGS - {"form"}:
        return True
    return tag not in ARTICLE and any(not OTHER_TEXTS.isdisjoint(re.split(r"[^a-z]+", name)) for name in names)


def _may_be_aside(tag: str, names: list[str]) -> bool:
    """Whether a container's names hint at an aside; a wrapper named after its layout ("page-with-ads") has such names too."""
    if tag in ARTICLE or tag in ("html", "body"):
        return False
    return tag == "form" or any(not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", name)) for name in names if not name.startswith(("has-", "with-", "no-")))


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, and a block without text for each container's begin.

    A container that may be an aside is none if it holds at least half of the page's text outside links, other asides left out.
    """
    # For each open container: tag, path, in an article, aside, and the numbers of those around it that may be asides.
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    found: list[tuple[Block, tuple[int, ...]]] = []
    held: list[str] = []
    prose: Counter[int] = Counter()
    at = unlinked = doubtful = 0
    linked = False

    def add(text: str) -> None:
        nonlocal unlinked
        held.append(text)
        unlinked += 0 if linked else len(text.strip())

    def finish() -> None:
        nonlocal unlinked
        told = " ".join(unescape("".join(held)).split())
        held.clear()
        if told:
            found.append((Block(told, *stack[-1][1:4]), stack[-1][4]))
            if not stack[-1][3]:
                prose.update(dict.fromkeys((0, *stack[-1][4]), unlinked))
        unlinked = 0

    for match in TAG.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            linked = not match["end"]
        if tag in BLOCKS:
            finish()
        if tag not in CONTAINERS:
            continue
        if match["end"]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            del stack[place or len(stack):]
            continue
        names = " ".join("".join(x) for x in NAMES.findall(match["more"])).lower().split()
        words = set(re.split(r"[^a-z]+", " ".join(names))) - {""}
        _, path, article, aside, doubts = stack[-1]
        aside |= _is_aside(tag, names) and not (tag == "header" and article and ASIDE_WORDS.isdisjoint(names))
        if not aside and _may_be_aside(tag, names):
            doubtful += 1
            doubts = (*doubts, doubtful)
        stack.append((tag, f"{path}/{'.'.join([tag, *sorted(words)])}", article or tag in ARTICLE and not aside, aside, doubts))
        found.append((Block("", *stack[-1][1:4]), doubts))
    add(html[at:] if "<" not in html[at:] else re.sub(r"<[a-z/!][^<]*\Z", "", html[at:], flags=re.I))
    finish()
    asides = {n for n in range(1, doubtful + 1) if 2 * prose[n] < prose[0] or not prose[n]}
    return [block._replace(aside=block.aside or not asides.isdisjoint(doubts)) for block, doubts in found]


def _tokens_of(found: list[Block]) -> list[int]:
    """The token of each block: odd for a container, even for a text, and 0 for all that is inside an article element."""
    return [0 if "/article" in (b.path if b.text else b.path.rpartition("/")[0]) else
            xxhash.xxh64_intdigest(f"{b.path}\n{b.text}") - (1 << 63) & -2 | (not b.text) for b in found]


def _ends(found: list[Block]) -> list[int]:
    """Where each container ends, as the position of the first block outside; a text ends after itself."""
    ends, still = [0] * len(found), []
    for i, block in enumerate(found):
        depth = block.path.count("/")
        while still and still[-1][1] >= depth + bool(block.text):
            ends[still.pop()[0]] = i
        if block.text:
            ends[i] = i + 1
        else:
            still.append((i, depth))
    for i, _ in still:
        ends[i] = len(found)
    return ends


def _articles(found: list[Block]) -> list[int]:
    """The number of the outermost article or main element around each block, or 0."""
    out, n = [], 0
    for block in found:
        n += block.in_article and not block.text and not re.search("/(?:article|main)", block.path.rpartition("/")[0])
        out.append(n if block.in_article else 0)
    return out


def _layout(tokens: list[int]) -> int:
    """A hash of which containers a page has."""
    return xxhash.xxh64_intdigest(repr(sorted({t for t in tokens if t & 1}))) - (1 << 63)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages have each token, and their part of its vector, summed up for some pages at a time."""
    for batch in slices(batches, 500):
        sums: dict[tuple[int, int, int], list[int]] = {}
        for site, page, html in zip(batch["site"].to_pylist(), batch["page"].to_pylist(), batch["html"].to_pylist(), strict=True):
            tokens = _tokens_of([b for b in blocks(html or "") if not b.aside])
            layout = _layout(tokens)
            for token, n in Counter(tokens).items():
                if token:
                    known = sums.setdefault((site, layout, token), [0, 0])
                    known[0] += 1
                    known[1] ^= xxhash.xxh64_intdigest(f"{page} {n}") - (1 << 63)
        columns = [*zip(*sums), *zip(*sums.values())] or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["site", "layout", "token", "pages", "vector"])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        pages = [[b for b in blocks(html or "") if not b.aside] for html in batch["html"].to_pylist()]
        tokens = [_tokens_of(found) for found in pages]
        yield pa.RecordBatch.from_arrays([
            batch["page_id"], batch["url"], batch["site"], pa.array(map(_layout, tokens), pa.int64()),
            pa.array([[b.text for b in found] for found in pages], pa.list_(pa.string())), pa.array(tokens, pa.list_(pa.int64())),
            pa.array(map(_ends, pages), pa.list_(pa.int32())), pa.array(map(_articles, pages), pa.list_(pa.int32()))],
            ["page_id", "url", "site", "layout", "texts", "tokens", "ends", "articles"])


def slots(texts: list[str], tokens: list[int], ends: list[int], template: list[dict]) -> list[int]:
    """Positions of the texts that the template leaves."""
    classes = {x["token"]: x for x in template}
    own = np.cumsum([0, *(bool(text) and token not in classes for text, token in zip(texts, tokens, strict=True))])
    spans: dict[tuple[int, int], list[int]] = {}
    for i, token in enumerate(tokens):
        if token in classes and classes[token]["frame"]:
            span = spans.setdefault((classes[token]["vector"], classes[token]["pages"]), [i, 0])
            span[1] = max(span[1], ends[i])
    frames = {key: span for key, span in spans.items() if own[span[1]] > own[span[0]]}

    def in_template(i: int) -> bool:
        if tokens[i] not in classes:
            return False
        vector, pages = classes[tokens[i]]["vector"], classes[tokens[i]]["pages"]
        around = [n for (_, n), (first, end) in frames.items() if first <= i < end and n >= pages]
        return (vector, pages) in frames or bool(around) and 2 * pages >= min(around)

    return [i for i, text in enumerate(texts) if text and not in_template(i)]


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        out = []
        for texts, tokens, ends, articles, template in zip(*(batch[x].to_pylist() for x in ("texts", "tokens", "ends", "articles", "template")), strict=True):
            left = slots(texts, tokens, ends, template or [])
            sizes: Counter[int] = Counter()
            for i in left:
                sizes[articles[i]] += len(texts[i])
            whole = 2 * max((n for article, n in sizes.items() if article), default=0) >= sizes.total()
            out.append(" ".join(texts[i] for i in left if articles[i] or not whole))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(out, pa.string())], ["page_id", "url", "text"])


def templates(pages: DataFrame) -> DataFrame:
    """The classes that pages of each layout have, token by token; at most as many as such a page has tokens.

    A class can be a frame if it has a container and at least one more token.
    """
    seen = pages.mapInArrow(_tokens, "site long, layout long, token long, pages long, vector long")
    # Spread by token first, so that both sums below need no further shuffle.
    tokens = (seen.repartition("site", "token").groupBy("site", "token")
              .agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.collect_set("layout").alias("layouts"))
              .where(F.col("pages") >= LEAST_PAGES))
    # Tokens with equal vectors are on the same pages, and so in the same layouts.
    classes = (tokens.groupBy("site", "vector", "pages")
               .agg(F.collect_list("token").alias("members"), F.first("layouts").alias("layouts"))
               .withColumn("frame", (F.size("members") > 1) & F.exists("members", lambda x: x.bitwiseAND(F.lit(1)) == 1)))
    return (classes.select("site", F.explode("layouts").alias("layout"), F.transform("members", lambda x: F.named_struct(
                F.lit("token"), x, F.lit("vector"), "vector", F.lit("pages"), "pages", F.lit("frame"), "frame")).alias("members"))
            .groupBy("site", "layout").agg(F.flatten(F.collect_list("members")).alias("template"))
            .where(F.exists("template", lambda x: x["token"].bitwiseAND(F.lit(1)) == 0)))


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of each page: ``page_id``, ``url`` and ``text``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by one space. A null or empty page has an empty
    text. Pages whose URL is null or names no host count as one host. Text of a template is dropped only
    outside article elements, so copied articles stay whole.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", F.xxhash64(host).alias("site"))
    # Each template is repeated, so that the pages of a very large host meet it in many tasks.
    known = (templates(rows.select("site", F.xxhash64("page_id").alias("page"), "html"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    parsed = rows.mapInArrow(_parsed, "page_id long, url string, site long, layout long, texts array<string>, tokens array<long>, ends array<int>, articles array<int>")
    return (parsed.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(known, ["site", "layout", "salt"], "left")
            .select("page_id", "url", "texts", "tokens", "ends", "articles", "template").mapInArrow(_extracted, "page_id long, url string, text string"))
