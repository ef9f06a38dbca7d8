"""Main text of web pages, with the template of their host worked out from its pages.

Pages of one host are filled from a template. Its tokens, which are containers and fixed
texts, show in how often they occur: tokens that belong together occur equally often on
every page. Such a set of tokens is an equivalence class, and one is valid if it nests, its
texts lying inside its container. What lies between the template's tokens are its slots.
The article is read from the slot that holds most text, without the template's own texts.
Tags and class names that tell of articles, menus or notices are hints: they weigh in when
the slot is chosen, and leave out what lies beside it, but never the chosen slot itself.

A token's occurrences over all pages of a host are summed up in one number, a sum of hashes
of (page, count), so that a host with any number of pages is worked out from partial sums.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freespace.llm.storage import stored

#: A class counts as template if it recurs, and on this share of the host's distinct pages.
LEAST_PAGES = 2
LEAST_SHARE = 0.2
#: A hint for or against a slot weighs as much as so many times its text.
HINT = 5

CONTAINERS = frozenset(
    "html head body header footer nav aside main article section div form ul ol dl table tbody thead tfoot tr td th figure details dialog menu select button svg".split()
)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Tags that never hold an article, and those that seldom do.
NO_TEXT = frozenset("head title footer nav dialog menu select button svg".split())
FURNITURE = NO_TEXT | {"aside", "form"}
#: Words in class and id attributes that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe menu nav navigation navbar "
    "breadcrumb breadcrumbs sidebar footer masthead comment comments disqus share sharing social related widget".split()
)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass(frozen=True)
class Block:
    """A run of text not broken by block markup, and the containers around it, outermost first."""

    path: tuple[str, ...]
    text: str

    def token(self) -> int:
        return xxhash.xxh64_intdigest("/".join(self.path) + "\n" + self.text) - (1 << 63)


def _label(tag: str, attributes: str) -> str:
    names = [w for m in _NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())]
    return ".".join([tag, *names])


@lru_cache(1 << 14)
def _is_furniture(path: tuple[str, ...], slot: tuple[str, ...] = ()) -> bool:
    """Whether a tag or name on the path hints at furniture.

    The containers of the main ``slot`` don't count, nor do their names on other containers:
    a site that calls its article a widget calls the headline one, too.
    """
    plain = {name for label in slot for name in label.split(".")[1:]}
    for depth, label in enumerate(path):
        tag, *names = label.split(".")
        if path[:depth + 1] == slot[:depth + 1]:
            continue
        if tag in FURNITURE or (tag == "header" and not _article(path[:depth])):
            return True
        if tag not in ("html", "body") and not (FURNITURE_NAMES - plain).isdisjoint(names):
            return True
    return False


def _article(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to the outermost container marked as an article, or an empty one."""
    return next((path[:depth + 1] for depth, label in enumerate(path) if label.split(".")[0] in ("article", "main")), ())


@lru_cache(1 << 14)
def _weight(path: tuple[str, ...]) -> int:
    """What a letter directly in this container counts when the main slot is chosen."""
    if any(label.split(".")[0] in NO_TEXT for label in path):
        return 0
    return HINT ** (1 + bool(_article(path)) - _is_furniture(path))


def _weights(blocks: list[Block]) -> Counter:
    """Weighted letters directly in each container path."""
    letters = Counter()
    for b in blocks:
        letters[b.path] += len(b.text) * _weight(b.path)
    return letters


def read_page(source: str | None) -> tuple[list[Block], Counter]:
    """The blocks of a page in order, and how often each container path opens."""
    source, blocks, opened = source or "", [], Counter()
    stack: list[tuple[str, str]] = [("", "")]
    pieces: list[str] = []

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append(Block(tuple(s[1] for s in stack[1:]), text))
        pieces.clear()

    at = 0
    for m in _MARKUP.finditer(source):
        pieces.append(source[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        close_block()
        if tag not in CONTAINERS and tag != "title":
            continue
        if m[2]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), None)
            if depth:
                del stack[depth:]
        elif not (m[4] or "").endswith("/"):
            if tag == "body":  # ends an unclosed head
                del stack[next((d for d, s in enumerate(stack) if s[0] == "head"), len(stack)):]
            stack.append((tag, _label(tag, m[4] or "")))
            opened["/".join(s[1] for s in stack[1:])] += 1
    pieces.append(source[at:])
    close_block()
    return blocks, opened


def _without_template(blocks: list[Block], fixed: frozenset[int], main: tuple[str, ...]) -> list[Block]:
    """Leave out the template's own texts: all beside the main slot, and those that open or close it.

    Within the slot, a text that recurs amid the story is taken for the story's: articles may share a
    sentence. So are all of its texts if most recur, as where a host's pages tell one story in several versions.
    """
    recurs = [b.token() in fixed for b in blocks]
    inside = [n for n, b in enumerate(blocks) if b.path[:len(main)] == main]
    own = [n for n in inside if not recurs[n]]
    if 2 * len(own) >= len(inside):
        inside = [n for n in inside if own and own[0] <= n <= own[-1]]
    kept = set(inside)
    return [b for n, b in enumerate(blocks) if n in kept or not recurs[n]]


def article_text(source: str | None, fixed: frozenset[int] = frozenset(), slot: str | None = None) -> str:
    """The main text of a page: its blocks joined by one space.

    It is what the host's main ``slot`` holds, or all of the marked article around that slot,
    without the template's ``fixed`` texts and without furniture beside the slot. A page without
    text in that slot is read by its own fullest container, and whole if no article is marked.
    """
    blocks = read_page(source)[0]
    letters = _weights(blocks)
    main = tuple(slot.split("/")) if slot else ()
    if main and letters[main]:
        around = _article(main) or main
        blocks = _without_template(blocks, fixed, main)
    else:
        blocks = [b for b in blocks if b.token() not in fixed]
        letters = _weights(blocks)
        main = max(letters, key=letters.__getitem__, default=())
        if not letters[main]:
            return ""
        around = _article(main)
    return " ".join(b.text for b in blocks if b.path[:len(around)] == around and not _is_furniture(b.path, main))


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, or null."""
    host = F.lower(F.regexp_extract(url.cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed, slot) from (host, html): the template's own texts and its main slot.

    A text is the template's own if it is in one equivalence class with a container around it,
    on enough pages. The main slot is the container on enough pages that directly holds most
    text, not all of it the template's own, hints weighed in.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, tokens = [], []
            for source in batch.column("html").to_pylist():
                blocks, opened = read_page(source)
                letters = _weights(blocks)
                seen = Counter((b.token(), b.path) for b in blocks)
                sizes = {b.token(): len(b.text) * _weight(b.path) for b in blocks}
                tokens.append(
                    [{"token": t, "path": "/".join(path), "container": False, "n": n, "letters": n * sizes[t]} for (t, path), n in seen.items()]
                    + [{"token": 0, "path": path, "container": True, "n": n, "letters": letters[tuple(path.split("/"))]} for path, n in opened.items()]
                    + [{"token": 0, "path": "", "container": True, "n": 1, "letters": 0}]
                )
                texts = [b.text for b in blocks if FURNITURE.isdisjoint(label.split(".")[0] for label in b.path)] or [b.text for b in blocks]
                contents.append(xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63))
            yield pa.record_batch([batch.column("host").cast(pa.string()), pa.array(contents, pa.int64()), pa.array(tokens, pa.list_(kind))], names=["host", "content", "tokens"])

    kind = pa.struct([("token", pa.int64()), ("path", pa.string()), ("container", pa.bool_()), ("n", pa.int64()), ("letters", pa.int64())])
    contents = pages.where("host is not null").select("host", "html").mapInArrow(
        read, "host string, content long, tokens array<struct<token:long,path:string,container:boolean,n:long,letters:long>>")
    # Copies of a page count once, or their article would recur like a template's text.
    distinct = contents.dropDuplicates(["host", "content"])
    occurrence = F.shiftrightunsigned(F.xxhash64("content", "n"), 16).cast("decimal(20,0)")
    tokens = stored(
        distinct.select("host", "content", F.inline("tokens")).groupBy("host", "token", "path", "container")
        .agg(F.count("*").alias("pages"), F.sum(occurrence).alias("vector"), F.sum("letters").alias("letters"))
        .where(F.col("pages") >= LEAST_PAGES), "page-tokens",
    )
    every = tokens.where("container and path = ''").select("host", F.col("pages").alias("of"))
    common = tokens.join(every, "host").where(F.col("pages") >= LEAST_SHARE * F.col("of"))
    around = common.where("container").select(F.col("host").alias("at"), F.col("vector").alias("same"), F.col("path").alias("outer"))
    fixed = common.where("not container").join(
        around, F.expr("host = at and vector = same and (outer = '' or path = outer or startswith(path, concat(outer, '/')))"), "left_semi",
    )
    own = fixed.groupBy("host", "path").agg(F.sum("letters").alias("own"))
    # Containers with nothing but the template's own texts are no slots; of others, all text counts.
    filled = common.where("container").join(own, ["host", "path"], "left").where(F.col("letters") > F.coalesce("own", F.lit(0)))
    slots = filled.groupBy("host").agg(F.max_by("path", F.struct("letters", "path")).alias("slot"))
    return every.select("host").join(fixed.groupBy("host").agg(F.collect_set("token").alias("fixed")), "host", "left").join(slots, "host", "left")


def extract_articles(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", into: str = "article",
) -> DataFrame:
    """Add the main text of every page as a string column named ``into`` (replacing a column of that name).

    Character references are decoded, white space within a block is one space, and blocks are
    joined by one space. A null or empty page, or one without an article, gives an empty text.
    Copies of a page count as one page of their host. Pages without a host, or of a host with one
    distinct page, are read without a template.
    Pages are told apart by their contents, so ``id_col`` may repeat or be null.
    """
    host = url_host(F.col(url_col))
    templates = stored(host_templates(pages.select(host.alias("host"), F.col(html_col).cast("string").alias("html"))), "templates")

    @F.arrow_udf("string")
    def read(sources: pa.Array, fixed: pa.Array, slots: pa.Array) -> pa.Array:
        known = zip(sources, fixed, slots, strict=True)
        return pa.array((article_text(s.as_py(), frozenset(f.as_py() or ()), p.as_py()) for s, f, p in known), pa.string())

    template = templates.select(F.struct("host", "fixed", "slot").alias("_template"))
    return (
        pages.join(template, host == F.col("_template.host"), "left")
        .withColumn(into, read(F.col(html_col).cast("string"), F.col("_template.fixed"), F.col("_template.slot"))).drop("_template")
    )
