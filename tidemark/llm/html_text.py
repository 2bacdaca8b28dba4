"""Main text of web pages, with wrappers inferred from the pages of a host.

A page is a stream of text blocks, each known by the tags around it. The streams
of a host's pages are aligned one after the other into a wrapper, a regular
expression without unions: blocks that differ in their text become slots, blocks
that some pages lack become optional, and runs of the same blocks become repeated
groups. What the wrapper says about a page then complements the names of its
tags: text that stays the same on most of a host's different pages belongs to the
template, and a repeated group of links is a menu. Copies of a page under other
addresses count once, so what only they share stays.

Every task aligns the pages it reads into one wrapper per host, and these partial
wrappers are aligned in turn, so a host with a third of all pages is never
gathered in one place.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tidemark.sources.tables import new_run_dir, table_scan

#: Elements whose text is never part of the article.
_APART = set("head nav footer aside form button select dialog noscript template iframe svg object menu".split())
#: Names in class, id or role that mark such elements, alone or joined with each other and with _PLACES.
_APART_WORDS = set(
    "ad ads advert adverts advertisement sponsored promo menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "footer cookie cookies consent notice banner popup modal newsletter subscribe share social related "
    "comment comments replies complementary contentinfo".split()
)
_PLACES = set("site page top bottom left right bar box list links buttons button area container wrapper widget section global primary secondary".split())
#: Elements that introduce the page when outside the article, and the article when inside.
_HEADERS = {"header", "masthead"}
_MAIN = {"article", "main"}
#: Elements that begin and end a block of text.
_BLOCKS = _MAIN | _APART | _HEADERS | set(
    "html body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary hr fieldset center hgroup search title".split()
)
_EMPTY = {"hr"}
#: No part looks beyond the next "<" for an end that may be missing, so long runs of open tags take no longer than others.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea)\b{_ATTRIBUTES}>.*?(?:</\1\b[^<>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")
#: Pages on which a text must be the same to count as part of the template.
TEMPLATE_PAGES = 3
#: Share of a host's different pages that must have such a text.
TEMPLATE_SHARE = 0.5
#: Longest group of blocks that is looked for when folding repetitions.
_GROUP = 4
#: Characters of all wrappers' findings that are sent to all executors; larger ones are joined by shuffle.
BROADCAST_CHARS = 32_000_000


def names_apart(names: Iterable[str]) -> bool:
    """Whether a whole name says that an element is no content: ``cookie-notice`` does, ``has-sidebar`` doesn't."""
    for name in names:
        words = set(_LETTERS.findall(name))
        if words & _APART_WORDS and words <= _APART_WORDS | _PLACES:
            return True
    return False


class Block(NamedTuple):
    """A text block: the tags around it, its text, and where it stands."""

    key: str
    text: str
    apart: bool
    main: bool


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space inside each turned into one space.

    A form around the article, as some sites put it around the whole page, and
    whatever is around a ``main`` element, doesn't set its text apart.
    """
    found: list[Block] = []
    stack: list[tuple[str, str, str, bool]] = []  # tag, path, what sets it apart, main
    text: list[str] = []
    linked = 0  # characters inside links
    link = False

    def flush() -> None:
        nonlocal text, linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            _, path, apart, main = stack[-1] if stack else ("", "", "", False)
            found.append(Block(path + "/a" * (2 * linked > len(words)), words, bool(apart), main))
        text, linked = [], 0

    at = 0
    page = page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            flush()
            if token[2]:
                depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in _EMPTY:
                if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and stack and stack[-1][0] == tag:
                    stack.pop()  # its end was left out
                _, path, apart, main = stack[-1] if stack else ("", "", "", False)
                whole = " ".join("".join(name) for name in _NAMES.findall(token[4])).lower().split() if token[4] else []
                names = {word for name in whole for word in _LETTERS.findall(name)}
                if tag == "main" or tag == "article" and apart == "form":
                    apart = ""
                main = main or tag in _MAIN or "main" in whole and tag != "body"
                if not apart and (tag in _APART or not main and bool(_HEADERS & {*whole, tag}) or tag not in ("html", "body") and names_apart(whole)):
                    apart = tag
                stack.append((tag, f"{path}/{tag}{'.' * bool(names)}{min(names, default='')}", apart, main))
    text.append(page[at:])
    flush()
    return found


class Part(NamedTuple):
    """A part of a wrapper: a block with a fixed text, or a slot where ``text`` is 0."""

    key: str
    text: int
    pages: int
    optional: bool = False
    repeated: bool = False


def _merged(a: Part, b: Part, pages: int) -> Part:
    return Part(a.key, a.text if a.text == b.text else 0, pages, a.optional or b.optional, a.repeated or b.repeated)


def fold(parts: list[Part]) -> list[Part]:
    """Turn each run of equal groups of up to _GROUP parts into one repeated group."""
    folded: list[Part] = []
    for part in parts:
        folded.append(part)
        for n in range(1, _GROUP + 1):
            if len(folded) >= 2 * n and all(folded[-i].key == folded[-i - n].key for i in range(1, n + 1)):
                last = folded[-n:]
                del folded[-n:]
                for i, again in enumerate(last, -n):
                    folded[i] = _merged(folded[i], again, max(folded[i].pages, again.pages))._replace(repeated=True)
                break
    return folded


def wrapper_of(page: Iterable[Block]) -> list[Part]:
    """The wrapper that describes a single page."""
    return fold([Part(block.key, _number(block.text), 1) for block in page])


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """The wrapper of all pages that either of two wrappers describes."""
    if not a or not b:
        return a or b
    keys_a, keys_b = [part.key for part in a], [part.key for part in b]
    if keys_a == keys_b:
        return [_merged(x, y, x.pages + y.pages) for x, y in zip(a, b)]
    aligned: list[Part] = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, keys_a, keys_b, autojunk=False).get_opcodes():
        if kind == "equal":
            aligned += [_merged(x, y, x.pages + y.pages) for x, y in zip(a[i:i_end], b[j:j_end])]
        else:
            aligned += [part._replace(optional=True) for part in a[i:i_end] + b[j:j_end]]
    return fold(aligned)


def expression(wrapper: list[Part]) -> str:
    """The wrapper written as a regular expression over blocks."""
    return " ".join(
        f"({part.key} {'#text' if not part.text else f'{part.text:08x}'}){'+' * part.repeated}{'?' * part.optional}" for part in wrapper
    )


def template_parts(wrapper: list[Part]) -> list[str]:
    """What a wrapper finds to be no content: ``key`` of menus, ``key text`` of fixed texts.

    A wrapper without any slot comes from copies of one page and tells nothing.
    """
    if all(part.text for part in wrapper):
        return []
    fixed = [f"{part.key} {part.text}" for part in wrapper if part.text and part.pages >= TEMPLATE_PAGES]
    return sorted({part.key for part in wrapper if part.repeated and part.key.endswith("/a")} | set(fixed))


def _number(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) or 1


def fixed_parts(page: str | None, template: Iterable[str]) -> tuple[bytes, list[str]]:
    """A digest of a page's content without its menus, and the template's fixed texts on it."""
    template = set(template)
    content = [block for block in blocks(page) if not block.apart and block.key not in template]
    digest = hashlib.blake2b("\n".join(block.text for block in content).encode("utf-8", "replace"), digest_size=16).digest()
    return digest, sorted({f"{block.key} {_number(block.text)}" for block in content} & template)


def main_text(page: str | None, template: Iterable[str] = ()) -> str:
    """The article's blocks, one a line; without an article, all blocks that aren't apart.

    The template's fixed texts are left out of both. Its menus are left out where
    no element names the article: inside one, links in a row are content.
    """
    content, template = [block for block in blocks(page) if not block.apart], set(template)
    if any(block.main for block in content):
        content = [block for block in content if block.main]
    else:
        content = [block for block in content if block.key not in template]
    if template:
        content = [block for block in content if f"{block.key} {_number(block.text)}" not in template]
    return "\n".join(block.text for block in content)


def host(url: str) -> Column:
    """The host in a column of addresses, in lower case; empty where there is none."""
    return F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host: ``host`` and ``wrapper``, aligned over all its pages, as JSON."""

    def read(wrapper: str) -> list[Part]:
        return [Part(*part) for part in json.loads(wrapper)]

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list[Part]] = {}
        for batch in batches:
            for name, page in zip(batch["host"], batch["html"]):
                wrappers[name] = align(wrappers.get(name, []), wrapper_of(blocks(page)))
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Part] = []
        for part in sorted(rows["wrapper"]):
            wrapper = align(wrapper, read(part))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})

    schema = "host string, wrapper string"
    parts = pages.select(host(url_col).alias("host"), F.col(html_col).alias("html")).mapInPandas(of_task, schema)
    salted = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("salt")).applyInPandas(of_group, schema)
    return salted.groupBy("host").applyInPandas(of_group, schema)


def _widespread(joined: DataFrame, templates: DataFrame) -> DataFrame:
    """``templates`` with only those fixed texts that enough different pages of the host have.

    ``joined`` has each page in ``__html`` with its host's ``__host`` and ``__template``.
    """

    @F.pandas_udf(StructType().add("page", BinaryType()).add("fixed", ArrayType(StringType())))
    def seen(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for documents, found in rows:
            parts = [fixed_parts(page, t.split("\n")) for page, t in zip(documents, found)]
            yield pd.DataFrame({"page": [p for p, _ in parts], "fixed": [f for _, f in parts]}, dtype=object)

    different = joined.select("__host", seen("__html", "__template").alias("seen")).select("__host", "seen.*").dropDuplicates(["__host", "page"])
    # every page also has the empty text, which counts them all
    counts = different.select("__host", F.explode(F.concat("fixed", F.array(F.lit("")))).alias("part")).groupBy("__host", "part").agg(F.count("*").alias("n"))
    totals = counts.filter("part = ''").select("__host", F.greatest(F.lit(TEMPLATE_PAGES), F.col("n") * TEMPLATE_SHARE).alias("least"))
    fixed = counts.filter("part <> ''").join(totals, "__host").filter("n >= least").groupBy("__host").agg(F.collect_list("part").alias("fixed"))
    menus = F.filter(F.split("__template", "\n"), lambda part: ~part.contains(" "))
    return templates.join(fixed, "__host", "left").select("__host", F.concat_ws("\n", menus, "fixed").alias("__template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``.

    A NULL or empty page has an empty text. Pages without a host share one
    wrapper. Repeated rows are answered each; other columns are ignored.
    """
    spark = pages.sparkSession

    @F.pandas_udf(StringType())
    def found(wrappers: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(template_parts([Part(*part) for part in json.loads(w)])) for w in wrappers], dtype=object)

    @F.pandas_udf(StringType())
    def texts(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for documents, templates in rows:
            yield pd.Series([main_text(page, t.split("\n") if t else ()) for page, t in zip(documents, templates)], dtype=object)

    path = new_run_dir(spark, "wrappers")
    infer_wrappers(pages, url_col, html_col).select(F.col("host").alias("__host"), found("wrapper").alias("__template")).write.parquet(path)
    rows = pages.select(id_col, url_col, F.col(html_col).alias("__html")).withColumn("__of", host(url_col))

    def joined(path: str, how: str) -> DataFrame:
        templates = spark.read.parquet(path).filter("__template <> ''")
        size = templates.agg(F.sum(F.length("__template") + F.length("__host") + 32)).first()[0] or 0
        if size <= BROADCAST_CHARS:
            templates = F.broadcast(templates)
        return rows.join(templates, F.col("__of") == F.col("__host"), how)

    _widespread(joined(path, "inner"), spark.read.parquet(path)).write.parquet(f"{path}-widespread")
    return joined(f"{path}-widespread", "left").select(id_col, url_col, texts("__html", "__template").alias("text"))


def extract_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(table_scan(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
