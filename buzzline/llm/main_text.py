"""Extract the main text of web pages from their markup.

A page is read once from start to end, in time that grows with its length alone. Text counts inside
its articles, or on the whole page if it has none, and never inside menus, footers, sidebars,
forms, adverts, notices, comments or code, which are told by their element, role or class. What is
or contains an article is never taken for one of these. Each page is taken by itself: a phrase that
many pages share stays if it is part of the article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a declaration, or the start of a tag.
_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
# Quotes count only after an equals sign and if they are closed.
_ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)?+))?+""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
# Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
# Class names, ids and roles that mark a part as not being of the article.
ASIDE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo cookie cookies consent disqus footer form login masthead menu modal nav navbar navigation newsletter"
    " notice notices pager pagination popup promo promoted related reply replies respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
# A compound of such a name and these, like "comment-list", marks one too; "with-sidebar" doesn't.
PLACE_NAMES = set(
    "area bar block bottom box buttons container footer global header inner left links list main outer page panel primary"
    " right secondary section site slot top unit wrap wrapper".split()
)
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass(slots=True)
class Tag:
    """A tag and the stretch of text before it; ``end`` is the index of the tag that closes it."""

    text_start: int
    text_end: int
    name: str
    closing: bool
    marked: bool = False
    end: int = 0


def _is_marked(attributes: list[tuple[str, str]]) -> bool:
    """Do the attributes hide an element or name it as a part beside the article?"""
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True
        if name == "style" and _NOT_SHOWN.search(value):
            return True
        if name in ("class", "id", "role"):
            for word in value.lower().split():
                parts = set(re.split(r"[-_]+", word.strip("-_")))
                if not parts.isdisjoint(ASIDE_NAMES) and parts <= ASIDE_NAMES | PLACE_NAMES:
                    return True
    return False


def _tags(page: str) -> list[Tag]:
    """The tags of a page in order, without silent elements; the last one stands for its end."""
    tags, text, at = [], 0, 0
    while found := _MARKUP.search(page, at):
        start, name = found.start(), (found[3] or "").lower()
        attributes = []
        if found[1]:
            at = page.find("-->", found.end()) + 2
            at = at if at > 1 else -1
        else:
            at = found.end()
            while name and page[at : at + 1] != ">" and (attribute := _ATTRIBUTE.match(page, at)):
                attributes.append((attribute[1].lower(), attribute[2] or attribute[3] or attribute[4] or ""))
                at = attribute.end()
            at = page.find(">", at)
        at = len(page) if at < 0 else at + 1
        if name in SILENT and not found[2]:
            close = re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        tags.append(Tag(text, start, name, bool(found[2]), bool(attributes) and _is_marked(attributes)))
        text = at
    return [*tags, Tag(text, len(page), "", True)]


def _find_ends(tags: list[Tag]) -> None:
    waiting: dict[str, list[Tag]] = {}
    for i, tag in enumerate(tags):
        tag.end = i if tag.name in VOID else len(tags) - 1
        if tag.name in VOID or not tag.name:
            continue
        same = waiting.setdefault(tag.name, [])
        # A new paragraph ends the one before, whose closing tag may be left out.
        if same and (tag.closing or tag.name == "p"):
            same.pop().end = i
        if not tag.closing:
            same.append(tag)


def main_text(page: str | None) -> str:
    """The text of a page's articles: blocks in order with one space between words or blocks."""
    page = page or ""
    tags = _tags(page)
    _find_ends(tags)
    opened = [tag.name in MAIN and not tag.closing for tag in tags]
    # An article can be marked, as those of reader comments are, unless the page has no other.
    plain = [is_main and not tag.marked for is_main, tag in zip(opened, tags)]
    articles = plain if any(plain) else opened
    before = [0, *accumulate(articles)]
    needs_main = before[-1] > 0

    parts: list[str] = []
    main_until, article_until, skip_until = -1, -1, -1
    for i, tag in enumerate(tags):
        if tag.text_end > tag.text_start and i > skip_until and (i <= main_until or not needs_main):
            parts.append(html.unescape(page[tag.text_start : tag.text_end]))
        if tag.name not in INLINE:
            parts.append(" ")
        if tag.closing or i < skip_until:
            continue
        in_main = i < main_until
        if articles[i]:
            main_until = max(main_until, tag.end)
            article_until = tag.end if tag.name == "article" and i > article_until else article_until
        elif (i < article_until or before[tag.end + 1] == before[i]) and tag.name not in ("html", "body"):
            # Articles inside an article are comments on it, or the like.
            if tag.marked or tag.name in ASIDE or (tag.name == "header" and not in_main):
                skip_until = tag.end
    return " ".join("".join(parts).split())


def extract(pages: DataFrame) -> DataFrame:
    """Per row: ``page_id, url, text, n_chars``; a NULL or empty page has the empty text.

    Repeated rows give repeated results, and other columns are ignored.
    """

    @F.pandas_udf("string")
    def texts(part: pd.Series) -> pd.Series:
        return part.map(main_text, na_action=None).astype(object)

    return pages.select("page_id", "url", texts("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
