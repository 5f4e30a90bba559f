"""What a reader sees of a web page."""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that hold no text of the page itself.
_ASIDE = ("script", "style", "nav", "aside", "header", "footer")
_CLOSERS = {name: re.compile(f"</{name}\\s*>", re.I) for name in _ASIDE} | {"!--": re.compile("-->")}
_TAGS = re.compile(r"</?[a-zA-Z!?][^<>]*>?|&\w{1,32};")


@lru_cache
def _openings(names: tuple[str, ...]) -> re.Pattern[str]:
    """Where one of these elements, or a comment, begins."""
    return re.compile(rf"<({'|'.join(names) or '(?!)'})(?:(?<=-)|\b)", re.I)


def visible_text(html: str | None) -> str:
    """The page's text without markup, navigation, headers, footers and comments.

    An element that never closes ends nothing: its tag goes and its text stays. A tag or comment that
    never closes ends with the next one. Every part of a page
    is looked at a fixed number of times, however broken its markup is.
    """
    html = html or ""
    closers = dict(_CLOSERS)
    parts, at = [], 0
    opening = _openings(tuple(closers))
    while found := opening.search(html, at):
        name = found[1].lower()
        end = closers[name].search(html, found.end())
        if end:
            parts.append(html[at : found.start()])
            at = end.end()
        else:  # nor does any later one close
            del closers[name]
            opening = _openings(tuple(closers))
    parts.append(html[at:])
    return _TAGS.sub(" ", " ".join(parts))


@F.pandas_udf(StringType())
def page_text(html: pd.Series) -> pd.Series:
    """``visible_text`` of a column of pages."""
    return html.map(visible_text)
