"""Link normalisation: resolve a link against its page URL (RFC 3986)."""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferret.context import ship_package

WEB_SCHEMES = ("http", "https")


def resolve_link(page: str | None, link: str | None) -> str | None:
    """Absolute http(s) URL of a link on a page, or None.

    The link is cut before its first ``?`` unless that is its first character,
    then resolved against the page URL; fragments stay.  Results with another
    scheme, and results equal to the page URL, give None.
    """
    if page is None or link is None:
        return None
    q = link.find("?")
    if q > 0:
        link = link[:q]
    try:
        out = urljoin(page, link)
        scheme = urlsplit(out).scheme.lower()
    except ValueError:
        return None
    if scheme not in WEB_SCHEMES or out == page:
        return None
    return out


@F.pandas_udf(T.StringType())
def _resolve_udf(pages: pd.Series, links: pd.Series) -> pd.Series:
    return pd.Series([resolve_link(p, l) for p, l in zip(pages, links)], dtype=object)


def resolve(page: Column | str, link: Column | str) -> Column:
    """Column form of :func:`resolve_link`."""
    ship_package()
    p = F.col(page) if isinstance(page, str) else page
    l = F.col(link) if isinstance(link, str) else link
    return _resolve_udf(p, l)
