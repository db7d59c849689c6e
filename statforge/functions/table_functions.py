"""Page elements as an SQL table function.

    register(spark)
    spark.sql("SELECT page_id, e.attributes['href'] FROM pages, LATERAL page_elements(html, array('a')) e")
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from statforge.functions import dom
from statforge.session import ship_package

ELEMENT = "selector string, pos int, tag string, attributes map<string, string>, text string"


class PageElements:
    """The elements of a page that CSS selectors match, in page order (pos, from 0); none for a null page."""

    def eval(self, html: str, selectors: list) -> Iterator[tuple]:
        if html is None:
            return
        root = dom.parse(html)
        for selector in selectors:
            for pos, found in enumerate(root.select(selector)):
                yield selector, pos, found.tag, dict(found.attrs), found.text()


def register(spark: SparkSession) -> None:
    """Make ``page_elements(html, selectors)`` known to the session's SQL."""
    ship_package(spark)
    spark.udtf.register("page_elements", F.udtf(PageElements, returnType=ELEMENT))
