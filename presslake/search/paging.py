"""Result pagination: 10 articles per page, up to 100 pages per search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.operators.ranking import top_k

PAGE_SIZE = 10
MAX_PAGES = 100

_SALT_BUCKETS = 256


def paginate(
    results: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the first ``max_pages`` pages of each search, identified by ``group_col``.

    Adds ``page_no`` and ``position`` within the page (both zero-based) and ``hits``, the total
    result count. Results are read once and salted into buckets. Each bucket emits only its count
    and top pages, so no single task holds all results for a search.
    """
    rank_filter = f"_rank <= {max_pages * PAGE_SIZE}"
    salted_window = Window.partitionBy(group_col, "_lane")
    search_window = Window.partitionBy(group_col)
    total_hits = F.sum(F.expr("IF(_rank = 1, hits, 0)"))
    df = results.selectExpr("*", f"pmod(hash(article_id), {_SALT_BUCKETS}) AS _lane")
    for window, hits in ((salted_window, F.count("*")), (search_window, total_hits)):
        rank = F.row_number().over(window.orderBy(*order_by))
        df = df.withColumns({"hits": hits.over(window), "_rank": rank}).filter(
            rank_filter
        )
    return _with_page_columns(df.drop("_lane"))


def paginate_by_date(results: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Paginate by ``publication_date``, once for each ``sort_order``: newest and oldest."""
    exploded = results.selectExpr(
        "*", "explode(array('newest', 'oldest')) AS sort_order"
    )
    sort_key = F.expr("IF(sort_order = 'newest', -1, 1) * unix_date(publication_date)")
    return paginate(
        exploded, "sort_order", [sort_key.asc_nulls_last(), "article_id"], max_pages
    )


def paginate_by_relevance(results: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Paginate the results of a single search by descending ``relevance``."""
    ranked = top_k(
        results, max_pages * PAGE_SIZE, [relevance_desc(), "article_id"], name="_rank"
    )
    return _with_page_columns(ranked).withColumn(
        "hits", results.selectExpr("count(*)").scalar()
    )


def relevance_desc() -> Column:
    """Return a descending ``relevance`` sort, rounded so floating-point noise cannot break ties."""
    return F.round("relevance", 9).desc()


def _with_page_columns(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr(
        "* EXCEPT (_rank)",
        f"int((_rank - 1) div {PAGE_SIZE}) AS page_no",
        f"(_rank - 1) % {PAGE_SIZE} AS position",
    )
