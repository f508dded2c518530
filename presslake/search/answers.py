"""Search execution. Like the search service, returns a hit count and one page of results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import islice
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from presslake.operators.ranking import top_k
from presslake.operators.sizing import (
    collect_bounded,
    create_local_df,
    repartition_small_input,
)
from presslake.operators.staging import stage
from presslake.search import fields
from presslake.search.filter_strings import validate_filter, with_filter_columns
from presslake.search.paging import PAGE_SIZE, relevance_desc
from presslake.search.relevance import CorpusStatistics
from presslake.search.request import SORT_ORDERS, SearchRequest

log = logging.getLogger(__name__)

SEARCHES_PER_SCAN = 64
MAX_SAVED_SEARCHES = 10_000

_RESULT_SCHEMA = """search_id BIGINT, status STRING, hits BIGINT, page_offset INT,
    page_articles ARRAY<STRING>"""


class ResultPage(NamedTuple):
    """One page of search results: the total hit count, page offset and ordered articles."""

    hits: int
    offset: int
    articles: DataFrame


def run_search(
    articles: DataFrame, search: SearchRequest, columns: Sequence[str] = ("*",)
) -> ResultPage:
    """Run a single search and return the requested page with the given article columns."""
    result = _run_search_batch(articles, {0: search}).first()
    page_articles = articles.filter(F.col("article_id").isin(result.page_articles))
    position = F.array_position(
        F.lit(result.page_articles).cast("array<string>"), F.col("article_id")
    )
    sorted_articles = page_articles.orderBy(position).limit(PAGE_SIZE)
    return ResultPage(result.hits, result.page_offset, sorted_articles.select(*columns))


def run_saved_searches(articles: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return ``status``, ``hits``, ``page_offset`` and ``page_articles`` for each saved search.

    A search with an invalid filter or page gets status ``ERROR`` without failing the others.
    Unknown sort orders fall back to newest first. Searches are batched to share archive scans.
    """
    valid_searches, error_rows = {}, []
    for row in collect_bounded(
        saved_searches, MAX_SAVED_SEARCHES, "the list of saved searches"
    ):
        try:
            valid_searches[row.search_id] = _parse_search(row)
        except ValueError as error:
            log.info("search %d is rejected: %s", row.search_id, error)
            error_rows.append((row.search_id, "ERROR"))
    results = create_local_df(saved_searches.sparkSession, error_rows, _RESULT_SCHEMA)
    pending = iter(valid_searches.items())
    while batch := dict(islice(pending, SEARCHES_PER_SCAN)):
        results = results.unionByName(_run_search_batch(articles, batch))
    return results


def _parse_search(row: Row) -> SearchRequest:
    sort = row.sort_order if row.sort_order in SORT_ORDERS else "newest"
    dates = row.begin_date, row.end_date
    search = SearchRequest(row.query, row.filter_string, *dates, sort, row.page_no or 0)
    if search.filter:
        validate_filter(search.filter)
    return search


def _run_search_batch(
    articles: DataFrame, searches: Mapping[int, SearchRequest]
) -> DataFrame:
    """Stage the IDs and sort keys of all matches in a single scan, then count and rank them."""
    statistics = CorpusStatistics(
        word for search in searches.values() for word in search.words
    )
    filters = {
        f"_passes{i}": search.filter for i, search in enumerate(searches.values())
    }
    flagged = with_filter_columns(
        repartition_small_input(articles),
        {name: text for name, text in filters.items() if text},
    )
    match_structs = [
        F.when(
            _match_predicate(search, filter_col, statistics),
            _sort_keys(search_id, search, statistics),
        )
        for filter_col, (search_id, search) in zip(filters, searches.items())
    ]
    filter_cols = [name for name, text in filters.items() if text]
    observed = statistics.watch(
        flagged, "article_id", fields.published().alias("_day"), *filter_cols
    )
    exploded = observed.select(
        "article_id", "_length", F.inline_outer(F.array(*match_structs))
    )
    matches = stage(exploded.filter("search_id IS NOT NULL"), "matches")

    offsets = [(search_id, search.offset) for search_id, search in searches.items()]
    requests = create_local_df(
        articles.sparkSession, offsets, "search_id BIGINT, page_offset INT"
    )
    order_by = [relevance_desc(), F.asc_nulls_last("age"), "article_id"]
    scored = matches.withColumn("relevance", statistics.relevance(F.col("terms")))
    max_rank = max(offset for _, offset in offsets) + PAGE_SIZE
    pages = (
        top_k(scored.drop("terms", "_length"), max_rank, order_by, ["search_id"])
        .join(F.broadcast(requests), "search_id")
        .filter(f"position - page_offset BETWEEN 1 AND {PAGE_SIZE}")
        .groupBy("search_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, article_id))).article_id AS page"
            )
        )
    )
    hits = matches.groupBy("search_id").count()
    return (
        requests.join(hits, "search_id", "left")
        .join(pages, "search_id", "left")
        .selectExpr(
            "search_id",
            "'OK' AS status",
            "coalesce(count, 0) AS hits",
            "page_offset",
            "coalesce(page, array()) AS page_articles",
        )
    )


def _match_predicate(
    search: SearchRequest, filter_col: str, statistics: CorpusStatistics
) -> Column:
    predicates = [F.col(filter_col)] if search.filter else []
    if search.words:
        word_predicates = (statistics.frequency(word) > 0 for word in search.words)
        predicates.append(reduce(or_ if search.any_word else and_, word_predicates))
    if search.begin_date:
        predicates.append(F.col("_day") >= search.begin_date)
    if search.end_date:
        predicates.append(F.col("_day") <= search.end_date)
    return reduce(and_, predicates, F.lit(True))


def _sort_keys(
    search_id: int, search: SearchRequest, statistics: CorpusStatistics
) -> Column:
    """Build the sort keys. All searches sort by relevance, then age; the unused key is 0."""
    age = {"newest": "-unix_date(_day)", "oldest": "unix_date(_day)", "relevance": "0"}[
        search.sort
    ]
    terms = statistics.terms(search.words if search.sort == "relevance" else ())
    struct_fields = (
        F.expr(f"{search_id}L AS search_id"),
        F.expr(f"{age} AS age"),
        terms.alias("terms"),
    )
    return F.struct(*struct_fields)
