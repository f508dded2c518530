"""An archive search request, with the same options as the article search service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from presslake.functions.text import tokenize_query
from presslake.search import fields
from presslake.search.facets import FACETS, facet_counts
from presslake.search.filter_strings import apply_filter
from presslake.search.paging import MAX_PAGES, PAGE_SIZE

SORT_ORDERS = ("newest", "oldest", "relevance")


@dataclass
class SearchRequest:
    """Search criteria, sort order and page number.

    An article must contain every word in ``query``, or at least one if ``any_word`` is set.
    ``filter`` is a filter string, and the date bounds are inclusive. Missing or blank criteria
    are ignored, as is a query with no words.
    """

    query: str | None = None
    filter: str | None = None
    begin_date: date | None = None
    end_date: date | None = None
    sort: str = "newest"
    page_no: int = 0
    any_word: bool = False

    def __post_init__(self) -> None:
        if self.sort not in SORT_ORDERS:
            raise ValueError(
                f"unknown sort order {self.sort!r}; choose from {list(SORT_ORDERS)}"
            )
        if not 0 <= self.page_no < MAX_PAGES:
            raise ValueError(f"page_no must be from 0 to {MAX_PAGES - 1}")
        self.filter = (self.filter or "").strip() or None

    @property
    def words(self) -> list[str]:
        """The tokenized query."""
        return tokenize_query(self.query or "", required=False)

    @property
    def offset(self) -> int:
        """The number of results before the requested page."""
        return self.page_no * PAGE_SIZE

    def results(self, articles: DataFrame) -> DataFrame:
        """Return all matching articles, unsorted."""
        return self._filtered(self._queried(articles))

    def facets(
        self,
        articles: DataFrame,
        names: Sequence[str] = FACETS,
        *,
        filtered: bool = False,
    ) -> DataFrame:
        """Return facet counts for the query, applying the filter and dates only if ``filtered``."""
        return facet_counts(
            self.results(articles) if filtered else self._queried(articles), names
        )

    def _queried(self, articles: DataFrame) -> DataFrame:
        if not self.words:
            return articles
        queries = self.words if self.any_word else [self.query]
        return articles.filter(fields.matches(fields.DEFAULT_FIELD, *queries))

    def _filtered(self, articles: DataFrame) -> DataFrame:
        if self.begin_date or self.end_date:
            articles = articles.filter(
                fields.between("pub_date", self.begin_date, self.end_date)
            )
        return apply_filter(articles, self.filter) if self.filter else articles
