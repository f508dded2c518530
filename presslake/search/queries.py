"""The newsroom's predefined search queries, run against a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.search import (
    collector,
    facets,
    fields,
    filter_strings,
    matching,
    paging,
    relevance,
)
from presslake.search.answers import run_saved_searches
from presslake.sinks.store import create_temp_store
from presslake.sources.dataset import read_table

PAPER = "The Velmar Courier"

WORD_QUERIES = ("harbor budget", "River FERRY vote", "café")
HEADLINE_PREFIXES = ("harb", "budget", "vot", "jalapeñ")
CONTAINED_WORDS = {
    "organizations": "athletic club",
    "glocations": "eskary",
    "news_desk": "statehouse",
}
RANKED_QUERY = "harbor budget vote"

SAVED_FILTERS = {
    "paper_on_orvessa": f'glocations:("ORVESSA") AND source:("{PAPER}")',
    "politics_or_sport": 'news_desk:("Statehouse", "Athletics")',
    "budget_front_page": (
        'budget AND print_page:1 AND (print_section:("A", "1") OR (!_exists_:print_section))'
    ),
    "online_multimedia": "document_type:multimedia AND NOT _exists_:print_page",
    "clubs_from_agencies": f'organizations.contains:(athletic AND club) -source:"{PAPER}"',
    "long_harbor_reads": (
        "headline.search:harb word_count:[1500 TO *] pub_date:[2010-01-01 TO 2019-12-31]"
    ),
}


def collect_state_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the paper's latest 100 articles per state to page files and read them back."""
    store = create_temp_store(spark, "collection")
    states = read_table(spark, data_dir, "states")
    collector.collect_state_pages(store, _read_articles(spark, data_dir), states, PAPER)
    return collector.read_collected_articles(store, states)


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms per facet across the whole archive."""
    return facets.facet_counts(_read_articles(spark, data_dir))


def facet_counts_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facet counts for articles matching "harbor", for all dates and for 2012 to 2016."""
    return facets.facet_counts_with_and_without_filter(
        _read_articles(spark, data_dir).filter(
            fields.matches(fields.DEFAULT_FIELD, "harbor")
        ),
        fields.between("pub_date", date(2012, 1, 1), date(2016, 12, 31)),
        ["source", "news_desk", "day_of_week"],
    )


def search_filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the paper's 2005-2020 Statehouse and Athletics articles in both date orders."""
    filtered = _read_articles(spark, data_dir).filter(
        fields.matches("document_type", "article")
        & fields.matches("source", PAPER)
        & fields.matches("news_desk", "Statehouse", "Athletics")
        & fields.between("pub_date", date(2005, 1, 1), date(2020, 12, 31))
    )
    results = filtered.select(
        "article_id", "web_url", fields.published().alias("publication_date")
    )
    pages = paging.paginate_by_date(results)
    return pages.select("sort_order", "page_no", "position", *results.columns, "hits")


def front_page_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all front-page articles containing the word "budget"."""
    is_front_page = fields.matches("print_page", "1") & (
        fields.matches("print_section", "A", "1") | ~fields.exists("print_section")
    )
    return (
        _read_articles(spark, data_dir)
        .filter(is_front_page & fields.matches(fields.DEFAULT_FIELD, "budget"))
        .select(
            "article_id",
            F.col("headline.main").alias("headline"),
            "print_section",
            fields.published().alias("publication_date"),
        )
    )


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved word query, return the articles that contain all of its words."""
    return matching.find_all_words(_read_articles(spark, data_dir), WORD_QUERIES)


def search_headline_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with a headline word that starts with one of the saved prefixes."""
    return matching.find_headline_prefixes(
        _read_articles(spark, data_dir), HEADLINE_PREFIXES
    )


def search_field_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with a keyword or news desk containing the saved words for that field."""
    return matching.find_values_containing(
        _read_articles(spark, data_dir), CONTAINED_WORDS
    )


def search_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated results for a saved full-text query, most relevant first."""
    extra_cols = (
        F.col("headline.main").alias("headline"),
        fields.published().alias("publication_date"),
    )
    scored = relevance.with_relevance(
        _read_articles(spark, data_dir), RANKED_QUERY, *extra_cols
    )
    return paging.paginate_by_relevance(scored).select(
        F.lit(RANKED_QUERY).alias("query"),
        "page_no",
        "position",
        *scored.columns,
        "hits",
    )


def search_filter_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each saved filter string."""
    return filter_strings.run_saved_filters(
        _read_articles(spark, data_dir), SAVED_FILTERS
    )


def answer_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and requested page for every search saved by readers."""
    return run_saved_searches(
        _read_articles(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")
