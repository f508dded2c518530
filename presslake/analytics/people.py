"""Co-mention graph analysis and name clustering for person keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.keywords import PERSONS, distinct_subjects, explode_keywords
from presslake.operators.components import connected_components, build_single_edit_edges
from presslake.operators.cooccurrence import Groups
from presslake.operators.pagerank import pagerank
from presslake.operators.skew import join_summary
from presslake.operators.staging import stage
from presslake.warehouse.scores import with_scores

MIN_COMMON_ARTICLES = 2


def co_mentions(
    articles: DataFrame, scores: DataFrame, min_articles: int = MIN_COMMON_ARTICLES
) -> DataFrame:
    """Return person pairs sharing at least ``min_articles`` articles, with those articles' mean score."""
    scored_articles = with_scores(
        _get_multi_person_articles(articles), scores
    ).selectExpr("people", "bigint(score IS NOT NULL) AS scored", "score AS score_sum")
    pairs = Groups(scored_articles, "people", ["scored", "score_sum"]).shared_pairs(
        min_articles
    )
    return pairs.selectExpr(
        "member AS person_a",
        "other AS person_b",
        "weight AS articles",
        "try_divide(score_sum, scored) AS avg_score",
    )


def centrality(articles: DataFrame) -> DataFrame:
    """Compute each co-mentioned person's degree and PageRank, weighting edges by shared articles."""
    person_groups = Groups(_get_multi_person_articles(articles), "people")
    return (
        person_groups.partner_counts()
        .join(pagerank(person_groups), "member")
        .selectExpr("member AS person", "partners AS neighbours", "rank AS centrality")
    )


def cluster_names(articles: DataFrame) -> DataFrame:
    """Map each name to the most frequent name in its edit-distance-1 connected component."""
    by_name = explode_keywords(articles, [PERSONS]).groupBy(
        F.expr("upper(value) AS name")
    )
    name_counts = stage(by_name.agg(F.expr("count(*) AS mentions")), "names")
    components = connected_components(
        build_single_edit_edges(name_counts, "name")
    ).toDF("name", "cluster")
    clusters = (
        name_counts.join(components, "name")
        .groupBy("cluster")
        .agg(
            F.expr("min_by(name, (-mentions, name)) AS commonest"),
            F.expr("count(*) AS size"),
        )
    )
    clustered_names = join_summary(
        components, stage(clusters, "clusters"), ["cluster"], "size"
    )
    return name_counts.join(clustered_names, "name", "left").selectExpr(
        "name",
        "mentions",
        "coalesce(commonest, name) AS canonical_name",
        "coalesce(size, 1) AS cluster_size",
    )


def _get_multi_person_articles(articles: DataFrame) -> DataFrame:
    """Return articles with at least two person keywords, along with their distinct ``people``."""
    has_multiple_people = (
        f"size(keywords.name) - size(array_remove(keywords.name, '{PERSONS}')) > 1"
    )
    return articles.filter(has_multiple_people).select(
        "article_id", distinct_subjects(PERSONS).alias("people")
    )
