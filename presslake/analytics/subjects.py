"""Keyword analytics for organizations, places, topics and people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.analytics.mentions import (
    explode_places_to_states,
    join_states,
    with_mentioned_states,
)
from presslake.functions.keywords import (
    ORGANIZATIONS,
    OTHER_KINDS,
    PERSONS,
    PLACES,
    SUBJECT_IDS,
    TAG_PARTS,
    TOPICS,
    distinct_subjects,
    distinct_tags,
    explode_keywords,
    filter_keywords,
)
from presslake.operators.ranking import top_k
from presslake.operators.skew import SALT_EXPR
from presslake.warehouse.scores import with_scores

SUBJECTS_PER_STATE = 5
FREQUENT_SHARE = 0.001

# Keyword kinds included in the per-state counts.
STATE_KINDS = (PERSONS, ORGANIZATIONS, TOPICS)

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14

# A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total item count.
_COUNTERS_PER_SHARE = 14


def subject_sentiment(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute counts and mean scores per organization, place and topic, for all and major mentions."""
    article_keywords = articles.selectExpr(
        "article_id",
        "arrays_zip(keywords.name, keywords.value, keywords.major) AS keywords",
    )
    mentions = explode_keywords(
        with_scores(article_keywords, scores), OTHER_KINDS, "score", extra=["major"]
    )
    return mentions.groupBy("kind", F.expr("upper(value) AS subject")).agg(
        F.expr("count(*) AS mentions"),
        F.expr("count_if(major = 'Y') AS major_mentions"),
        F.expr("avg(score) AS avg_score"),
        F.expr("avg(IF(major = 'Y', score, NULL)) AS major_avg_score"),
    )


def top_subjects_per_state(
    articles: DataFrame,
    scores: DataFrame,
    states: DataFrame,
    k: int = SUBJECTS_PER_STATE,
) -> DataFrame:
    """Return each state's top ``k`` people, organizations and topics by article count.

    Keywords are deduplicated within each article, which avoids a distinct aggregate.
    """
    article_tags = articles.select(
        "article_id",
        distinct_subjects(PLACES).alias("places"),
        distinct_tags(*STATE_KINDS).alias("tags"),
    )
    counts = (
        with_scores(explode_places_to_states(article_tags, states), scores)
        .selectExpr("state_name", "explode_outer(tags) AS tag", "score")
        .filter("tag IS NOT NULL")
        .groupBy("state_name", "tag")
        .agg(F.expr("count(*) AS articles"), F.expr("avg(score) AS avg_score"))
        .selectExpr("*", *TAG_PARTS)
    )
    ranked = top_k(
        counts, k, [F.desc("articles"), "subject"], per=["state_name", "kind"]
    )
    return ranked.select(
        "state_name", "kind", "position", "subject", "articles", "avg_score"
    )


def distinct_subjects_per_state(articles: DataFrame, states: DataFrame) -> DataFrame:
    """Estimate distinct subjects per state and kind with HyperLogLog, including ``(all)`` totals.

    Only sketches are shuffled. Article counts remain exact: each article is counted on its first
    keyword of each kind and, for ``(all)``, only under its first state.
    """
    first_positions = ", ".join(
        f"array_position(keywords.name, '{kind}') - 1" for kind in STATE_KINDS
    )
    state_keywords = (
        with_mentioned_states(articles, states)
        .select("states", filter_keywords(*STATE_KINDS).alias("keywords"))
        .selectExpr("*", f"array({first_positions}) AS firsts")
        .selectExpr(
            "keywords", "firsts", "posexplode_outer(states) AS (state_no, place)"
        )
        .filter("place IS NOT NULL")
        .selectExpr("*", "posexplode_outer(keywords) AS (slot, keyword)", SALT_EXPR)
    )
    # Grouping by state rather than by state and kind lets Spark keep all sketches in a hash table.
    kind_agg_exprs = ", ".join(
        f"""struct('{kind}' AS kind,
            count_if(slot = firsts[{i}]) AS articles,
            count_if(slot = firsts[{i}] AND state_no = 0) AS articles_once,
            hll_sketch_agg(IF(keyword.name = '{kind}', upper(keyword.value), NULL),
                           {_HLL_LOG2_REGISTERS}) AS sketch)"""
        for i, kind in enumerate(STATE_KINDS)
    )
    estimates = (
        state_keywords.groupBy("place", "lane")
        .agg(F.expr(f"array({kind_agg_exprs}) AS kinds"))
        .selectExpr("place", "inline(kinds)")
        .filter("articles > 0")
        .groupingSets([["kind", "place"], ["kind"]], "kind", "place")
        .agg(
            F.expr("IF(place IS NULL, sum(articles_once), sum(articles)) AS articles"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_values"),
        )
    )
    return join_states(estimates, states, "left").selectExpr(
        "coalesce(state_name, '(all)') AS state_name",
        "kind",
        "articles",
        "distinct_values",
    )


def frequent_keywords(
    articles: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find keywords with at least ``min_share`` of all mentions, in one pass with bounded memory.

    The count error is at most ``min_share / 4`` of the total, so the result includes every keyword
    at the threshold and none below half of it. The long tail of rare keywords is never shuffled.
    """
    num_counters = round(_COUNTERS_PER_SHARE / min_share)
    max_items = round(2 / min_share)
    salted_tags = explode_keywords(articles, list(SUBJECT_IDS)).selectExpr(
        "concat(kind, ':', upper(value)) AS tag", SALT_EXPR
    )
    # Spark cannot combine zero sketches. Grouping by a constant key avoids this on empty input.
    merged_sketch = (
        salted_tags.groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {num_counters}) AS s"),
            F.expr("count(*) AS n"),
        )
        .groupBy(F.lit("all lanes"))
        .agg(
            F.expr(f"approx_top_k_combine(s, {num_counters}) AS sketch"),
            F.expr("sum(n) AS total"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {max_items})) AS (tag, n)"
        )
        .filter(f"n >= {0.75 * min_share!r}D * total")
        .selectExpr(*TAG_PARTS, "n AS mentions", "total")
    )
