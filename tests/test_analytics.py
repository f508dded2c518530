"""Test analyses with no SQL equivalent against brute force on edge cases, or by accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from presslake.analytics import queries, states, subjects
from presslake.sources.dataset import read_table, table_path
from tests import brute_force, made_up
from tests.checks import collect_sorted_rows
from tests.made_up import article, keyword


@pytest.fixture(scope="module", params=["awkward_data", "small_data"])
def dataset(request) -> dict:
    """Return a dataset's folder and its articles, states, desks and scores as Python values."""
    folder = request.getfixturevalue(request.param)

    def read_rows(table: str) -> list[dict]:
        return pq.read_table(table_path(folder, table)).to_pylist()

    def read_tuples(table: str) -> list[tuple]:
        return [tuple(row.values()) for row in read_rows(table)]

    return {
        "folder": folder,
        "articles": read_rows("articles"),
        "states": read_tuples("states"),
        "desks": read_tuples("news_desks"),
        "scores": brute_force.latest_scores(read_tuples("headline_scores")),
    }


def scored_mentions(dataset: dict) -> list[tuple[str, dict, float]]:
    return [
        (state, row, dataset["scores"][row["article_id"]])
        for row in dataset["articles"]
        if row["article_id"] in dataset["scores"]
        for state in brute_force.mentioned_states(row, dataset["states"])
    ]


def test_approx_quantiles_are_within_rank_error(spark, dataset):
    scores = defaultdict(list)
    for state, _, score in scored_mentions(dataset):
        scores[state].append(score)
    actual = queries.approx_score_quantiles(spark, dataset["folder"]).collect()
    assert {row[0]: row[1] for row in actual} == {
        state: len(s) for state, s in scores.items()
    }
    for state, n, *estimates in actual:
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = [
                r
                for r, score in enumerate(sorted(scores[state]), 1)
                if score == estimate
            ]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline", "joined"])
def test_distinct_subject_counts_are_close_and_article_counts_exact(
    spark, dataset, monkeypatch, max_inline
):
    monkeypatch.setattr("presslake.analytics.mentions.MAX_INLINE_STATES", max_inline)
    article_counts = Counter()
    distinct_subjects = defaultdict(set)
    for row in dataset["articles"]:
        mentioned = set(brute_force.mentioned_states(row, dataset["states"]))
        for state in mentioned | {"(all)"} if mentioned else ():
            for kind in subjects.STATE_KINDS:
                if article_subjects := brute_force.subjects(row, kind):
                    article_counts[state, kind] += 1
                    distinct_subjects[state, kind].update(article_subjects)
    actual = queries.approx_distinct_subjects(spark, dataset["folder"]).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, n) for key, n in article_counts.items()
    )
    for state, kind, _, estimate in actual:
        assert estimate == pytest.approx(
            len(distinct_subjects[state, kind]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("share", [subjects.FREQUENT_SHARE, 0.02])
def test_frequent_keywords_are_within_error_bounds(spark, dataset, share):
    """At the larger share the sketch has fewer counters than there are keywords."""
    kinds = ("persons", "organizations", "glocations", "subject")
    exact_counts = Counter(
        (kind, subject)
        for row in dataset["articles"]
        for kind in kinds
        for subject in brute_force.subjects(row, kind)
    )
    threshold = share * exact_counts.total()
    articles_df = read_table(spark, dataset["folder"], "articles").repartition(3)
    actual = {
        (r.kind, r.subject): r
        for r in subjects.frequent_keywords(articles_df, share).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= threshold} <= set(actual)
    for key, row in actual.items():
        assert (
            exact_counts[key] >= threshold / 2
            and abs(row.mentions - exact_counts[key]) <= threshold / 2
        )
        assert row.total == exact_counts.total()


def test_people_centrality_matches_brute_force_on_edge_cases(
    spark, awkward_data, awkward_tables
):
    people_per_article = (
        brute_force.subjects(row, "persons") for row in awkward_tables["articles"]
    )
    edge_weights = brute_force.link_weights(people_per_article)
    actual = queries.people_centrality(spark, awkward_data).collect()
    assert {row.person: row.neighbours for row in actual} == Counter(
        src for src, _ in edge_weights
    )
    ranks = {row.person: row.centrality for row in actual}
    assert ranks == pytest.approx(brute_force.pagerank(edge_weights), rel=1e-3)


def test_names_are_clustered_transitively_at_edit_distance_one(spark, tmp_path):
    chain = ["Marn, " + "I" * n for n in range(1, 40)]
    values = [*made_up.PEOPLE, *chain, chain[20], chain[30], "Ab, C", "Ba, C"]
    rows = [
        article(f"a{i}", keywords=[keyword("persons", v)]) for i, v in enumerate(values)
    ]
    mentions = Counter(value.upper() for value in values if value)
    edges = (
        pair
        for pair in combinations(mentions, 2)
        if brute_force.edit_distance(*pair) == 1
    )
    clusters = {
        name: cluster for cluster in brute_force.components(edges) for name in cluster
    }

    def build_expected_row(name: str) -> tuple:
        cluster = clusters.get(name, [name])
        return (
            name,
            mentions[name],
            min(cluster, key=lambda n: (-mentions[n], n)),
            len(cluster),
        )

    result_df = queries.person_name_clusters(
        spark, made_up.write_dataset(tmp_path, {"articles": rows})
    )
    assert sorted(result_df.collect()) == sorted(map(build_expected_row, mentions))


def test_predictions_cover_articles_with_known_and_missing_desks(spark, dataset):
    desk_names = {name for _, name in dataset["desks"]}
    expected = {
        row["article_id"]: row["news_desk"] if row["news_desk"] in desk_names else None
        for row in dataset["articles"]
        if row["news_desk"] in (*desk_names, *made_up.BLANKS)
    }
    actual = queries.predict_missing_desk(spark, dataset["folder"]).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected.items())
    assert all((row.split == "missing") == (row.known_desk is None) for row in actual)
    assert {row.predicted_desk for row in actual} <= {
        r[1] for r in actual if r.split == "train"
    }
    test_rows = [row for row in actual if row.split == "test"]
    assert len(test_rows) == sum(desk is not None for desk in expected.values()) // 5


def test_predicted_desks_are_accurate_on_held_out_articles(spark, training_data):
    test_rows = (
        queries.predict_missing_desk(spark, training_data)
        .filter("split = 'test'")
        .collect()
    )
    assert np.mean([row.predicted_desk == row.known_desk for row in test_rows]) >= 0.75


def test_rare_topic_predicts_desk_despite_many_frequent_words(spark, tmp_path):
    desks = made_up.LISTS["news_desks"]
    text = " ".join(f"w{i}" for i in range(12_000))
    rows = [
        article(
            f"{i}",
            text,
            news_desk=desks[i % 5][1],
            keywords=[keyword("subject", f"{i % 10}")],
        )
        for i in range(80)
    ]
    result_df = queries.predict_missing_desk(
        spark, made_up.write_dataset(tmp_path, {"articles": rows})
    )
    test_rows = result_df.filter("split = 'test'").collect()
    assert np.mean([row.predicted_desk == row.known_desk for row in test_rows]) >= 0.9


def test_falls_back_to_most_frequent_desk_with_too_few_features(spark, tmp_path):
    rows = [article("a", news_desk="Cars"), article("b", None)]
    result_df = queries.predict_missing_desk(
        spark, made_up.write_dataset(tmp_path, {"articles": rows})
    )
    assert collect_sorted_rows(result_df) == [
        ("a", "Cars", "train", "Cars"),
        ("b", None, "missing", "Cars"),
    ]


def test_t_value_is_null_for_single_sample_or_zero_variance(spark):
    def compute_t_values(*place_scores: tuple[str | None, str]) -> dict:
        places = [keyword("glocations", place) for place, _ in place_scores]
        rows = [article(str(i), keywords=[place]) for i, place in enumerate(places)]
        entries = [
            (i, str(i), None, score) for i, (_, score) in enumerate(place_scores)
        ]
        bias_df = states.sentiment_bias(
            made_up.table(spark, "articles", rows).repartition(3),
            made_up.table(spark, "headline_scores", entries),
            made_up.table(spark, "states", made_up.STATES),
        )
        return dict(bias_df.select("state_name", "t_value").collect())

    assert compute_t_values(*[("Orvessa", "0.1")] * 7, *[(None, "0.7")] * 11) == {
        "Orvessa": None
    }
    assert compute_t_values(("Orvessa", "0.1"), ("Orvessa", "0.2"), (None, "0.7")) == {
        "Orvessa": None
    }
    with_variance = compute_t_values(
        ("Orvessa", "0.1"), ("Orvessa", "0.1"), (None, "0.2"), (None, "0.4")
    )
    assert with_variance == {"Orvessa": pytest.approx(-2)}
