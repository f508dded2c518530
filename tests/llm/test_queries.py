"""Tests for the built-in queries against their reference SQL and on empty tables."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from presslake.llm import queries, specs
from presslake.llm.__main__ import JOBS, main
from tests.checks import assert_same_rows, collect_sorted_rows

WITH_SQL = {
    queries.deduplicated_lines: specs.DEDUPLICATED_LINES,
    queries.exact_top_matches: specs.EXACT_TOP_MATCHES,
    queries.nearest_embeddings: specs.NEAREST_EMBEDDINGS,
    queries.near_duplicates: specs.NEAR_DUPLICATES,
}
WITHOUT_SQL = (
    queries.source_mixture,
    queries.identified_languages,
    queries.stored_token_ids,
    queries.token_counts,
    queries.packed_sequences,
    queries.hilbert_shards,
)


@pytest.mark.parametrize("dataset", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(request, spark, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(WITH_SQL[query])
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(actual_df), expected.fetchall())


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("query", [*WITH_SQL, *WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.usefixtures("tokenizer_dir")
def test_readme_example_runs(spark, small_data, tmp_path, capsys):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    example = example.replace('"tables/', f'"{small_data}/').replace(
        '"out/', f'"{tmp_path}/'
    )
    exec(example, {"spark": spark})
    assert "sequence_tokens" in capsys.readouterr().out


def test_cli_exposes_all_queries_and_does_not_overwrite_output(
    spark, odd_corpus, tmp_path
):
    assert set(JOBS) == {*WITH_SQL, *WITHOUT_SQL}
    output_path = str(tmp_path / "matches")
    main(["exact_top_matches", "--data", odd_corpus, "--out", output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["nearest_embeddings", "--data", odd_corpus, "--out", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        queries.exact_top_matches(spark, odd_corpus)
    )
