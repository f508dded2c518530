"""Test the CLI commands for each pipeline step, from the archive to the report."""

from __future__ import annotations

import inspect
import json
import re
import shlex

import pytest

from presslake.cli import commands, main
from presslake.cli.arguments import build_parser
from presslake.sinks.store import TableStore

COMMANDS = [
    function
    for name, function in inspect.getmembers(commands, inspect.isfunction)
    if function.__module__ == commands.__name__ and not name.startswith("_")
]


@pytest.fixture
def run(spark, awkward_data, tmp_path, capsys):
    """Run a command and return stdout + stderr. ``@x`` is an input table, ``~x`` an output path."""

    def run_command(command: str, expected_status: int = 0) -> str:
        command = re.sub(r"@(\w+)", rf"{awkward_data}/\1.parquet", command).replace(
            "~", f"{tmp_path}/"
        )
        assert (
            main(shlex.split(command.replace("DATA", awkward_data))) == expected_status
        )
        return "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_command_signature_matches_parser_options(command):
    (subcommands,) = (
        action.choices for action in build_parser()._actions if action.choices
    )
    actions = subcommands[command.__name__.replace("_", "-")]._actions
    inspect.signature(command).bind(
        None, **{a.dest: None for a in actions if a.dest != "help"}
    )


def test_end_to_end_pipeline(spark, run, tmp_path):
    run(
        "collect --articles @articles --states @states --source 'The Velmar Courier' --out ~pages"
    )
    run("create --warehouse ~tables --lists DATA")
    assert "25 articles loaded, 1 in quarantine" in run(
        "load --warehouse ~tables --pages ~pages"
    )
    assert "too_many_" in run("sql --warehouse ~tables 'SELECT reason FROM quarantine'")
    run(
        "label --headlines @raw_headlines --lexicon @lexicon --out ~labels --per-class 20"
    )
    assert "validation" in run("train --training-set ~labels --out ~model")
    run("score --warehouse ~tables --model ~model")
    assert "0 facts without a score" in run("merge --warehouse ~tables --require-all")
    stepwise_report = run("report --warehouse ~tables --states @states")
    assert "Péravel" in stepwise_report

    refresh_command = (
        "refresh --pages ~pages --model ~model --lists DATA --states @states"
    )
    assert run(f"{refresh_command} --warehouse ~second") == stepwise_report

    run(
        "sql --warehouse ~tables 'SELECT * FROM facts JOIN article_ids USING (fact_id)' --save ~x"
    )
    facts_df = TableStore(spark, str(tmp_path / "tables")).read("facts")
    assert spark.read.parquet(str(tmp_path / "x")).count() == facts_df.count() > 0
    assert "/facts/write=" in run("compact --warehouse ~tables facts")


def test_migrates_legacy_warehouse(spark, run, tmp_path):
    run("create --warehouse ~tables --lists DATA")
    run("adopt --warehouse ~tables --register @article_ids")
    assert "130 articles loaded" in run("load --warehouse ~tables --articles @articles")
    run("stream-merge --inbox @headline_scores --warehouse ~tables")
    (tmp_path / "texts.json").write_text(
        json.dumps({"a001": {"headline": "harbor " * 10}})
    )
    run("score --warehouse ~tables --model @model_weights --texts ~texts.json")
    run("merge --warehouse ~tables")
    run("publish --warehouse ~tables --namespace published")
    facts_df = spark.table("published.facts").join(
        spark.table("published.article_ids"), "fact_id"
    )
    scores = dict(facts_df.select("article_id", "headline_sentiment_score").collect())
    assert scores["a001"] == pytest.approx(0.67918) and 0.25 in scores.values()


def test_commands_read_text_files(run, tmp_path):
    # The truncated page is synthetic test data.
    (tmp_path / "pages" / "ORVESSA").mkdir(parents=True)
    (tmp_path / "pages" / "ORVESSA" / "ORVESSA_page_3.json").write_text(
        '{"response": {"do'
    )
    assert "ORVESSA_page_3.json|unreadable" in run("check-pages --folders ~pages")

    (tmp_path / "headlines.csv").write_text(
        "headline_text\nferry wins\nbad vote\nplain\n"
    )
    (tmp_path / "lexicon.tsv").write_text("wins\t2\nbad\t-3\n")
    run(
        "label --headlines ~headlines.csv --one-per-line --lexicon ~lexicon.tsv --out ~labels"
    )
    counts_query = "'SELECT sum(headlines) = 3 AND sum(sampled) = 2 FROM label_counts'"
    assert "true" in run(f"sql --warehouse ~labels {counts_query}")


def test_article_streams(spark, run, tmp_path, awkward_tables):
    inputs = "--inbox @articles --model @model_weights"
    run(f"stream-score {inputs} --out ~scores")
    assert spark.read.parquet(str(tmp_path / "scores")).count() == len(
        awkward_tables["articles"]
    )
    run(f"stream-months {inputs} --states @states --out ~months")
    assert "2012-01-01" in run(
        "sql --warehouse ~months 'SELECT * FROM state_month_sentiment'"
    )


def test_merges_scores_from_exported_files(run):
    inputs = "--headlines @raw_headlines --lexicon @lexicon --articles @articles"
    assert "/score_files/write=" in run(
        f"retrain {inputs} --out ~model --per-class 20 --seed 3"
    )
    run("create --warehouse ~tables --lists DATA")
    run("load --warehouse ~tables --articles @articles")
    merge_output = run("merge --warehouse ~tables --scores ~model")
    assert merge_output.startswith("0 entries set aside, 0 facts without a score")
    checksum_command = (
        "sql --warehouse ~tables 'SELECT bit_xor(xxhash64(*)) FROM facts'"
    )
    retrained_checksum = run(checksum_command)

    run("export-texts --warehouse ~tables --out ~texts")
    for model, should_match in (("@model_weights", False), ("~model", True)):
        run(f"score-texts --texts ~texts --model {model} --out ~scores")
        run("merge --warehouse ~tables --scores ~scores --require-all")
        assert (run(checksum_command) == retrained_checksum) == should_match


def test_train_by_passes_reports_validation_loss(run):
    command = (
        "train-by-passes --training-set @labelled_headlines --out ~model --passes 2"
    )
    assert "validation_loss" in run(command)


def test_rescore_skips_already_scored_articles(run):
    command = "rescore --articles @articles --model @model_weights --scores @headline_scores --out ~s"
    assert [run(command).startswith("0 articles") for _ in range(2)] == [False, True]


def test_query_search_and_stream_commands(run):
    assert "unreadable" in run("query clean_print_pages --data DATA")
    assert "term_count" in run(
        "search --articles @articles --query harbor --facets source"
    )
    assert "260 hits, offset 30" in run("search --articles @articles --page 3")
    assert "colour" in run(
        "search --articles @articles --filter colour:red", expected_status=1
    )
    run("stream-pages runs --inbox @search_pages --out ~runs")
    assert "WHOLE" in run(
        "sql --warehouse ~runs 'SELECT * FROM collection_runs WHERE complete'"
    )
