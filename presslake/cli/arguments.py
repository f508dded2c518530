"""The subcommands and their options. An option means the same in every command that has it."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import date

from presslake import __version__
from presslake.cli import commands
from presslake.operators.sampling import DEFAULT_SEED
from presslake.registry import all_queries
from presslake.search.collector import BEGIN_DATE
from presslake.search.facets import FACETS
from presslake.search.request import SORT_ORDERS
from presslake.sentiment.history import EPOCHS
from presslake.sentiment.training_set import ROWS_PER_CLASS

_OPTIONS = {
    "any-word": {
        "action": "store_true",
        "help": "one word of the query is enough to match",
    },
    "articles": {"help": "the archive: Parquet, or JSON Lines"},
    "begin-date": {"type": date.fromisoformat, "help": "the first publication date"},
    "data": {"help": "a folder with one <table>.parquet per input table"},
    "end-date": {"type": date.fromisoformat, "help": "the last publication date"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "facet-filter": {
        "action": "store_true",
        "help": "apply filter and dates to the facets too",
    },
    "facets": {
        "nargs": "+",
        "choices": FACETS,
        "help": "also count the terms of these fields",
    },
    "fields": {
        "nargs": "+",
        "default": ["article_id", "pub_date", "headline.main"],
        "help": "the columns to print",
    },
    "filter": {
        "help": 'a filter string, such as news_desk:("Arts", "Books") AND print_page:1'
    },
    "folders": {"help": "the folder that holds one folder of page files per state"},
    "headlines": {"help": "unlabelled headlines: Parquet, or CSV with a header"},
    "inbox": {"help": "where files arrive: Parquet, or for pages also state folders"},
    "lexicon": {"help": "the sentiment word list: Parquet, or tab-separated text"},
    "lists": {
        "help": "a folder with article_types, news_desks and section_names (.csv, .parquet)"
    },
    "model": {
        "help": "the output folder of train or retrain, or a table of token weights"
    },
    "namespace": {"help": "the catalog namespace to create the tables in"},
    "one-per-line": {
        "action": "store_true",
        "help": "no headline of the CSV has a line break, so a huge file can be split among tasks",
    },
    "out": {"help": "the output folder"},
    "page": {"type": int, "default": 0, "help": "the page of ten results, from 0"},
    "pages": {
        "help": "saved pages: Parquet, state folders, or the output folder of collect"
    },
    "passes": {
        "type": int,
        "default": EPOCHS,
        "help": "the passes over the training set",
    },
    "per-class": {
        "type": int,
        "default": ROWS_PER_CLASS,
        "help": "the most rows of each label",
    },
    "provider": {"default": "parquet", "help": "the table format, such as iceberg"},
    "query": {"help": "words to look for in headline, text and byline"},
    "register": {"help": "fact_id and article_id: Parquet, or CSV with a header"},
    "require-all": {
        "action": "store_true",
        "help": "fail if a fact would have no score",
    },
    "save": {
        "help": "write all rows as Parquet to this new folder instead of printing the first"
    },
    "scores": {
        "help": "Parquet, keyed JSON, JSON Lines, or the output folder of a scoring job"
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of samples and splits",
    },
    "since": {
        "type": date.fromisoformat,
        "default": BEGIN_DATE,
        "help": "the earliest date",
    },
    "skip-neutral": {
        "action": "store_true",
        "help": "do not sample headlines that score 0",
    },
    "sort": {
        "choices": SORT_ORDERS,
        "default": "newest",
        "help": "the order of the results",
    },
    "source": {"help": "the paper or agency whose articles are wanted"},
    "states": {"help": "state_name and continental: Parquet, or CSV with a header"},
    "texts": {
        "help": "article text files as keyed JSON, or the output folder of export-texts"
    },
    "training-set": {
        "help": "labelled headlines: Parquet, CSV, or the output folder of label"
    },
    "warehouse": {"help": "the warehouse folder"},
}


def build_parser() -> argparse.ArgumentParser:
    """A parser whose result has the ``command`` to call, and that command's keyword arguments."""
    parser = argparse.ArgumentParser(
        "presslake",
        description="Press-archive analytics on Spark.",
        epilog="An input whose path ends in .parquet is read as Parquet, any other as text.",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add(commands.collect, "articles states source out", "since")
    add(commands.check_pages, "folders", "save")
    add(commands.create, "warehouse lists")
    add(commands.adopt, "warehouse register")
    either = add(commands.load, "warehouse").add_mutually_exclusive_group(required=True)
    either.add_argument("--pages", **_OPTIONS["pages"])
    either.add_argument("--articles", **_OPTIONS["articles"])
    add(
        commands.label,
        "headlines lexicon out",
        "per-class seed skip-neutral one-per-line",
    )
    add(commands.train, "training-set out", "seed one-per-line")
    add(commands.train_by_passes, "training-set out", "passes seed one-per-line")
    either = add(commands.export_texts, "out").add_mutually_exclusive_group(
        required=True
    )
    either.add_argument("--warehouse", **_OPTIONS["warehouse"])
    either.add_argument("--articles", **_OPTIONS["articles"])
    add(commands.score_texts, "texts model out")
    add(commands.score, "warehouse model", "texts")
    add(commands.rescore, "articles model out", "scores")
    add(commands.merge, "warehouse", "scores require-all")
    add(commands.report, "warehouse states")
    add(commands.refresh, "pages model warehouse lists states")
    add(
        commands.retrain,
        "headlines lexicon articles out",
        "per-class seed one-per-line",
    )
    request = "query any-word filter begin-date end-date sort page"
    search_options = f"{request} fields facets facet-filter"
    add(commands.search, "articles", search_options)

    stream_pages = add(commands.stream_pages, "inbox out", "every")
    stream_pages.add_argument("job", choices=commands.PAGE_STREAMS)
    add(commands.stream_score, "inbox model out", "every")
    add(commands.stream_merge, "inbox warehouse", "every")
    add(commands.stream_months, "inbox model states out", "every")

    query = add(commands.query, "data", "save")
    queries = all_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )
    add(commands.sql, "warehouse", "save").add_argument("statement")
    add(commands.publish, "warehouse namespace", "provider")
    add(commands.compact, "warehouse").add_argument("tables", nargs="*")
    return parser
