"""Run one training-data job over a dataset folder: a query, or an export for a trainer."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from presslake.llm import exports, queries
from presslake.llm.token_files import END_ID
from presslake.session import session_builder

JOBS = (
    queries.identified_languages,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.source_mixture,
    queries.token_counts,
    queries.stored_token_ids,
    queries.packed_sequences,
    queries.hilbert_shards,
    queries.exact_top_matches,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that is named. Output that exists raises an error and stays as it is."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    job(session_builder(f"presslake {job.__name__}").getOrCreate(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m presslake.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable[..., None]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("--data", required=True, help="the dataset folder")
        command.add_argument("--out", required=True, help="a new folder for the result")
        command.set_defaults(job=job)
        return command

    for query in JOBS:
        add(_make_parquet_job(query))
    tokens = add(exports.export_tokens)
    sequences = add(exports.export_sequences)
    for command in (tokens, sequences):
        command.add_argument("--tokenizer", help="a .json or .model file")
        command.add_argument(
            "--end-id", type=int, default=END_ID, help="follows each document"
        )
    sequences.add_argument(
        "--pad-id", type=int, default=0, help="fills up each sequence"
    )
    shards = add(exports.export_shards)
    shards.add_argument(
        "--by", nargs="+", required=True, help="the columns of the curve"
    )
    shards.add_argument(
        "--shards", type=int, default=queries.SHARDS, help="how many to cut"
    )
    return parser


def _make_parquet_job(
    query: Callable[[SparkSession, str], DataFrame],
) -> Callable[..., None]:
    @wraps(query)
    def write(spark: SparkSession, data: str, out: str) -> None:
        query(spark, data).write.parquet(out)

    return write


if __name__ == "__main__":
    main()
