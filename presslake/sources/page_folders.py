"""Pages stored as small JSON files, ``<STATE>/<STATE>_page_<page_no>[_<response_id>].json``.

Spark's writers generate their own file names and its scans skip zero-byte files. To work around
both, tasks use Arrow's file systems, which support mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.filesystem import Folder
from presslake.operators.sizing import (
    get_parallelism,
    create_local_df,
    coalesce_small_files,
)
from presslake.operators.staging import stage
from presslake.sources.dataset import FILES_PER_BATCH, file_stream
from presslake.sources.pages import HIT_ORDER, explode_hits, parse_pages

_PAGE_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FILE_NAME = r"_page_(-?[0-9]+)(?:_(-?[0-9]+))?\.json$"

# Placeholder for an empty state name, since a folder name cannot be empty.
_EMPTY_NAME_FOLDER = "%00"


class PageTree(NamedTuple):
    """The parsed hits and failed files from a directory tree of pages."""

    hits: DataFrame
    files_without_docs: DataFrame


def write_page_folders(pages_df: DataFrame, root: str) -> None:
    """Write each ``body`` verbatim to its own file. ``response_id`` is optional.

    File names are derived from the row values, so task retries are idempotent. Characters that
    some file systems reject, normalize or treat as marking hidden files are percent-encoded.
    """
    root_folder = Folder(pages_df.sparkSession, root)
    root_folder.create()
    file_system, base_path = _resolve_arrow_path(root_folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].unique().to_pylist():
                file_system.create_dir(f"{base_path}/{folder}")
            for row in batch.to_pylist():
                with file_system.open_output_stream(
                    f"{base_path}/{row['folder']}/{row['file']}"
                ) as out:
                    out.write(row["body"])
            yield pa.record_batch({"files": [batch.num_rows]})

    encode_expr = "replace(url_encode(state_name), '+', ' ')"
    for character in "*._":
        encode_expr = f"replace({encode_expr}, '{character}', '%{ord(character):02X}')"
    suffix_cols = ", ".join(
        name for name in ("page_no", "response_id") if name in pages_df.columns
    )
    files_df = pages_df.filter("body IS NOT NULL").selectExpr(
        f"IF(state_name = '', '{_EMPTY_NAME_FOLDER}', {encode_expr}) AS folder",
        f"concat_ws('_', folder, 'page', {suffix_cols}) || '.json' AS file",
        "binary(body) AS body",
    )
    files_df.mapInArrow(write_files, "files BIGINT").write.format("noop").mode(
        "append"
    ).save()


def read_page_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read one page per non-empty ``file``, using its modification time as ``fetched_at``.

    If a file name has no response id, one is derived from its state and page number. This keeps
    each state's pages in order and makes the ordering deterministic across runs and machines.
    """
    Folder(spark, root).require_all_visible()
    return _files_to_pages(
        coalesce_small_files(spark.read.load(str(root), "binaryFile", **_PAGE_FILES))
    )


def stream_page_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stream pages like :func:`read_page_folders`. Files are read once, so add them atomically."""
    Folder(spark, root).require_all_visible()
    reader = file_stream(spark, _FILE_SCHEMA, FILES_PER_BATCH)
    return _files_to_pages(reader.load(str(root), "binaryFile", **_PAGE_FILES))


def read_page_tree(spark: SparkSession, root: str) -> PageTree:
    """Read the page files in one pass and return their hits and the files to refetch.

    ``hits`` contains every hit, including those without an id, with its page, ``headline`` and a
    ``first_seen`` flag for each article's first occurrence. ``files_without_docs`` contains the
    ``file`` and ``status`` of unreadable files and error responses.
    """
    page_cols = ("state_name", "page_no")
    parsed_df = parse_pages(read_page_folders(spark, root), ["headline"])
    staged_df = stage(
        explode_hits(parsed_df, ["headline"], *page_cols, "file", "status"), "hits"
    )
    # Join first hits back on the unique (response_id, position) key to avoid skew: a single
    # article_id may appear on a third of all pages.
    first_hits_df = (
        staged_df.filter("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(F.min(F.struct(*HIT_ORDER)).alias("first"))
        .selectExpr("first.*", "true AS first_seen")
    )
    hits_df = (
        staged_df.filter("position IS NOT NULL")
        .selectExpr(*HIT_ORDER, *page_cols, "article_id", "headline.main AS headline")
        .join(first_hits_df, list(HIT_ORDER), "left")
        .fillna(False, "first_seen")
    )
    failed_files_df = staged_df.filter("status IN ('unreadable', 'error')").select(
        "file", "status"
    )
    empty_files_df = _list_empty_files(spark, root).selectExpr(
        "file", "'unreadable' AS status"
    )
    return PageTree(hits_df, failed_files_df.union(empty_files_df))


def _files_to_pages(files_df: DataFrame) -> DataFrame:
    parsed_paths_df = files_df.selectExpr(
        "substring_index(path, '/', -2) AS file",
        "substring_index(file, '/', 1) AS folder",
        f"try_cast(regexp_extract(file, r'{_FILE_NAME}', 1) AS INT) AS page_no",
        f"try_cast(regexp_extract(file, r'{_FILE_NAME}', 2) AS BIGINT) AS given_id",
        "modificationTime",
        "content",
    )
    decode_expr = "coalesce(try_url_decode(replace(folder, '+', '%2B')), folder)"
    stable_id_expr = "((xxhash64(folder) >>> 21) << 20) + page_no"
    return parsed_paths_df.selectExpr(
        f"coalesce(given_id, {stable_id_expr}, xxhash64(file)) AS response_id",
        f"IF(folder = '{_EMPTY_NAME_FOLDER}', '', {decode_expr}) AS state_name",
        "page_no",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS fetched_at",
        "string(content) AS body",
        "file",
    )


def _list_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """List zero-byte page files, distributing the state folders across tasks."""
    root_folder = Folder(spark, root)
    file_system, base_path = _resolve_arrow_path(root_folder)

    def find_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            if not file_system.get_file_info(f"{base_path}/{folder}").is_file:
                file_infos = file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}")
                )
                paths = [
                    f"{folder}/{info.base_name}"
                    for info in file_infos
                    if info.size == 0
                ]
                yield pa.record_batch({"file": pa.array(paths, pa.string())})

    folders_df = create_local_df(
        spark, [(name,) for name in root_folder.names()], "folder STRING"
    )
    files_df = folders_df.repartition(get_parallelism(spark)).mapInArrow(
        find_empty_files, "file STRING"
    )
    return files_df.filter("endswith(file, '.json')")


def _resolve_arrow_path(folder: Folder) -> tuple[fs.FileSystem, str]:
    path = folder.physical_path()
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
