"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Duplicates are identified from hashes alone, producing one small bitmap per document. The texts are
read again only when the bitmaps are applied. Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslake.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_HASH,
    stored_result,
    unwrap_row,
    wrap_row,
)
from presslake.operators.sizing import repartition_small_input
from presslake.operators.skew import MAX_HOT_KEYS
from presslake.operators.staging import stage_with_metrics

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_LINES = rf"split({TEXT}, '\n', -1)"
_WHITESPACE = " \t\n\v\f\r"
_HOT_LINE_THRESHOLD = 500
_SAMPLES_PER_HOT_LINE = 50


@stored_result
def keep_bitmaps(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    keep_in_largest_id: bool = True,
) -> DataFrame:
    """Compute the lines to keep per document: doc_id, text_hash, n_lines, n_dropped and keep.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_length`` code points and appears in at least ``min_documents`` documents,
    only the document with the largest (or smallest) id keeps it, including any repeats.

    ``keep`` is the run-length encoded bitmap: the zero-based ``start`` and the ``length`` of each
    run of kept lines. An unchanged document has a single run, regardless of its length.

    A null or empty text counts as one empty line. Rows with a null id keep all their lines and are
    excluded from document counts. Rows that share an id count as one document, with one bitmap per
    distinct text. Other columns are not read, and empty input produces no bitmaps.
    """
    lines, metrics = stage_with_metrics(
        _hash_lines(docs, min_length), "lines", keyed="count(hash)"
    )
    candidates = lines.filter("hash IS NOT NULL").drop("n_lines")
    with_stats = _with_first_doc_and_count(
        candidates, metrics["keyed"], keep_in_largest_id
    )
    duplicates = with_stats.filter(
        f"holders >= {int(min_documents)} AND doc_id != first_holder"
    )
    documents = lines.filter("position = 0").select("doc_id", "text_hash", "n_lines")
    dropped_positions = (
        documents.unionByName(
            duplicates.select("doc_id", "text_hash", "position"), True
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.expr("sort_array(collect_set(position)) AS gaps"),
        )
    )
    runs_sql = """zip_with(array_prepend(gaps, -1), array_append(gaps, n_lines),
        (before, after) -> struct(before + 1 AS start, after - before - 1 AS length))"""
    return dropped_positions.selectExpr(
        "doc_id",
        "text_hash",
        "bigint(n_lines) AS n_lines",
        "bigint(size(gaps)) AS n_dropped",
        f"filter({runs_sql}, run -> run.length > 0) AS keep",
    )


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    also: Sequence[str] = (),
    drop_emptied: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the dropped lines from ``text`` and add the bitmap columns listed in ``also``.

    A text is left unchanged if it is null, has no dropped lines, or was modified after its bitmap
    was computed. ``drop_emptied`` filters out rows that line removal leaves blank.
    ``length_column`` names a column of ``docs`` to update with each shortened text's character count.
    """
    wrapped = wrap_row(docs, "struct(bigint(doc_id)) AS id", TEXT_HASH)
    # A shuffle hash join avoids sorting the texts. The struct makes the join key null-safe.
    keyed_bitmaps = bitmaps.selectExpr(
        "struct(doc_id) AS id", "* EXCEPT (doc_id)"
    ).hint("shuffle_hash")
    runs_sql = "transform(keep, run -> slice(lines, run.start + 1, run.length))"
    cleaned_text_sql = rf"array_join(flatten({runs_sql}), '\n')"
    cleaned = (
        wrapped.join(keyed_bitmaps, ["id", "text_hash"], "left")
        .withColumn("text", F.expr("string(row.text)"))
        .withColumn("lines", F.expr(f"IF(n_dropped > 0, {_LINES}, NULL)"))
        .withColumn("text", F.expr(f"IF(lines IS NULL, text, {cleaned_text_sql})"))
    )
    if drop_emptied:
        cleaned = cleaned.filter(
            F.isnull("lines") | (F.btrim("text", F.lit(_WHITESPACE)) != "")
        )
    if length_column:
        new_length = F.length("text").cast(docs.schema[length_column].dataType)
        length = F.when(F.isnull("lines"), F.col("row")[length_column]).otherwise(
            new_length
        )
        cleaned = cleaned.withColumn(
            "row", F.col("row").withField(f"`{length_column}`", length)
        )
    return unwrap_row(cleaned, "text", *also)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the candidate lines with a 128-bit hash of their key, plus each text's first line."""
    split_docs = repartition_small_input(docs).selectExpr(
        DOC_ID, TEXT_HASH, f"{_LINES} AS lines"
    )
    lines = split_docs.selectExpr(
        "* EXCEPT (lines)",
        "size(lines) AS n_lines",
        "posexplode_outer(lines) AS (position, line)",
    ).withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
    is_candidate_sql = f"doc_id IS NOT NULL AND length(line) >= {int(min_length)}"
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    key_sql = f"""IF(length(line) = octet_length(line), lower(line),
        translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""
    return lines.filter(f"position = 0 OR {is_candidate_sql}").selectExpr(
        "* EXCEPT (line)",
        f"IF({is_candidate_sql}, unhex(md5({key_sql})), NULL) AS hash",
    )


def _with_first_doc_and_count(
    lines: DataFrame, total_lines: int, descending: bool
) -> DataFrame:
    """Annotate each line with the first document containing its key and the key's document count.

    Lines are range-partitioned by hash and sorted by document and position, so each window starts
    with the first document. To avoid skew, hot keys are salted with the document id so they can
    span multiple partitions, and both values come from a small broadcast lookup table instead.
    """
    hot_groups = lines.join(
        F.broadcast(_find_hot_hashes(lines, total_lines)), "hash"
    ).groupBy("hash")
    hot_stats = hot_groups.agg(
        (F.max if descending else F.min)("doc_id").alias("hot_first"),
        F.count_distinct("doc_id").alias("hot_holders"),
    )
    salted = lines.join(F.broadcast(hot_stats), "hash", "left").selectExpr(
        "*", "IF(hot_first IS NULL, 0, doc_id) AS cut"
    )
    key_window = Window.partitionBy("hash", "cut")
    ordered_window = key_window.orderBy(
        F.desc("doc_id") if descending else "doc_id", "position"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new_doc = ~F.lag("doc_id").over(ordered_window).eqNullSafe(F.col("doc_id"))
    return (
        salted.repartitionByRange("hash", "cut")
        .withColumn(
            "first_holder",
            F.coalesce("hot_first", F.first("doc_id").over(running_window)),
        )
        .withColumn("new_holder", is_new_doc)
        .withColumn(
            "holders",
            F.coalesce("hot_holders", F.count_if("new_holder").over(key_window)),
        )
    )


def _find_hot_hashes(lines: DataFrame, total_lines: int) -> DataFrame:
    """Sample the lines to find hashes that are too frequent for a single partition.

    Like the range bounds, this selection affects only partitioning, not the result.
    """
    hot_threshold = max(_HOT_LINE_THRESHOLD, total_lines // MAX_HOT_KEYS)
    counts = (
        lines.sample(_SAMPLES_PER_HOT_LINE / hot_threshold, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_hashes = counts.filter(f"count >= {_SAMPLES_PER_HOT_LINE}")
    return (
        hot_hashes.orderBy(F.desc("count"), "hash").limit(MAX_HOT_KEYS).select("hash")
    )
