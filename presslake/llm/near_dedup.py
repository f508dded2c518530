"""Near-duplicate document clustering using banded LSH over min-max hash signatures.

Bucket sizes are not capped, and no bucket is expanded into all of its pairs:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The members of each LSH bucket are compared with one representative, the centre. A bucket is
   resolved, regardless of its size, once its remaining members are in one connected component.
3. Members of unresolved buckets are re-bucketed by their rarest shingles (prefix filtering). This
   never loses a similar pair, but separates documents that only share boilerplate.
4. The new buckets are also compared with a centre. Members still outside a bucket's leading
   component are then compared with its members in bounded batches until all buckets are resolved.

To handle skew, buckets and components are only used in aggregations, top-k selections and joins of
staged tables. A hot key is therefore either reduced map-side or split across tasks by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from presslake.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_HASH,
    deduplicate_by_key,
    stored_result,
    unwrap_row,
    wrap_row,
)
from presslake.llm.minhash import MinMaxHasher, shingle_hashes, shingles
from presslake.operators.components import connected_components, relabel
from presslake.operators.ranking import top_k
from presslake.operators.sizing import repartition_small_input
from presslake.operators.staging import stage, stage_with_metrics

_CANDIDATES_PER_STEP = 512
_ROWS_PER_FILE = 250_000

_SIGNATURE_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of ``percent``% or more.

    A pair with similarity s shares no bucket with probability (1 - s^rows)^bands. With the defaults,
    this false negative rate is 3 in a million at 80%, and below 1 in 100 million at 85% or more.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need a word per shingle, and a percent above 0 and at most 100"
            )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate testing whether the set sizes and overlap meet the Jaccard threshold."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"


@stored_result
def duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and kept per document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. Every match between
    distinct shingle sets is verified on the full, unhashed sets.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped. Rows
    are deduplicated by id, keeping the text with the lowest hash. Other columns are not read, and
    empty input returns no rows.
    """
    texts = repartition_small_input(
        docs.selectExpr(DOC_ID, TEXT_HASH, f"binary({TEXT}) AS text")
    )
    signatures = stage(_compute_signatures(texts, likeness), "signatures")
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "min(size) AS size",
        "first(buckets) AS buckets",
    )
    distinct_sets = (
        signatures.where("size > 0").groupBy("digest").agg(*map(F.expr, agg_exprs))
    )
    unique_docs, metrics = stage_with_metrics(
        distinct_sets, "originals", rows="count(*)"
    )

    labels = unique_docs.selectExpr("digest", "doc_id", "doc_id AS component")
    for merges in _iter_component_merges(unique_docs, metrics["rows"], texts, likeness):
        labels = relabel(labels, "component", merges)
    labels = stage(labels, "labels")
    component_ids = _stage_compacted(
        labels.groupBy("component").agg(F.min("doc_id").alias("name")), metrics["rows"]
    )
    return (
        signatures.join(
            labels.join(component_ids, "component").select("digest", "name"),
            "digest",
            "left",
        )
        .selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(name, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each :func:`duplicate_groups` cluster."""
    duplicate_ids = duplicate_groups(docs, likeness).where("NOT kept").select("doc_id")
    # Break ties between rows with the same id and text, regardless of the other columns' types.
    tiebreaker = F.to_json(F.col("row").withField("text", F.lit("")))
    rows = deduplicate_by_key(
        wrap_row(docs, DOC_ID, TEXT_HASH), "doc_id", "text_hash", tiebreaker
    )
    return unwrap_row(rows.join(duplicate_ids, "doc_id", "anti"))


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and LSH bucket per band."""
    hasher = MinMaxHasher(likeness.bands, likeness.rows)

    @F.arrow_udf(from_arrow_type(_SIGNATURE_TYPE))
    def compute_signature(texts: pa.Array) -> pa.Array:
        hash_sets = (
            shingle_hashes(text.as_py(), likeness.shingle_words) for text in texts
        )
        signatures = [
            (len(hashes), xxhash.xxh3_128_digest(hashes), hasher.buckets(hashes))
            for hashes in hash_sets
        ]
        return pa.array(signatures, _SIGNATURE_TYPE)

    rows = texts.select(
        "doc_id", "text_hash", compute_signature("text").alias("signed")
    )
    return deduplicate_by_key(rows, "doc_id", "text_hash").select("doc_id", "signed.*")


def _iter_component_merges(
    unique_docs: DataFrame, num_docs: int, texts: DataFrame, likeness: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the new labels of the components merged in each iteration.

    Each bucket member has a ``size``, a ``component`` and ``shared``, an upper bound on its shingle
    overlap with any match that must be found in this bucket.
    """
    band_members = unique_docs.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        "size",
        "size AS shared",
        "doc_id AS component",
    )
    members, num_rows = _filter_unresolved_members(
        band_members, num_docs * likeness.bands, likeness
    )
    if not num_rows:
        return
    candidate_texts = deduplicate_by_key(texts, "doc_id", "text_hash").join(
        members, "doc_id", "semi"
    )
    texts = stage(candidate_texts.select("doc_id", "text"), "candidates")
    step = 0
    while num_rows:
        # Prefer the member with the fewest unshared shingles, as it matches the most other members.
        ranked = members.selectExpr(
            "*", "struct(size - shared AS own, size, doc_id) AS rank"
        )
        centres_per_bucket = 1
        if step >= 2:
            ranked = _rank_first_component_last(ranked, num_rows)
            centres_per_bucket = _CANDIDATES_PER_STEP
        centres = _stage_compacted(
            top_k(ranked, centres_per_bucket, ["rank"], ["bucket"]), num_rows
        )
        merges = connected_components(
            _links(
                _generate_candidate_pairs(ranked, centres, likeness), texts, likeness
            )
        )
        yield merges
        remaining = relabel(
            members.join(centres, ["bucket", "doc_id"], "anti"), "component", merges
        )
        members, num_rows = _filter_unresolved_members(
            _stage_compacted(remaining, num_rows), num_rows, likeness
        )
        if num_rows and step == 0:
            members, num_rows = _filter_unresolved_members(
                *_bucket_by_rare_shingles(members, texts, likeness), likeness
            )
        step += 1


def _stage_compacted(df: DataFrame, max_rows: int) -> DataFrame:
    """Stage a narrow table in a few files, since the shuffle partition count is sized for text data."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(
        df.repartition(min(shuffle_partitions, 1 + max_rows // _ROWS_PER_FILE)),
        "narrow",
    )


def _filter_unresolved_members(
    members: DataFrame, rows: int, likeness: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the members that could still connect two components in their bucket, and their count."""
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS mixed"),
        F.min("size").alias("smallest"),
    )
    unresolved_buckets = _stage_compacted(
        bucket_stats.where("mixed").drop("mixed"), rows // 2
    )
    candidates = members.join(unresolved_buckets, "bucket").where(
        likeness.reached("shared", "size", "smallest")
    )
    staged = _stage_compacted(candidates.drop("smallest"), rows)
    return staged, staged.count()


def _rank_first_component_last(ranked: DataFrame, rows: int) -> DataFrame:
    """Rank the component of each bucket's top member last, as its members are already connected."""
    leaders = ranked.groupBy("bucket").agg(F.expr("min_by(component, rank) AS leader"))
    with_leader = ranked.join(_stage_compacted(leaders, rows), "bucket")
    rank = F.expr("struct(component = leader AS inside, rank)")
    return _stage_compacted(with_leader.withColumn("rank", rank), rows)


def _generate_candidate_pairs(
    members: DataFrame, centres: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each member with the centres of its buckets that are still in a different component."""
    joined = members.alias("m").join(centres.alias("c"), "bucket")
    can_match = likeness.reached("least(m.shared, c.shared)", "m.size", "c.size")
    return (
        joined.where(f"c.rank < m.rank AND c.component != m.component AND {can_match}")
        .selectExpr(
            "m.doc_id", "c.doc_id AS centre", "m.component AS a", "c.component AS b"
        )
        .distinct()
    )


def _links(pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return component edges ``(a, b)`` for pairs whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("BOOLEAN")
    def is_similar(texts: pa.Array, centre_texts: pa.Array) -> pa.Array:
        results = []
        cached_text = None
        centre_shingles = set()
        for text, centre_text in zip(texts, centre_texts):
            if centre_text != cached_text:
                cached_text = centre_text
                centre_shingles = shingles(centre_text.as_py(), likeness.shingle_words)
            member_shingles = shingles(text.as_py(), likeness.shingle_words)
            overlap = len(member_shingles & centre_shingles)
            results.append(
                100 * overlap
                >= likeness.percent
                * (len(member_shingles) + len(centre_shingles) - overlap)
            )
        return pa.array(results, pa.bool_())

    # Join on the centre last so Spark sees the true size of a skewed partition and splits it.
    pairs_with_text = pairs.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return pairs_with_text.where(is_similar("text", "centre_text")).select("a", "b")


def _bucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Re-bucket documents by each of their rarest shingles (prefix filtering; Xiao et al., 2008).

    Two similar documents both appear in the bucket of their rarest shared shingle. The rest of their
    overlap follows it in frequency order, so a shingle with too few after it can be skipped, as can
    one that occurs in only one component. Also returns an upper bound on the row count.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = (
            shingle_hashes(text.as_py(), likeness.shingle_words) for text in texts
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
        )

    documents = (
        members.select("doc_id", "size", "component").distinct().join(texts, "doc_id")
    )
    hashed = documents.withColumn("shingles", hash_shingles("text")).drop("text")
    shingle_sets, metrics = stage_with_metrics(hashed, "shingles", rows="sum(size)")
    postings = shingle_sets.selectExpr(
        "explode(shingles) AS bucket", "doc_id", "size", "component"
    )
    doc_freqs = postings.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS mixed"),
        F.count("*").alias("holders"),
    )
    shared_postings = postings.join(
        _stage_compacted(doc_freqs.where("mixed").drop("mixed"), metrics["rows"]),
        "bucket",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bucket")
    ranked = shared_postings.withColumn(
        "shared", F.row_number().over(frequency_window).cast("bigint")
    )
    prefix_postings = ranked.where(f"100 * shared >= {likeness.percent} * size").drop(
        "holders"
    )
    return _stage_compacted(prefix_postings, metrics["rows"]), metrics["rows"]
