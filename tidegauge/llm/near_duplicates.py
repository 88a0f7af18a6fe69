"""Near-duplicate document clustering with ProbMinHash signatures, LSH banding and exact verification.

A bucket contains the documents whose signatures match in one band. A skewed bucket may hold much of the corpus, so its
pairs are never enumerated:

1. Deduplicate documents with identical shingles, keeping the smallest id.
2. Verify each bucket member against the bucket's pivot. This links a group of near duplicates in linear time.
3. Prune members of large buckets that have too much unique text to match any other member. This eliminates, in linear
   time, buckets of documents that only share a passage or a template.
4. Compare members still outside the pivot's component (``is_stray``) with the whole bucket, in tiles, first by
   signature and then exactly, so that no edge is missed regardless of bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import named, text
from tidegauge.llm.candidate_tiles import (
    CANDIDATES_SCHEMA,
    SHINGLE_FREQUENCY_SCHEMA,
    LINKS_SCHEMA,
    ROUNDING_TOLERANCE,
    SKETCHES_SCHEMA,
    Similarity,
)
from tidegauge.llm.components import connected_components
from tidegauge.llm.frames import KEY_BYTES, select_id_and_text, join_side, stored
from tidegauge.operators.joins import lookup
from tidegauge.operators.reshape import ensure_min_partitions
from tidegauge.workspace import materialize

# Target shingle count per side of a tile. A fixed overhead per document also bounds the number of documents.
BLOCK_SHINGLES = 1 << 18
DOCUMENT_SHINGLES = 256


def duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` (the smallest id in its connected component of similar
    texts) and ``is_duplicate``, which is true when the two ids differ.

    Texts without words only match identical texts, and null is treated as empty. Rows that share an id count as one
    document, using the text with the smallest hash. Rows with a null id are ignored. Empty input gives an empty result.
    """
    classes = _compute_classes(
        select_id_and_text(docs, id_column, text_column), similarity, block_shingles
    )
    return classes.select(
        "doc_id", "class_id", F.expr("doc_id != class_id AS is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of ``duplicate_classes``. Rows with null ids are kept."""
    classes = _compute_classes(
        select_id_and_text(docs, id_column, text_column), similarity, BLOCK_SHINGLES
    )
    duplicates = stored(classes.filter("doc_id != class_id OR n_rows > 1"))
    ids_to_drop = join_side(duplicates.select(F.col("doc_id").alias("gone")))
    unique_docs = docs.join(
        ids_to_drop, docs[id_column] == ids_to_drop["gone"], "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id").selectExpr(
        "doc_id AS repeated", "text_hash AS chosen"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    is_canonical = (named(id_column) == repeated_ids["repeated"]) & (
        F.xxhash64(text(text_column)) == repeated_ids["chosen"]
    )
    return unique_docs.union(
        docs.join(join_side(repeated_ids), is_canonical, "left_semi").dropDuplicates(
            [id_column]
        )
    )


def _compute_classes(
    texts: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    texts = texts.filter("doc_id IS NOT NULL").withColumn(
        "text_hash", F.xxhash64("text")
    )
    sketches = _compute_sketches(texts, similarity)
    unique_sketches = sketches.filter("doc_id = original")
    members = _bucket_members(unique_sketches, similarity, block_shingles)

    edges = _verify_candidates(_pivot_tiles(members), texts, similarity)
    components = connected_components(edges)
    unmatched_tiles = _stray_tiles(
        _prune_unmatchable_docs(members, texts, similarity),
        components,
        unique_sketches,
        block_shingles,
    )
    edges = _verify_candidates(
        _partition_by_tile(unmatched_tiles).mapInArrow(
            similarity.screen, CANDIDATES_SCHEMA
        ),
        texts,
        similarity,
    )
    components = connected_components(components.union(edges))

    clustered = lookup(
        sketches,
        join_side(components.withColumnRenamed("node", "original")),
        ["original"],
    )
    return clustered.select(
        "doc_id",
        F.coalesce("component", "original").alias("class_id"),
        "text_hash",
        "n_rows",
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize one sketch per id, and set ``original`` to the smallest id with identical shingles."""
    sketch = F.struct("text_hash", "n_shingles", "fingerprint", "signature")
    sketches = materialize(
        ensure_min_partitions(texts)
        .mapInArrow(similarity.sketch, SKETCHES_SCHEMA)
        .groupBy("doc_id")
        .agg(F.min(sketch).alias("sketch"), F.count("*").alias("n_rows"))
        .select("doc_id", "sketch.*", "n_rows")
    )
    canonical_ids = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    canonical_ids = join_side(
        stored(canonical_ids.filter("copies > 1").drop("copies")), 2 * KEY_BYTES
    )
    return lookup(sketches, canonical_ids, ["fingerprint"]).withColumn(
        "original", F.coalesce("original", "doc_id")
    )


def _bucket_members(
    sketches: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return the non-pivot members of every multi-document bucket, with the bucket's pivot and block count.

    The pivot is the member with the most collisions across all its bands. In a group of edited copies, this is the
    source text.
    """
    band_bytes = 2 * similarity.rows
    entries = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).select(
        F.expr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
        ),
        "band",
        "doc_id",
        (F.col("n_shingles") + DOCUMENT_SHINGLES).alias("load"),
    )
    bucket_sizes = stored(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = F.sum("size").over(Window.partitionBy("doc_id"))
    members = materialize(
        entries.join(join_side(bucket_sizes), "bucket")
        .withColumn("company", collisions)
        .drop("size")
    )
    buckets = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("pivot"),
        F.ceil(F.sum("load") / block_shingles).alias("blocks"),
    )
    return (
        members.join(join_side(stored(buckets)), "bucket")
        .filter("doc_id != pivot")
        .drop("company")
    )


def _pivot_tiles(members: DataFrame) -> DataFrame:
    """Pair each member with each of its pivots once, replicating the pivot to every block of its bucket."""
    tile = F.xxhash64("bucket", _assign_block("blocks"))
    return (
        members.groupBy("pivot", "doc_id")
        .agg(F.min(tile).alias("tile"))
        .groupBy("tile", "pivot")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("partners"))
        .select("tile", F.inline(F.expr(_PIVOT_AND_PARTNERS_SQL)))
        .withColumn("component", F.col("doc_id"))
    )


_PIVOT_AND_PARTNERS_SQL = """
    array_prepend(
        transform(partners, partner -> named_struct('doc_id', partner, 'partners', slice(partners, 1, 0))),
        named_struct('doc_id', pivot, 'partners', partners))"""


def _prune_unmatchable_docs(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Remove documents from multi-block buckets if they cannot reach the threshold with any member of those buckets.

    The similarity of two texts is bounded above by the fraction of either text's weight on shared shingles.
    """
    large_bucket_docs = stored(members.filter("blocks > 1").select("doc_id").distinct())
    if large_bucket_docs.isEmpty():
        return members
    unmatchable_docs = stored(
        _lookup_texts(large_bucket_docs, texts)
        .mapInArrow(similarity.holders, SHINGLE_FREQUENCY_SCHEMA)
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.max("doc_id").alias("doc_id"),
            F.max("share").alias("share"),
        )
        .filter("holders = 1")
        .groupBy(F.col("doc_id").alias("loner"))
        .agg(F.sum("share").alias("own"))
        .filter(1 - F.col("own") < similarity.threshold - ROUNDING_TOLERANCE)
    )
    return members.join(
        join_side(unmatchable_docs),
        F.expr("doc_id = loner AND blocks > 1"),
        "left_anti",
    )


def _stray_tiles(
    members: DataFrame, components: DataFrame, sketches: DataFrame, block_shingles: int
) -> DataFrame:
    """Per bucket, cross blocks of members outside the pivot's component (left) with blocks of all members (right)."""
    components = join_side(components)
    members = (
        members.join(components.toDF("doc_id", "component"), "doc_id", "left")
        .join(components.toDF("pivot", "pivot_component"), "pivot", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn(
            "is_stray", F.col("component") != F.coalesce("pivot_component", "pivot")
        )
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.expr(f"ceil(sum(load) / {block_shingles}) AS blocks"),
        F.expr(
            f"ceil(sum(load) FILTER (WHERE is_stray) / {block_shingles}) AS stray_blocks"
        ),
        F.expr("min(component) < max(component) AS is_unsettled"),
    )
    left_block = F.when(F.col("is_left"), _assign_block("stray_blocks")).otherwise(
        F.col("other_block")
    )
    right_block = F.when(F.col("is_left"), F.col("other_block")).otherwise(
        _assign_block("blocks")
    )
    return (
        members.drop("blocks")
        .join(join_side(stored(bucket_stats.filter("is_unsettled"))), "bucket")
        .join(sketches.select("doc_id", "signature"), "doc_id")
        .withColumn(
            "is_left", F.expr("explode(IF(is_stray, array(true, false), array(false)))")
        )
        .withColumn(
            "other_block",
            F.expr("explode(sequence(0, IF(is_left, blocks, stray_blocks) - 1))"),
        )
        .withColumn("tile", F.xxhash64("bucket", left_block, right_block))
        .select(
            "tile", "band", "doc_id", "component", "is_left", "is_stray", "signature"
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    candidates = materialize(candidates)
    return _partition_by_tile(
        candidates.join(_lookup_texts(candidates, texts), "doc_id")
    ).mapInArrow(similarity.verify, LINKS_SCHEMA)


def _lookup_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text for each id in a materialized table. If the ids can be broadcast, no other text is shuffled."""
    matched_texts = texts.join(join_side(ids.select("doc_id")), "doc_id", "left_semi")
    return matched_texts.groupBy("doc_id").agg(
        F.min_by("text", "text_hash").alias("text")
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_column))
