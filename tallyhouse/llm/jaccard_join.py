"""Self-join documents on the Jaccard similarity of their word shingles, using MinHash LSH.

1. Exact duplicates are collapsed into one text, so a group of them costs the same as a single document.
2. Texts are shuffled on their band hashes. Each bucket with several texts is keyed by its minimum node id, its leader.
3. Buckets with the same leader form a neighbourhood, so a text is shuffled once for all bands in which it has the
   same candidates. A large neighbourhood is split into blocks, and each pair of blocks (a tile) is a separate group.
4. Each candidate pair is verified on its full shingle sets, in the tile of its first matching band.

Duplicate clusters and link counts are aggregated within tiles, so a large group of near-duplicates is never
materialized as a list of pairs. Counting its links requires all of its tiles. Deduplication needs only the clusters,
and skips tiles that cannot change them.

Texts are lower-cased and split on whitespace. Null texts are treated as empty, and all texts without words match.
Every row counts as a document, even if its id is null or duplicated. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
)

from tallyhouse.llm import arrays, minhash
from tallyhouse.llm.frames import stored, text_or_empty, pack_row_struct
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import broadcast_if_small, lookup_join

_HASH_BLOCK_SQL = "pmod(xxhash64(node, leader), blocks)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and sizing options for the similarity join.

    A pair exactly at `threshold` is found with probability `recall`; more similar pairs are more likely to be found.
    A block holds about `block_texts` texts or `block_shingles` shingles; neither setting affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_shingles: int = 500_000

    @property
    def banding(self) -> minhash.Banding:
        return minhash.choose_banding(self.threshold, self.recall, self.max_hashes)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `n_links` and `copy_of`.

    `class_id` is the minimum id in the document's connected component. `n_links` counts the other documents that
    meet the similarity threshold, including exact duplicates. `copy_of` is the minimum id with identical text.
    """
    signatures, texts = _compute_signatures(docs, config)
    neighbourhoods = _Neighbourhoods(docs, texts, config)
    clusters = _build_duplicate_classes(
        texts, neighbourhoods.stars(neighbourhoods.all_tiles())
    )
    return lookup_join(
        signatures.select("key.*"), clusters, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(survivor.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(key.doc_id, doc_id) AS copy_of",
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts as `left_id`, `right_id` and `jaccard`, using each text's minimum id."""

    def find_tile_pairs(key, tile):
        left, right, jaccard = _verify_candidate_pairs(key, tile, config)
        return pa.table(
            {
                "a": tile["doc_id"].take(left),
                "b": tile["doc_id"].take(right),
                "jaccard": jaccard,
            }
        )

    _, texts = _compute_signatures(docs, config)
    tiles = _Neighbourhoods(docs, texts, config).all_tiles()
    pairs = tiles.applyInArrow(find_tile_pairs, "a long, b long, jaccard double")
    ids = array_sort(array("a", "b"))
    return pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one document per cluster, choosing the minimum id (nulls last) and preserving all columns."""
    signatures, texts = _compute_signatures(docs, config)
    clusters = _build_duplicate_classes(
        texts, _Neighbourhoods(docs, texts, config).connecting_stars()
    ).select("digest", "survivor")
    members = lookup_join(signatures.select("key", "key.digest"), clusters, ["digest"])
    key_counts = members.groupBy("key", expr("key = survivor AS survives")).count()
    duplicates = stored(
        key_counts.filter("NOT survives OR count > 1"), "surplus-documents"
    )

    rows = docs.select(_document_key(), pack_row_struct())
    deduped = rows.join(broadcast_if_small(duplicates.select("key")), "key", "anti")
    tied_keys = duplicates.filter("survives").select("key")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "semi")
        deduped = deduped.unionByName(
            tied_rows.groupBy("key").agg(
                min_by("row", col("row").cast("string")).alias("row")
            )
        )
    return deduped.select("row.*")


def _document_key() -> Column:
    digest = unhex(sha2(text_or_empty(), 256).substr(1, 32))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("key")


def _min_key() -> Column:
    return expr("min(struct(key.doc_id IS NULL, key)).key")


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `key`, `size` and `bands` per document, and the same plus `node` and `copies` per distinct text."""
    banding = config.banding

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            shingles = minhash.shingle(batch["text"], config.shingle_words)
            bands = arrays.to_list_array(
                minhash.compute_band_hashes(shingles, banding).ravel(),
                np.full(len(batch), banding.bands),
            )
            yield pa.record_batch(
                {"key": batch["key"], "size": shingles.counts, "bands": bands}
            )

    schema = "key struct<doc_id: long, digest: binary>, size long, bands array<long>"
    signatures = stored(
        docs.select(_document_key(), text_or_empty()).mapInArrow(hash_batches, schema),
        "signatures",
    )
    texts = signatures.groupBy("key.digest", "size", "bands").agg(
        _min_key().alias("key"), count("*").alias("copies")
    )
    return signatures, stored(
        texts.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )


def _find_lsh_candidates(texts: DataFrame, num_bands: int) -> DataFrame:
    """Return the texts that share an LSH bucket, with their per-band `leaders` and their `neighbourhoods`."""
    entries = texts.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("texts")
    )
    shared_buckets = stored(buckets.filter("texts > 1").drop("texts"), "shared-buckets")
    leader_by_band = map_from_entries(collect_list(struct("band", "leader"))).alias(
        "by_band"
    )
    members = (
        lookup_join(entries, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(leader_by_band)
    )
    candidates = members.join(texts, "node").selectExpr(
        "node",
        "key",
        "size",
        "copies",
        f"transform(sequence(0, {num_bands - 1}), band -> coalesce(by_band[band], node)) AS leaders",
        "array_distinct(map_values(by_band)) AS neighbourhoods",
    )
    return stored(candidates, "candidates")


class _Neighbourhoods:
    """LSH candidates grouped by bucket leader, with methods to compare them tile by tile."""

    def __init__(self, docs: DataFrame, texts: DataFrame, config: SimilarityConfig):
        self._similarity = config
        candidates = _find_lsh_candidates(texts, config.banding.bands)
        leader = explode("neighbourhoods").alias("leader")
        self._memberships = candidates.select("node", "size", leader)
        load = greatest(
            col("size") / config.block_shingles, lit(1 / config.block_texts)
        )
        block_counts = self._memberships.groupBy("leader").agg(
            ceil(F.sum(least(load, lit(1)))).alias("blocks")
        )
        self._large = stored(block_counts.filter("blocks > 1"), "large-neighbourhoods")
        candidate_texts = (
            docs.select(_document_key(), text_or_empty())
            .join(broadcast_if_small(candidates), "key")
            .distinct()
        )
        members = candidate_texts.select(
            "node", "key.doc_id", "copies", "leaders", "text", leader
        )
        self._members = lookup_join(members, self._large, ["leader"], "left").fillna(
            {"blocks": 1}
        )

    def all_tiles(self) -> GroupedData:
        """Return a tile for every pair of blocks within each neighbourhood."""
        return _group_into_tiles(
            self._members, _HASH_BLOCK_SQL, "sequence(0, blocks - 1)"
        )

    def stars(self, tiles: GroupedData) -> DataFrame:
        """Return each linked `node` per tile, with its local component `root` and linked document count (`links`)."""
        config = self._similarity

        def aggregate_links(key, tile):
            tile = tile.sort_by("node")
            left, right, _ = _verify_candidate_pairs(key, tile, config)
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            link_counts = np.bincount(
                src, tile["copies"].to_numpy()[dst], len(tile)
            ).astype(np.int64)
            roots = tile["node"].take(_find_component_roots(len(tile), src, dst))
            return pa.table(
                {"node": tile["node"], "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

        return stored(
            tiles.applyInArrow(aggregate_links, "node long, root long, links long"),
            "tile-links",
        )

    def connecting_stars(self) -> DataFrame:
        """Return star edges that give the same components as comparing all tiles, but may undercount links.

        Each block is first compared only with itself and its two adjacent blocks. This merges most of a large group
        of near-duplicates into one component, which needs no further internal comparisons. Only the texts outside
        that component are then compared with all others.
        """
        adjacent_blocks_sql = "array_distinct(array(block, pmod(block - 1, blocks), pmod(block + 1, blocks)))"
        stars = self.stars(
            _group_into_tiles(self._members, _HASH_BLOCK_SQL, adjacent_blocks_sql)
        )
        oversized = self._large.filter("blocks > 3")
        if oversized.isEmpty():
            return stars
        components = _find_components(stars)

        def with_group(df: DataFrame) -> DataFrame:
            return lookup_join(df, components, ["node"], "left").withColumn(
                "group", coalesce("component", "node")
            )

        groups = with_group(
            lookup_join(self._memberships, oversized, ["leader"])
        ).groupBy("leader", "blocks", "group")
        outer_blocks_sql = "ceil(blocks * (1 - max(count) / sum(count)))"
        group_stats = aggregate(
            groups.count(),
            ["leader", "blocks"],
            main="max_by(group, count)",
            outer_blocks=outer_blocks_sql,
        )
        unresolved = stored(
            group_stats.filter("outer_blocks > 0").drop("blocks"), "unsettled-crowds"
        )
        tiles = _group_into_tiles(
            with_group(lookup_join(self._members, unresolved, ["leader"])),
            f"if(group = main, outer_blocks + {_HASH_BLOCK_SQL}, pmod(xxhash64(node), outer_blocks))",
            "sequence(0, outer_blocks + if(group = main, 0, blocks) - 1)",
        )
        return stars.union(self.stars(tiles))


def _group_into_tiles(
    members: DataFrame, block_sql: str, paired_blocks_sql: str
) -> GroupedData:
    """Group members by `leader` and block pair (`low`, `high`), given SQL for their own block and its paired blocks."""
    replicated = members.selectExpr("*", f"{block_sql} AS block").selectExpr(
        "*", f"explode({paired_blocks_sql}) AS other"
    )
    tile_keys = "leader", "least(block, other) AS low", "greatest(block, other) AS high"
    payload_columns = "block", "node", "doc_id", "copies", "leaders", "text"
    return replicated.selectExpr(*tile_keys, *payload_columns).groupBy(
        "leader", "low", "high"
    )


def _verify_candidate_pairs(
    key: tuple, tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the verified pairs assigned to this tile as left row indices, right row indices and similarities."""
    leader, low, high = (part.as_py() for part in key)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    leaders = pc.list_flatten(tile["leaders"]).to_numpy().reshape(len(tile), -1)
    band_matches = leaders[left, None] == leaders[right]
    in_tile = band_matches.any(axis=2) & (
        np.take_along_axis(leaders[left], band_matches.argmax(axis=2), axis=1) == leader
    )
    if low == high:
        in_tile = np.triu(in_tile, 1)
    if not in_tile.any():
        return left[:0], right[:0], np.zeros(0)
    shingles = minhash.shingle(tile["text"].combine_chunks(), config.shingle_words)
    jaccard = minhash.compute_jaccard_similarities(shingles, left, right)
    rows, columns = np.nonzero(in_tile & (jaccard >= config.threshold))
    return left[rows], right[columns], jaccard[rows, columns]


def _find_component_roots(
    num_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum row index in each row's connected component. Edges must be given in both directions."""
    roots = np.arange(num_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _find_components(stars: DataFrame) -> DataFrame:
    return connected_components(stars.selectExpr("node AS a", "root AS b"))


def _build_duplicate_classes(texts: DataFrame, stars: DataFrame) -> DataFrame:
    """Return `digest`, `key`, `n_links` and `survivor` (the cluster's minimum key) for texts with links or copies."""
    links = (
        stars.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(stars), "node", "left")
    )
    linked = texts.join(links, "node", "left").selectExpr(
        "digest",
        "key",
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    linked = stored(linked.filter("n_links > 0"), "linked-texts")
    survivors = stored(
        linked.groupBy("component").agg(_min_key().alias("survivor")), "survivors"
    )
    return lookup_join(linked, survivors, ["component"]).drop("component")
