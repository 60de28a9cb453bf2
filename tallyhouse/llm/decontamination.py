"""Find benchmark items inside documents by SimHash over item-sized windows, with built-in functions only.

1. Texts become shingles of lower-cased words, so case, punctuation and layout do not matter. A shingle weighs
   the more, the fewer items have it; one that no item has weighs as much as one that a single item has.
2. A window of an item's size opens at every shingle that some item of that size has. Windows that hold too
   little of the benchmark's shingles to reach the threshold with any item are skipped, which loses no match.
3. Windows and items get a 64-bit SimHash of their weighted benchmark shingles.
4. Fingerprints are cut into blocks. Two within the radius differ by at most `radius // blocks` bits in some
   block, and the index lists each item under all such values (Norouzi et al., "Fast Search in Hamming Space
   with Multi-Index Hashing", 2012). So an equi-join finds every fingerprint within the radius.
5. Candidates are verified by the exact weighted Jaccard similarity of the two bags of shingles.

Texts that are null or shorter than a shingle match nothing, on either side. Ids may be null or repeated; rows
that agree in id and text are reported once. If either table is empty, nothing matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import row_key, stored, pack_row_struct
from tallyhouse.operators.joins import prepare_join_keys, lookup_join

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_FINGERPRINT_BITS = 64
_MIN_BLOCKS = 5
# Long texts are handled in overlapping stretches of this many shingles, so that no row grows with a text.
_SEGMENT_LENGTH = 1024


@dataclass(frozen=True)
class MatchConfig:
    """A window matches an item if their fingerprints are within `radius` bits and they are `threshold` similar.

    Unless given, the radius is the least that finds a window right at the threshold with the chance `recall`.
    More `blocks` make the index smaller and the candidates more, and do not change the result. Unless given, they
    are so many that the index flips two bits of a block at most.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    radius: int | None = None
    blocks: int | None = None
    recall: float = 0.9999

    def __post_init__(self):
        if self.radius is None:
            object.__setattr__(
                self, "radius", _compute_hamming_radius(self.threshold, self.recall)
            )
        if self.blocks is None:
            object.__setattr__(self, "blocks", max(self.radius // 3 + 1, _MIN_BLOCKS))


def _compute_hamming_radius(threshold: float, recall: float) -> int:
    """A bit differs with the chance angle / pi. At equal weights and similarity J, the cosine is >= 2J / (1 + J)."""
    flip = math.acos(2 * threshold / (1 + threshold)) / math.pi
    chances = (
        math.comb(_FINGERPRINT_BITS, bits)
        * flip**bits
        * (1 - flip) ** (_FINGERPRINT_BITS - bits)
        for bits in range(_FINGERPRINT_BITS)
    )
    return next(
        (radius for radius, found in enumerate(accumulate(chances)) if found >= recall),
        _FINGERPRINT_BITS,
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row for each document and each item of `benchmark` (`item_id`, `text`) that it contains.

    Columns: `doc_id`, `item_id`, and of the best window its `similarity`, the Hamming `distance` of the
    fingerprints and its `first_word`, counted from 0.
    """
    best = expr(
        "max_by(struct(similarity, distance, first_word), struct(similarity, -first_word, item)) AS best"
    )
    matches = (
        _find_matching_windows(docs, benchmark, matching)
        .groupBy("key", "item.item_id")
        .agg(best)
    )
    return matches.select("key.doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    contaminated = stored(
        _find_matching_windows(docs, benchmark, matching).select("key").distinct(),
        "contaminated",
    )
    return (
        docs.select(row_key(), pack_row_struct())
        .join(prepare_join_keys(contaminated), "key", "anti")
        .select("row.*")
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each of `windows` once with each `item` of its `size` whose `fingerprint` is near, and their `distance`.

    Both tables should be stored, since they are read more than once.
    """
    flips = matching.radius // matching.blocks
    edges = list(
        pairwise(
            _FINGERPRINT_BITS * block // matching.blocks
            for block in range(matching.blocks + 1)
        )
    )

    def blocks_of(bits: Column) -> Column:
        return array(
            *(
                shiftrightunsigned(shiftleft(bits, low), _FINGERPRINT_BITS - high + low)
                for low, high in edges
            )
        )

    def masks(width: int) -> Column:
        chosen = (
            bits
            for count in range(flips + 1)
            for bits in combinations(range(width), count)
        )
        return expr(
            f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in chosen)})"
        )

    blocks = posexplode(blocks_of(col("fingerprint"))).alias("block", "value")
    index = (
        items.select(
            "item", "size", col("fingerprint").alias("item_fingerprint"), blocks
        )
        .withColumn(
            "mask",
            explode(array(*(masks(high - low) for low, high in edges))[col("block")]),
        )
        .selectExpr(
            "item", "size", "item_fingerprint", "block", "value ^ mask AS value"
        )
    )
    met = lookup_join(windows.select("*", blocks), index, ["size", "block", "value"])
    differing = expr("fingerprint ^ item_fingerprint")
    first_close = (
        array_position(
            transform(blocks_of(differing), lambda bits: bit_count(bits) <= flips), True
        )
        - 1
    )
    near = met.withColumn("distance", bit_count(differing)).filter(
        col("distance") <= matching.radius
    )
    return near.filter(col("block") == first_close).select(
        *windows.columns, "item", "distance"
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """All matching windows: the document's `key`, the `item`, `similarity`, `distance` and `first_word`."""
    item_key = struct("item_id", xxhash64("text").alias("content")).alias("key")
    item_shingles = stored(
        _extract_shingles(benchmark.select(item_key, "text").distinct(), matching),
        "item-shingles",
    )
    item_count, longest = item_shingles.selectExpr(
        "count_if(position = 0)", "coalesce(max(size), 0)"
    ).first()

    def weight(items_with_it: Column) -> Column:
        return F.round(100 * log1p(item_count / items_with_it)).cast("long")

    by_shingle = weight(count_distinct("key")).alias("weight"), collect_set(
        "size"
    ).alias("sizes")
    weights = stored(
        item_shingles.groupBy("shingle").agg(*by_shingle), "shingle-weights"
    )
    items = stored(_fingerprint_items(item_shingles, weights), "items")
    hits = lookup_join(
        _extract_shingles(docs.select(row_key(), "text"), matching),
        weights,
        ["shingle"],
    )
    windows = stored(
        _build_candidate_windows(hits, longest, weight(lit(1)), matching.threshold),
        "windows",
    )

    bags = items.selectExpr("item", "shingles AS item_shingles", "total AS item_total")
    candidates = lookup_join(
        join_within_hamming_radius(windows, items, matching), bags, ["item"]
    )
    shared = _intersection_weight(col("shingles"), col("item_shingles"))
    verified = candidates.withColumn("shared", shared).selectExpr(
        "key",
        "item",
        "shared / (total + item_total - shared) AS similarity",
        "distance",
        "first_word",
    )
    return verified.filter(col("similarity") >= matching.threshold)


def _extract_shingles(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each `shingle` of each text, with its `position` and with the text's `key` and `size` in shingles."""
    words = [f"words[position + {offset}]" for offset in range(matching.shingle_words)]
    return (
        texts.select(
            "key",
            regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("size", size("words") - (matching.shingle_words - 1))
        .withColumn(
            "position", expr("explode(if(size > 0, sequence(0, size - 1), NULL))")
        )
        .selectExpr(
            "key", "size", "position", f"xxhash64({', '.join(words)}) AS shingle"
        )
    )


def _fingerprint_items(item_shingles: DataFrame, weights: DataFrame) -> DataFrame:
    weighted = lookup_join(
        item_shingles, weights.drop("sizes"), ["shingle"]
    ).withColumnRenamed("key", "item")
    bags = weighted.groupBy("item", "size").agg(
        collect_list(struct("shingle", "weight")).alias("shingles")
    )
    return _with_fingerprints(bags.withColumn("total", _total_weight(col("shingles"))))


def _build_candidate_windows(
    hits: DataFrame, longest: int, unknown_weight: Column, threshold: float
) -> DataFrame:
    """The windows that can reach the threshold, with their benchmark `shingles`, `total` weight and `fingerprint`."""
    stretch = max(_SEGMENT_LENGTH, longest)
    reached = f"explode(sequence(greatest(position - {longest}, 0) div {stretch}, position div {stretch})) AS stretch"
    stretches = (
        hits.selectExpr(
            "key",
            "size AS text_size",
            "struct(position, shingle, weight, sizes) AS hit",
            reached,
        )
        .groupBy("key", "text_size", "stretch")
        .agg(sort_array(collect_set("hit")).alias("hits"))
    )
    opened = (
        stretches.select("*", posexplode("hits").alias("number", "hit"))
        .filter(f"hit.position div {stretch} = stretch")
        .selectExpr("*", "hit.position AS first_word", "explode(hit.sizes) AS size")
        .withColumn("span", expr("least(size, text_size - first_word)"))
    )
    # No shingle outweighs an unknown one, so the share of hits in a window is a bound on its similarity.
    needed = greatest((threshold * col("span")).cast("int"), lit(1))
    dense = opened.filter(
        get("hits", col("number") + needed - 1).position < expr("first_word + size")
    )
    inside = expr(
        "filter(slice(hits, number + 1, size), hit -> hit.position < first_word + size)"
    )
    # A filter stops at a generator. Pushed further down, it would cut the window out again for each use.
    shingles = explode(
        array(transform(inside, lambda hit: hit.dropFields("position", "sizes")))
    )
    known = _total_weight(col("shingles"))
    windows = dense.select(
        "key",
        "text_size",
        "stretch",
        "first_word",
        "size",
        "span",
        shingles.alias("shingles"),
    )
    weighed = windows.withColumn(
        "total", known + (col("span") - size("shingles")) * unknown_weight
    )
    return _with_fingerprints(weighed.filter(known / col("total") >= threshold)).drop(
        "text_size", "stretch", "span"
    )


def _with_fingerprints(bags: DataFrame) -> DataFrame:
    """Add to distinct rows the SimHash of their `shingles`: each bit is the weighted majority of that bit of theirs.

    The votes are summed by an aggregate, which is compiled where functions over arrays are interpreted. It needs
    no shuffle as long as the rows still have the columns by which they were last grouped.
    """
    votes = (
        f"sum(if(getbit(shingle, {bit}) = 1, weight, -weight))"
        for bit in range(_FINGERPRINT_BITS)
    )
    bits = ", ".join(
        f"if({vote} > 0, shiftleft(1L, {bit}), 0L)" for bit, vote in enumerate(votes)
    )
    fingerprint = expr(
        f"aggregate(array({bits}), 0L, (others, bit) -> others | bit) AS fingerprint"
    )
    return bags.select("*", inline("shingles")).groupBy(*bags.columns).agg(fingerprint)


def _intersection_weight(left: Column, right: Column) -> Column:
    """The weight of the intersection of two bags, from one pass over both in the order of their shingles."""

    def state(shingle: Column, unmatched: Column, shared: Column) -> Column:
        return struct(
            shingle.alias("shingle"),
            unmatched.alias("unmatched"),
            shared.alias("shared"),
        )

    def step(so_far: Column, entry: Column) -> Column:
        unmatched = when(so_far.shingle == entry.shingle, so_far.unmatched).otherwise(0)
        matched = greatest(least(unmatched, entry.weight), _zero())
        return state(entry.shingle, unmatched - entry.weight, so_far.shared + matched)

    # With negated weights, the entries of `right` sort before those of `left` and raise what is unmatched.
    merged = sort_array(
        concat(
            left,
            transform(right, lambda entry: entry.withField("weight", -entry.weight)),
        )
    )
    return aggregate(merged, state(_zero(), _zero(), _zero()), step).shared


def _total_weight(shingles: Column) -> Column:
    return aggregate(shingles, _zero(), lambda total, entry: total + entry.weight)


def _zero() -> Column:
    return lit(0).cast("long")
