"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Training counts the next token after every frequent context in the training texts. A context is retained if its
distribution diverges enough from that of its suffix; all suffixes of a retained context are retained too. Scoring
predicts each token from the longest retained context before it. For a context `s` seen `n` times and followed by
`t` distinct tokens, each count is discounted by one and the freed probability mass goes to its suffix:

    P(w | s) = (max(count(s, w) - 1, 0) + t * P(w | suffix of s)) / n

The empty context uses add-one smoothing over the known tokens and one unknown token: (c + 1) / (N + V + 1).

Only the head of the tree is broadcast: the contexts with a minimum share of all tokens, which bounds their number.
All other contexts stay in the `branches` table. The vocabulary and the head's next-token counts also grow with the
corpus and stay in a table. The last training step converts both tables into `weights`, which scoring sums.

The `contexts` module defines tokenization, including for null and empty texts. Every row gets a score, even if its
id is null or duplicated. A model trained on no texts has only the unknown token and scores every text 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm import arrays
from tallyhouse.llm.branches import BRANCH_DTYPE, grow_branches
from tallyhouse.llm.contexts import (
    EMPTY,
    ContextTree,
    find_frequent_contexts,
    read_blocks,
    store_blocks,
)
from tallyhouse.llm.divergences import (
    TERM_DTYPE,
    compute_divergence_terms,
    pack_candidate_counts,
    pack_suffix_counts,
)
from tallyhouse.llm.frames import broadcast_with_code, stored, materialize_packed
from tallyhouse.llm.packets import (
    PACKET_SCHEMA,
    TAGGED_PACKET_SCHEMA,
    Records,
    group_by_kind,
    group_by_shard,
    concat_records,
    shuffle_packets,
    map_records,
    pack,
    salted_shard,
    select,
    shard_count,
    shard_of,
    sum_records,
    unpack,
    unpack_all,
)
from tallyhouse.llm.weights import compute_ngram_weights, pack_counts, sum_weights
from tallyhouse.operators.grouping import aggregate, union_by_name
from tallyhouse.session import freeing_shuffles
from tallyhouse.sources import parquet
from tallyhouse.sources.scratch import temporary_scratch_dir, new_scratch_path

_TRANSITION_DTYPE = np.dtype([("token", "i8"), ("state", "i4"), ("count", "i8")])
# Packet kinds used for branch pruning, in the order each shard reads them.
_TERMS, _GROWN = range(2)


@dataclass(frozen=True)
class TreeSettings:
    """Training parameters for the suffix tree.

    A context has up to `depth` tokens and needs `min_count` occurrences and `min_divergence` bits of divergence.
    Contexts with roughly `head_share` of all tokens or more are broadcast, which does not affect scores.
    """

    depth: int = 4
    head_share: float = 1e-5
    min_count: int = 10
    min_divergence: float = 0.02


class Tree(NamedTuple):
    """The head's retained `contexts` with exact counts, and the number of distinct tokens after each (`variety`)."""

    contexts: ContextTree
    variety: np.ndarray


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model: the head of the `tree`, its `transitions`, and `branches` with all other retained contexts.

    `transitions` holds the `count` of each `token` after each `state`, omitting those with zero weight. `weights`
    encodes the same information as the transitions and branches, in the packet format used for scoring.
    """

    tree: Tree
    transitions: DataFrame
    branches: DataFrame
    weights: DataFrame

    @property
    def train_tokens(self) -> int:
        return int(self.tree.contexts.counts[0])

    def save(self, path: str) -> None:
        """Write the model to a new directory so that it persists after the Spark application ends."""
        contexts, n_distinct = self.tree
        states = pa.table(
            {
                "state": np.arange(len(n_distinct)),
                **contexts._asdict(),
                "variety": n_distinct,
            }
        )
        self.transitions.sparkSession.createDataFrame(states).write.parquet(
            f"{path}/states"
        )
        self.transitions.write.parquet(f"{path}/transitions")
        self.branches.write.parquet(f"{path}/branches")
        materialize_packed(self.weights, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixTreeModel:
        """Load a model written by `save`."""
        states = parquet.read(spark, f"{path}/states").toArrow().sort_by("state")
        contexts = ContextTree(
            *(states[name].to_numpy() for name in ContextTree._fields)
        )
        tables = (
            parquet.read(spark, f"{path}/{name}")
            for name in ("transitions", "branches", "weights")
        )
        return cls(Tree(contexts, states["variety"].to_numpy()), *tables)


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTreeModel:
    """Train a model on all tokens in `docs`."""
    with freeing_shuffles(docs.sparkSession), temporary_scratch_dir(
        docs.sparkSession
    ) as tmp_dir:
        return _train(
            store_blocks(docs.select("text"), f"{tmp_dir}/blocks"), settings, tmp_dir
        )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return one row per document with `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the text, and `base_score` is the unigram (empty context) baseline.
    """
    log_denominator = math.log10(model.train_tokens + model.tree.variety[0] + 1)
    base_score_sql = f"coalesce(sum(base), 0) - max(n_tokens) * {log_denominator}D"
    with freeing_shuffles(docs.sparkSession), temporary_scratch_dir(
        docs.sparkSession
    ) as tmp_dir:
        blocks = store_blocks(docs.select("doc_id", "text"), f"{tmp_dir}/blocks")
        exploded = blocks.selectExpr(
            "first_row", "posexplode(arrays_zip(doc_id, n_tokens))"
        )
        rows = exploded.selectExpr("first_row + pos AS row", "col.*")
        scores = aggregate(
            union_by_name(
                [rows, sum_weights(blocks, model.weights, f"{tmp_dir}/sums")]
            ),
            ["row"],
            doc_id="max(doc_id)",
            n_tokens="max(n_tokens)",
            n_known="coalesce(sum(known), 0)",
            base_score=base_score_sql,
            score=f"{base_score_sql} + coalesce(sum(gain), 0)",
        )
        return stored(scores.drop("row"), "scores")


def _train(blocks: DataFrame, settings: TreeSettings, tmp_dir: str) -> SuffixTreeModel:
    """Train a model on token blocks. Intermediate data that the final model does not need goes under `tmp_dir`."""
    spark = blocks.sparkSession
    min_count = max(settings.min_count, 2)
    candidates = find_frequent_contexts(
        blocks, settings.depth, settings.head_share, settings.min_count
    )
    shards = shard_count(spark, int(candidates.counts[0]))
    n_states = len(candidates.hashes)
    transitions = materialize_packed(
        _count_transitions(blocks, candidates, shards),
        new_scratch_path(spark, "transitions"),
    )

    def get_state_counts(records: Records) -> list[np.ndarray]:
        return [
            records["state"],
            records["count"],
            np.where(records["token"] == EMPTY, records["count"], 1),
        ]

    counts, n_distinct = _sum_by_state(
        transitions, _TRANSITION_DTYPE, get_state_counts, (2, n_states)
    ).astype(np.int64)
    states = {
        "context": candidates.hashes,
        "suffix": candidates.hashes[candidates.parents],
    }
    states |= dict(zip(["length", "last"], candidates.outline())) | {
        "seen": counts,
        "variety": n_distinct,
    }
    head_bc = broadcast_with_code(spark, (candidates, states))

    def get_head_terms(records: Records) -> list[np.ndarray]:
        return [
            pd.Index(head_bc.value[0].hashes).get_indexer(records["context"]),
            records["divergence"],
        ]

    unpruned = grow_branches(
        blocks,
        candidates,
        settings.depth,
        min_count,
        settings.min_divergence,
        f"{tmp_dir}/grown",
    )
    terms = materialize_packed(
        _divergences(transitions, unpruned, head_bc, shards), f"{tmp_dir}/terms"
    )
    (divergence,) = _sum_by_state(terms, TERM_DTYPE, get_head_terms, (1, n_states))
    branches = _retained_branches(unpruned, terms, shards, settings.min_divergence)
    branches = materialize_packed(branches, new_scratch_path(spark, "branches"))
    (branch_counts,) = _sum_by_state(
        branches, BRANCH_DTYPE, lambda r: [r["parent"], r["count"]], (1, n_states)
    )

    selected = (counts >= min_count) & (divergence >= settings.min_divergence)
    retained = _suffix_closure(selected | (branch_counts > 0), candidates.parents)
    new_state_ids = np.cumsum(retained) - 1
    contexts = ContextTree(
        candidates.hashes[retained],
        new_state_ids[candidates.parents[retained]],
        counts[retained],
    )
    weights = compute_ngram_weights(
        _retained_counts(transitions, branches, head_bc, retained, shards),
        shards,
        settings.depth,
    )

    def to_transition_rows(records: Records) -> pa.RecordBatch:
        filtered = _filter_weighted_transitions(records, retained)
        return pa.record_batch(filtered | {"state": new_state_ids[filtered["state"]]})

    def to_branch_rows(records: Records) -> pa.RecordBatch:
        filtered = select(records, records["count"] > 0)
        return pa.record_batch(
            filtered
            | {"token": pa.array(filtered["token"], mask=filtered["token"] == EMPTY)}
        )

    return SuffixTreeModel(
        Tree(contexts, n_distinct[retained]),
        map_records(
            transitions,
            _TRANSITION_DTYPE,
            to_transition_rows,
            "token long, state long, count long",
        ),
        map_records(
            branches,
            BRANCH_DTYPE,
            to_branch_rows,
            ", ".join(f"{name} long" for name in BRANCH_DTYPE.names),
        ),
        materialize_packed(weights, new_scratch_path(spark, "weights")),
    )


def _count_transitions(
    blocks: DataFrame, candidates: ContextTree, shards: int
) -> DataFrame:
    """Return packets with the `count` of each `token` after each `state`.

    A token that follows a non-empty context only once has zero weight there, so these singletons are aggregated
    under `EMPTY`.
    """
    candidates_bc = broadcast_with_code(blocks.sparkSession, candidates)
    bits = len(candidates.hashes).bit_length()

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contexts = candidates_bc.value
        for _, tokens in read_blocks(batches):
            pairs = np.concatenate(
                [
                    tokens.codes[pos] << bits | states
                    for pos, states in contexts.descend(tokens)
                ]
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            codes, states = pairs >> bits, pairs & ((1 << bits) - 1)
            symbols = tokens.vocabulary[codes]
            salts = states % contexts.fan_out(tokens.vocabulary, shards)[codes]
            yield pack(
                [symbols, states, counts],
                _TRANSITION_DTYPE,
                salted_shard(symbols, salts, shards),
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            totals = sum_records(shard, _TRANSITION_DTYPE, ["token", "state"])
            is_singleton = (totals["count"] == 1) & (totals["state"] > 0)
            states, counts = np.unique(
                totals["state"][is_singleton], return_counts=True
            )
            singletons = {
                "token": np.full(len(states), EMPTY),
                "state": states,
                "count": counts,
            }
            records = select(totals, ~is_singleton)
            # Group by token, since adjacent similar records compress better.
            records = concat_records(
                [select(records, arrays.group_by_hash(records["token"])[0]), singletons]
            )
            yield pack(records, _TRANSITION_DTYPE, np.zeros_like(records["state"]))

    partial_counts = blocks.mapInArrow(pack_partial_counts, PACKET_SCHEMA)
    return shuffle_packets(partial_counts, shards).mapInArrow(
        merge_counts, PACKET_SCHEMA
    )


def _divergences(
    transitions: DataFrame, branches: DataFrame, head_bc: Broadcast, shards: int
) -> DataFrame:
    """Compute the divergence terms for each head context and for the root context of each branch."""

    def pack_head(records: Records) -> pa.RecordBatch:
        candidates, states = head_bc.value
        counts = records | select(states, records["state"])
        candidate_batch = pack_candidate_counts(
            select(counts, (records["state"] > 0) & (counts["seen"] > 1)),
            candidates,
            shards,
        )
        return pa.concat_batches(
            [pack_suffix_counts(counts, candidates, shards), candidate_batch]
        )

    def pack_branches(records: Records) -> pa.RecordBatch:
        return pack_candidate_counts(
            select(records, records["context"] == records["branch"]),
            head_bc.value[0],
            shards,
        )

    packets = map_records(
        transitions, _TRANSITION_DTYPE, pack_head, TAGGED_PACKET_SCHEMA
    )
    return compute_divergence_terms(
        packets.union(
            map_records(branches, BRANCH_DTYPE, pack_branches, TAGGED_PACKET_SCHEMA)
        ),
        shards,
    )


def _retained_branches(
    branches: DataFrame, terms: DataFrame, shards: int, min_divergence: float
) -> DataFrame:
    """Keep the branches whose root context diverges from its suffix in the head, or that retain a longer context."""

    def prune_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            for kind, group in group_by_kind(shard):
                if kind == _TERMS:
                    totals = sum_records(group, TERM_DTYPE, ["context"])
                    diverging = totals["context"][
                        totals["divergence"] >= min_divergence
                    ]
                else:
                    records = unpack_all(group, BRANCH_DTYPE)
                    retained = np.append(
                        diverging,
                        records["branch"][records["context"] != records["branch"]],
                    )
                    filtered = select(
                        records, pd.Index(records["branch"]).isin(retained)
                    )
                    yield pack(
                        filtered, BRANCH_DTYPE, shard_of(filtered["branch"], shards)
                    )

    tagged = terms.withColumn("kind", lit(_TERMS)).union(
        branches.withColumn("kind", lit(_GROWN))
    )
    return shuffle_packets(tagged, shards, "kind").mapInArrow(
        prune_branches, PACKET_SCHEMA
    )


def _retained_counts(
    transitions: DataFrame,
    branches: DataFrame,
    head_bc: Broadcast,
    retained: np.ndarray,
    shards: int,
) -> DataFrame:
    """Pack the counts of the `retained` head states and all `branches` as input for `compute_ngram_weights`."""

    def pack_states(_: pa.RecordBatch) -> pa.RecordBatch:
        candidates, states = head_bc.value
        records = select(states, retained & (states["length"] > 0))
        return pack_counts(
            records
            | {"token": np.full_like(records["seen"], EMPTY), "count": records["seen"]},
            candidates,
            shards,
        )

    def pack_transitions(records: Records) -> pa.RecordBatch:
        (candidates, states), filtered = head_bc.value, _filter_weighted_transitions(
            records, retained
        )
        return pack_counts(
            filtered | select(states, filtered["state"]), candidates, shards
        )

    def pack_branches(records: Records) -> pa.RecordBatch:
        candidates, states = head_bc.value
        last = np.where(
            records["parent"] == 0, records["branch"], states["last"][records["parent"]]
        )
        return pack_counts(records | {"last": last}, candidates, shards)

    one_row = transitions.sparkSession.range(1, numPartitions=1)
    state_packets = one_row.mapInArrow(
        lambda batches: map(pack_states, batches), PACKET_SCHEMA
    )
    transition_packets = map_records(
        transitions, _TRANSITION_DTYPE, pack_transitions, PACKET_SCHEMA
    )
    return union_by_name(
        [
            state_packets,
            transition_packets,
            map_records(branches, BRANCH_DTYPE, pack_branches, PACKET_SCHEMA),
        ]
    )


def _filter_weighted_transitions(transitions: Records, retained: np.ndarray) -> Records:
    return select(
        transitions, retained[transitions["state"]] & (transitions["token"] != EMPTY)
    )


def _sum_by_state(
    packets: DataFrame,
    dtype: np.dtype,
    metrics_fn: Callable[[Records], list[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum metrics by state into a dense array whose `shape` is (number of metrics, number of states).

    `metrics_fn` returns each record's state (-1 to skip the record), followed by one array per metric.
    """
    names = [f"figure{i}" for i in range(shape[0])]

    def sum_batch(records: Records) -> pa.RecordBatch:
        states, *columns = metrics_fn(records)
        present = np.flatnonzero(np.bincount(states + 1)[1:])
        sums = [np.bincount(states + 1, column)[present + 1] for column in columns]
        return pa.record_batch([present, *sums], ["state", *names])

    partials = map_records(
        packets,
        dtype,
        sum_batch,
        ", ".join(["state long", *(f"{name} double" for name in names)]),
    )
    states, *sums = (
        column.to_numpy() for column in partials.groupBy("state").sum(*names).toArrow()
    )
    dense = np.zeros(shape)
    dense[:, states] = sums
    return dense


def _suffix_closure(selected: np.ndarray, parents: np.ndarray) -> np.ndarray:
    closure = selected | (np.arange(len(selected)) == 0)
    while not closure[parents[closure]].all():
        closure[parents[closure]] = True
    return closure
