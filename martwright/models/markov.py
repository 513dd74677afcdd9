"""Removal-effect attribution using a Markov chain of traffic sources.

Removing a source s loses exactly the conversions that pass through it. If N is the fundamental matrix, where
N[a, b] is the expected number of visits to b starting from a, their probability is
N[start, s] / N[s, s] * N[s, conversion], so the chain only has to be solved once for all sources.

The chain is solved by state elimination. Each pass replaces paths through the lowest-degree states with direct
transitions (shortcuts), which preserves sparsity. Back-substitution then processes the passes in reverse. Only entries
of N at the transposed position of a transition are computed (selected inversion; Erisman and Tinney, 1975). Transitions
are DataFrames of ``origin``, ``target`` and ``weight``, and a transition's ``visits`` value is N[target, origin].
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import safe_divide
from martwright.operators.joins import null_safe_join, union_all
from martwright.sources.code import ship_library
from martwright.sources.scratch import materialize, materialized, release_materialized

_START = "start"
_CONVERSION = "conversion"
_LOSS = "loss"
_SOURCE = "source "
_TRANSITION_KEY = ["origin", "target"]
_SHORTCUT_DDL = "origin string, target string, weight double, block int"


def markov_attribution(touchpoints: DataFrame, block_size: int = 512) -> DataFrame:
    """Compute each source's removal effect and attribute conversions in proportion to it.

    ``block_size`` is the number of states one task eliminates. It doesn't affect the result.
    """
    touchpoints = materialize(touchpoints)
    transitions = materialize(_transition_probabilities(touchpoints))
    removal_losses = materialize(
        _conversion_probabilities_via_state(transitions, block_size)
    )
    sources = touchpoints.groupBy("visit.media_source").agg(
        F.count_distinct("user_id").alias("user_count")
    )

    # Every journey reaches an absorbing state, so the chain's conversion probability equals the observed rate.
    num_conversions = (
        transitions.where(F.col("target") == _CONVERSION).agg(F.sum("count")).scalar()
    )
    num_journeys = (
        transitions.where(F.col("origin") == _START).agg(F.sum("count")).scalar()
    )
    total_loss = removal_losses.agg(F.sum("lost")).scalar()
    return sources.join(
        removal_losses, F.col("state") == F.concat(F.lit(_SOURCE), "media_source")
    ).select(
        "media_source",
        "user_count",
        F.coalesce(
            safe_divide(F.col("lost") * num_journeys, num_conversions), F.lit(0.0)
        ).alias("removal_effect"),
        F.coalesce(
            safe_divide(F.col("lost") * num_conversions, total_loss), F.lit(0.0)
        ).alias("attributed_conversions"),
    )


def _transition_probabilities(touchpoints: DataFrame) -> DataFrame:
    """Return each transition's ``count`` and ``weight``, its share of all transitions from the same origin."""
    state, previous_state = (
        F.concat(F.lit(_SOURCE), name)
        for name in ("visit.media_source", "previous_source")
    )
    to_source = touchpoints.select(
        F.coalesce(previous_state, F.lit(_START)).alias("origin"), state.alias("target")
    )
    absorbing_state = F.when(F.col("converted"), _CONVERSION).otherwise(_LOSS)
    to_absorbing = touchpoints.groupBy("user_id", absorbing_state.alias("target")).agg(
        F.max_by(state, "visit").alias("origin")
    )
    transition_counts = materialize(
        union_all(to_source, to_absorbing).groupBy("origin", "target").count()
    )
    origin_totals = transition_counts.groupBy("origin").agg(
        F.sum("count").alias("leaving")
    )
    return null_safe_join(transition_counts, origin_totals, ["origin"]).withColumn(
        "weight", F.col("count") / F.col("leaving")
    )


def _conversion_probabilities_via_state(
    transitions: DataFrame, block_size: int
) -> DataFrame:
    """Compute the probability that a journey passes through each ``state`` and converts."""
    origin = F.col("origin")
    target = F.col("target")
    start = F.lit(_START)
    conversion = F.lit(_CONVERSION)
    # Add zero-weight placeholder transitions so that selected inversion computes the required entries of N.
    required_pairs = ((origin, start), (origin, origin), (conversion, origin))
    pair_structs = (
        F.struct(src.alias("origin"), dst.alias("target"))
        for src, dst in required_pairs
    )
    placeholders = transitions.select(
        F.inline(F.array(*pair_structs)), F.lit(0.0).alias("weight")
    )
    visits = _expected_visits(
        _sum_transition_weights(transitions.where(target != _LOSS), placeholders),
        block_size,
    )

    state = F.when(origin == _CONVERSION, target).otherwise(origin)
    conditions = (target == start, target == origin, origin == conversion)
    from_start, from_self, to_conversion = (
        F.sum(F.when(condition, F.col("visits"))) for condition in conditions
    )
    by_source = visits.where(state.startswith(_SOURCE)).groupBy(state.alias("state"))
    return by_source.agg((from_start / from_self * to_conversion).alias("lost"))


def _sum_transition_weights(*moves: DataFrame) -> DataFrame:
    return materialize(
        union_all(*moves).groupBy(*_TRANSITION_KEY).agg(F.sum("weight").alias("weight"))
    )


def _expected_visits(moves: DataFrame, block_size: int) -> DataFrame:
    """Eliminate all source states, then back-substitute to compute ``visits`` for every transition."""
    ship_library(moves.sparkSession)
    passes = []
    while num_remaining := moves.where(
        (F.col("origin") == F.col("target")) & F.col("origin").startswith(_SOURCE)
    ).count():
        with materialized(
            _select_elimination_blocks(moves, block_size, num_remaining)
        ) as blocks:
            with_blocks = null_safe_join(
                moves, blocks.toDF("origin", "origin_block"), ["origin"], "left"
            )
            with_blocks = materialize(
                null_safe_join(
                    with_blocks,
                    blocks.toDF("target", "target_block"),
                    ["target"],
                    "left",
                )
            )
        block_id = F.coalesce("origin_block", "target_block")
        block_transitions = with_blocks.withColumn("block", block_id).dropna(
            subset="block"
        )
        shortcuts = materialize(
            block_transitions.groupBy("block").applyInPandas(
                _eliminate_block, _SHORTCUT_DDL
            )
        )
        passes.append((block_transitions, shortcuts))
        release_materialized(moves)
        moves = _sum_transition_weights(with_blocks.where(block_id.isNull()), shortcuts)

    # Base case: only the start and conversion states remain, and neither can be revisited.
    start_to_conversion = moves.where(
        (F.col("origin") == _START) & (F.col("target") == _CONVERSION)
    )
    endpoints = moves.sparkSession.range(1).select(
        F.explode(F.lit([_START, _CONVERSION])).alias("origin")
    )
    solved = [
        start_to_conversion.selectExpr(
            "target AS origin", "origin AS target", "weight AS visits"
        ),
        endpoints.selectExpr("origin", "origin AS target", "1D AS visits"),
    ]
    for block_transitions, shortcuts in reversed(passes):
        shortcut_visits = null_safe_join(
            shortcuts.drop("weight"), union_all(*solved), _TRANSITION_KEY
        )
        by_block = union_all(block_transitions, shortcut_visits).groupBy("block")
        solved.append(
            materialize(
                by_block.applyInPandas(
                    _back_substitute_visits,
                    "origin string, target string, visits double",
                )
            )
        )
    return union_all(*solved)


def _select_elimination_blocks(
    moves: DataFrame, block_size: int, num_remaining: int
) -> DataFrame:
    """Select the sources to eliminate and assign them to blocks, with no transitions between blocks.

    The lowest-degree sources form one block. Sources that rank below all their neighbours by degree are hashed into the rest.
    """
    edges = moves.where(
        F.col("origin").startswith(_SOURCE) & F.col("target").startswith(_SOURCE)
    ).select(*_TRANSITION_KEY)
    adjacency = edges.union(edges.select("target", "origin")).toDF("state", "neighbour")
    ranks = adjacency.groupBy("neighbour").agg(F.count("*").alias("degree"))
    ranks = ranks.select(
        "neighbour",
        F.struct("degree", F.xxhash64("neighbour"), "neighbour").alias("rank"),
    )

    lowest_degree = (
        ranks.orderBy("rank")
        .limit(block_size)
        .select(F.col("neighbour").alias("state"), F.lit(-1))
    )
    # Every state has a self-loop, so it counts as its own neighbour.
    min_neighbours = (
        null_safe_join(adjacency, ranks, ["neighbour"])
        .groupBy("state")
        .agg(F.min("rank")["neighbour"].alias("least"))
    )
    local_minima = min_neighbours.where("state = least").select(
        "state", F.pmod(F.hash("state"), F.lit(num_remaining // block_size + 1))
    )
    return (
        lowest_degree.union(local_minima)
        .toDF("state", "block")
        .groupBy("state")
        .agg(F.min("block").alias("block"))
    )


class _TransitionBlock:
    """A block's transitions in matrix form. Internal states are indexed first, followed by their neighbours."""

    def __init__(self, moves: pd.DataFrame):
        internal_states = pd.Index(moves.origin[moves.origin_block.notna()]).unique()
        self.states = internal_states.append(
            [pd.Index(moves.origin), pd.Index(moves.target)]
        ).unique()
        self.size = size = len(internal_states)
        origins, targets = self.numbers(moves)
        outgoing = np.zeros((size, len(self.states)))
        incoming = np.zeros((len(self.states), size))
        outgoing[origins[origins < size], targets[origins < size]] = moves.weight[
            origins < size
        ]
        incoming[origins[targets < size], targets[targets < size]] = moves.weight[
            targets < size
        ]

        # Expected visits before first leaving the block, exit probabilities, and expected visits from each neighbour.
        self.within = np.linalg.inv(np.eye(size) - outgoing[:, :size])
        self.exits = self.within @ outgoing[:, size:]
        self.entries = incoming[size:] @ self.within
        self.through = incoming[size:] @ self.exits

    def numbers(self, moves: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return self.states.get_indexer(moves.origin), self.states.get_indexer(
            moves.target
        )


def _eliminate_block(moves: pd.DataFrame) -> pd.DataFrame:
    """Return the shortcuts that replace paths through a block, plus the placeholders needed for back-substitution."""
    block = _TransitionBlock(moves)
    neighbours = block.states[block.size :]
    origins, targets = np.nonzero(
        (block.through != 0)
        | (neighbours == _START)
        | (neighbours == _CONVERSION)[:, None]
    )
    shortcuts = {
        "origin": neighbours[origins],
        "target": neighbours[targets],
        "weight": block.through[origins, targets],
    }
    return pd.DataFrame(shortcuts).assign(block=moves.block.iloc[0])


def _back_substitute_visits(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute the expected visits for a block's transitions from those of its shortcuts."""
    transitions = rows[rows.visits.isna()]
    shortcuts = rows[rows.visits.notna()]
    block = _TransitionBlock(transitions)
    internal = slice(block.size)
    neighbours = slice(block.size, None)
    visits = np.zeros((len(block.states), len(block.states)))
    visits.T[block.numbers(shortcuts)] = shortcuts.visits
    visits[internal, neighbours] = block.exits @ visits[neighbours, neighbours]
    visits[neighbours, internal] = visits[neighbours, neighbours] @ block.entries
    visits[internal, internal] = (
        block.within + visits[internal, neighbours] @ block.entries
    )
    return transitions[_TRANSITION_KEY].assign(
        visits=visits.T[block.numbers(transitions)]
    )
