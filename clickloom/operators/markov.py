"""Solve an absorbing Markov chain with a few high-traffic states (hubs) and any number of rare states.

A bounded number of hubs are solved as one small dense matrix. All other states stay in Spark and are eliminated
exactly: paths through them become direct transitions between the remaining states (a Schur complement), and their
own results are recovered by back-substitution. Low-degree rare states are eliminated first, in layers, at a cost
proportional to their number of transitions. Only a densely connected remainder is solved by repeated squaring.

Matrices are DataFrames in sparse coordinate (COO) format: ``src``, ``dst`` and ``value``, with zeros omitted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe, union_by_name
from clickloom.scratch import IterationCheckpointer, materialize
from clickloom.settings import SPARSE_STATES_THRESHOLD

# Convergence tolerance: a total path probability below this is lost to double-precision rounding.
_NEGLIGIBLE = 1e-14

# Maximum fill-in (transitions created) per eliminated state, and minimum share of rare states a layer must eliminate.
_FEW_DETOURS = 400
_WORTHWHILE_SHARE = 0.15


def _add_matrices(*matrices: DataFrame) -> DataFrame:
    return (
        union_by_name(matrices).groupBy("src", "dst").agg(F.sum("value").alias("value"))
    )


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    terms = left.toDF("src", "via", "left").join(
        right.toDF("via", "dst", "right"), "via"
    )
    return terms.groupBy("src", "dst").agg(
        F.sum(F.col("left") * F.col("right")).alias("value")
    )


def _sum_of_powers(identity: DataFrame, matrix: DataFrame) -> DataFrame:
    """Invert ``identity - matrix`` by repeated squaring. Each iteration doubles the path length covered."""
    total, power = identity, matrix
    total_checkpointer = IterationCheckpointer("chain-total")
    power_checkpointer = IterationCheckpointer("chain-power")
    while (
        not power.groupBy("src")
        .sum("value")
        .filter(F.col("sum(value)") > _NEGLIGIBLE)
        .isEmpty()
    ):
        total = total_checkpointer.advance(
            _add_matrices(total, _multiply_matrices(power, total))
        )
        power = power_checkpointer.advance(_multiply_matrices(power, power))
    return total


def _dense_sum_of_powers(states: list[int], matrix: DataFrame) -> DataFrame:
    """Invert ``I - matrix`` on the driver for the given states, treating null as an extra absorbing state."""
    labels = [*states, None]
    index = {label: position for position, label in enumerate(labels)}
    paths = np.zeros((len(labels), len(labels)))
    for src, dst, value in matrix.collect():
        paths[index[src], index[dst]] += value
    # Add paths through one pivot state at a time. ``np.linalg.inv`` would give the same result, but with about 100
    # or more states it can hang in a process that has started a JVM.
    for pivot in range(len(states)):
        paths += np.outer(paths[:, pivot], paths[pivot]) / (1 - paths[pivot, pivot])
    inverse = (np.identity(len(labels)) + paths)[:-1]
    rows, columns = np.nonzero(inverse)
    state_ids = pa.array(labels, pa.int64())
    entries = pa.table(
        {
            "src": state_ids.take(rows),
            "dst": state_ids.take(columns),
            "value": inverse[rows, columns],
        }
    )
    return matrix.sparkSession.createDataFrame(entries)


class _EliminationLayer(NamedTuple):
    """An independent set of states: no transitions connect them, so they can be eliminated together.

    ``stays`` is the diagonal matrix of their expected consecutive visits. ``arriving`` and ``leaving`` hold their
    incoming and outgoing transitions, each multiplied by ``stays``.
    """

    stays: DataFrame
    arriving: DataFrame
    leaving: DataFrame


def _select_independent_states(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Select states whose fill-in is within the limit and below that of any adjacent candidate. Break ties by hash."""
    edges = transitions.filter(~F.col("src").eqNullSafe(F.col("dst")))
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "state"))
    fill_in = endpoints.groupBy("state").agg(
        (F.count_if(F.col("end") == 0) * F.sum("end")).alias("detours")
    )
    candidates = (
        states.join(fill_in, "state", "left")
        .fillna({"detours": 0})
        .filter(F.col("detours") <= _FEW_DETOURS)
    )
    ranks = candidates.select(
        "state", F.struct("detours", F.xxhash64("state").alias("lot"), "state")
    )
    conflicts = edges.join(ranks.toDF("src", "src_rank"), "src").join(
        ranks.toDF("dst", "dst_rank"), "dst"
    )
    return candidates.select("state").subtract(
        conflicts.select(F.greatest("src_rank", "dst_rank")["state"])
    )


def _eliminate_layer(
    states: DataFrame, transitions: DataFrame
) -> tuple[_EliminationLayer, DataFrame]:
    """Return the layer for ``states`` and the reduced matrix, where paths through them become direct transitions."""
    self_loops = transitions.filter(F.col("src") == F.col("dst")).select(
        F.col("src").alias("state"), "value"
    )
    visits = 1 / (1 - F.coalesce("value", F.lit(0.0)))
    stays = (
        states.join(self_loops, "state", "left")
        .select("state", "state", visits)
        .toDF("src", "dst", "value")
    )
    edges = transitions.filter(~F.col("src").eqNullSafe(F.col("dst")))
    layer = _EliminationLayer(
        stays, _multiply_matrices(edges, stays), _multiply_matrices(stays, edges)
    )
    remaining = transitions.join(states.toDF("src"), "src", "anti").join(
        states.toDF("dst"), "dst", "anti"
    )
    return layer, materialize(
        _add_matrices(remaining, _multiply_matrices(edges, layer.leaving)), "chain"
    )


def _back_substitute(layer: _EliminationLayer, visits: DataFrame) -> DataFrame:
    """Extend the solved ``visits`` matrix to a layer's states using Takahashi's equations for selected inversion."""
    success_entries = layer.stays.select(F.lit(None).cast("long"), "dst", F.lit(0.0))
    incoming = layer.arriving.union(success_entries).toDF("before", "state", "arriving")
    two_hop_paths = incoming.join(
        layer.leaving.toDF("state", "after", "leaving"), "state"
    )
    cycles = join_null_safe(
        two_hop_paths, visits.toDF("after", "before", "back"), ["after", "before"]
    )
    w_in = F.col("arriving")
    w_back = F.col("back")
    w_out = F.col("leaving")
    terms = [
        ("state", "before", w_out * w_back),
        ("after", "state", w_back * w_in),
        ("state", "state", w_out * w_back * w_in),
    ]
    entries = [
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), value.alias("value"))
        for src, dst, value in terms
    ]
    direct_success = layer.leaving.filter(F.col("dst").isNull())
    return visits.unionByName(
        _add_matrices(
            cycles.select(F.inline(F.array(*entries))), layer.stays, direct_success
        )
    )


def solve_absorbing_chain(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """For each starting ``state``, compute the probability of ``success`` and the expected ``visits`` to that state.

    ``states`` holds an integer ``state`` id and its ``traffic``. ``transitions`` is the transition probability
    matrix, where a null ``dst`` means success and a row's missing probability mass means failure. Absorption must
    be reachable from every state.
    """
    max_hubs = SPARSE_STATES_THRESHOLD.of(states.sparkSession)
    hubs = [
        row.state for row in states.orderBy(F.desc("traffic"), "state").take(max_hubs)
    ]
    rare_states = states.select("state").filter(~F.col("state").isin(hubs))
    num_rare = rare_states.count() if len(hubs) == max_hubs else 0
    layers = []
    states_checkpointer = IterationCheckpointer("rare-states")
    visits_checkpointer = IterationCheckpointer("visits")
    while num_rare > max_hubs:
        layer_states = materialize(
            _select_independent_states(rare_states, transitions), "layer"
        )
        if (layer_size := layer_states.count()) < _WORTHWHILE_SHARE * num_rare:
            break
        layer, transitions = _eliminate_layer(layer_states, transitions)
        layers.append(layer)
        rare_states = states_checkpointer.advance(rare_states.subtract(layer_states))
        num_rare = num_rare - layer_size

    visits = (
        _sparse_sum_of_powers(rare_states, transitions, hubs)
        if num_rare
        else _dense_sum_of_powers(hubs, transitions)
    )
    for layer in reversed(layers):
        visits = visits_checkpointer.advance(_back_substitute(layer, visits))
    return visits.groupBy(F.col("src").alias("state")).agg(
        F.sum(F.when(F.col("dst").isNull(), F.col("value")).otherwise(0.0)).alias(
            "success"
        ),
        F.sum(F.when(F.col("dst") == F.col("src"), F.col("value"))).alias("visits"),
    )


def _sparse_sum_of_powers(
    rare_states: DataFrame, transitions: DataFrame, hubs: list[int]
) -> DataFrame:
    """Sum the powers of ``transitions`` for the diagonal, the success column and the reverse of each transition."""
    from_hub = F.col("src").isin(hubs)
    to_hub = F.col("dst").isNull() | F.col("dst").isin(hubs)
    identity = rare_states.select("state", "state", F.lit(1.0)).toDF(
        "src", "dst", "value"
    )

    rare_to_rare = _sum_of_powers(identity, transitions.filter(~from_hub & ~to_hub))
    entering_rare = materialize(
        _multiply_matrices(transitions.filter(from_hub & ~to_hub), rare_to_rare),
        "chain",
    )
    leaving_rare = materialize(
        _multiply_matrices(rare_to_rare, transitions.filter(~from_hub & to_hub)),
        "chain",
    )
    via_rare = _multiply_matrices(transitions.filter(from_hub & ~to_hub), leaving_rare)
    hub_to_hub = _dense_sum_of_powers(
        hubs, _add_matrices(transitions.filter(from_hub & to_hub), via_rare)
    )

    rare_to_hub = materialize(_multiply_matrices(leaving_rare, hub_to_hub), "chain")
    any_to_hub = hub_to_hub.unionByName(rare_to_hub)
    required_entries = (
        identity.select("src", "dst")
        .union(transitions.select("dst", "src"))
        .filter(~to_hub)
        .distinct()
    )
    via_hub = required_entries.join(any_to_hub.toDF("src", "hub", "there"), "src")
    via_hub = via_hub.join(entering_rare.toDF("hub", "dst", "on"), ["hub", "dst"])
    via_hub = via_hub.select(
        "src", "dst", (F.col("there") * F.col("on")).alias("value")
    )
    return _add_matrices(
        any_to_hub, rare_to_rare, leaving_rare.filter(F.col("dst").isNull()), via_hub
    )
