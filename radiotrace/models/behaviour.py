"""Hidden Markov model that classifies each tag's hours as moving, resting or stopped.

Each hour is encoded as one observation symbol: either silence, or the change in the strongest
signal since the tag was last detected combined with the number of detecting nodes. Emission and
transition probabilities are fitted across all tags with Baum-Welch, so there are no hand-tuned
thresholds, and a single outlier hour does not override the hours around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import HOUR, local_time
from radiotrace.scaling.buckets import shipped
from radiotrace.session import checkpoint

STATES = ("moving", "resting", "stopped")

# A longer gap means that the tag is out of range or its station is down, not that it is resting.
MAX_REST_HOURS = 24

_SILENT_SYMBOL = 0
# Bins: same strongest node with an RSSI change of <2, <4, <8 or >=8 dB, or a different node.
_N_CHANGE_BINS = 5
# Bins: 1, 2-3 or 4+ nodes.
_N_NODE_COUNT_BINS = 3
_N_SYMBOLS = 1 + _N_CHANGE_BINS * _N_NODE_COUNT_BINS
_PADDING_SYMBOL = _N_SYMBOLS
_MAX_HOURS_PER_BLOCK = 1_000_000


class BehaviourModel(NamedTuple):
    """HMM parameters: the initial state, transition and emission probabilities.

    A gap of more than ``longest_rest`` hours is treated as missing data. Transitions still apply
    for each of its hours, so the longer the gap, the less the state after it depends on the state
    before it.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    longest_rest: int = MAX_REST_HOURS


def build_hourly_series(pings: DataFrame) -> DataFrame:
    """Return one row per tag, with ``symbols`` and ``n_pings`` arrays over its detection ``hours``.

    Pings are aggregated by hour before being collected, so the time range bounds the array length.
    """
    previous_top_expr = "lag(top) OVER (PARTITION BY tag_id ORDER BY hour)"
    change_bin_expr = (
        "if(before.node_id = top.node_id,"
        f" least(floor(log2(greatest(abs(top.rssi - before.rssi), 1))), {_N_CHANGE_BINS - 2}),"
        f" {_N_CHANGE_BINS - 1})"
    )
    node_count_bin_expr = f"least(floor(log2(n_nodes)), {_N_NODE_COUNT_BINS - 1})"
    return checkpoint(
        pings.groupBy(
            "tag_id",
            F.floor(F.unix_micros("ping_time") / HOUR).alias("hour"),
            "node_id",
        )
        .agg(F.expr("count(*) AS n"), F.expr("avg(rssi) AS rssi"))
        .groupBy("hour", "tag_id")
        .agg(
            F.expr("sum(n) AS n_pings"),
            F.expr("count(*) AS n_nodes"),
            F.expr("max(struct(rssi, node_id)) AS top"),
        )
        .selectExpr("*", f"{previous_top_expr} AS before")
        .selectExpr(
            "*",
            f"int(1 + {change_bin_expr} * {_N_NODE_COUNT_BINS} + {node_count_bin_expr}) AS symbol",
        )
        .groupBy("tag_id")
        .agg(F.expr("sort_array(collect_list(struct(hour, symbol, n_pings))) AS s"))
        .selectExpr("tag_id", "s.hour AS hours", "s.symbol AS symbols", "s.n_pings")
    )


def fit_behaviour_model(
    series: DataFrame,
    longest_rest: int = MAX_REST_HOURS,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
) -> BehaviourModel:
    """Fit the model to the full series of every tag using Baum-Welch.

    Each iteration aggregates a few dozen expected counts on the cluster. Fitting stops when the
    relative log-likelihood improvement falls below ``tolerance``, or after ``max_iterations``.
    """
    model = BehaviourModel(*_initial_parameters(), longest_rest)
    best_log_likelihood = -np.inf
    prior = np.concatenate([table.ravel() for table in _initial_parameters()])
    for _ in range(max_iterations):
        e_step = partial(shipped(_compute_expected_counts), model=model)
        totals_df = (
            series.mapInPandas(e_step, "slot int, total double")
            .groupBy("slot")
            .sum("total")
        )
        sums = np.array([total for _, total in sorted(totals_df.collect())])
        if not len(sums):
            break
        start, transitions, emissions = np.split(sums[1:] + prior, [3, 12])
        tables = _normalise_rows(
            start, transitions.reshape(3, 3), emissions.reshape(3, _N_SYMBOLS)
        )
        model = BehaviourModel(*tables, longest_rest)
        if sums[0] - best_log_likelihood <= tolerance * abs(sums[0]):
            break
        best_log_likelihood = sums[0]
    return model


def decode_behaviour_episodes(
    series: DataFrame, model: BehaviourModel, timezone: str
) -> DataFrame:
    """Decode the most probable ``state`` per hour and group each tag's hours into episodes.

    Returns:
        ``tag_id``, ``state``, the timestamps ``started_at`` and ``ended_at``, ``local_start``,
        ``n_hours``, ``n_pings``, ``confidence`` (the state's mean posterior probability) and
        ``presumed_death``. The last is true for a stopped episode that lasts until the tag's final
        ping; its start estimates when the animal died or shed the tag.
    """
    schema = (
        "tag_id string, state string, first bigint, last bigint, n_pings bigint, "
        "confidence double, presumed_death boolean"
    )
    return (
        series.mapInPandas(partial(shipped(_decode_episodes), model=model), schema)
        .selectExpr("*", f"timestamp_micros(first * {HOUR}) AS started_at")
        .withColumn("local_start", local_time("started_at", timezone))
        .selectExpr(
            "tag_id",
            "state",
            "started_at",
            f"timestamp_micros((last + 1) * {HOUR}) AS ended_at",
            "local_start",
            "last - first + 1 AS n_hours",
            "n_pings",
            "confidence",
            "presumed_death",
        )
    )


def _initial_parameters() -> list[np.ndarray]:
    """Return rough initial parameters that only fix each state's meaning; fitting refines them."""
    variable_signal = np.array([1, 1, 1, 1, 6])
    steady_signal = np.array([6, 3, 1, 0.2, 1])
    many_nodes = np.array([1, 2, 3])
    few_nodes = np.array([3, 2, 0.5])
    emissions = []
    for p_silent, change_weights, node_weights in (
        (0.3, variable_signal, many_nodes),
        (0.9, variable_signal, many_nodes),
        (0.5, steady_signal, few_nodes),
    ):
        symbol_weights = np.outer(change_weights, node_weights).ravel()
        emissions.append(
            [p_silent, *(1 - p_silent) * symbol_weights / symbol_weights.sum()]
        )
    transitions = [[0.92, 0.08, 1e-3], [0.12, 0.88, 1e-3], [1e-4, 1e-4, 1.0]]
    return _normalise_rows(
        np.array([0.6, 0.3, 0.1]), np.array(transitions), np.array(emissions)
    )


def _normalise_rows(*tables: np.ndarray) -> list[np.ndarray]:
    return [table / table.sum(axis=-1, keepdims=True) for table in tables]


class _Timeline(NamedTuple):
    """A tag's observation sequence, with short gaps filled with the silent symbol.

    ``elapsed`` holds the hours since the previous symbol; ``places`` holds the indices of the
    hours with detections.
    """

    symbols: np.ndarray
    elapsed: np.ndarray
    places: np.ndarray


def _build_timeline(
    hours: np.ndarray, symbols: np.ndarray, longest_rest: int
) -> _Timeline:
    hour_deltas = np.diff(hours, prepend=hours[0])
    is_long_gap = hour_deltas > longest_rest + 1
    detection_indices = np.cumsum(np.where(is_long_gap, 1, hour_deltas))
    filled_symbols = np.full(detection_indices[-1] + 1, _SILENT_SYMBOL)
    elapsed = np.ones(detection_indices[-1] + 1, int)
    filled_symbols[detection_indices], elapsed[detection_indices[is_long_gap]] = (
        symbols,
        hour_deltas[is_long_gap],
    )
    return _Timeline(filled_symbols, elapsed, detection_indices)


def _batch_timelines(
    timelines: list[_Timeline],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Batch whole timelines of similar length into padded (step, timeline) matrices of bounded size."""
    remaining = sorted(range(len(timelines)), key=lambda i: -len(timelines[i].symbols))
    while remaining:
        max_length = len(timelines[remaining[0]].symbols)
        batch_size = max(_MAX_HOURS_PER_BLOCK // max_length, 1)
        batch_indices, remaining = remaining[:batch_size], remaining[batch_size:]
        observations = np.full((max_length, len(batch_indices)), _PADDING_SYMBOL)
        elapsed = np.ones_like(observations)
        for column, (symbols, hours, _) in enumerate(
            timelines[i] for i in batch_indices
        ):
            observations[: len(symbols), column], elapsed[: len(symbols), column] = (
                symbols,
                hours,
            )
        yield batch_indices, observations, elapsed


def _forward_backward(
    model: BehaviourModel, observations: np.ndarray, elapsed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the state posteriors per step, the expected transition counts and the log-likelihood.

    A step spanning n hours uses the n-th power of the transition matrix.
    """
    durations = np.unique(elapsed)
    duration_indices = np.searchsorted(durations, elapsed)
    transition_powers = np.array(
        [np.linalg.matrix_power(model.transitions, hours) for hours in durations]
    )
    likelihoods = np.vstack([model.emissions.T, np.ones(len(STATES))])[observations]
    forward = np.empty_like(likelihoods)
    backward = np.ones_like(likelihoods)
    scale = np.empty((*observations.shape, 1))
    for t in range(len(observations)):
        predicted = (
            np.einsum(
                "li,lij->lj", forward[t - 1], transition_powers[duration_indices[t]]
            )
            if t
            else model.start
        )
        joint = predicted * likelihoods[t]
        scale[t] = joint.sum(axis=1, keepdims=True)
        forward[t] = joint / scale[t]
    likelihoods /= scale
    for t in range(len(observations) - 1, 0, -1):
        backward[t - 1] = np.einsum(
            "lij,lj->li",
            transition_powers[duration_indices[t]],
            likelihoods[t] * backward[t],
        )
    next_state_weights = (
        likelihoods * backward * (observations != _PADDING_SYMBOL)[..., None]
    )[1:]
    endpoint_weights = np.zeros_like(transition_powers)
    for i, j in np.ndindex(model.transitions.shape):
        weights = forward[:-1, :, i] * next_state_weights[..., j]
        endpoint_weights[:, i, j] = np.bincount(
            duration_indices[1:].ravel(), weights.ravel(), len(durations)
        )
    transition_counts = sum(
        _expected_hourly_transitions(model.transitions, *args)
        for args in zip(endpoint_weights, durations)
    )
    return forward * backward, transition_counts, np.log(scale).sum()


def _expected_hourly_transitions(
    transitions: np.ndarray, endpoint_weights: np.ndarray, hours: int
) -> np.ndarray:
    """Return expected hourly transition counts for steps of ``hours``, given start/end state weights.

    The upper-right block of the matrix power sums over every hour at which a transition can occur.
    """
    transposed, n = transitions.T, len(transitions)
    block_power = np.linalg.matrix_power(
        np.block([[transposed, endpoint_weights], [np.zeros((n, n)), transposed]]),
        hours,
    )
    return transitions * block_power[:n, n:]


def _compute_expected_counts(
    frames: Iterator[pd.DataFrame], model: BehaviourModel
) -> Iterator[pd.DataFrame]:
    """Run the E-step, yielding the log-likelihood, then the start, transition and emission counts."""
    for frame in frames:
        timelines = [
            _build_timeline(tag.hours, tag.symbols, model.longest_rest)
            for tag in frame.itertuples()
        ]
        for _, observations, elapsed in _batch_timelines(timelines):
            posteriors, transition_counts, log_likelihood = _forward_backward(
                model, observations, elapsed
            )
            emission_counts = [
                np.bincount(observations.ravel(), weights.ravel(), _PADDING_SYMBOL + 1)[
                    :_PADDING_SYMBOL
                ]
                for weights in np.moveaxis(posteriors, -1, 0)
            ]
            start_counts = posteriors[0].sum(axis=0)
            totals = np.concatenate(
                [
                    [log_likelihood],
                    start_counts,
                    transition_counts.ravel(),
                    *emission_counts,
                ]
            )
            yield pd.DataFrame(
                {"slot": np.arange(len(totals), dtype="int32"), "total": totals}
            )


def _decode_episodes(
    frames: Iterator[pd.DataFrame], model: BehaviourModel
) -> Iterator[pd.DataFrame]:
    for frame in frames:
        tags = list(frame.itertuples())
        timelines = [
            _build_timeline(tag.hours, tag.symbols, model.longest_rest) for tag in tags
        ]
        for batch_indices, observations, elapsed in _batch_timelines(timelines):
            posteriors = _forward_backward(model, observations, elapsed)[0]
            episodes_by_tag = [
                _split_into_episodes(tags[i], timelines[i].places, posteriors[:, k])
                for k, i in enumerate(batch_indices)
            ]
            yield pd.DataFrame(
                {
                    c: np.concatenate([episodes[c] for episodes in episodes_by_tag])
                    for c in episodes_by_tag[0]
                }
            )


def _split_into_episodes(
    tag: tuple, detection_indices: np.ndarray, posteriors: np.ndarray
) -> dict[str, np.ndarray]:
    """Split a tag's timeline at state changes, and at long gaps unless stopped on both sides."""
    steps = np.arange(detection_indices[-1] + 1)
    last_detection = np.searchsorted(detection_indices, steps, side="right") - 1
    hours = tag.hours[last_detection] + steps - detection_indices[last_detection]
    states = posteriors[steps].argmax(axis=1)
    stopped_state = STATES.index("stopped")
    is_boundary = (np.diff(states) != 0) | (
        (np.diff(hours) > 1) & (states[1:] != stopped_state)
    )
    starts = np.flatnonzero(np.r_[True, is_boundary])
    ends = np.flatnonzero(np.r_[is_boundary, True])
    ping_counts = np.zeros(len(steps), "int64")
    ping_counts[detection_indices] = tag.n_pings
    return {
        "tag_id": np.array([tag.tag_id] * len(starts), dtype=object),
        "state": np.array(STATES, dtype=object)[states[starts]],
        "first": hours[starts],
        "last": hours[ends],
        "n_pings": np.add.reduceat(ping_counts, starts),
        "confidence": np.add.reduceat(posteriors[steps, states], starts)
        / (ends - starts + 1),
        "presumed_death": (states[starts] == stopped_state) & (ends == steps[-1]),
    }
