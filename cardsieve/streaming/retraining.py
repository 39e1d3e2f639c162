"""Drift detection, retraining and model promotion in a stream separate from the scorer.

The two streams share only the topic and the model folder, so training does not block scoring.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardsieve.folders import Folder
from cardsieve.functions.identity import random_fraction
from cardsieve.models.artifacts import save_fitted
from cardsieve.models.registry import ModelFolder
from cardsieve.models.scoring import with_scores
from cardsieve.models.selection import history_with_traffic, promote_if_better
from cardsieve.models.training import PLAIN_FOREST, Recipe, Trainer
from cardsieve.operators.drift import BINS, FeatureBaseline, population_stability_index
from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.splitting import SEED
from cardsieve.schema import FIELD_COLUMNS, FIELD_SCHEMA, PREDICTORS, to_column_name
from cardsieve.sources.messages import parse_valid_events
from cardsieve.sources.tables import Batch, BatchTable

log = logging.getLogger(__name__)

DRIFT_THRESHOLD = 0.1
VALUES_PER_WINDOW = 20 * BINS
HOLDOUT_FRACTION = 0.3

# Exclude calendar features: a few days of traffic never match a month's weekday distribution.
MONITORED_FEATURES = tuple(
    name for name in PREDICTORS if name not in ("DayOfWeek", "IsWeekend")
)

# Without drift, PSI times the effective sample size is approximately chi-squared with nine degrees
# of freedom. Anything up to this value is treated as sampling noise.
_PSI_NOISE_FACTOR = 34.0
_DRIFT_STATE_SCHEMA = "name string, edges array<double>, baseline array<bigint>, pending array<bigint>, since bigint"
_DRIFT_CHECK_SCHEMA = (
    "event_count bigint, feature_name string, psi double, retrained boolean, promoted boolean,"
    f" model_version bigint, watches array<struct<{_DRIFT_STATE_SCHEMA}>>"
)


class _DriftState(NamedTuple):
    """A feature's baseline histogram and its pending bin counts from batch ``since`` onward."""

    name: str
    edges: list[float | None]
    baseline: list[int]
    pending: list[int]
    since: int

    def excess(self, psi: float) -> float:
        """Return the PSI minus the allowance for sampling noise."""
        return psi - _PSI_NOISE_FACTOR * (
            1 / sum(self.pending) + 1 / sum(self.baseline)
        )


class DriftMonitor:
    """Micro-batch handler for ``start_stream`` that detects feature drift and retrains the model.

    Each feature accumulates values across batches until it has ``min_window_size`` of them. The
    window is then compared with the baseline, so every value is checked once regardless of batch
    size. The baseline starts as the history and is replaced by the checked window on retraining,
    so a persistent shift triggers only one retraining.

    A fixed fraction of labelled traffic is held out, and a candidate is promoted only if it beats
    the current model on that holdout set. All state is stored in the ``traffic`` and ``checks``
    tables, so the monitor resumes after a restart. A replayed batch creates no duplicate version.
    """

    def __init__(
        self,
        labelled_history: DataFrame,
        models: ModelFolder,
        folder: Folder,
        name: str = "forest",
        recipe: Recipe = PLAIN_FOREST,
        limit: float = DRIFT_THRESHOLD,
        min_window_size: int = VALUES_PER_WINDOW,
    ):
        self.history = labelled_history
        self.models = models
        self.name = name
        self.recipe = recipe
        self.limit = limit
        self.window_values = min_window_size
        self.traffic = BatchTable(folder / "traffic", f"msg_id bigint, {FIELD_SCHEMA}")
        self.checks = BatchTable(folder / "checks", _DRIFT_CHECK_SCHEMA)

    def __call__(self, messages: DataFrame, batch: Batch) -> None:
        self.traffic.append(
            parse_valid_events(messages).select("msg_id", *FIELD_COLUMNS), batch
        )
        if self.checks.holds(batch):
            return
        batch_df = self.traffic.read_batch(batch)
        states = _update_pending_counts(self._watches_before(batch), batch_df)
        ready_states = [
            state for state in states if sum(state.pending) >= self.window_values
        ]
        excess_psi, feature, psi = self._worst_drift(ready_states)

        next_batch_id = batch.batch_id + 1
        reset_states = [
            state._replace(pending=[0] * BINS, since=next_batch_id)
            for state in ready_states
        ]
        drifted, promoted = excess_psi > self.limit, False
        if drifted:
            log.info(
                "batch %d: %s drifted (PSI %.4f), retraining",
                batch.batch_id,
                feature,
                psi,
            )
            promoted = self._retrain(batch)
            reset_states = _init_drift_states(
                self._windows(ready_states, batch),
                [s.name for s in ready_states],
                next_batch_id,
            )
        pending_states = [state for state in states if state not in ready_states]
        version = self.models.current_version(self.name)
        check_row = (
            batch_df.count(),
            feature,
            psi,
            drifted,
            promoted,
            version,
            [*reset_states, *pending_states],
        )
        self.checks.append(
            create_local_frame(messages.sparkSession, [check_row], _DRIFT_CHECK_SCHEMA),
            batch,
        )

    def _watches_before(self, batch: Batch) -> list[_DriftState]:
        previous_check = self.checks.read_batch(
            batch._replace(batch_id=batch.batch_id - 1)
        ).first()
        if previous_check is None:
            return _init_drift_states(self.history, MONITORED_FEATURES, batch.batch_id)
        return [_DriftState(*state) for state in previous_check.watches]

    def _worst_drift(
        self, states: Sequence[_DriftState]
    ) -> tuple[float, str | None, float | None]:
        """Return the largest noise-adjusted PSI with its feature name and raw PSI."""
        states_df = create_local_frame(
            self.history.sparkSession, states, _DRIFT_STATE_SCHEMA
        )
        states_with_psi = zip(
            states,
            states_df.select(
                population_stability_index("pending", "baseline")
            ).collect(),
        )
        drifts = [
            (s.excess(psi), s.name, psi)
            for s, (psi,) in states_with_psi
            if psi is not None
        ]
        return max(drifts, default=(0.0, None, None))

    def _windows(self, states: Sequence[_DriftState], batch: Batch) -> DataFrame:
        """Return recent traffic with each given feature nulled outside its pending window."""
        batch_id = col("batch_id")
        recent_df = self.traffic.read().filter(
            (col("run_id") == batch.run_id) & (batch_id >= min(s.since for s in states))
        )
        window_starts = {to_column_name(state.name): state.since for state in states}
        return recent_df.withColumns(
            {c: when(batch_id >= start, col(c)) for c, start in window_starts.items()}
        )

    def _retrain(self, batch: Batch) -> bool:
        """Train a candidate, or reuse this batch's on a retry; return whether it is promoted."""
        labelled_df = self.traffic.read().filter("is_fraud IS NOT NULL")
        is_holdout = random_fraction("msg_id", "held-out", SEED) < HOLDOUT_FRACTION
        origin = f"{batch.run_id}-{batch.batch_id}"
        version = self.models.version_from(self.name, origin)
        if version is None:
            train_df = history_with_traffic(
                self.history, labelled_df.filter(~is_holdout)
            )
            version, _ = save_fitted(
                Trainer(train_df).fit(self.recipe), self.models, self.name, origin
            )
        if version == self.models.current_version(self.name):
            return True
        scored_df = with_scores(
            labelled_df.filter(is_holdout),
            deployed_prob=self.models.load(self.name),
            candidate_prob=self.models.load(self.name, version),
        )
        return promote_if_better(scored_df, self.models, self.name, version)


def _init_drift_states(
    df: DataFrame, names: Sequence[str], start_batch_id: int
) -> list[_DriftState]:
    baseline = FeatureBaseline.fit(df, names)
    return [
        _DriftState(*fields, [0] * BINS, start_batch_id)
        for fields in zip(names, baseline.edges, baseline.sizes)
    ]


def _update_pending_counts(
    states: Sequence[_DriftState], batch_df: DataFrame
) -> list[_DriftState]:
    names, edges, baseline_counts, pending_counts, _ = zip(*states)
    updated_counts = np.add(
        pending_counts,
        FeatureBaseline(names, edges, baseline_counts).sizes_in(batch_df),
    ).tolist()
    return [
        state._replace(pending=counts) for state, counts in zip(states, updated_counts)
    ]
