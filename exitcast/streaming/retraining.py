"""Retrain the models as labelled updates arrive, and promote challengers that outperform the live model.

The feed is split into periods by arrival time. When a period closes, a decision tree and a logistic
regression are trained on the company snapshot as of the period start. These challengers and the live
models are evaluated on the period's labelled updates, which none of them was trained on. A challenger
with more correct predictions than the live model of its kind (the champion) replaces it.

A period closes once a later one begins. If late data arrives for a closed period, it and all later
periods are re-evaluated, so promotion decisions depend on the data and not on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.errors import MissingClassError
from exitcast.functions.columns import utc_month_number
from exitcast.operators.prepare import labelled_examples
from exitcast.operators.scoring import SavedModel, registry_scorer
from exitcast.operators.training import (
    MODEL_KINDS,
    Model,
    fit_all_models,
    to_mllib_vectors,
)
from exitcast.runtime import cached, fit_concurrently, new_scratch_path, create_local_df
from exitcast.sources.registry import (
    RegistryEntry,
    ModelRegistry,
    read_registry,
    build_registry,
    write_registry,
)
from exitcast.sources.tables import UPDATES_SCHEMA, read_table, table_path
from exitcast.streaming.companies import (
    VERSIONS_SCHEMA,
    drop_deleted,
    latest_versions,
    snapshot_to_versions,
    updates_to_versions,
)
from exitcast.streaming.feeds import AVAILABLE_NOW, TriggerConfig, read_feed, run_stream
from exitcast.streaming.tables import AppendOnlyTable, DeduplicatedFeed

MONTHS_PER_PERIOD = 3


class PromotionDecision(NamedTuple):
    """The evaluation result for one model kind and period. There is no challenger if a training class is missing.

    For the open period, the metrics and ``is_promoted`` are ``None``.
    """

    period_start: date
    model: str
    n_train: int | None = None
    n_test: int | None = None
    live_model_id: int | None = None
    live_correct: int | None = None
    refit_model_id: int | None = None
    refit_correct: int | None = None
    is_promoted: bool | None = None


DECISIONS_SCHEMA = (
    "period_start date, model string, n_train bigint, n_test bigint, live_model_id bigint, live_correct bigint,"
    " refit_model_id bigint, refit_correct bigint, is_promoted boolean"
)


class Challenger(NamedTuple):
    """A model trained on data as of a period's start, and the id it will be registered under."""

    period_start: date
    kind: str
    n_train: int
    model_id: int | None
    model: Model | None


def _train_challengers(
    period_start: date, snapshot: DataFrame, first_id: int
) -> list[Challenger]:
    """Train one challenger per model kind on the company ``snapshot`` as of ``period_start``."""
    with cached(to_mllib_vectors(labelled_examples(drop_deleted(snapshot)))) as train:
        n_train = train.count()
        try:
            models = fit_all_models(train)
        except MissingClassError:
            return [
                Challenger(period_start, kind, n_train, None, None)
                for kind in MODEL_KINDS
            ]
    return [
        Challenger(period_start, kind, n_train, first_id + i, models[kind])
        for i, kind in enumerate(MODEL_KINDS)
    ]


def decide_promotions(
    live_models: Sequence[SavedModel],
    challengers: Sequence[Challenger],
    eval_counts: dict[tuple[int, date], tuple[int, int]],
) -> list[PromotionDecision]:
    """Compare challengers with champions chronologically. A promoted challenger is the next period's champion.

    ``eval_counts`` maps (model id, period start) to (test row count, correct prediction count).
    """
    champion_ids = {
        kind: [model.model_id for model in live_models if model.model == kind]
        for kind in MODEL_KINDS
    }
    decisions = []
    for period, kind, n_train, challenger_id, _ in challengers:
        n_correct = {
            i: eval_counts.get((i, period), (0, 0))[1]
            for i in (*champion_ids[kind], challenger_id)
            if i is not None
        }
        n_test = max(
            (
                n_rows
                for (_, eval_period), (n_rows, _) in eval_counts.items()
                if eval_period == period
            ),
            default=0,
        )
        champion_id = max(champion_ids[kind], key=n_correct.get, default=None)
        is_promoted = challenger_id is not None and n_correct[
            challenger_id
        ] > n_correct.get(champion_id, 0)
        decisions.append(
            PromotionDecision(
                period,
                kind,
                n_train,
                n_test,
                champion_id,
                n_correct.get(champion_id),
                challenger_id,
                n_correct.get(challenger_id),
                is_promoted,
            )
        )
        if is_promoted:
            champion_ids[kind] = [challenger_id]
    return decisions


@dataclass(frozen=True)
class RetrainingJob:
    """The inputs and output tables of a retraining job."""

    companies: DataFrame
    model_dir: str
    output_dir: str
    months: int = MONTHS_PER_PERIOD

    @property
    def spark(self) -> SparkSession:
        return self.companies.sparkSession

    @property
    def decisions(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.output_dir}/decisions", DECISIONS_SCHEMA
        )

    def _registry_folder(self, batch_id: int) -> str:
        return f"{self.output_dir}/registry/batch={batch_id}"

    def current_model_dir(self) -> str:
        """Return the registry directory as of the latest decision, for scoring jobs to load."""
        batch_ids = self.decisions.batch_ids()
        return self._registry_folder(batch_ids[-1]) if batch_ids else self.model_dir

    def current_decisions(self) -> DataFrame:
        """Return the latest revision of the decisions. Each batch in the table is a complete revision."""
        return self.decisions.read(self.decisions.batch_ids()[-1:])

    def _start_of(self, period: int) -> date:
        year, month = divmod(period * self.months, 12)
        return date(year, month + 1, 1)

    def _snapshots(
        self,
        update_feed: DeduplicatedFeed,
        periods: Sequence[int],
        start_index: int,
        batch_id: int,
    ) -> list[DataFrame]:
        """Write and return start-of-period snapshots for ``periods[start_index:]``, each built from the previous one."""

        def get_snapshot_table(period: int) -> AppendOnlyTable:
            return AppendOnlyTable(
                self.spark,
                f"{self.output_dir}/companies/{self._start_of(period)}",
                VERSIONS_SCHEMA,
            )

        for index in range(start_index, len(periods)):
            versions = snapshot_to_versions(self.companies)
            if index:
                previous_table = get_snapshot_table(periods[index - 1])
                changes = update_feed.before(batch_id + 1, [periods[index - 1]])
                versions = previous_table.read(
                    previous_table.batch_ids()[-1:]
                ).unionByName(updates_to_versions(changes))
            get_snapshot_table(periods[index]).append(
                latest_versions(versions), batch_id
            )
        return [
            get_snapshot_table(period).read([batch_id])
            for period in periods[start_index:]
        ]

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of updates and evaluate the periods it closes or invalidates. Other periods are skipped."""
        batch = batch.withColumn(
            "period", F.floor(utc_month_number("received_at") / self.months)
        )
        update_feed = DeduplicatedFeed(
            self.spark, f"{self.output_dir}/updates", batch.schema, "update_id"
        )
        batch_periods = update_feed.take(batch, batch_id)[1]
        prior_periods = update_feed.periods_before(batch_id)
        if (
            batch_periods <= {max(prior_periods, default=None)}
            or batch_id in self.decisions.batch_ids()
        ):
            return

        *closed_periods, open_period = sorted(prior_periods | batch_periods)
        first_stale_period = min([*batch_periods, *sorted(prior_periods)[-1:]])
        start_index = sum(period < first_stale_period for period in closed_periods)
        retained_rows = (
            self.current_decisions()
            .where(F.col("period_start") < self._start_of(first_stale_period))
            .collect()
        )
        decisions = sorted(PromotionDecision(*row) for row in retained_rows)

        # Roll the registry back to its state before the first period being evaluated.
        initial_registry = read_registry(self.spark, self.model_dir)
        first_id = initial_registry.next_id()
        retained_ids = [decision.refit_model_id for decision in decisions]
        current_registry = read_registry(self.spark, self.current_model_dir())
        registry = initial_registry.union(
            current_registry.only([i for i in retained_ids if i is not None])
        )

        if period_starts := list(map(self._start_of, closed_periods[start_index:])):
            snapshots = self._snapshots(
                update_feed, closed_periods, start_index, batch_id
            )
            first_model_ids = [
                first_id + index * len(MODEL_KINDS)
                for index in range(start_index, len(closed_periods))
            ]
            tasks = zip(period_starts, snapshots, first_model_ids, strict=True)
            challengers = sum(
                fit_concurrently(
                    snapshots[-1], lambda task: _train_challengers(*task), tasks
                ),
                [],
            )
            entries = [
                RegistryEntry(challenger.model_id, "candidate", challenger.model)
                for challenger in challengers
                if challenger.model is not None
            ]
            candidates = build_registry(self.spark, entries)

            scorer = registry_scorer(
                _update_model_stages(registry, decisions).live().union(candidates)
            )
            test_updates = update_feed.before(
                batch_id + 1, closed_periods[start_index:]
            ).where(~F.col("is_deleted"))
            eval_rows = scorer.hits(
                labelled_examples(test_updates, keep=["period"]), ["period"]
            ).collect()
            eval_counts = {
                (model_id, self._start_of(period)): counts
                for model_id, period, *counts in eval_rows
            }
            decisions += decide_promotions(
                [model for model in scorer.models if model.stage == "live"],
                challengers,
                eval_counts,
            )
            registry = registry.union(candidates)

        # Write the decisions last: committing them is what makes this registry the current one.
        write_registry(
            _update_model_stages(registry, decisions), self._registry_folder(batch_id)
        )
        decisions += [
            PromotionDecision(self._start_of(open_period), kind) for kind in MODEL_KINDS
        ]
        self.decisions.append(
            create_local_df(self.spark, decisions, DECISIONS_SCHEMA).coalesce(1),
            batch_id,
        )


def _update_model_stages(
    registry: ModelRegistry, decisions: Sequence[PromotionDecision]
) -> ModelRegistry:
    """Mark each kind's last promoted challenger as live; retire the models it replaced and all other challengers."""
    promoted_ids = {
        decision.model: decision.refit_model_id
        for decision in decisions
        if decision.is_promoted
    }
    challenger_ids = [
        decision.refit_model_id
        for decision in decisions
        if decision.refit_model_id is not None
    ]
    should_retire = F.col("model_id").isin(challenger_ids) | (
        (F.col("stage") == "live") & F.col("model").isin(list(promoted_ids))
    )
    stage = F.when(F.col("model_id").isin(list(promoted_ids.values())), "live").when(
        should_retire, "retired"
    )
    return replace(
        registry,
        saved_models=registry.saved_models.withColumn(
            "stage", stage.otherwise(F.col("stage"))
        ),
    )


def run_retraining(
    job: RetrainingJob, updates_path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Process the change feed and return each period's promotion decisions with champion and challenger accuracy."""
    updates = read_feed(job.spark, updates_path, UPDATES_SCHEMA, pace)
    run_stream(
        job.spark, updates.writeStream.foreachBatch(job.take), job.output_dir, pace
    )
    accuracies = {
        f"{role}_accuracy": F.try_divide(f"{role}_correct", "n_test")
        for role in ("live", "refit")
    }
    return job.current_decisions().withColumns(
        {"is_decided": F.col("is_promoted").isNotNull(), **accuracies}
    )


def stream_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain quarterly and return how each challenger compared with the live model and whether it was promoted."""
    job = RetrainingJob(
        read_table(spark, data_dir, "startups"),
        data_dir,
        new_scratch_path(spark, "retraining"),
    )
    return run_retraining(job, table_path(data_dir, "startup_updates"))
