"""Fit multiple logistic regressions in shared passes over the data.

Spark ML needs twenty or more passes per model. Here each pass takes a Newton step for all models at once,
converging to high precision in about eight passes. This suits cross-validation and coefficient reporting.
Each task computes partial sums of every model's loss, gradient and Hessian; only those sums leave the
executors.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from subtide.learning.logistic import LogisticModel, sigmoid
from subtide.learning.newton import NewtonOptimizer, compute_loss_sums
from subtide.learning.scaling import TrainingSummary, summarize
from subtide.operators.frames import create_local_df
from subtide.storage.scratch import cached

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class ModelSpec:
    """Settings for one model: the data splits to train on (`parts`) and the inverse regularisation strength (`c`)."""

    summary: TrainingSummary
    parts: Sequence[int] = (0,)
    c: float = 1.0


def to_training_examples(
    df: DataFrame, predictors: Sequence[str], label: str, part: str | None = None
) -> DataFrame:
    """Project `df` to a split id `part`, an array `x` of unscaled predictors and a binary `label`."""
    features_sql = ", ".join(f"double({name})" for name in predictors)
    return df.selectExpr(
        f"{part or 0} AS part", f"array({features_sql}) AS x", f"{label} AS label"
    )


def _pack_blocks(examples_df: DataFrame) -> DataFrame:
    """Serialize examples into one binary `block` (a matrix of labels and predictors) per split and Arrow batch.

    Transferring individual rows to Python costs far more than the computation, so it is done only once.
    """

    def pack_batches(batches: Batches) -> Batches:
        for unsorted_batch in batches:
            batch = unsorted_batch.sort_by("part")
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            matrix = np.column_stack([batch["label"], x])
            parts, offsets = np.unique(batch["part"], return_index=True)
            yield pa.record_batch(
                {
                    "part": parts,
                    "block": [rows.tobytes() for rows in np.split(matrix, offsets[1:])],
                }
            )

    return examples_df.mapInArrow(pack_batches, "part int, block binary")


def _make_loss_aggregator(
    optimizers: dict[ModelSpec, NewtonOptimizer],
) -> Callable[[Batches], Batches]:
    """Build a function that sums `compute_loss_sums` over a partition, with one `slot` per model and element."""
    models_by_part = defaultdict(list)
    for model_id, (spec, optimizer) in enumerate(optimizers.items()):
        scaling = spec.summary.scaling
        for part in spec.parts:
            models_by_part[part].append(
                (
                    model_id,
                    np.array(scaling.means),
                    np.array(scaling.factors),
                    optimizer.terms,
                )
            )

    def aggregate_partition(batches: Batches) -> Batches:
        totals = defaultdict(float)
        for batch in batches:
            for part, block in zip(
                batch["part"].to_pylist(), batch["block"].to_pylist()
            ):
                for model_id, means, factors, coefficients in models_by_part[part]:
                    matrix = np.frombuffer(block).reshape(-1, 1 + len(means))
                    totals[model_id] += compute_loss_sums(
                        (matrix[:, 1:] - means) * factors, matrix[:, 0], coefficients
                    )
        for model_id, sums in totals.items():
            yield pa.record_batch(
                {"slot": model_id * len(sums) + np.arange(len(sums)), "value": sums}
            )

    return aggregate_partition


def fit_models(
    examples_df: DataFrame, specs: Sequence[ModelSpec]
) -> list[LogisticModel]:
    """Fit one model per spec on `examples_df`, which must have the schema produced by `to_training_examples`."""
    baselines = {spec: LogisticModel.base_rate(spec.summary) for spec in specs}
    optimizers = {
        spec: NewtonOptimizer(
            [baseline.intercept, *baseline.weights],
            spec.c,
            is_done=not baseline.saw_both_labels,
        )
        for spec, baseline in baselines.items()
    }
    with cached(_pack_blocks(examples_df)) as blocks_df:
        while active := {
            spec: optimizer
            for spec, optimizer in optimizers.items()
            if not optimizer.is_done
        }:
            partial_sums_df = blocks_df.mapInArrow(
                _make_loss_aggregator(active), "slot bigint, value double"
            )
            totals = (
                partial_sums_df.groupBy("slot")
                .agg(F.sum("value").alias("value"))
                .toArrow()
                .sort_by("slot")
            )
            for optimizer, sums in zip(
                active.values(), totals["value"].to_numpy().reshape(len(active), -1)
            ):
                optimizer.advance(sums)
    return [
        LogisticModel(
            spec.summary.scaling, optimizer.terms[0], tuple(optimizer.terms[1:])
        )
        for spec, optimizer in optimizers.items()
    ]


def fit_logistic_precise(
    df: DataFrame, predictors: Sequence[str], label: str
) -> LogisticModel:
    """Fit the same model as `fit_logistic` to higher precision, for reporting coefficients rather than predictions."""
    return fit_models(
        to_training_examples(df, predictors, label),
        [ModelSpec(summarize(df, predictors, label))],
    )[0]


def predict_with_models(
    df: DataFrame,
    predictors: Sequence[str],
    part: str,
    models: Sequence[tuple[int, LogisticModel]],
) -> DataFrame:
    """Score each row with every model assigned to its `part`, adding `model_no` and `probability` per match.

    The broadcast table has one row per model, so its size is bounded by `models`.
    """
    rows = [
        (model_id, part_id, *model.unscaled())
        for model_id, (part_id, model) in enumerate(models)
    ]
    models_df = create_local_df(
        df.sparkSession,
        rows,
        f"model_no int, {part} int, intercept double, weights array<double>",
    )
    margin_sql = " + ".join(
        ["intercept", *(f"weights[{i}] * {name}" for i, name in enumerate(predictors))]
    )
    scored_df = df.join(broadcast(models_df), part).withColumn(
        "probability", sigmoid(expr(margin_sql))
    )
    return scored_df.drop("intercept", "weights")
