"""One logistic regression per group, for any number of groups of any size.

The models are a table with a row per group. Each pass joins it to the rows, sums every group's loss,
gradient and curvature with a plain aggregation, and takes one Newton step per model. Large groups are cut
into slices for the join, so no group is ever in one task, and no model leaves the cluster.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from subtide.learning.logistic import sigmoid
from subtide.learning.newton import NewtonOptimizer
from subtide.learning.scaling import summary_aggregates
from subtide.operators.frames import aggregate
from subtide.operators.skew import find_hot_keys, mark_hot_keys, add_salt
from subtide.storage.scratch import cached, materialize

SALTED_GROUP_KEYS = ["group", "slice"]


def fit_predict_by_group(
    rows: DataFrame, key: str, by: str, predictors: Sequence[str], label: str
) -> DataFrame:
    """Each row's `key`, group and `probability` under a model of its group alone; null if its labels are all equal.

    Predictors are standardised within the group. `rows` is read several times, so it should be a stored table.
    """
    # Inside a struct, null is a key like any other.
    grouped = rows.withColumn("group", struct(by))
    hot = materialize(find_hot_keys(grouped, ["group"]))
    summaries = materialize(
        grouped.groupBy("group").agg(*summary_aggregates(predictors, label))
    )

    sliced, scalings = add_salt(grouped, summaries, hot, ["group"], key)
    scaled = [
        f"coalesce(try_divide({name} - means[{at}], deviations[{at}]), 0)"
        for at, name in enumerate(predictors)
    ]
    x = f"array(1D, {', '.join(scaled)}) AS x"
    examples = sliced.join(scalings, SALTED_GROUP_KEYS).selectExpr(
        *SALTED_GROUP_KEYS, key, f"{label} AS label", x
    )

    terms = 1 + len(predictors)
    models = mark_hot_keys(_init_models(summaries, terms), hot, ["group"])
    with cached(examples.drop(key)) as training:
        while not (running := models.filter("NOT descent.is_done")).isEmpty():
            advanced = _update_models(
                running,
                _aggregate_loss_sums(_with_margins(training, running, terms), terms),
            )
            models = materialize(advanced.unionByName(models.filter("descent.is_done")))
    predicted = _with_margins(examples, models, terms, "left")
    return predicted.select(
        key, f"group.{by}", sigmoid(col("margin")).alias("probability")
    )


def _init_models(summaries: DataFrame, terms: int) -> DataFrame:
    """The start of a `Descent` for each group that has both labels."""
    start = f"array_prepend(array_repeat(0D, {terms - 1}), ln(positives / (row_count - positives)))"
    return summaries.filter("positives > 0 AND positives < row_count").selectExpr(
        "group",
        f"""struct({start} AS terms, 1D AS c, {start} AS best_terms, double('infinity') AS best_objective,
                   0 AS steps, false AS is_done) AS descent""",
    )


def _with_margins(
    examples: DataFrame, models: DataFrame, terms: int, how: str = "inner"
) -> DataFrame:
    per_slice = models.selectExpr(
        "group",
        "explode(sequence(0, coalesce(slices, 1) - 1)) AS slice",
        "descent.terms",
    )
    margin = " + ".join(f"terms[{at}] * x[{at}]" for at in range(terms))
    return examples.join(per_slice, SALTED_GROUP_KEYS, how).withColumn(
        "margin", expr(margin)
    )


def _aggregate_loss_sums(examples: DataFrame, terms: int) -> DataFrame:
    """Per group, the `sums` that `newton.loss_sums` gives for its rows."""
    loss = "greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin"
    gradient = [f"(chance - label) * x[{i}]" for i in range(terms)]
    # Written alike, the two halves of the symmetric curvature are summed only once.
    curvature = [
        f"chance * (1 - chance) * x[{min(i, j)}] * x[{max(i, j)}]"
        for i in range(terms)
        for j in range(terms)
    ]
    sums = ", ".join(f"sum({part})" for part in [loss, *gradient, *curvature])
    return aggregate(
        examples.withColumn("chance", sigmoid(col("margin"))),
        ["group"],
        sums=f"array({sums})",
    )


def _update_models(models: DataFrame, sums: DataFrame) -> DataFrame:
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            descents = [
                NewtonOptimizer(**stored) for stored in batch["descent"].to_pylist()
            ]
            for descent, measured in zip(descents, batch["sums"].to_pylist()):
                descent.advance(np.array(measured))
            advanced = pa.array(map(vars, descents), batch["descent"].type)
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "descent": advanced,
                    "slices": batch["slices"],
                }
            )

    return models.join(sums, "group").mapInArrow(
        advance, models.select("group", "descent", "slices").schema
    )
