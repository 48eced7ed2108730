"""Running totals over a gap-filled sequence of steps, such as calendar months."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, when


def running_totals(
    deltas: DataFrame,
    by: Sequence[str],
    step: str,
    totals: Mapping[str, str],
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Expand sparse deltas into one row per group and step, with cumulative sums.

    `deltas` must be pre-aggregated to at most one row per group and integer `step`, with no steps after
    `last`, so group size is bounded by the step range. `totals` maps each output column to the delta column
    it accumulates. The range starts at `first`, which defaults to each group's earliest step. All other
    columns are also treated as deltas and are 0 in gap-filled rows.
    """
    delta_cols = [name for name in deltas.columns if name not in (*by, step)]
    window = Window.partitionBy(*by).orderBy(step)

    # Fill gaps by repeating each row until the next row's step. A group's first row also extends back to `first`.
    step_col = col(step)
    run_start = (
        step_col
        if first is None
        else when(lag(step).over(window).isNull(), first).otherwise(step_col)
    )
    runs = deltas.select(
        "*",
        run_start.alias("run_start"),
        coalesce(lead(step).over(window) - 1, last).alias("run_end"),
        *[
            F.sum(delta_col).over(window).alias(total_col)
            for total_col, delta_col in totals.items()
        ],
    )
    return runs.selectExpr(
        "*", "explode(sequence(run_start, run_end)) AS reached"
    ).selectExpr(
        *by,
        f"reached AS {step}",
        *[
            f"if(reached = {step}, coalesce({name}, 0), 0) AS {name}"
            for name in delta_cols
        ],
        *[
            f"if(reached >= {step}, coalesce({name}, 0), 0) AS {name}"
            for name in totals
        ],
    )
