"""Compute sampling probabilities by iterative proportional fitting (raking).

Spark sums the tokens in each cell, i.e. each combination of dimension values such as source, language and
topic. The totals are rescaled to each dimension's target shares in turn until all targets are met. Among
the mixtures with these marginals, the result is the closest to the corpus in KL divergence.
A document's sampling probability is proportional to its cell's ratio of raked tokens to original tokens.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from subtide.llm.common.batches import quoted_col
from subtide.llm.common.rows import deterministic_uniform, unique_column_name
from subtide.operators.frames import aggregate, create_local_df, union_all
from subtide.reporting import log
from subtide.storage.scratch import materialize, staged

# Rake up to this many cells on the driver, which avoids several Spark jobs per iteration and gives the same shares.
LOCAL_CELLS = 250_000
MAX_ITERATIONS = 2000
TOLERANCE = 1e-9
# Infeasible targets never reach TOLERANCE, so also stop once an iteration's total change in shares is below this.
STALL_TOLERANCE = 1e-12

Shares = Mapping[str, float] | DataFrame
Targets = Mapping[str, Shares]


class Mixture(NamedTuple):
    """A fitted mixture: sampling `rates` (cell, probability) and the maximum `gap` between a share and its target."""

    targets: Targets
    rates: DataFrame
    expected_tokens: float
    gap: float


def temperature_scaled_targets(
    docs: DataFrame, dimensions: Sequence[str], tokens: str, exponent: float = 0.7
) -> Targets:
    """Return shares proportional to each value's token count raised to `exponent`, which upweights rare values.

    Each dimension maps to a DataFrame (value, share) of all values with tokens, regardless of cardinality.
    Null keeps its original share.
    """
    targets = {}
    scaled_size = when(isnotnull("value"), F.pow("size", lit(exponent)))
    for dimension in dimensions:
        totals_df = aggregate(
            docs,
            [quoted_col(dimension).cast("string").alias("value")],
            size=F.sum(_token_weight(tokens)),
        )
        totals_df = materialize(totals_df.filter("size > 0"))
        sums_df = totals_df.select(
            F.sum("size"),
            F.sum(when(isnotnull("value"), col("size"))),
            F.sum(scaled_size),
        )
        total, non_null_total, scaled_total = (
            lit(x).cast("double") for x in sums_df.first()
        )
        share = coalesce(scaled_size / scaled_total * non_null_total, "size") / total
        targets[dimension] = totals_df.select("value", share.alias("share"))
    return targets


def fit_mixture(
    docs: DataFrame, targets: Targets, tokens: str, token_budget: float | None = None
) -> Mixture:
    """Rake the `tokens` column of `docs` to `targets`, which maps each dimension to shares summing to at most 1.

    Values missing from a mapping, including null, form one group that gets the remaining share. A DataFrame
    (value, share) needs one row for every value to be sampled, including null. The number of values and cells
    is unbounded. Shares of values without tokens are redistributed proportionally, and null or negative token
    counts are treated as 0. The mixture is the largest possible without replacement, capped at `token_budget`.
    If the targets are infeasible, the gap is logged as a warning and the last dimension takes precedence.
    """
    columns = {f"value_{i}": f"target_{i}" for i in range(len(targets))}
    share_dfs = [
        _build_share_table(docs.sparkSession, shares) for shares in targets.values()
    ]
    group_keys = [
        value.alias(name) for value, name in zip(_dimension_values(targets), columns)
    ]
    cells = aggregate(
        docs, group_keys, tokens=F.sum(_token_weight(tokens)).cast("double")
    ).filter("tokens > 0")
    for (value, target), share_df in zip(columns.items(), share_dfs):
        cells = _null_safe_join(
            cells, share_df.filter("share > 0").toDF(value, target), value
        )
    cells = materialize(cells)

    fits_in_memory = cells.count() <= LOCAL_CELLS
    raked_df, gap = (_rake_in_memory if fits_in_memory else _rake_by_joins)(
        cells, columns
    )
    if raked_df.isEmpty() and not docs.filter(_token_weight(tokens) > 0).isEmpty():
        gap = 1.0
    if gap > TOLERANCE:
        log.warning("no mixture meets all targets: a share is off by %.3g", gap)

    rate = col("share") / col("tokens")
    max_rate = raked_df.select(F.max(rate)).first()[0]
    max_tokens = 1 / max_rate if max_rate else 0.0
    expected_tokens = float(
        max_tokens if token_budget is None else min(max_tokens, token_budget)
    )
    rates_df = raked_df.select(
        array(*columns), least(rate * expected_tokens, lit(1.0))
    ).toDF("cell", "probability")
    return Mixture(
        targets,
        broadcast(rates_df) if fits_in_memory else rates_df,
        expected_tokens,
        gap,
    )


def rake(
    tokens: np.ndarray,
    value_codes: Sequence[np.ndarray],
    marginals: Sequence[np.ndarray],
) -> tuple[np.ndarray, float]:
    """Fit cell shares to `marginals` and return (shares, gap). `value_codes` indexes each cell into each marginal."""
    shares = tokens * np.prod(
        [marginal[codes] > 0 for codes, marginal in zip(value_codes, marginals)], axis=0
    )
    if not shares.any():
        return shares, float(len(shares) > 0)

    def compute_marginal(dimension: int) -> np.ndarray:
        return np.bincount(value_codes[dimension], shares, len(marginals[dimension]))

    supported_marginals = [
        marginal * (compute_marginal(dimension) > 0)
        for dimension, marginal in enumerate(marginals)
    ]
    targets = [marginal / marginal.sum() for marginal in supported_marginals]
    for _ in range(MAX_ITERATIONS):
        for dimension, target in enumerate(targets):
            shares *= (target / np.where(target > 0, compute_marginal(dimension), 1))[
                value_codes[dimension]
            ]
        gap = max(
            np.abs(compute_marginal(dimension) - target).max()
            for dimension, target in enumerate(targets)
        )
        if gap <= TOLERANCE:
            break
    return shares, float(gap)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    sampling_key: Column | str = "doc_id",
) -> DataFrame:
    """Add or replace the `probability` and `sampled` columns of `docs`.

    The random draw is a hash of `seed` and `sampling_key`, so it is deterministic across partitionings and
    retries; rows with equal keys, including null, share a draw. Cells without tokens have probability 0,
    and empty input returns no rows. Rows are shuffled only if the rates table is too large to broadcast,
    in which case adaptive query execution splits any skewed partitions.
    """
    cell_col = unique_column_name(docs, "cell")
    keyed_df = docs.withColumn(
        cell_col, array(*_dimension_values(mixture.targets))
    ).drop("probability", "sampled")
    joined_df = keyed_df.join(
        mixture.rates.withColumnRenamed("cell", cell_col), cell_col, "left"
    ).drop(cell_col)
    probability = coalesce("probability", lit(0.0))
    return joined_df.withColumns(
        {
            "probability": probability,
            "sampled": deterministic_uniform(lit(seed), sampling_key) < probability,
        }
    )


def _rake_in_memory(
    cells: DataFrame, columns: Mapping[str, str]
) -> tuple[DataFrame, float]:
    """Rake on the driver and return (`cells` with `share`, gap). `columns` maps value columns to target columns."""
    table = cells.toArrow().sort_by([(value, "ascending") for value in columns])
    value_codes, marginals = [], []
    for value, target in columns.items():
        codes = (
            table[value]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        value_codes.append(codes)
        marginals.append(
            table[target].to_numpy()[np.unique(codes, return_index=True)[1]]
        )
    shares, gap = rake(table["tokens"].to_numpy(), value_codes, marginals)
    return (
        cells.sparkSession.createDataFrame(
            table.append_column("share", pa.array(shares, pa.float64()))
        ),
        gap,
    )


def _rake_by_joins(
    cells: DataFrame, columns: Mapping[str, str]
) -> tuple[DataFrame, float]:
    """Rake like `_rake_in_memory`, but with distributed aggregations and joins, collecting only scalars."""
    spark, target_shares = cells.sparkSession, {}
    for value, target in columns.items():
        target_shares[value] = (
            col(target)
            / cells.select(value, target).distinct().select(F.sum(target)).first()[0]
        )

    raked_df = cells.withColumn("share", col("tokens"))
    with ExitStack() as result_stack:
        for _ in range(MAX_ITERATIONS):
            with result_stack.pop_all() as cleanup_stack:
                raked_df = raked_df.withColumn("before", col("share"))
                for value, target_share in target_shares.items():
                    factors_df = aggregate(
                        raked_df, [value], factor=F.max(target_share) / F.sum("share")
                    )
                    raked_df = _null_safe_join(
                        raked_df,
                        cleanup_stack.enter_context(staged(spark, factors_df)),
                        value,
                    )
                    raked_df = raked_df.withColumn(
                        "share", expr("share * factor")
                    ).drop("factor")
                raked_df = result_stack.enter_context(staged(spark, raked_df))
            gaps_df = union_all(
                aggregate(
                    raked_df,
                    [value],
                    gap=F.abs(F.sum("share") - F.max(target_share)),
                    moved="sum(abs(share - before))",
                )
                for value, target_share in target_shares.items()
            )
            gap, total_change = gaps_df.select(
                F.max("gap"), F.sum("moved") / len(target_shares)
            ).first()
            if gap <= TOLERANCE or total_change <= STALL_TOLERANCE:
                break
        return materialize(raked_df.drop("before")), gap


def _build_share_table(spark: SparkSession, shares: Shares) -> DataFrame:
    """Validate `shares` and return (value, share) rows. A mapping's remainder goes to null if above `TOLERANCE`."""
    if isinstance(shares, DataFrame):
        share_df = shares.select(
            col("value").cast("string"), col("share").cast("double")
        )
        min_share, total = (
            x or 0 for x in share_df.select(F.min("share"), F.sum("share")).first()
        )
    else:
        min_share = min(shares.values(), default=0)
        total = sum(shares.values())
        remainder = [(None, 1.0 - total)] if 1 - total > TOLERANCE else []
        share_df = create_local_df(
            spark,
            [*zip(map(str, shares), shares.values()), *remainder],
            "value string, share double",
        )
    if min_share < 0 or total > 1 + TOLERANCE:
        raise ValueError(
            "the shares of a dimension must not be negative, nor add up to more than 1"
        )
    return share_df


def _null_safe_join(cells: DataFrame, lookup_df: DataFrame, value: str) -> DataFrame:
    """Inner join on the column named by `value`, using null-safe equality."""
    return cells.join(
        lookup_df.withColumnRenamed(value, "other"), expr(f"{value} <=> other")
    ).drop("other")


def _token_weight(tokens: str) -> Column:
    return greatest(quoted_col(tokens), lit(0))


def _dimension_values(targets: Targets) -> list[Column]:
    """Return one string column per dimension, with null for values missing from its target mapping."""
    values = []
    for dimension, shares in targets.items():
        value = quoted_col(dimension).cast("string")
        values.append(
            value
            if isinstance(shares, DataFrame)
            else when(value.isin(list(map(str, shares))), value)
        )
    return values
