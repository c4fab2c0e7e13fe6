"""Histogram-based gradient boosting that uses every labelled row for every split, without sampling.

Spark first aggregates rows with identical features into weighted feature patterns (the ``kinds``
argument below). The features are small integers, so there are far fewer patterns than rows. Splits
are then chosen from histograms over all patterns, using one of two strategies:

* Data-parallel (the general case): each partition computes partial histograms and Spark sums them.
  This takes one job per tree level, shared by all models of an experiment.
* Task-parallel: if no model has more patterns than ``PATTERNS_PER_TASK_KEY`` allows, each model is
  fitted in one task. All models of an experiment are then trained in parallel in a single job.

The sums are exact, so both strategies produce the same model regardless of partitioning.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.columns import FEATURE_COLUMNS, LABEL
from vitalmatch.model.trees import Bins, Forest, Residuals, boost, split_level
from vitalmatch.operators.summaries import explode_values
from vitalmatch.sources.scratch import materialize, scratch_scope

# Hyperparameters of the deployed classifier.
N_TREES = 150
MAX_LEAVES = 20

# Spark config key and default for the maximum number of feature patterns per task.
PATTERNS_PER_TASK_KEY = "spark.vitalmatch.boosting.taskKinds"
DEFAULT_PATTERNS_PER_TASK = 250_000

# Features are rounded up to this many significant bits: exact up to 128, with few bins at any scale.
_SIGNIFICANT_BITS = 7
_TREES_PER_CHECKPOINT = 10

# Fitted models, keyed by the grouping values of their training subset followed by their leaf limit.
Forests = Mapping[tuple, Forest]


def fit_forests(
    rows: DataFrame,
    by: Sequence[str] = (),
    leaf_limits: Sequence[int] | Column = (MAX_LEAVES,),
    n_trees: int = N_TREES,
) -> Forests:
    """Fit one model per training subset and leaf limit.

    Args:
        rows: Training rows with a ``weight``, repeated for each subset that they belong to.
        by: Integer columns that identify the subset, such as the held-out fold.
        leaf_limits: The maximum leaves per tree for each model of a subset, or an expression over
            the ``by`` columns that gives a single limit per subset.
        n_trees: Trees per model. The first ``n`` trees equal a model fitted with ``n`` trees.
    """
    patterns_per_task = int(
        rows.sparkSession.conf.get(
            PATTERNS_PER_TASK_KEY, str(DEFAULT_PATTERNS_PER_TASK)
        )
    )
    leaf_limit = (
        leaf_limits if isinstance(leaf_limits, Column) else explode_values(leaf_limits)
    )
    key_columns = [*by, "max_leaves"]
    counts = rows.groupBy(
        *by, *map(_quantize_feature, FEATURE_COLUMNS), LABEL, "weight"
    ).count()
    weighted = counts.withColumn("weight", F.col("weight") * F.col("count")).drop(
        "count"
    )
    with scratch_scope():
        patterns = materialize(weighted).withColumn("max_leaves", leaf_limit)
        distinct_values = F.array(*map(F.collect_set, FEATURE_COLUMNS))
        model_stats = (
            patterns.groupBy(F.struct(*key_columns))
            .agg(F.count("*"), distinct_values)
            .collect()
        )
        if not model_stats:
            return {}
        model_keys, pattern_counts, distinct_values = zip(*model_stats)
        bins = Bins(
            [set().union(*feature_values) for feature_values in zip(*distinct_values)]
        )
        forests = {tuple(key): Forest.blank(n_trees, key[-1]) for key in model_keys}
        fit = (
            _fit_task_parallel
            if max(pattern_counts) <= patterns_per_task
            else _fit_data_parallel
        )
        fit(patterns, key_columns, bins, forests, n_trees)
    return forests


def _quantize_feature(feature: str) -> Column:
    step = f"pow(2, greatest(length(bin(abs({feature}))) - {_SIGNIFICANT_BITS}, 0))"
    is_exact = f"abs({feature}) < {2**_SIGNIFICANT_BITS}"
    rounded = f"if({is_exact}, ceil({feature}), ceil({feature} / {step}) * {step})"
    return F.expr(rounded).alias(feature)


def _fit_task_parallel(
    kinds: DataFrame, model: list[str], bins: Bins, forests: Forests, n_trees: int
) -> None:
    def fit_model(name: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        arrays = (
            rows[columns].to_numpy(float)
            for columns in (list(FEATURE_COLUMNS), LABEL, "weight")
        )
        forest = boost(Residuals(*arrays, bins), bins, n_trees, int(name[-1]))
        return pd.DataFrame(
            [[list(name), *(array.ravel() for array in vars(forest).values())]]
        )

    # An explicit partition count keeps Spark from coalescing these small but expensive groups.
    n_tasks = min(
        2 * len(forests) - 1, 4 * kinds.sparkSession.sparkContext.defaultParallelism
    )
    schema = "name array<int>, feature array<byte>, threshold array<double>, value array<double>"
    fitted = (
        kinds.repartition(n_tasks, *model)
        .groupBy(model)
        .applyInPandas(fit_model, schema)
    )
    # Only tree nodes are collected to the driver; their count depends on the settings, not the data.
    for key, *arrays in fitted.toArrow().to_pandas().itertuples(index=False):
        for target, array in zip(vars(forests[tuple(key)]).values(), arrays):
            target.flat = array


def _fit_data_parallel(
    kinds: DataFrame, model: list[str], bins: Bins, forests: Forests, n_trees: int
) -> None:
    kinds = kinds.withColumn("log_odds", F.lit(0.0))
    for start in range(0, n_trees, _TREES_PER_CHECKPOINT):
        stop = min(start + _TREES_PER_CHECKPOINT, n_trees)
        forest_slices = {key: forest[start:stop] for key, forest in forests.items()}
        kinds = materialize(kinds)
        for tree in range(stop - start):
            for level in range(max(forest.depth for forest in forests.values())):
                for key, histograms in _aggregate_histograms(
                    kinds, model, bins, forest_slices, tree, level
                ):
                    split_level(
                        forest_slices[key], tree, level, histograms, bins, key[-1]
                    )
        increment = staged_log_odds(
            kinds.sparkSession, forest_slices, model, [stop - start]
        )[0]
        kinds = kinds.withColumn("log_odds", F.col("log_odds") + increment)


def _aggregate_histograms(
    kinds: DataFrame,
    model: list[str],
    bins: Bins,
    forests: Forests,
    tree: int,
    level: int,
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield histograms summed across partitions for each model with splittable nodes at a level."""
    forests_bc = broadcast_forests(kinds.sparkSession, forests)
    model_keys = list(forests)

    def compute_partial_histograms(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for key, rows in (group for batch in batches for group in batch.groupby(model)):
            forest = Forest(**forests_bc.value[key])
            if level >= forest.depth or not len(
                nodes := forest.open_nodes(tree, level)
            ):
                continue
            arrays = (
                rows[column].to_numpy(float)
                for column in (list(FEATURE_COLUMNS), LABEL, "weight")
            )
            state = Residuals(*arrays, bins)
            state.start_tree(
                rows["log_odds"].to_numpy() + forest[:tree].log_odds(state.features)
            )
            for _ in range(level):
                state.descend(forest, tree)
            residual, hessian = state.histograms(nodes).reshape(2, -1)
            nonzero_cells = np.flatnonzero((residual != 0) | (hessian != 0))
            sums = {
                "residual": residual[nonzero_cells],
                "curvature": hessian[nonzero_cells],
            }
            yield pd.DataFrame(
                {"model": model_keys.index(key), "cell": nonzero_cells, **sums}
            )

    partials = kinds.mapInPandas(
        compute_partial_histograms,
        "model int, cell int, residual double, curvature double",
    )
    totals = (
        partials.groupBy("model", "cell")
        .sum("residual", "curvature")
        .toArrow()
        .to_pandas()
    )
    forests_bc.destroy()
    for model_index, model_totals in totals.groupby("model"):
        key = model_keys[model_index]
        histograms = np.zeros(
            (2, len(forests[key].open_nodes(tree, level)), len(bins.edge))
        )
        histograms.reshape(2, -1)[:, model_totals["cell"]] = (
            model_totals.iloc[:, 2:].to_numpy().T
        )
        yield key, histograms


def broadcast_forests(spark: SparkSession, forests: Forests) -> Broadcast:
    """Broadcast models as plain arrays. They take 17 bytes per node, regardless of data size."""
    return spark.sparkContext.broadcast(
        {key: vars(forest) for key, forest in forests.items()}
    )


def staged_log_odds(
    spark: SparkSession,
    forests: Forests,
    name: Sequence[Column | str],
    sizes: Sequence[int],
) -> Column:
    """Return an array column of match log odds after each tree count in ``sizes`` (ascending).

    The ``name`` columns form each row's model key. Rows without a model get log odds of zero.
    """
    forests_bc = broadcast_forests(spark, forests)
    key_columns = list(range(len(name)))
    stages = list(zip([0, *sizes], sizes))

    @F.pandas_udf(", ".join(f"after_{size} double" for size in sizes))
    def score_batch(*columns: pd.Series) -> pd.DataFrame:
        rows = pd.concat(columns, axis=1, ignore_index=True)
        # Most pairs share a few feature patterns, so deduplicate and score each pattern once.
        pattern_ids = (
            rows.groupby(list(rows), dropna=False, sort=False).ngroup().to_numpy()
        )
        patterns = rows.iloc[np.unique(pattern_ids, return_index=True)[1]].reset_index(
            drop=True
        )
        increments = np.zeros((len(patterns), len(stages)))
        for key, group in patterns.groupby(key_columns):
            if key in forests_bc.value:
                forest = Forest(**forests_bc.value[key])
                features = group.drop(columns=key_columns).to_numpy(float)
                for stage, (start, stop) in enumerate(stages):
                    increments[group.index, stage] = forest[start:stop].log_odds(
                        features
                    )
        output_columns = [f"after_{stop}" for _, stop in stages]
        return pd.DataFrame(
            increments.cumsum(axis=1)[pattern_ids], columns=output_columns
        )

    staged = score_batch(*name, *FEATURE_COLUMNS)
    return F.array(*(staged[f"after_{size}"] for size in sizes))


def log_odds(spark: SparkSession, forests: Forests, by: Sequence[str] = ()) -> Column:
    """Return each row's match log odds from its subset's model. All models must be the same size."""
    key, forest = next(iter(forests.items()))
    return staged_log_odds(spark, forests, [*by, F.lit(key[-1])], [len(forest.value)])[
        0
    ]


def to_probability(logit: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-logit))
