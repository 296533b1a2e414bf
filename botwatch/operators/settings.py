"""Evaluate a small, fixed parameter grid in one pass over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_join_param_grid(rows: DataFrame, **choices: Sequence) -> DataFrame:
    """Cross join `rows` with every combination of `choices`, adding one column per parameter."""
    for name, values in choices.items():
        rows = rows.withColumn(name, F.explode(F.lit(list(values))))
    return rows


def fill_missing_combinations(totals: DataFrame, **choices: Sequence) -> DataFrame:
    """Return `totals` with a row for every combination of `choices`, zero-filling missing values."""
    param_grid = cross_join_param_grid(
        totals.sparkSession.range(0, 1, 1, 1).drop("id"), **choices
    )
    return param_grid.join(totals, list(choices), "left").fillna(0)
