"""Routing: labels and branches, side outputs, per-input mappings and unions.

Branches are a label column rather than separate plans, so one scan feeds
every branch; writing a branch is a filter on the label.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_branches(df: DataFrame, conditions: Mapping[str, Column], default: str, out: str = "branch") -> DataFrame:
    """Give each row the first label whose condition holds, else ``default``.

    A null condition counts as false, so every row gets exactly one label and
    the branches partition the input.
    """
    expr = None
    for name, cond in conditions.items():
        test = F.coalesce(cond, F.lit(False))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    labelled = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return df.withColumn(out, labelled)


def select_branch(df: DataFrame, name: str, label_col: str = "branch") -> DataFrame:
    """Rows of one branch."""
    return df.where(F.col(label_col) == name)


def co_map(inputs: Sequence[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Map each input with its own rule and merge the results as one bag.

    Every mapping must produce the same column names; duplicates are kept.
    """
    mapped = [fn(df) for df, fn in inputs]
    merged = mapped[0]
    for other in mapped[1:]:
        merged = merged.unionByName(other)
    return merged


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union inputs by column name, keeping duplicates within and across inputs."""
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other)
    return merged
