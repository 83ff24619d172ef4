"""Skew-resistant running totals and lag/lead values within ordered groups.

A window partitioned by issue would sort a long-running help-desk issue in a single task. Instead, rows
are range-partitioned into slices of similar size, so a large group spans many slices. Windows run
within each slice, and a small broadcast table propagates totals and boundary values across slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from effortbook.functions.sql import exprs, struct
from effortbook.workspace import materialize

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33

Columns = Mapping[str, str]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups and range-partitioned into slices. Create with `OrderedGroups.of`."""

    sliced: DataFrame
    keys: Sequence[str]
    cut_groups: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition and sort `df` by `keys` and `order_by`.

        `order_by` must have no ties within a group. If `keys` is empty, all rows form one group.
        The result is checkpointed because range boundaries are sampled and could change on recomputation.
        """
        sort_cols = exprs(*keys, *order_by)
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        sliced = materialize(
            sorted_df.selectExpr(
                "*",
                f"{struct(keys or ['true'])} AS _group",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _row",
            )
        )
        is_slice_start = (
            f"_slice > 0 AND _row = shiftleft(CAST(_slice AS BIGINT), {_ROW_BITS})"
        )
        return cls(
            sliced,
            keys,
            sliced.where(is_slice_start).selectExpr("_group AS _cut_group"),
        )

    def scan(
        self,
        totals: Columns | None = None,
        overall: Columns | None = None,
        previous: Columns | None = None,
        following: Columns | None = None,
    ) -> OrderedGroups:
        """Add window columns. Each argument maps output column names to SQL expressions.

        `totals` computes running sums including the current row, and `overall` computes group totals.
        `previous` and `following` return the nearest non-null value before and after the row, if any.
        """
        slice_window = f"PARTITION BY {', '.join([*self.keys, '_slice'])}"
        row_window = f"{slice_window} ORDER BY _row"
        cross_slice_window = "PARTITION BY _group ORDER BY _slice"
        agg_exprs, carry_exprs, result_exprs = [], [], []
        for name, expr in (totals or {}).items():
            agg_exprs.append(f"coalesce(sum({expr}), 0) AS {name}")
            carry_exprs.append(
                f"sum({name}) OVER ({cross_slice_window}) - {name} AS _{name}"
            )
            slice_running_sum = (
                f"sum(coalesce({expr}, 0)) OVER ({row_window} ROWS UNBOUNDED PRECEDING)"
            )
            result_exprs.append(f"{slice_running_sum} + coalesce(_{name}, 0) AS {name}")
        for name, expr in (overall or {}).items():
            agg_exprs.append(f"sum({expr}) AS {name}")
            carry_exprs.append(f"sum({name}) OVER (PARTITION BY _group) AS _{name}")
            result_exprs.append(
                f"coalesce(_{name}, sum({expr}) OVER ({slice_window}), 0) AS {name}"
            )
        for columns, boundary_fn, offset_fn in (
            (previous, "max_by", "lag"),
            (following, "min_by", "lead"),
        ):
            for name, expr in (columns or {}).items():
                agg_exprs.append(
                    f"{boundary_fn}({expr}, _row) FILTER (WHERE {expr} IS NOT NULL) AS {name}"
                )
                carry_exprs.append(
                    f"{offset_fn}({name}) IGNORE NULLS OVER ({cross_slice_window}) AS _{name}"
                )
                result_exprs.append(
                    f"coalesce({offset_fn}({expr}) IGNORE NULLS OVER ({row_window}), _{name}) AS {name}"
                )

        # Only a slice's first group can continue from the previous slice, so `cut_groups` has at most
        # one row per slice and `carry_df` at most two. Both are small enough to broadcast.
        carry_df = (
            self.sliced.join(
                broadcast(self.cut_groups), F.expr("_group = _cut_group"), "left_semi"
            )
            .groupBy("_group", "_slice")
            .agg(*exprs(*agg_exprs))
            .selectExpr("_group", "_slice", *carry_exprs)
        )
        joined = self.sliced.join(broadcast(carry_df), ["_group", "_slice"], "left")
        return replace(
            self, sliced=joined.selectExpr(*self.sliced.columns, *result_exprs)
        )

    def where(self, condition: str) -> OrderedGroups:
        """Filter rows while preserving the slices, so another `scan` can reuse them."""
        return replace(self, sliced=self.sliced.where(condition))

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame without the internal helper columns."""
        return self.sliced.drop("_group", "_slice", "_row")


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` to each event from the latest change for its key at or before the event time.

    `changes` must contain `keys`, `time_col` and a non-null `value_col`, and be unique per key and time.
    The inputs are unioned into one timeline, so cost scales with the sum of their sizes, not the product.
    """
    tiebreaker_cols = [name for name in events.columns if name not in (*keys, time_col)]
    timeline = events.selectExpr("*", "true AS _is_event").unionByName(
        changes.selectExpr("*", "false AS _is_event"), allowMissingColumns=True
    )
    forward_filled = OrderedGroups.of(
        timeline, keys, [time_col, "_is_event", *tiebreaker_cols]
    ).scan(previous={"in_force": value_col})
    return forward_filled.rows.where("_is_event").selectExpr(
        *events.columns, f"in_force AS {value_col}"
    )


def fill_months(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Fill gaps between each key's first and last `month`, setting `measures` to 0 in the added rows.

    `df` must have one row per key and month, so window size is bounded by the number of months.
    """
    next_month = f"lead(month) OVER (PARTITION BY {', '.join(keys)} ORDER BY month)"
    return (
        df.selectExpr(
            "*",
            f"coalesce(CAST(months_between({next_month}, month) AS INT), 1) AS months_covered",
        )
        .selectExpr("*", "explode(sequence(0, months_covered - 1)) AS months_on")
        .selectExpr(
            *keys,
            "add_months(month, months_on) AS month",
            *(f"IF(months_on = 0, {name}, 0) AS {name}" for name in measures),
        )
    )
