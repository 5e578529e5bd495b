"""Ordered window functions for skewed groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column, ordered_window

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """Skew-tolerant equivalent of `Window.partitionBy(*keys).orderBy(*order)`.

    `slice` range-partitions the rows into slices of similar size, so a hot key spans many slices.
    Each function is first evaluated within each slice. Only a key's boundary rows are then grouped
    together to propagate values across slices. No step reads its input twice, so the sampled range
    bounds are used consistently and do not affect the result.

    Call `slice` once, then any number of the other methods. Rows that tie in `order` share a slice.
    `partitions` sets the number of slices and tasks; if omitted, the session determines both.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    partitions: int | None = None

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` and add the slice ID column required by the other methods."""
        partition_args = [self.partitions] if self.partitions else []
        partitioned_df = df.repartitionByRange(*partition_args, *self.keys, *self.order)
        return partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())

    def lag(self, df: DataFrame, output_col: str, value: ColumnOrName) -> DataFrame:
        """Add `output_col` with the previous row's `value`, or null on a key's first row."""
        return self._shift(df, output_col, value, F.lag)

    def lead(self, df: DataFrame, output_col: str, value: ColumnOrName) -> DataFrame:
        """Add `output_col` with the next row's `value`, or null on a key's last row."""
        return self._shift(df, output_col, value, F.lead)

    def running_sums(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a running sum `<name>` and per-key total `<name>_overall` for each non-null value."""
        return self._accumulate(
            df,
            values,
            F.sum,
            lambda current, prior: F.coalesce(current + prior, current),
        )

    def carry_forward(self, df: DataFrame, **values: Column) -> DataFrame:
        """Forward-fill each value as `<name>`; `<name>_overall` is its last non-null per key."""
        return self._accumulate(
            df, values, lambda value: F.last(value, ignorenulls=True), F.coalesce
        )

    def _dealt(self, df: DataFrame, partition_col: str) -> DataFrame:
        return (
            df.repartition(self.partitions, *self.keys, partition_col)
            if self.partitions
            else df
        )

    def _shift(
        self,
        df: DataFrame,
        output_col: str,
        value: ColumnOrName,
        shift_fn: Callable[[Column], Column],
    ) -> DataFrame:
        slice_window = ordered_window([*self.keys, SLICE_COLUMN], *self.order)
        is_interior = (
            F.lag(SLICE_COLUMN).over(slice_window).isNotNull()
            & F.lead(SLICE_COLUMN).over(slice_window).isNotNull()
        )
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        value_struct = F.struct(column(value).alias("value"))
        partial_df = self._dealt(df, SLICE_COLUMN).withColumns(
            {
                "_near": shift_fn(value_struct).over(slice_window),
                "_inner": F.when(is_interior, F.col(SLICE_COLUMN)),
            }
        )
        boundary_window = ordered_window([*self.keys, "_inner"], *self.order)
        adjacent = F.coalesce("_near", shift_fn(value_struct).over(boundary_window))
        shifted_df = self._dealt(partial_df, "_inner").withColumn(
            output_col, adjacent["value"]
        )
        return shifted_df.drop("_near", "_inner")

    def _accumulate(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        slice_window = ordered_window([*self.keys, SLICE_COLUMN], *self.order)
        boundary_window = ordered_window([*self.keys, "_inner"], *self.order)
        prior_slices = boundary_window.rowsBetween(start, -1)
        all_slices = boundary_window.rowsBetween(start, end)
        is_slice_end = F.isnull("_inner")

        partial_cols = {"_inner": F.lead(SLICE_COLUMN).over(slice_window)}
        cross_slice_cols, output_cols = [], {}
        for name, value in values.items():
            partial_cols[name] = agg_fn(value).over(slice_window.rowsBetween(start, 0))
            cross_slice_agg = agg_fn(F.when(is_slice_end, F.col(name)))
            cross_slice_cols.append(
                cross_slice_agg.over(prior_slices).alias(f"{name}_past")
            )
            cross_slice_cols.append(
                cross_slice_agg.over(all_slices).alias(f"{name}_overall")
            )
            output_cols[name] = merge_fn(F.col(name), F.col(f"_handed.{name}_past"))
            output_cols[f"{name}_overall"] = F.col(f"_handed.{name}_overall")

        return (
            df.transform(self._dealt, SLICE_COLUMN)
            .withColumns(partial_cols)
            .transform(self._dealt, "_inner")
            .withColumn("_handed", F.when(is_slice_end, F.struct(*cross_slice_cols)))
            .transform(self._dealt, SLICE_COLUMN)
            .withColumn(
                "_handed", F.max("_handed").over(slice_window.rowsBetween(start, end))
            )
            .withColumns(output_cols)
            .drop("_inner", "_handed")
        )
