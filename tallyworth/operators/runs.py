"""Group consecutive days with the same state into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import ordered_window, cumulative_window


def summarise_runs(
    series: DataFrame, keys: Sequence[str], state: Column, *measures: Column
) -> DataFrame:
    """Aggregate each maximal run of equal `state` in a series with one row per key and `date`.

    Returns the keys, `state`, `start_date`, `end_date`, the first date after the run (`next_date`,
    null if the run is still open) and the aggregate `measures`.
    """
    date_window = ordered_window(keys, "date")
    flagged = series.withColumn("state", state).withColumns(
        {
            "_starts": ~F.col("state").eqNullSafe(F.lag("state").over(date_window)),
            "_next": F.lead("date").over(date_window),
        }
    )
    return (
        flagged.withColumn(
            "_run", F.count_if("_starts").over(cumulative_window(keys, "date"))
        )
        .groupBy(*keys, "_run", "state")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max_by("_next", "date").alias("next_date"),
            *measures,
        )
        .drop("_run")
    )
