"""Per-portfolio settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import DEFAULT_SETTINGS


def with_settings(
    series: DataFrame, params: DataFrame | None, *names: str
) -> DataFrame:
    """Add the named settings (all by default) to a series with one row per portfolio and day.

    Falls back to the defaults if `params` is None, has no matching row or holds a null value.
    """
    defaults = {
        name: F.lit(DEFAULT_SETTINGS[name]) for name in names or DEFAULT_SETTINGS
    }
    if params is None:
        return series.withColumns(defaults)
    joined = series.join(
        params.select("portfolio_id", *defaults), "portfolio_id", "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
