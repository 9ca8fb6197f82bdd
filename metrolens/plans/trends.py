"""Trends of single markets and metros: breaks in rents and permits without their seasons.

Every series is a bounded group, a few hundred months of one market or metro, so each is
worked on as a whole inside one task and series never meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.seasonal import decompose
from metrolens.operators.segments import TrendFits, best_cut
from metrolens.plans.housing import melt_monthly_feed, merge_permit_months
from metrolens.sources import read_table

#: A stretch of a rent trend has at least so many months with a rent.
LEAST_MONTHS = 12
#: What one more stretch must save in squared residuals of the logarithm of rent.
BREAK_PENALTY = 0.005
#: Shorter series have too few years to tell their seasons.
SEASONAL_MONTHS = 84


def month_number(dates: pd.Series) -> np.ndarray:
    """Months since year 0."""
    dates = pd.to_datetime(dates)
    return (dates.dt.year * 12 + dates.dt.month - 1).to_numpy()


def find_rent_breaks(rents: DataFrame, penalty: float = BREAK_PENALTY) -> DataFrame:
    """Each market's stretches of steady rent growth, from rows of market_id, date and value (rents above zero)."""

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        fits = TrendFits(month_number(rows["date"]).astype(float), np.log(rows["value"].to_numpy()))
        starts = best_cut(fits, len(rows), LEAST_MONTHS, penalty)
        ends = [*starts[1:], len(rows)]
        slopes = [fits.slope(start, end) for start, end in zip(starts, ends, strict=True)]
        return pd.DataFrame(
            {
                "market_id": rows["market_id"].iloc[0],
                "segment": range(1, len(starts) + 1),
                "start": rows["date"].iloc[starts].to_numpy(),
                "end": rows["date"].iloc[[end - 1 for end in ends]].to_numpy(),
                "months": np.diff([*starts, len(rows)]),
                "annual_growth": [None if slope is None else np.expm1(12 * slope) for slope in slopes],
            }
        )

    return rents.select("market_id", "date", "value").groupBy("market_id").applyInPandas(
        cut, "market_id string, segment int, start date, end date, months long, annual_growth double"
    )


def adjust_for_season(monthly: DataFrame) -> DataFrame:
    """Monthly units per metro with their seasonal part, trend and adjusted value, from rows of cbsa, month and units.

    Missing months are filled on the straight line between their neighbours for the computation
    alone. Series over fewer than SEASONAL_MONTHS months keep their rows with empty parts.
    """

    def adjust(rows: pd.DataFrame) -> pd.DataFrame:
        months = month_number(rows["month"])
        order = np.argsort(months)
        every = np.arange(months.min(), months.max() + 1)
        parts = np.full((2, len(every)), np.nan)
        if len(every) >= SEASONAL_MONTHS:
            parts = decompose(np.interp(every, months[order], rows["units"].to_numpy(float)[order]))
        seasonal, trend = (part[months - months.min()] for part in parts)
        return rows.assign(seasonal=seasonal, trend=trend, adjusted=rows["units"] - seasonal)

    columns = "cbsa string, month date, units long, seasonal double, trend double, adjusted double"
    adjusted = monthly.select("cbsa", "month", "units").groupBy("cbsa").applyInPandas(adjust, columns)
    return adjusted.select("cbsa", "month", "units", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("seasonal", "trend", "adjusted")])


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def rent_breaks(spark: SparkSession, data_dir: str, penalty: float = BREAK_PENALTY) -> DataFrame:
    """The months in which each market's rent trend changed, with the yearly growth between them."""
    long = melt_monthly_feed(read_table(spark, data_dir, "rent_monthly_wide"))
    return find_rent_breaks(long.where("metric = 'rent' and value > 0"), penalty)


def permits_seasonally_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly permits per metro without their seasonal pattern, so that months can be compared."""
    monthly = merge_permit_months(read_table(spark, data_dir, "building_permits"))
    return adjust_for_season(monthly.select("cbsa", F.col("period").alias("month"), F.col("units_total").alias("units")))
