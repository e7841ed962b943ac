"""Sainte-Laguë apportionment: allocate integer seat counts in proportion to votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    try_divide,
)


def apportion(
    df: DataFrame,
    party_col: str,
    votes_col: str,
    total_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``seats`` column, allocating each group's ``total_col`` seats by the highest quotients votes / (2k - 1).

    Ties are broken by party name in ascending order. Parties with no votes get no seats.

    Seats are not allocated iteratively. Rounding changes each of n parties' shares by at most half a seat, so the
    rounded shares for a total n/2 smaller are a lower bound, and those for a total n/2 larger are an upper
    bound. Only the O(n) quotients between the bounds are ranked, regardless of the total number of seats.
    """
    window = Window.partitionBy(*within)
    vote_share = coalesce(
        try_divide(votes_col, F.sum(votes_col).over(window)), lit(0.0)
    )
    margin = count("*").over(window) / 2 + 1

    def round_share(seats: Column) -> Column:
        return greatest(floor(vote_share * seats + 0.5), lit(0))

    bounds = {
        "_safe": round_share(col(total_col) - margin),
        "_last": round_share(col(total_col) + margin) + 1,
    }
    candidates_df = (
        df.withColumns(bounds)
        .withColumn("_open", col(total_col) - F.sum("_safe").over(window))
        .withColumn("_seat", explode(sequence(col("_safe") + 1, "_last")))
    )
    quotient = col(votes_col) / (2 * col("_seat") - 1)
    won = (
        row_number().over(window.orderBy(quotient.desc(), party_col)) <= col("_open")
    ) & (col(votes_col) > 0)
    seats = F.max("_safe") + count_if("_won")
    return (
        candidates_df.withColumn("_won", won)
        .groupBy(*df.columns)
        .agg(seats.alias("seats"))
    )
