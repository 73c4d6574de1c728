"""How far the headline concentration could differ by chance.

A bootstrap draws as many senders as there are, at random with replacement, and works the share of the
top senders out anew. How often a sender is drawn only matters together with their rank, so senders are
first put into bins by rank: the largest few thousand each have a bin of their own, and further down a bin
spans a fraction of a percent of its rank, within which volumes hardly differ. The number of bins grows with
the logarithm of the number of senders. A resample then draws how many senders fall into each bin, from the exact
multinomial distribution, and all resamples are worked out side by side.

Draws are seeded by the number of the resample, and bins depend on volumes alone, so reruns agree whatever the order
or split of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units
from remitflow.operators.ranking import with_global_position

#: Senders, from the largest down, with a bin of their own, and bins for every doubling of the rank after them.
OWN_BIN, BINS_PER_DOUBLING = 4096, 256
RESAMPLES = 1000


def rank_bins(placed: DataFrame) -> pd.DataFrame:
    """Senders and pence per bin of ``rank``, from the largest volume down."""
    later = F.lit(OWN_BIN) + F.floor(F.log2(F.col("rank") / F.lit(OWN_BIN)) * F.lit(BINS_PER_DOUBLING))
    number = F.when(F.col("rank") <= OWN_BIN, F.col("rank")).otherwise(later)
    return placed.groupBy(number.alias("bin")).agg(
        F.count(F.lit(1)).alias("senders"), F.sum("cents").alias("cents")).toPandas().sort_values("bin")


def top_shares(senders: np.ndarray, means: np.ndarray, fractions: Sequence[float]) -> list[float]:
    """Percent of all volume sent by the largest fraction of senders, for numbers of senders per bin."""
    before = np.cumsum(senders)
    volume = np.cumsum(senders * means)
    shares = []
    for fraction in fractions:
        top = max(1, int(np.floor(fraction * before[-1])))
        last = int(np.searchsorted(before, top))
        shares.append(float(100 * (volume[last] - (before[last] - top) * means[last]) / volume[-1]) if volume[-1] else np.nan)
    return shares


def concentration_intervals(staged: DataFrame, percents: Sequence[int] = (1, 5, 10), resamples: int = RESAMPLES) -> DataFrame:
    """Share of the top senders with the 2.5th and 97.5th percentile of its resamples.

    Senders and volumes are those of the top-fraction report: those without an id are left out, and
    no amount is 0. With a total volume of 0 there are no shares.
    """
    spark = staged.sparkSession
    volumes = staged.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.coalesce(F.sum(to_minor_units(F.col("send_amount_gbp"))), F.lit(0)).alias("cents")).select("cents")
    placed, n = with_global_position(volumes, [F.col("cents").desc()], "rank")
    bins = rank_bins(placed)
    fractions = [p / 100 for p in percents]
    schema = "top_pct long, top_share_pct double, low_pct double, high_pct double"
    if not len(bins) or not bins["cents"].sum():
        return spark.createDataFrame([(p, None, None, None) for p in percents], schema)
    senders = bins["senders"].to_numpy()
    means, chances = bins["cents"].to_numpy() / senders, senders / senders.sum()

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            drawn = [np.random.default_rng([2024, int(number)]).multinomial(senders.sum(), chances) for number in batch["id"]]
            yield pd.DataFrame({"shares": [top_shares(d, means, fractions) for d in drawn]})

    shares = np.array(spark.range(resamples).mapInPandas(resample, "shares array<double>").toPandas()["shares"].tolist())
    low, high = np.nanpercentile(shares, [2.5, 97.5], axis=0)
    largest = placed.agg(*(F.sum(F.when(F.col("rank") <= max(1, int(f * n)), F.col("cents"))) for f in fractions)).first()
    exact = [100.0 * (top / 100.0) / (int(bins["cents"].sum()) / 100.0) for top in largest]
    return spark.createDataFrame([(p, *map(float, row)) for p, *row in zip(percents, exact, low, high)], schema)
