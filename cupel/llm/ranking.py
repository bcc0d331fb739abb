"""Select the highest-weight rows that fit a budget, without a global sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of log-scale bins per doubling of the weight, and number of hash buckets per bin.
_GRADES, _LOTS = 16, 16


def select_top_within_budget(
    df: DataFrame, weight: Column, cost: Column, budget: int
) -> DataFrame:
    """Return the top rows by positive ``weight`` whose total ``cost`` is at most ``budget``.

    A top-k would send k rows from every partition to one task. This instead finds a threshold in a
    bounded-size histogram, so weights within a few percent of each other are treated as equal. The
    input is scanned twice, and the result does not depend on its partitioning.
    """
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_LOTS))
    rank = F.floor(F.log2(weight) * _GRADES) * _LOTS + hash_bucket
    histogram = sorted(df.groupBy(rank).agg(F.sum(cost)).collect(), reverse=True)
    cumulative_costs = accumulate(bin_cost for _, bin_cost in histogram)
    selected_ranks = [
        bin_rank
        for (bin_rank, _), total in zip(histogram, cumulative_costs, strict=True)
        if total <= budget
    ]
    return df.filter(rank >= selected_ranks[-1]) if selected_ranks else df.limit(0)
