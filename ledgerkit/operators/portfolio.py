"""Statistics across all companies.

A single group (a sector, month or account) can contain much of the ledger, so quantiles and distinct
counts use bounded-size sketches that are merged across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_DISTINCT_SKETCH_BITS = 14


def margin_benchmarks(pnl: DataFrame, companies: DataFrame) -> DataFrame:
    """Approximate quartiles of the EBITDA margin per sector and month, over companies with positive revenue."""
    quartiles = F.percentile_approx(
        "ebitda_margin", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
    )
    return (
        pnl.where(F.col("revenue") > 0)
        .join(companies.select("entity", "sector"), "entity", "left")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("peers"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
        )
    )


def reporting_coverage(postings: DataFrame) -> DataFrame:
    """Count postings and estimate distinct companies, units and journals, per month and per year.

    Yearly estimates merge the monthly sketches, so the ledger is scanned once. Theta sketches are used because
    the `hll_sketch_agg` estimate varies with row order and partitioning.
    """
    distinct_keys = {
        "entities": F.xxhash64("entity"),
        "units": F.when(
            F.col("business_unit").isNotNull(), F.xxhash64("entity", "business_unit")
        ),
        "journals": F.col("journal_id"),
    }
    monthly_sketches = postings.groupBy("date").agg(
        F.count("*").alias("postings"),
        *[
            F.theta_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ],
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in ("month", "year")
    ]
    return (
        monthly_sketches.select("postings", *distinct_keys, F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("postings").alias("postings"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _DISTINCT_SKETCH_BITS)
                ).alias(name)
                for name in distinct_keys
            ],
        )
    )


def posting_thresholds(postings: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 of absolute posting amounts per account and year."""
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        postings.where(F.col("value").isNotNull())
        .withColumn("size", F.abs(F.col("value").cast("double")))
        .groupBy("account", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("postings"),
            F.max("size").alias("largest"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )
