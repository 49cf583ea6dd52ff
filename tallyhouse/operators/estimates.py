"""Approximate aggregates using mergeable sketches, which shuffle a few KB per group, not rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tallyhouse.model import CELL_KEY_COLUMNS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error of about 0.3%.
QUANTILE_SKETCH_SIZE = 1024


def estimate_coverage(cleaned: DataFrame) -> DataFrame:
    """Count rows and estimate distinct regions, cells and cumulative cells for each date."""
    sketches = cleaned.groupBy("report_date").agg(
        expr("count(*) AS row_count"),
        hll_sketch_agg(xxhash64("region_code"), SKETCH_BITS).alias("regions"),
        hll_sketch_agg(xxhash64(*CELL_KEY_COLUMNS), SKETCH_BITS).alias("cells"),
    )
    # The unpartitioned window stays small because there is only one sketch per date.
    cells_to_date = hll_union_agg("cells").over(Window.orderBy("report_date"))
    return sketches.select(
        "report_date",
        "row_count",
        hll_sketch_estimate("regions").alias("region_estimate"),
        hll_sketch_estimate("cells").alias("cell_estimate"),
        hll_sketch_estimate(cells_to_date).alias("cells_to_date_estimate"),
    )


def estimate_total_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the maximum and approximate median, p90 and p99 total per ``icd_code`` and date.

    Each is an actual input value: unlike ``percentile_approx``, the sketch never casts to double.
    """
    sketch_expr = f"kll_sketch_agg_bigint(cumulative_totals, {QUANTILE_SKETCH_SIZE})"
    quantiles = expr(
        f"kll_sketch_get_quantile_bigint({sketch_expr}, array(0.5D, 0.9D, 0.99D))"
    )
    stats = facts.groupBy("icd_code", "report_date").agg(
        expr("count(*) AS fact_count"),
        expr("max(cumulative_totals) AS max_total"),
        quantiles.alias("q"),
    )
    return stats.selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
