"""Reports on the latest report date, under the names and descriptions that are current."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tallyhouse.functions.labels import FEMALE, MALE, extract_chapter
from tallyhouse.functions.text import normalise_for_comparison, fold_case
from tallyhouse.functions.validity import is_current
from tallyhouse.model import GENDER, ICD, REGION, Dimension
from tallyhouse.operators.facts import DimensionTables, join_dimensions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_k, top_k_per_group
from tallyhouse.operators.reshape import pivot_sum
from tallyhouse.operators.snapshots import get_latest_snapshot
from tallyhouse.sources.scratch import materialise

# The regions that the standing questions ask about.
LONDON = "London"
NORTH_EAST = "North East"
SOUTH_WEST = "South West"
NAMED_REGIONS = (LONDON, NORTH_EAST, SOUTH_WEST)
# The two-sided 5% point of the normal distribution.
Z_CRITICAL_VALUE = 1.96


@dataclass(frozen=True)
class Star:
    """A fact table with its dimension tables.

    With ``ignore_case``, the three standing reports overlook case and trailing spaces in every
    filter and group, and call each group by its smallest spelling.
    """

    facts: DataFrame
    tables: DimensionTables
    ignore_case: bool = False

    def is_one_of(self, column: str, *texts: str) -> Column:
        wanted = (
            normalise_for_comparison(lit(text), self.ignore_case) for text in texts
        )
        return normalise_for_comparison(column, self.ignore_case).isin(*wanted)

    def merge_spellings(self, sums: DataFrame) -> DataFrame:
        """Add up the rows whose first column is the same text to this star."""
        if not self.ignore_case:
            return sums
        name, *measures = sums.columns
        totals = (F.sum(measure).alias(measure) for measure in measures)
        return sums.groupBy(fold_case(name)).agg(F.min(name).alias(name), *totals)[
            sums.columns
        ]

    def only(
        self, dimension: Dimension, *members: str, by_code: bool = False
    ) -> "Star":
        """The same star with one dimension narrowed to some members, given by text or by code."""
        column = dimension.code if by_code else dimension.text
        narrowed = self.tables[dimension].filter(self.is_one_of(column, *members))
        return replace(self, tables={**self.tables, dimension: narrowed})

    def joined(
        self, *dimensions: Dimension, validity: Column | None = None
    ) -> DataFrame:
        """The facts of all dates that match in these dimensions, with their codes and texts."""
        tables = {dimension: self.tables[dimension] for dimension in dimensions}
        return join_dimensions(self.facts, tables, validity)

    def latest(self, *dimensions: Dimension) -> DataFrame:
        """The latest date's facts that name current members of these dimensions."""
        snapshot = replace(self, facts=get_latest_snapshot(self.facts))
        return snapshot.joined(*dimensions, validity=is_current())


def sum_incidence_by(facts: DataFrame, *keys: str) -> DataFrame:
    """``total_incidence`` per ``keys``."""
    return facts.groupBy(*keys).agg(expr("sum(cumulative_totals) AS total_incidence"))


def region_totals(star: Star, sexes: Sequence[str] = ()) -> DataFrame:
    """Every region's total, highest first.

    All sex values count unless ``sexes`` names some, so a feed that sends ``persons`` beside males
    and females counts twice. ``region_sex_split`` shows by how much.
    """
    if sexes:
        totals = _aggregate_by_region(star, "gender_key")
        totals = join_dimensions(
            totals, {GENDER: star.only(GENDER, *sexes).tables[GENDER]}
        )
    else:
        totals = _aggregate_by_region(star)
    by_name = star.merge_spellings(sum_incidence_by(totals, "region_name"))
    return by_name.orderBy(desc("total_incidence"), "region_name")


def top_sites(
    star: Star,
    region: str = LONDON,
    sex: str = FEMALE,
    count: int = 3,
    by_code: bool = False,
) -> DataFrame:
    """The sites with the highest incidence for one region and sex.

    With ``by_code`` the region is given by its code, and so is still found after a rename.
    """
    facts = (
        star.only(REGION, region, by_code=by_code)
        .only(GENDER, sex)
        .latest(REGION, GENDER, ICD)
    )
    totals = star.merge_spellings(sum_incidence_by(facts, "icd_description"))
    return top_k(totals, count, "total_incidence", "icd_description")


def region_gap(
    star: Star, first: str = NORTH_EAST, second: str = SOUTH_WEST
) -> DataFrame:
    """Two regions site by site, largest difference first. Their columns are named after them."""
    pair = _aggregate_region_pair(star, first, second).selectExpr(
        "*", "abs(a - b) AS difference"
    )
    return _rename_pair_columns(pair, first, second).orderBy(
        desc("difference"), "icd_description"
    )


def build_standard_reports(star: Star) -> DataFrame:
    """The three reports above in one table, ``report, name, amount``, in no order."""
    by_name = star.merge_spellings(
        sum_incidence_by(_aggregate_by_region(star), "region_name")
    )
    totals = by_name.selectExpr("'region_totals'", "*")
    top = top_sites(star).selectExpr("'top_sites'", "*")
    pair = _aggregate_region_pair(star, NORTH_EAST, SOUTH_WEST)
    gap = pair.selectExpr("'region_gap'", "icd_description", "abs(a - b)")
    return totals.union(top).union(gap).toDF("report", "name", "amount")


def compute_gap_significance(
    star: Star, first: str = NORTH_EAST, second: str = SOUTH_WEST
) -> DataFrame:
    """Per site, a two-proportion z-test of its share of the two regions' registrations."""
    pair = _aggregate_region_pair(star, first, second)
    sizes = pair.selectExpr("struct(double(sum(a)) AS a, double(sum(b)) AS b)").scalar()
    pooled = pair.withColumn("size", sizes).withColumn(
        "p", expr("if(size.a > 0 AND size.b > 0, (a + b) / (size.a + size.b), NULL)")
    )
    z_score = (
        "(a / size.a - b / size.b) / sqrt(p * (1 - p) * (1 / size.a + 1 / size.b))"
    )
    tested = pooled.selectExpr(
        "icd_description", "a", "b", f"if(p > 0 AND p < 1, {z_score}, NULL) AS z_score"
    ).selectExpr("*", f"(abs(z_score) > {Z_CRITICAL_VALUE}D) IS TRUE AS noticeable")
    return _rename_pair_columns(tested, first, second)


def get_top_sites_by_region(star: Star, count: int = 3) -> DataFrame:
    """The leading sites of every region and sex."""
    group = ["region_name", "sex"]
    totals = sum_incidence_by(
        star.latest(ICD, GENDER, REGION), *group, "icd_description"
    )
    leaders = top_k_per_group(
        totals, group, count, "total_incidence", "icd_description"
    )
    return leaders.select(*group, "position", "icd_description", "total_incidence")


def compute_region_sex_split(star: Star) -> DataFrame:
    """Each region's females and males, apart and together, with all other rows kept aside."""
    totals = join_dimensions(
        _aggregate_by_region(star, "gender_key"),
        {GENDER: star.tables[GENDER]},
        how="left",
    )
    is_female, is_male = (col("sex").eqNullSafe(sex) for sex in (FEMALE, MALE))
    columns = {
        "female_total": is_female,
        "male_total": is_male,
        "other_total": ~(is_female | is_male),
    }
    return pivot_sum(totals, ["region_name"], "cumulative_totals", columns).selectExpr(
        "*",
        "female_total + male_total AS combined_total",
        "abs(female_total - male_total) AS sex_gap",
    )


def find_site_extremes(star: Star) -> DataFrame:
    """For each site, the regions with the highest and the lowest total."""
    totals = sum_incidence_by(
        star.latest(ICD, REGION), "icd_description", "region_name"
    )
    extremes = totals.groupBy("icd_description").agg(
        expr("count(*) AS region_count"),
        expr(
            "min_by(region_name, struct(-total_incidence, region_name)) AS top_region"
        ),
        expr("max(total_incidence) AS top_total"),
        expr(
            "min_by(region_name, struct(total_incidence, region_name)) AS bottom_region"
        ),
        expr("min(total_incidence) AS bottom_total"),
    )
    return extremes.selectExpr("*", "top_total - bottom_total AS difference")


def compute_site_concentration(star: Star) -> DataFrame:
    """Each region's count per site against what the overall mix of sites would give it."""
    totals = sum_incidence_by(
        star.latest(ICD, REGION), "region_name", "icd_description"
    )
    cells = materialise(totals.withColumnRenamed("total_incidence", "observed"))
    sites = cells.groupBy("icd_description").agg(
        expr("double(sum(observed)) AS site_sum")
    )
    margins = lookup_join(cells, sites, "icd_description").withColumns(
        {
            # A region has one row per site at most.
            "region_sum": F.sum("observed").over(Window.partitionBy("region_name")),
            "grand_sum": cells.select(F.sum("observed")).scalar(),
        }
    )
    return margins.selectExpr(
        "region_name",
        "icd_description",
        "observed",
        "try_divide(region_sum * site_sum, grand_sum) AS expected",
    ).selectExpr("*", "try_divide(observed, expected) AS ratio")


def compute_subtotals(star: Star) -> DataFrame:
    """Totals by every combination of region, chapter and sex; null stands for "all"."""
    axes = ["region_name", "chapter", "sex"]
    # The cube multiplies its input by eight, so it is given sums rather than facts.
    finest = (
        star.latest(ICD, GENDER, REGION)
        .withColumn("chapter", extract_chapter("icd_code"))
        .groupBy(*axes)
        .agg(expr("sum(cumulative_totals) AS total"), expr("count(*) AS facts"))
    )
    return finest.cube(*axes).agg(
        expr("sum(total) AS total_incidence"), expr("sum(facts) AS fact_count")
    )


def build_published_matrix(
    star: Star, regions: Sequence[str] = NAMED_REGIONS
) -> DataFrame:
    """The facts in their published shape: a row per site and sex, a column per region."""
    name = col("region_name")
    columns = {
        "england": lit(True),
        **{
            column: name == region
            for column, region in zip(_build_column_names(regions), regions)
        },
        "other_regions": ~name.isin(*regions),
    }
    keys = ["icd_code", "icd_description", "sex"]
    return pivot_sum(
        star.latest(ICD, GENDER, REGION), keys, "cumulative_totals", columns, None
    )


def _aggregate_by_region(star: Star, *by: str) -> DataFrame:
    """The latest facts summed per current region before the join, which leaves no key hot."""
    sums = (
        get_latest_snapshot(star.facts)
        .groupBy("region_key", *by)
        .agg(
            expr("sum(cumulative_totals) AS cumulative_totals"),
            expr("max(report_date) AS report_date"),
        )
    )
    return sums.join(star.tables[REGION], "region_key").filter(is_current())


def _aggregate_region_pair(star: Star, first: str, second: str) -> DataFrame:
    """Per site, the totals ``a`` and ``b`` of two regions."""
    facts = star.only(REGION, first, second).latest(REGION, ICD)
    a, b = (star.is_one_of("region_name", name) for name in (first, second))
    sums = pivot_sum(facts, ["icd_description"], "cumulative_totals", {"a": a, "b": b})
    return star.merge_spellings(sums)


def _rename_pair_columns(pair: DataFrame, first: str, second: str) -> DataFrame:
    a, b = _build_column_names([first, second])
    return pair.withColumnsRenamed({"a": f"{a}_incidence", "b": f"{b}_incidence"})


def _build_column_names(regions: Sequence[str]) -> list[str]:
    names = [re.sub(r"\W+", "_", region.lower()) for region in regions]
    if len(set(names)) < len(names):
        raise ValueError(
            f"the regions {list(regions)} do not give distinct column names"
        )
    return names
