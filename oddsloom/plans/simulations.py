"""Jobs that analyse the supplied simulation draws. A wins a unit in a draw if any of its cells in that draw names A."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsloom.operators import comovement, draw_totals, draws
from oddsloom.operators.reshape import count_with_zero_fill
from oddsloom.plans.inputs import InputTables
from oddsloom.runtime import resolve_output_dir
from oddsloom.sources.store import StoredTable


def winner_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by unit name and winner, including minor candidates and blanks. Missing combinations are zero-filled."""
    cells = InputTables(spark, data_dir).cells.withColumn(
        "winner", expr("coalesce(lower(winner), '(blank)')")
    )
    return count_with_zero_fill(cells, ["contest_id"], "unit_name", "winner", "n_cells")


def draw_weight_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the total weight won by A across each contest's draws."""
    inputs = InputTables(spark, data_dir)
    return draw_totals.compute_weight_distribution(inputs.strips, inputs.units)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90% interval of A's total weight in each contest."""
    inputs = InputTables(spark, data_dir)
    return draw_totals.compute_weight_quantiles(inputs.strips, inputs.units)


def decisive_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each unit alone determines whether A has a majority."""
    inputs = InputTables(spark, data_dir)
    return draw_totals.compute_decisive_shares(inputs.strips, inputs.units)


def common_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's five most frequent outcome maps (combinations of units won by A)."""
    inputs = InputTables(spark, data_dir)
    return draw_totals.find_most_frequent_maps(inputs.strips, inputs.units)


def approx_distinct_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct outcome maps per contest, since conditioning needs sufficiently varied draws."""
    inputs = InputTables(spark, data_dir)
    return draw_totals.approx_count_distinct_maps(inputs.strips, inputs.units)


def what_if_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's win probability in each unit, conditional on winning or not winning each other unit in the contest."""
    inputs = InputTables(spark, data_dir)
    return comovement.compute_pairwise_conditionals(inputs.strips, inputs.units)


def unit_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each contest's units into blocs with positively correlated outcomes."""
    inputs = InputTables(spark, data_dir)
    return comovement.find_correlated_blocs(inputs.strips, inputs.units)


def sample_draws(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 100
) -> DataFrame:
    """Take a deterministic uniform sample of whole draws per contest and write their cells to ``sampled_cells``."""
    out_dir = resolve_output_dir(spark, out_dir)
    cells = InputTables(spark, data_dir).table("draw_cells")
    sampled_draws = StoredTable(spark, f"{out_dir}/sampled_draws").replace(
        draws.sample(cells, size)
    )
    StoredTable(spark, f"{out_dir}/sampled_cells").replace(
        cells.join(sampled_draws, ["contest_id", "draw_id"], "left_semi")
    )
    return sampled_draws
