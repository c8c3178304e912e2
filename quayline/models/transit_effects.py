"""Carrier transit times, adjusted for lane mix.

Transit time is modeled as the overall mean plus a carrier effect plus a lane effect, with a ridge penalty on
all effects. Given the carrier effects, each lane's effect has a closed form. Substituting it leaves one
equation per carrier, and this system is solved by preconditioned conjugate gradients. The solver is matrix-free
and keeps all vectors as DataFrames. Shipments are pre-aggregated to one cell per lane and carrier, so even a
high-volume lane has at most one row per carrier.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import cached, materialize, successive_states
from quayline.functions.columns import alias_columns, all_not_null
from quayline.operators.joins import lookup_join
from quayline.operators.shipments import LANE_KEY, with_transit_days

RIDGE_PENALTY = 10.0

# Iteration stops once every adjusted time is provably within this relative error of the exact solution.
TOLERANCE = 5e-4

# Times closer to zero than this value get the same absolute error bound as this value.
ABSOLUTE_TOLERANCE_DAYS = 1e-6

MAX_ITERATIONS = 500


def compute_adjusted_transit(
    shipments: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Compute each carrier's delivered shipment count and its raw and lane-adjusted mean transit times."""
    cells = (
        with_transit_days(shipments)
        .filter(all_not_null("carrier_id", *LANE_KEY, "transit_days"))
        .groupBy("carrier_id", *LANE_KEY)
        .agg(*alias_columns(trips="count(*)", days="double(sum(transit_days))"))
        .withColumn(
            "lane_share",
            F.col("trips")
            / (F.sum("trips").over(Window.partitionBy(*LANE_KEY)) + penalty),
        )
    )
    with cached(cells), successive_states() as advance:
        global_mean = cells.selectExpr("coalesce(sum(days) / sum(trips), 0)").first()[0]
        cell_residual = _subtract_lane_effect(
            F.col("days") - F.col("trips") * global_mean
        )
        initial_aggs = alias_columns(
            shipments="sum(trips)",
            avg_transit_days="sum(days) / sum(trips)",
            diagonal=F.expr("sum(trips * (1 - lane_share))") + penalty,
            adjusted=F.lit(global_mean),
            residual="sum(unexplained)",
            direction="residual / diagonal",
        )
        carriers = (
            cells.withColumn("unexplained", cell_residual)
            .groupBy("carrier_id")
            .agg(*initial_aggs)
        )
        solution = materialize(
            _solve_conjugate_gradient(advance(carriers), cells, penalty, advance)
        )
    return solution.select(
        "carrier_id",
        "shipments",
        "avg_transit_days",
        *alias_columns(adjusted_transit_days="adjusted"),
    )


def _subtract_lane_effect(excess_days: Column) -> Column:
    """Subtract the lane effect's contribution from a cell's ``excess_days``."""
    return excess_days - F.col("lane_share") * F.sum(excess_days).over(
        Window.partitionBy(*LANE_KEY)
    )


def _with_matrix_vector_product(
    carriers: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and the search direction."""
    matvec = (
        lookup_join(
            cells,
            carriers.select("carrier_id", "direction"),
            ["carrier_id"],
            "inner",
            key_source=cells,
        )
        .withColumn("response", _subtract_lane_effect(F.expr("trips * direction")))
        .groupBy("carrier_id")
        .agg(
            *alias_columns(response=F.sum("response") + F.first("direction") * penalty)
        )
    )
    return matvec.join(carriers, "carrier_id")


def _solve_conjugate_gradient(
    carriers: DataFrame, cells: DataFrame, penalty: float, advance: Callable
) -> DataFrame:
    """Run conjugate gradients, updating each carrier's ``adjusted`` time, ``residual`` and search ``direction``."""
    rho_expr = "sum(residual * residual / diagonal)"
    residual_norm_expr = "sqrt(sum(residual * residual))"
    for _ in range(MAX_ITERATIONS):
        carriers = advance(_with_matrix_vector_product(carriers, cells, penalty))
        rho, curvature = carriers.selectExpr(
            rho_expr, "sum(direction * response)"
        ).first()
        if not curvature:
            return carriers
        step_size = rho / curvature
        carriers = carriers.withColumns(
            {
                "adjusted": F.col("adjusted") + F.col("direction") * step_size,
                "residual": F.col("residual") - F.col("response") * step_size,
            }
        ).drop("response")
        next_rho, residual_norm, min_abs_days = carriers.selectExpr(
            rho_expr, residual_norm_expr, "min(abs(adjusted))"
        ).first()
        # All eigenvalues of the system are at least the penalty, so residual_norm / penalty bounds the error.
        if residual_norm / penalty <= TOLERANCE * max(
            min_abs_days, ABSOLUTE_TOLERANCE_DAYS
        ):
            return carriers
        carriers = carriers.withColumn(
            "direction",
            F.expr("residual / diagonal") + F.col("direction") * next_rho / rho,
        )
    raise ArithmeticError(
        f"carrier effects did not settle within {MAX_ITERATIONS} iterations"
    )
