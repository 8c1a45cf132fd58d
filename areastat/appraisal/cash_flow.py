"""Monthly demand, staffing and cash flow projections for each scenario.

Each month is computed in closed form from the scenario's assumptions, so no iterative simulation is needed.
Scenarios are repartitioned before being exploded into months, so the monthly rows are never shuffled.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.expressions import literal
from areastat.operators.reshape import repartition_by_hash

# Maps assumption names to their source columns in the scenario table.
SCENARIO_COLUMNS = {
    "households": "hogares_zona",
    "adoption": "adopcion",
    "family_hours": "horas_semana_familia",
    "subsidy": "subsidio_hora",
    "steady_month": "meses_estado_estable",
    "copayment": "copago_hora",
    "wage": "pago_cuidadora_hora",
    "discount_rate": "tasa_descuento_anual",
    "probability": "probabilidad",
}

HOURLY_COST = "(employer_cost_factor * wage + supplies_per_hour)"


@dataclass(frozen=True)
class ProgrammeDefaults:
    """Defaults for assumptions a scenario omits. Prices are in pesos per hour, fixed costs in pesos per month."""

    copayment: float = 60.0
    wage: float = 55.0
    discount_rate: float = 0.10

    horizon_months: int = 60
    investment: float = 226_000.0

    pilot_months: int = 6
    pilot_families: float = 15.0
    pilot_carers: int = 6

    carer_weekly_hours: float = 30.0
    families_per_social_worker: float = 80.0
    monthly_turnover: float = 0.03
    training_per_carer: float = 3_500.0

    employer_cost_factor: float = 1.3
    supplies_per_hour: float = 3.0
    overhead: float = 48_700.0
    social_worker_cost: float = 24_300.0

    operating_capital_months: float = 3.0
    contingency_share: float = 0.1

    review_month: int = 12
    review_share_of_break_even: float = 0.5
    closing_cost_months: float = 2.0

    def __post_init__(self) -> None:
        if not 0 < self.review_month <= self.horizon_months:
            raise ValueError("The review must fall within the horizon.")


def build_assumptions(
    scenarios: DataFrame, defaults: ProgrammeDefaults = ProgrammeDefaults()
) -> DataFrame:
    """Map the source scenario table to ``scenario_id``, ``plan_id`` and one column per assumption."""
    alias_exprs = (
        f"{source_col} AS {target_col}"
        for target_col, source_col in SCENARIO_COLUMNS.items()
    )
    return apply_programme_defaults(
        scenarios.selectExpr("id AS scenario_id", "plan_id", *alias_exprs), defaults
    )


def apply_programme_defaults(
    scenarios: DataFrame, defaults: ProgrammeDefaults
) -> DataFrame:
    """Fill missing or null assumptions with the programme defaults."""
    existing_cols = set(scenarios.columns)
    return scenarios.withColumns(
        {
            name: F.expr(
                f"coalesce({name}, {literal(value)})"
                if name in existing_cols
                else literal(value)
            )
            for name, value in asdict(defaults).items()
        }
    )


def present_value_expr(
    amount: str, month: str = "month_number", rate: str = "discount_rate"
) -> str:
    """Return a SQL expression that discounts ``amount`` from ``month`` to month 0 at an annual ``rate``."""
    return f"({amount}) / pow(1 + {rate}, ({month}) / 12)"


def _families_expr(month: str) -> str:
    """Return a SQL expression for families served: constant during the pilot, then a linear ramp to the target."""
    ramp_fraction = f"({month} - pilot_months) / (steady_month - pilot_months)"
    return f"""CASE WHEN {month} <= 0 THEN 0
                    WHEN {month} <= pilot_months THEN pilot_families
                    WHEN {month} >= steady_month THEN target_families
                    ELSE pilot_families + (target_families - pilot_families) * ({ramp_fraction}) END"""


def _headcount_expr(required_fte: str) -> str:
    """Return a SQL expression that rounds headcount up, with a tolerance so floating-point error cannot add a hire."""
    return f"ceil({required_fte} - 1e-9)"


def _carers_expr(families: str) -> str:
    """Return a SQL expression for carer headcount, with a minimum of ``pilot_carers``.

    The initial investment covers the pilot carers' training, so they are on staff before the first family enrols.
    """
    required_carers = _headcount_expr(f"{families} * family_hours / carer_weekly_hours")
    return f"greatest(pilot_carers, {required_carers})"


def build_monthly_projection(scenarios: DataFrame) -> DataFrame:
    """Expand each ``build_assumptions`` row to one row per month from 0 to the horizon, keeping the input columns."""
    hires = f"greatest(carers - {_carers_expr(_families_expr('month_number - 1'))}, 0) + monthly_turnover * carers"
    social_workers = (
        f"greatest(1, {_headcount_expr('families / families_per_social_worker')})"
    )
    cumulative_window = (
        Window.partitionBy("scenario_id")
        .orderBy("month_number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_hash(scenarios, "scenario_id")
        .selectExpr(
            "*", "greatest(pilot_families, households * adoption) AS target_families"
        )
        .selectExpr("*", "explode(sequence(0, int(horizon_months))) AS month_number")
        .selectExpr(
            "*",
            "month_number > 0 AS running",
            f"{_families_expr('month_number')} AS families",
        )
        .selectExpr(
            "*",
            "families * family_hours * 52 / 12 AS hours",
            f"IF(running, {_carers_expr('families')}, 0) AS carers",
            f"IF(running, {social_workers}, 0) AS social_workers",
        )
        .selectExpr(
            "*",
            "hours * (copayment + subsidy) AS revenue",
            f"hours * {HOURLY_COST} AS variable_cost",
            "IF(running, overhead + social_worker_cost * social_workers, 0) AS fixed_cost",
            f"training_per_carer * ({hires}) AS training_cost",
        )
        .selectExpr(
            "*",
            "IF(running, revenue - variable_cost - fixed_cost - training_cost, -investment) AS flow",
        )
        .withColumns(
            {
                "cumulative": F.sum("flow").over(cumulative_window),
                "discounted_cumulative": F.sum(F.expr(present_value_expr("flow"))).over(
                    cumulative_window
                ),
            }
        )
        .drop("target_families", "running")
    )


def compute_cash_flow(scenarios: DataFrame) -> DataFrame:
    """Return each scenario's monthly projection without the assumption columns."""
    return build_monthly_projection(scenarios).drop(
        *(name for name in scenarios.columns if name != "scenario_id")
    )
