"""Stress scenarios for the loan book: default shocks, recovery haircuts and grade exclusions.

All scenarios use the same formula: drop loans in the excluded grades, increase the remaining
default count by a percentage (costing each extra default at the historical average loss), and
apply a percentage haircut to the cash recovered from defaults. The formula needs only totals by
grade and status, so any number of scenarios can be evaluated in a single scan.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import collect_small
from lendgauge.functions.numbers import null_to_zero, total
from lendgauge.functions.reshape import explode_literal_rows, create_literal_df
from lendgauge.operators.totals import Book, totals_by
from lendgauge.schema import CHARGED_OFF

# Standard scenario parameters, and the loss threshold above which a default shock is "Elevated".
DEFAULT_SHOCK_PCT = 25
RECOVERY_HAIRCUT_PCT = 30
EXCLUDED_GRADES = ("F", "G")
CRISIS_SHOCK_PCT, CRISIS_HAIRCUT_PCT = 40, 25
ELEVATED_LOSS_USD = 5_000_000

_SCENARIO_SCHEMA = (
    "scenario_id bigint, default_shock_pct double, recovery_haircut_pct double,"
    " excluded_grades array<string>"
)


@dataclass(frozen=True)
class Scenario:
    """Parameters of a stress scenario. The default values leave the baseline unchanged."""

    scenario_id: int
    default_shock_pct: float = 0
    recovery_haircut_pct: float = 0
    excluded_grades: Sequence[str] = ()


def read_scenarios(scenarios_df: DataFrame) -> list[Scenario]:
    """Load scenarios from a parameter table, treating null parameters as no change."""
    return [
        Scenario(
            row.scenario_id,
            row.default_shock_pct or 0,
            row.recovery_haircut_pct or 0,
            [grade for grade in row.excluded_grades or () if grade is not None],
        )
        for row in collect_small(scenarios_df, "stress scenarios")
    ]


def apply_scenarios(book: Book, scenarios: Sequence[Scenario], *by: str) -> DataFrame:
    """Compute baseline and stressed metrics for each scenario, optionally grouped by ``by``."""
    is_retained = F.expr("NOT coalesce(array_contains(excluded_grades, grade), false)")
    is_retained_default = is_retained & (F.col("loan_status") == CHARGED_OFF)
    shock = F.col("default_shock_pct")
    haircut = F.col("recovery_haircut_pct")
    default_count = total("loans", is_retained_default)
    mean_loss = null_to_zero(
        F.try_divide(
            -total("margin_sum", is_retained_default),
            total("margin_count", is_retained_default),
        )
    )
    stress_loss = (
        F.floor(default_count * shock / 100) * mean_loss
        + total("amount_received", is_retained_default) * haircut / 100
    )
    return (
        totals_by(book, *by, "grade", "loan_status")
        .select("*", explode_literal_rows(map(asdict, scenarios), _SCENARIO_SCHEMA))
        .groupBy("scenario_id", shock, haircut, *by)
        .agg(
            F.sum("funded_amount").alias("baseline_funded"),
            F.sum("amount_received").alias("baseline_received"),
            F.sum("net_margin").alias("baseline_net_margin"),
            F.expr("100D * sum(charged_off_loans) / sum(loans)").alias(
                "baseline_default_pct"
            ),
            total("loans", is_retained).alias("retained_loans"),
            total("funded_amount", is_retained).alias("scenario_funded"),
            stress_loss.alias("stress_loss"),
            (total("amount_received", is_retained) - stress_loss).alias(
                "scenario_received"
            ),
            (default_count * (100 + shock)).alias("scenario_default_pct"),
        )
        .withColumn(
            "scenario_default_pct",
            F.try_divide("scenario_default_pct", "retained_loans"),
        )
        .withColumn(
            "scenario_net_margin", F.expr("scenario_received - scenario_funded")
        )
        .withColumn(
            "margin_impact_usd", F.expr("scenario_net_margin - baseline_net_margin")
        )
    )


def scenario_grid(
    book: Book, scenarios: Sequence[Scenario], column: str = "address_state"
) -> DataFrame:
    """Apply every scenario to each non-null value of ``column`` to compare impact by segment."""
    return (
        apply_scenarios(book, scenarios, column)
        .filter(F.col(column).isNotNull())
        .select(
            "scenario_id",
            column,
            "baseline_net_margin",
            "retained_loans",
            "scenario_funded",
            "stress_loss",
            "scenario_received",
            "scenario_net_margin",
            "margin_impact_usd",
            "scenario_default_pct",
        )
    )


def stress_test(
    book: Book,
    shock_pct: float = DEFAULT_SHOCK_PCT,
    haircut_pct: float = RECOVERY_HAIRCUT_PCT,
    excluded_grades: Sequence[str] = EXCLUDED_GRADES,
) -> DataFrame:
    """Run the four standard stress scenarios.

    These are a default shock, a recovery haircut, a grade exclusion, and a crisis that combines
    a shock with a haircut.
    """
    shock = Scenario(1, default_shock_pct=shock_pct)
    exclusion = Scenario(3, excluded_grades=tuple(excluded_grades))
    standard_scenarios = {
        shock: (
            f"default_rate_shock_{shock_pct:g}pct",
            "Moderate",
            f"{shock_pct:g}% more loans default, each at the average loss so far.",
        ),
        Scenario(2, recovery_haircut_pct=haircut_pct): (
            f"recovery_haircut_{haircut_pct:g}pct",
            "Moderate",
            f"Defaulted loans return {haircut_pct:g}% less cash.",
        ),
        exclusion: (
            "_".join(["exclude_grades", *excluded_grades]).lower(),
            "High Strategic Impact",
            f"No loan is made to grades {', '.join(excluded_grades)}.",
        ),
        Scenario(4, CRISIS_SHOCK_PCT, CRISIS_HAIRCUT_PCT): (
            "severe_macro_crisis",
            "Severe Capital Erosion",
            f"{CRISIS_SHOCK_PCT}% more loans default and recoveries fall by {CRISIS_HAIRCUT_PCT}%.",
        ),
    }
    results_df = apply_scenarios(book, list(standard_scenarios))
    metadata_df = create_literal_df(
        results_df.sparkSession,
        (
            {
                "scenario_id": scenario.scenario_id,
                "scenario_name": name,
                "tier": tier,
                "text": text,
            }
            for scenario, (name, tier, text) in standard_scenarios.items()
        ),
        "scenario_id bigint, scenario_name string, tier string, text string",
    )
    scenario_id = F.col("scenario_id")
    loss = F.col("stress_loss")
    loss_proxy = F.when(
        scenario_id == exclusion.scenario_id, F.abs("margin_impact_usd")
    ).otherwise(loss)
    is_elevated = (scenario_id == shock.scenario_id) & (loss > ELEVATED_LOSS_USD)
    amount_cols = [
        f"{prefix}_{name}"
        for name in ("funded", "received", "net_margin")
        for prefix in ("baseline", "scenario")
    ]
    return (
        metadata_df.join(results_df, "scenario_id", "left")
        .orderBy(scenario_id)
        .select(
            "scenario_name",
            *(
                F.expr(f"round(coalesce({c}, 0D), 2) AS {c}")
                for c in (*amount_cols, "margin_impact_usd")
            ),
            F.round("baseline_default_pct", 2).alias("baseline_default_pct"),
            F.round("scenario_default_pct", 2).alias("scenario_default_pct"),
            F.round(null_to_zero(loss_proxy), 2).alias("expected_loss_proxy_usd"),
            F.when(is_elevated, "Elevated")
            .otherwise(F.col("tier"))
            .alias("sensitivity_tier"),
            F.col("text").alias("description"),
        )
    )
