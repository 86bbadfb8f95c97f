"""Credit policy rules that are evaluated against segment totals to recommend actions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.labels import format_template
from lendgauge.functions.numbers import round_to_decimal, pct
from lendgauge.functions.reshape import explode_rows
from lendgauge.operators.segments import default_rate_lift
from lendgauge.operators.totals import Book, segment_totals
from lendgauge.schema import SHORT_TERM


@dataclass(frozen=True)
class PolicyRule:
    """A rule that triggers ``action`` for each segment of ``dimension`` matching ``condition``.

    ``condition`` is a SQL predicate that can reference the ``segment_totals`` columns and
    ``funding_rank``, the segment's rank by funded amount. ``metric`` names the reported column and
    ``comparison`` its benchmark. ``rationale`` is a template with placeholders for the segment,
    metric and comparison.
    """

    action: str
    dimension: str
    title: str
    condition: str
    metric: str
    confidence: str
    trigger: str
    threshold: str
    rationale: str
    caveat: str
    comparison: str = "book_multiple"


POLICY_RULES = (
    PolicyRule(
        action="REPRICE",
        dimension="purpose",
        title="Purpose",
        condition="loans >= 50 AND net_margin < 0",
        metric="net_margin_usd",
        confidence="HIGH",
        trigger="The purpose has returned less cash than it was lent",
        threshold="below $0, from 50 loans",
        rationale="Loans for {} have a margin of {} dollars; their price does not cover losses.",
        caveat="Open loans are still repaying, which understates a young purpose.",
    ),
    PolicyRule(
        action="TIGHTEN",
        dimension="grade",
        title="Credit Grade",
        condition="loans >= 100 AND default_rate_pct >= 25",
        metric="default_rate_pct",
        confidence="HIGH",
        trigger="At least one loan in four of the grade is charged off",
        threshold="25% or more, from 100 loans",
        rationale="Grade {} defaults at {}%, {} times the book's rate;"
        " lend less to it or ask for more proof of income.",
        caveat="The grade's higher interest may still pay for its losses.",
    ),
    PolicyRule(
        action="REVIEW",
        dimension="term",
        title="Loan Term",
        condition="segment = '60 months' AND loans >= 100 AND default_rate_pct >= 20",
        metric="default_rate_pct",
        confidence="HIGH",
        trigger="At least one long loan in five is charged off",
        threshold="20% or more, from 100 loans",
        rationale="Loans over {} default at {}%, against {}% over 36 months;"
        " reconsider who is offered that term.",
        caveat="A shorter term raises the instalment and can itself cause defaults.",
        comparison="short_term_default_pct",
    ),
    PolicyRule(
        action="MAINTAIN",
        dimension="grade",
        title="Credit Grade",
        condition="segment = 'A' AND loans >= 100 AND default_rate_pct <= 7",
        metric="default_rate_pct",
        confidence="HIGH",
        trigger="The best grade performs as it should",
        threshold="7% or less, from 100 loans",
        rationale="Grade {} defaults at only {}%, {} times the book's rate;"
        " its criteria can stay as they are.",
        caveat="Its thin margin leaves little room for dearer funding.",
    ),
    PolicyRule(
        action="MONITOR",
        dimension="address_state",
        title="Geographic State",
        condition="funding_rank = 1 AND state_funded_share_pct >= 15",
        metric="state_funded_share_pct",
        confidence="MEDIUM",
        trigger="One state holds a large part of the money lent",
        threshold="15% or more",
        rationale="{} holds {}% of funding, so a local downturn would be felt across the book.",
        caveat="A populous state is expected to hold a large share.",
    ),
    PolicyRule(
        action="INVESTIGATE",
        dimension="dti_band",
        title="DTI Band",
        condition="segment = '25%+' AND loans >= 100"
        " AND 100D * charged_off_loans * book_loans > 115D * book_charged_off * loans",
        metric="default_rate_pct",
        confidence="MEDIUM",
        trigger="The most indebted borrowers default clearly more often than the book",
        threshold="above 1.15 times the book's rate, from 100 loans",
        rationale="Borrowers with a debt ratio of {} default at {}%, {} times the book's rate;"
        " check the affordability test.",
        caveat="The debt ratio goes together with grade and income and may not be the cause.",
    ),
)


def policy_recommendations(
    book: Book, rules: Sequence[PolicyRule] = POLICY_RULES
) -> DataFrame:
    """Return one recommendation per triggered rule and segment, in rule order."""
    dimension_window = Window.partitionBy("dimension")
    funding_rank_window = dimension_window.orderBy(F.desc("funded_amount"), "segment")
    short_term_rate = F.when(F.col("segment") == SHORT_TERM, F.col("default_rate_pct"))
    segments_df = segment_totals(
        book, sorted({rule.dimension for rule in rules})
    ).withColumns(
        {
            "funding_rank": F.row_number().over(funding_rank_window),
            "net_margin_usd": F.col("net_margin").cast("double"),
            "state_funded_share_pct": pct("funded_amount", "book_funded"),
            "book_multiple": default_rate_lift(),
            "short_term_default_pct": F.max(short_term_rate).over(dimension_window),
        }
    )
    rule_results = (
        {
            "rule_no": rule_no,
            "is_triggered": (F.col("dimension") == rule.dimension)
            & F.expr(rule.condition),
            "action": rule.action,
            "affected_segment": F.concat(F.lit(f"{rule.title}: "), "segment"),
            "metric": rule.metric,
            "observed_value": F.col(rule.metric),
            "confidence": rule.confidence,
            "trigger_text": rule.trigger,
            "threshold": rule.threshold,
            "rationale": format_template(
                rule.rationale,
                "segment",
                round_to_decimal(rule.metric),
                round_to_decimal(rule.comparison),
            ),
            "caveat": rule.caveat,
        }
        for rule_no, rule in enumerate(rules)
    )
    return (
        segments_df.select(explode_rows(rule_results))
        .filter("is_triggered")
        .orderBy("rule_no", "affected_segment")
        .drop("rule_no", "is_triggered")
    )
