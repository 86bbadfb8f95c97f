"""Derive the latest loan state and month-end snapshots from the servicing feed.

``updates`` is the cleaned feed. A null field means "unchanged". Updates are ordered by
``effective_at``, with ``update_id`` as the tiebreaker, so results do not depend on arrival order.
The feed is first reduced to one row per loan, or per loan and month, using map-side aggregation,
so a loan with a very large number of updates does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.functions.dates import month_start, months_apart
from lendgauge.functions.numbers import null_to_zero, pct, total
from lendgauge.functions.reshape import explode_rows
from lendgauge.operators.calendar import fill_gaps
from lendgauge.operators.cleaning import LOAN_QUALITY_SQL
from lendgauge.operators.flags import IS_CHARGED_OFF_SQL
from lendgauge.schema import LOAN_COLUMNS, LOAN_TYPES, UPDATE_TYPES

SERVICED_FIELDS = ("loan_status", "grade", "total_payment")
MAX_MONTHS_ON_BOOK = 60

# Change tracking metadata: the loan's last update time and the latest update to each field.
_FIELD_UPDATE_TYPE_TEMPLATE = (
    "struct<effective_at timestamp_ntz, update_id bigint, value {}>"
)
_UPDATE_METADATA_TYPES = {
    "last_effective_at": "timestamp_ntz",
    **{
        f"{field}_update": _FIELD_UPDATE_TYPE_TEMPLATE.format(UPDATE_TYPES[field])
        for field in SERVICED_FIELDS
    },
}
CHANGE_TYPES = {"id": "bigint", "updates_applied": "bigint", **_UPDATE_METADATA_TYPES}
SERVICED_TYPES = {**LOAN_TYPES, "loan_quality": "string", **CHANGE_TYPES}


def latest_field_update(field: str) -> Column:
    """Aggregate to a struct of the latest update that set ``field``, or null if none did."""
    value = F.col(field)
    field_update = F.struct("effective_at", "update_id", value.alias("value"))
    return F.max(F.when(value.isNotNull(), field_update))


def latest_loan_state(updates: DataFrame) -> DataFrame:
    """Return one row per loan with the latest value of each field. Supports streaming input."""
    state = updates.groupBy("loan_id").agg(
        *(
            latest_field_update(field)["value"].alias(field)
            for field in SERVICED_FIELDS
        ),
        F.min("effective_at").alias("first_effective_at"),
        F.max("effective_at").alias("last_effective_at"),
    )
    return state.selectExpr(
        "loan_id",
        *SERVICED_FIELDS,
        f"{LOAN_QUALITY_SQL} AS loan_quality",
        "first_effective_at",
        "last_effective_at",
    )


def init_servicing_columns(book: DataFrame) -> DataFrame:
    """Initialize the change tracking columns that :func:`apply_changes` maintains."""
    nulls = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _UPDATE_METADATA_TYPES.items()
    )
    return book.selectExpr(
        *LOAN_COLUMNS, "loan_quality", "0L AS updates_applied", *nulls
    )


def aggregate_loan_changes(updates: DataFrame) -> DataFrame:
    """Aggregate already deduplicated updates into one ``CHANGE_TYPES`` row per loan."""
    return updates.groupBy(F.col("loan_id").alias("id")).agg(
        F.count("*").alias("updates_applied"),
        F.max("effective_at").alias("last_effective_at"),
        *(
            latest_field_update(field).alias(f"{field}_update")
            for field in SERVICED_FIELDS
        ),
    )


def apply_changes(serviced: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge any number of :func:`aggregate_loan_changes` batches into the serviced book.

    Each field tracks the update that set it, so late-arriving data cannot overwrite a newer value.
    """
    changes_by_loan = changes.groupBy("id").agg(
        F.sum("updates_applied").alias("_updates"),
        *(F.max(name).alias(f"_{name}") for name in _UPDATE_METADATA_TYPES),
    )
    return (
        LookupTable(changes_by_loan, "id")
        .attach_to(serviced, "left")
        .withColumns(
            {name: F.greatest(name, f"_{name}") for name in _UPDATE_METADATA_TYPES}
        )
        .withColumns(
            {name: F.coalesce(f"{name}_update.value", name) for name in SERVICED_FIELDS}
        )
        .withColumn(
            "updates_applied", F.col("updates_applied") + null_to_zero("_updates")
        )
        .withColumn("loan_quality", F.expr(LOAN_QUALITY_SQL))
        .select(*serviced.columns)
    )


def orphan_updates(book: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates whose ``loan_id`` has no match in the book."""
    book_ids = book.select(F.col("id").alias("loan_id"), F.lit(True).alias("is_known"))
    feed_ids = updates.select("loan_id", F.lit(False).alias("is_known"))
    ids = (
        book_ids.unionByName(feed_ids)
        .groupBy("loan_id")
        .agg(F.max("is_known").alias("is_known"))
    )
    unmatched_ids = ids.filter("NOT is_known").select("loan_id")
    return LookupTable(unmatched_ids, "loan_id").attach_to(updates, "semi")


def month_end_book(updates: DataFrame) -> DataFrame:
    """Compute loan count and amount received by status at every month end in the feed.

    Instead of forward-filling every loan, each month with updates emits deltas that add the loan's
    new state and subtract its previous one. Running sums of the deltas give the balances.
    """
    window = Window.partitionBy("loan_id").orderBy("month")
    states = _month_end_loan_states(updates, "loan_status", "total_payment").withColumn(
        "cash", null_to_zero("total_payment").cast("long")
    )
    prev = {
        "old_status": F.lag("loan_status").over(window),
        "old_cash": F.lag("cash").over(window),
    }
    addition = {"loan_status": F.col("loan_status"), "loans": 1, "cash": F.col("cash")}
    retraction = {
        "loan_status": F.col("old_status"),
        "loans": -1,
        "cash": -F.col("old_cash"),
    }
    deltas = (
        states.withColumns(prev)
        .select("month", explode_rows([addition, retraction]))
        .groupBy("loan_status", "month")
        .agg(F.sum("loans").alias("loans"), F.sum("cash").alias("cash"))
    )
    running_window = Window.partitionBy("loan_status").orderBy("month")
    return (
        fill_gaps(deltas, "month", "month", by=["loan_status"])
        .select(
            F.last_day("month").alias("month_end"),
            "loan_status",
            F.sum("loans").over(running_window).alias("loans"),
            F.sum("cash").over(running_window).alias("amount_received"),
        )
        .filter("loan_status IS NOT NULL AND loans > 0")
    )


def status_roll_rates(updates: DataFrame) -> DataFrame:
    """Compute status transition rates between month ends, including unchanged statuses.

    Months without updates are counted rather than generated as rows. A loan's last status interval
    runs to the end of the feed, which is only known after aggregation, so the interval is flagged
    as open and its length is resolved in the totals.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    month_no = F.year("month") * 12 + F.month("month")
    status = F.col("loan_status")
    next_month_no = F.col("next_month_no")
    intervals = _month_end_loan_states(updates, "loan_status").withColumns(
        {
            "old_status": F.lag(status).over(loan_window),
            "month_no": month_no,
            "next_month_no": F.lead(month_no).over(loan_window),
        }
    )
    transition = {"from_status": F.col("old_status"), "months": 1, "is_open": False}
    same = {
        "from_status": status,
        "months": null_to_zero(next_month_no - 1) - F.col("month_no"),
        "is_open": next_month_no.isNull(),
    }
    feed_end = F.max("month_no").over(Window.partitionBy())
    from_status_total = F.sum("loan_months").over(Window.partitionBy("from_status"))
    return (
        intervals.select(
            "month_no", status.alias("to_status"), explode_rows([transition, same])
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("months").alias("months"),
            F.count_if("is_open").alias("open_spells"),
            F.max("month_no").alias("month_no"),
        )
        .withColumn("loan_months", F.col("months") + F.col("open_spells") * feed_end)
        .filter("from_status IS NOT NULL AND loan_months > 0")
        .select("from_status", "to_status", "loan_months")
        .withColumn("roll_rate_pct", pct("loan_months", from_status_total))
    )


def vintage_default_curves(
    book: DataFrame, updates: DataFrame, max_months: int = MAX_MONTHS_ON_BOOK
) -> DataFrame:
    """Compute cumulative charge-off rates of serviced loans by issue month and months on book."""
    cohorts = book.groupBy(F.col("id").alias("loan_id")).agg(
        F.trunc(F.min("issue_date"), "month").alias("issue_month")
    )
    serviced = updates.groupBy("loan_id").agg(
        F.min(F.when(F.expr(IS_CHARGED_OFF_SQL), F.col("effective_at"))).alias(
            "defaulted_at"
        ),
        F.max("effective_at").alias("last_at"),
    )
    default_age = months_apart(F.to_date("defaulted_at"), "issue_month")
    feed_end = F.to_date(F.max("last_at").over(Window.partitionBy()))
    default_count = total("loans", F.col("default_age") <= F.col("months_on_book"))
    return (
        serviced.join(cohorts, "loan_id", "left")
        .groupBy("issue_month", default_age.alias("default_age"))
        .agg(F.count("*").alias("loans"), F.max("last_at").alias("last_at"))
        .withColumn("observed", months_apart(feed_end, "issue_month"))
        .filter("observed >= 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, least(observed, {max_months:d}))) AS months_on_book",
        )
        .groupBy("issue_month", "months_on_book")
        .agg(
            F.sum("loans").alias("cohort_loans"),
            default_count.alias("charged_off_loans"),
            pct(default_count, F.sum("loans")).alias("cumulative_default_pct"),
        )
    )


def _month_end_loan_states(updates: DataFrame, *fields: str) -> DataFrame:
    """Return forward-filled month-end values of ``fields`` for each loan and month with updates."""
    window = Window.partitionBy("loan_id").orderBy("month")
    return (
        updates.groupBy("loan_id", month_start("effective_at").alias("month"))
        .agg(*(latest_field_update(field)["value"].alias(field) for field in fields))
        .withColumns(
            {field: F.last(field, ignorenulls=True).over(window) for field in fields}
        )
    )
