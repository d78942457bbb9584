"""Survival analysis of time to resolution for new reports, accounting for censored cases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, product


def build_cases(feed: DataFrame) -> DataFrame:
    """Return each case's ``category``, duration in whole ``days`` and ``resolved`` flag.

    A case is a record whose first message is an insert with resolution NONE. It ends at its first
    message with another resolution. If a delete or the end of the feed comes first, it is
    *censored* at that point. Both messages are found with ``min`` aggregates, which avoids sorting
    frequently updated records and is unaffected by duplicate deliveries.
    """
    messages = feed.selectExpr("*", "upper(trim(resolution)) AS outcome")
    opens_expr = "change_kind = 'insert' AND outcome = 'NONE' AS opens"
    end_struct = "struct(sent_at, message_id, change_kind != 'delete' AS resolves)"
    end_condition = "change_kind = 'delete' OR outcome NOT IN ('', 'NONE')"
    return (
        messages.groupBy("record_id")
        .agg(
            expr(f"min(struct(sent_at, message_id, category, {opens_expr})) AS first"),
            expr(f"min({end_struct}) FILTER (WHERE {end_condition}) AS ending"),
        )
        .filter("first.opens")
        .withColumn(
            "until", coalesce("ending.sent_at", feed.agg(F.max("sent_at")).scalar())
        )
        .selectExpr(
            "first.category",
            "extract(DAY FROM until - first.sent_at) AS days",
            "coalesce(ending.resolves, false) AS resolved",
        )
    )


def survival_curves(feed: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve for each category, with one row per observed duration.

    ``at_risk`` counts the cases that lasted at least ``days`` days, and ``open_share`` estimates
    the share still unresolved after that time.
    """
    category_window = Window.partitionBy("category")
    at_risk = expr("sum(resolved + censored)").over(
        category_window.orderBy(desc("days"))
    )
    open_share = product(expr("1 - resolved / at_risk")).over(
        category_window.orderBy("days")
    )
    return (
        build_cases(feed)
        .groupBy("category", "days")
        .agg(
            expr("count_if(resolved) AS resolved"),
            expr("count_if(NOT resolved) AS censored"),
        )
        .select("category", "days", at_risk.alias("at_risk"), "resolved", "censored")
        .withColumn("open_share", open_share)
    )
