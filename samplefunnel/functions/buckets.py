"""The fulfilment funnel: status buckets, subtotals and return-reason policies.

Bucket membership compares a request's final status exactly (case and
spaces included), because final statuses are rule answers written by hand
and are not normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplefunnel.functions.text import col_, has_phrase

# Final-status texts of each funnel bucket, as written in the rule answers.
BUCKETS: dict[str, tuple[str, ...]] = {
    "cancelled": ("Out of stock", "On hold", "Not permitted"),
    "pending_ho": ("Request Raised", "Action pending / In Process At HO"),
    "pending_invoice": ("Action pending / In Process At Hub",),
    "pending_dispatch": ("Dispatch Pending", "Dispatch  Pending"),
    "delivered": ("Delivered",),
    "in_transit": ("Dispatched & In Transit",),
    "rto": ("Return",),
}

RETURN_STATUS = "Return"

# Return-reason categories and the lower-case phrase that selects each, in
# priority order: the first phrase found in a reason decides its category.
REASON_PHRASES: tuple[tuple[str, str], ...] = (
    ("incomplete_address", "incomplete address"),
    ("refused", "refused to accept"),
    ("non_contactable", "non contactable"),
    ("hold_delivery", "hold delivery"),
)

# Reason policies:
#   return_gated      only final status 'Return' is classified; a reason that
#                     matches nothing (or none) counts as non-contactable
#   independent       every request is classified, three categories
#   independent_hold  as independent, with hold delivery as a fourth category
POLICIES = ("return_gated", "independent", "independent_hold")

# Summary count columns in report order.
COUNT_COLUMNS = (
    "unique_reps", "unique_hcps", "requests_raised",
    "cancelled", "pending_ho", "sent_to_hub", "pending_invoice",
    "pending_dispatch", "dispatched", "delivered", "in_transit", "rto",
    "rto_incomplete_address", "rto_non_contactable", "rto_refused",
    "rto_hold_delivery",
)

REASON_COLUMNS = ("rto_incomplete_address", "rto_non_contactable", "rto_refused",
                  "rto_hold_delivery")


def in_bucket(status: str | Column, bucket: str) -> Column:
    """Exact, case-sensitive membership; false for a null status."""
    return F.coalesce(col_(status).isin(*BUCKETS[bucket]), F.lit(False))


def in_any_bucket(status: str | Column) -> Column:
    texts = [t for ts in BUCKETS.values() for t in ts]
    return F.coalesce(col_(status).isin(*texts), F.lit(False))


def classify_reason(reason: str | Column, final_status: str | Column, policy: str) -> Column:
    """The return-reason category of one request fact under ``policy``, or null."""
    if policy not in POLICIES:
        raise ValueError(f"unknown reason policy {policy!r}; expected one of {POLICIES}")
    phrases = REASON_PHRASES if policy == "independent_hold" else REASON_PHRASES[:3]
    expr = None
    for category, phrase in phrases:
        test = has_phrase(reason, phrase)
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    if policy == "return_gated":
        return F.when(col_(final_status) == RETURN_STATUS,
                      expr.otherwise(F.lit("non_contactable")))
    return expr


# Line-level reason category carried into facts instead of the reason text:
# the category under the four-phrase list, from which every policy follows.
REASON_CATEGORY_COLUMNS = ("_reason_cat",)


def line_reason_categories(reason: str | Column = "rto_reason") -> dict[str, Column]:
    """The status-independent four-phrase category of one line's reason."""
    return {"_reason_cat": classify_reason(reason, F.lit(None), "independent_hold")}


def fact_reason(policy: str, final_status: str = "final_status") -> Column:
    """A fact's category under ``policy`` from the category of its first reason.

    The three-phrase policies never yield hold delivery: a reason whose only
    match is 'hold delivery' has no category there.
    """
    cat = F.col("_reason_cat")
    three = F.when(cat != "hold_delivery", cat)
    if policy == "independent":
        return three
    if policy == "independent_hold":
        return cat
    if policy == "return_gated":
        return F.when(F.col(final_status) == RETURN_STATUS,
                      F.coalesce(three, F.lit("non_contactable")))
    raise ValueError(f"unknown reason policy {policy!r}; expected one of {POLICIES}")


def funnel_aggregates(final_status: str = "final_status", reason_category: str = "_reason") -> list[Column]:
    """Aggregate expressions for the bucket and reason counts (before subtotals)."""
    fs = F.col(final_status)
    aggs = [F.count_if(in_bucket(fs, b)).alias(b) for b in BUCKETS]
    rc = F.col(reason_category)
    aggs += [
        F.count_if(rc == "incomplete_address").alias("rto_incomplete_address"),
        F.count_if(rc == "non_contactable").alias("rto_non_contactable"),
        F.count_if(rc == "refused").alias("rto_refused"),
        F.count_if(rc == "hold_delivery").alias("rto_hold_delivery"),
    ]
    return aggs


def with_subtotals(df):
    """Add dispatched = delivered + in_transit + rto and sent_to_hub = D + E + dispatched."""
    return (df.withColumn("dispatched", F.col("delivered") + F.col("in_transit") + F.col("rto"))
            .withColumn("sent_to_hub", F.col("pending_invoice") + F.col("pending_dispatch")
                        + F.col("dispatched")))
