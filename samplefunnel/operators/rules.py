"""Status rules: compile the rule sheet, build status sets, resolve final statuses.

A request's *status set* is the sorted set of its distinct normalised line
statuses. A rule maps one exact set to a final status; there is no subset
or superset matching. Joins with the compiled rules carry no hints: Spark
broadcasts them while they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.text import NO_RULE, canonical_set, norm, status_token

PENDING_STATUS = "action pending / in process"


def compile_rules(wide: DataFrame, status_cols: Sequence[str] | None = None,
                  answer_col: str = "final_answer", order_col: str = "rule_ord") -> DataFrame:
    """One rule per distinct normalised status set; the last sheet row wins.

    The status cells of a row (any number of ``status_*`` columns) become a
    sorted set of distinct normalised values, null cells dropped. Rows with
    an empty set are ignored. The answer is kept exactly as written.
    """
    if status_cols is None:
        status_cols = [c for c in wide.columns if c.startswith("status")]
    sets = wide.select(
        canonical_set(F.array(*[F.col(c).cast("string") for c in status_cols])).alias("status_set"),
        F.col(answer_col).alias("final_answer"),
        F.col(order_col).cast("long").alias("rule_ord"),
    ).filter(F.size("status_set") > 0)
    return sets.groupBy("status_set").agg(
        F.max_by(F.col("final_answer"), F.col("rule_ord")).alias("final_answer"),
        F.max("rule_ord").alias("rule_ord"),
    )


def status_sets(lines: DataFrame) -> DataFrame:
    """One row per non-null request id: its status set and line count.

    ``collect_set`` is partially aggregated on the map side, and a set is
    bounded by the status vocabulary, so a request with very many lines is
    collapsed before the shuffle.
    """
    return (lines.filter(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.array_sort(F.collect_set(status_token("status"))).alias("status_set"),
                 F.count(F.lit(1)).alias("n_lines")))


def resolve(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``final_status`` and ``rule_matched`` by exact set equality.

    ``rules`` comes from ``compile_rules``.

    A matched rule with a blank answer gives a null status that still counts
    as matched; a set that matches no rule gets the no-rule text.
    """
    r = rules.select("status_set", F.col("final_answer").alias("_answer"),
                     F.lit(True).alias("_matched"))
    joined = sets.join(r, "status_set", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return (joined
            .withColumn("rule_matched", matched)
            .withColumn("final_status", F.when(matched, F.col("_answer")).otherwise(F.lit(NO_RULE)))
            .drop("_answer", "_matched"))


def final_status(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Per request: final status and whether a rule matched."""
    return resolve(status_sets(lines), rules).select("request_id", "final_status", "rule_matched")


def attach_status(lines: DataFrame, resolved: DataFrame,
                  cols: Sequence[str] = ("final_status", "rule_matched")) -> DataFrame:
    """Give every line its request's final status; null request ids get nulls.

    A null request id joins under a key of its own row, so that such lines
    spread over all partitions instead of hashing to one. The join hashes the
    statuses, one short row per request: a sort would spill the lines, which
    are wide, and a broadcast would send every request to every task.
    """
    keyed = lines.withColumns({
        "_id": F.coalesce("request_id", F.lit("")),
        "_row": F.when(F.col("request_id").isNull(), F.monotonically_increasing_id()).otherwise(-1)})
    right = resolved.select(F.col("request_id").alias("_id"), F.lit(-1).cast("long").alias("_row"), *cols)
    return keyed.join(right.hint("shuffle_hash"), ["_id", "_row"], "left").select(*lines.columns, *cols)


def line_status(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Every line with its request's final status."""
    resolved = final_status(lines, rules)
    return attach_status(lines.select("row_ord", "request_id", "status"), resolved)


def pending_flag(lines: DataFrame) -> DataFrame:
    """Per request: whether any line's normalised status is exactly 'action pending / in process'."""
    return (lines.filter(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.bool_or(F.coalesce(norm("status") == PENDING_STATUS, F.lit(False)))
                 .alias("has_action_pending")))


# Reference SQL (see samplefunnel.functions.sqltext).
RULE_COMPILE_SQL = f"""WITH {sqltext.rules_ctes()}
SELECT status_set, final_answer, rule_ord FROM rules"""

STATUS_SETS_SQL = f"""WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()}
SELECT request_id, status_set, n_lines FROM sets"""

FINAL_STATUS_SQL = f"""WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()}
SELECT request_id, final_status, rule_matched FROM resolved"""

LINE_STATUS_SQL = f"""WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()}
SELECT l.row_ord, l.request_id, l.status, r.final_status, r.rule_matched
FROM request_lines l LEFT JOIN resolved r ON l.request_id = r.request_id"""

PENDING_FLAG_SQL = f"""
SELECT request_id,
       bool_or(coalesce({sqltext.norm('status')} = '{PENDING_STATUS}', false)) AS has_action_pending
FROM request_lines WHERE request_id IS NOT NULL GROUP BY request_id"""
