"""Take new raw exports into the tracker, and refresh the zone summaries that they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.operators import funnel
from samplefunnel.session import cut_lineage
from samplefunnel.sources import exports

FIGURES = ("requests_raised", "delivered", "rto")


def extend_tracker(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """``lines`` followed by the loaded exports that aren't among them yet, told by their file."""
    last = lines.agg(F.max("row_ord")).first()[0] or 0
    held = lines.select("source_file").distinct()
    new = loaded.join(held, "source_file", "left_anti").withColumn("row_ord", F.col("row_ord") + last)
    return lines.unionByName(new.select(lines.columns))


def export_intake(lines: DataFrame, rules: DataFrame, rows: DataFrame, headers: DataFrame, out_root: str) -> DataFrame:
    """Load raw exports, extend the tracker, and write the summaries of zones whose figures change.

    Under ``out_root``/intake lie the new tracker (``tracker``), the summaries of changed
    zones (``zone_summary``, one folder each) and the loaded exports with the rejected ones
    and the columns each lacks (``exports``). Returns one row per zone: its new lines and
    its totals before and after. New lines can change requests of other zones too. An
    export that the tracker already holds adds nothing.
    """
    spark = lines.sparkSession
    base = f"{out_root.rstrip('/')}/intake"
    loaded = exports.load_exports(rows, headers, f"{base}/exports")
    extend_tracker(lines, loaded).write.mode("overwrite").parquet(f"{base}/tracker")
    tracker = spark.read.schema(lines.schema).parquet(f"{base}/tracker")
    before, after = (cut_lineage(funnel.zone_totals(funnel.zone_summary(t, rules)).drop("position")) for t in (lines, tracker))
    changed = after.exceptAll(before).select("zone_code").distinct()
    (after.join(changed, "zone_code", "left_semi").withColumn("group_key", F.col("zone_code"))
     .repartitionByRange("group_key").write.mode("overwrite").partitionBy("group_key").parquet(f"{base}/zone_summary"))

    def totals(summary: DataFrame, when: str) -> DataFrame:
        return summary.filter("is_total").select("zone_code", *[F.col(c).alias(f"{c}_{when}") for c in FIGURES])

    new = (tracker.join(lines.select("source_file").distinct(), "source_file", "left_anti")
           .groupBy("zone_code").agg(F.count(F.lit(1)).alias("new_lines")))
    both = (totals(after, "after").join(totals(before, "before"), "zone_code", "left").join(new, "zone_code", "left")
            .join(changed.withColumn("changed", F.lit(True)), "zone_code", "left"))
    count = lambda name, alias=None: F.coalesce(name, F.lit(0)).cast("long").alias(alias or name)
    pairs = [count(f"{c}_{when}", f"{'requests' if c == 'requests_raised' else c}_{when}") for c in FIGURES for when in ("before", "after")]
    return both.select("zone_code", count("new_lines"), *pairs, F.coalesce("changed", F.lit(False)).alias("summary_changed"))
