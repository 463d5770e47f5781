"""Complete report runs: every summary and extract of a run, written under one run id.

A run writes ``{out_root}/{run_id}/{kind}/group_key={code}/part-*.parquet``
for each kind, replacing any earlier output of the same run id, then reads
the written files back to build the manifest (one row per group file set,
with its data-row count), so the manifest lists what is on storage rather
than what was planned. A failing task fails the whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from samplefunnel.functions.text import safe_name
from samplefunnel.operators import dimensions, extracts, funnel
from samplefunnel.operators.cleaning import clean_division_lines, clean_zone_lines
from samplefunnel.session import CHECKPOINT_CONF, cut_lineage, shared_folder

OUTPUT_ROOT_CONF = "samplefunnel.output.root"

MANIFEST_COLUMNS = ("run_id", "kind", "group_key", "file_name", "n_rows", "path")
MANIFEST_SCHEMA = "run_id string, kind string, group_key string, file_name string, n_rows long, path string"


# File-name prefix and time stamp of each kind of report file.
ARTIFACT_KINDS = {
    "zone_summary": ("ZBM_Summary", "%Y%m%d"),
    "zone_extract": ("ZBM_Consolidated", "%Y%m%d_%H%M%S"),
    "division_extract": ("Division_Consolidated", "%Y%m%d_%H%M%S"),
    "division_summary": ("Division_Summary", "%Y%m%d"),
}


def file_names(labels: DataFrame, kind: str, code: str, name: str, as_of: dt.datetime) -> DataFrame:
    """(kind, group_key, file_name) for each labelled group; a null name reads 'None'."""
    prefix, stamp = ARTIFACT_KINDS[kind]
    label = F.coalesce(safe_name(name), F.lit("None"))
    return labels.select(F.lit(kind).alias("kind"), F.col(code).alias("group_key"),
                         F.concat(F.lit(prefix + "_"), F.col(code), F.lit("_"), label,
                                  F.lit(f"_{as_of.strftime(stamp)}.xlsx")).alias("file_name"))


def artifact_names(zone_labels: DataFrame, extract_zone_labels: DataFrame,
                   division_labels: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The file name of every summary and extract a run writes, per zone and division."""
    return (file_names(zone_labels, "zone_summary", "zone_code", "zone_name", as_of)
            .unionByName(file_names(extract_zone_labels, "zone_extract", "zone_code",
                                    "zone_name", as_of))
            .unionByName(file_names(division_labels, "division_extract", "division_code",
                                    "division_name", as_of))
            .unionByName(file_names(division_labels, "division_summary", "division_code",
                                    "division_name", as_of)))


def output_root(spark: SparkSession) -> str:
    """Where runs write: ``samplefunnel.output.root``, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return (spark.conf.get(CHECKPOINT_CONF, None) or shared_folder(spark)).rstrip("/") + "/reports"


def _write_groups(df: DataFrame, path: str, sort_cols: list, whole: bool = True) -> None:
    """Write one folder per group. Unless ``whole``, groups that ``df`` lacks stay as they are."""
    (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
       .write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
       .partitionBy("group_key").parquet(path))


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written kind folder with its schema; group_key stays text."""
    return spark.read.schema(schema).parquet(path)


def _manifest_part(spark: SparkSession, path: str, schema: T.StructType, kind: str,
                   run_id: str, names: DataFrame, key: str = "group_key") -> DataFrame:
    """Manifest rows of one written kind: data rows and folder per group.

    ``key`` names the column that holds the group code inside the files; it
    is preferred to the folder name, which cannot carry an empty code.
    """
    rows = read_back(spark, path, schema).select(F.col(key).alias("group_key"), F.input_file_name().alias("file"))
    files = rows.groupBy("group_key", "file").agg(F.count(F.lit(1)).alias("n"))
    folder = F.url_decode(F.replace(F.regexp_replace("file", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    per_group = files.groupBy("group_key").agg(F.sum("n").alias("n_rows"), F.min(folder).alias("path"))
    named = names.filter(F.col("kind") == kind).select("group_key", "file_name")
    return per_group.join(named, "group_key", "left").select(
        F.lit(run_id).alias("run_id"), F.lit(kind).alias("kind"), "group_key", "file_name",
        "n_rows", "path")


def _open_manifest(spark: SparkSession, path: str) -> None:
    """Empty the run's manifest before its files are replaced, so that a run which fails lists none."""
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("overwrite").parquet(path)


def _zone_reports(lines: DataFrame, rules: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows of a run's zone summaries and zone extracts, by ``group_key``, and their file names."""
    labels = ("zone_manager", "zone_email", *funnel.ZONE_LABEL_VALUES)
    zone_facts = cut_lineage(funnel.summary_facts(lines, rules, labels=labels))
    summary = funnel.zone_totals(funnel.zone_summary_from_facts(zone_facts))
    names = (file_names(dimensions.zone_labels(zone_facts), "zone_summary", "zone_code",
                        "zone_name", as_of)
             .unionByName(file_names(dimensions.extract_zone_labels(lines), "zone_extract",
                                     "zone_code", "zone_name", as_of)))
    return summary.withColumn("group_key", F.col("zone_code")), extracts.zone_extract(lines, rules), names


def complete_zone_reports(lines: DataFrame, rules: DataFrame, run_id: str, as_of: dt.datetime,
                          out_root: str) -> DataFrame:
    """Write every zone summary (with totals) and zone extract of a run; return the manifest."""
    spark = lines.sparkSession
    summary, extract, names = _zone_reports(lines, rules, as_of)
    base = f"{out_root.rstrip('/')}/{run_id}"
    _open_manifest(spark, f"{base}/manifest_zone")
    _write_groups(summary, f"{base}/zone_summary", [F.col("group_key"), F.col("position")])
    rows, statuses = extracts.zone_parts(lines, rules)
    extracts.write_extracts(rows, f"{base}/zone_extract", clean_zone_lines(lines).count(), statuses)
    return _zone_manifest(spark, base, run_id, summary.schema, extract.schema, names)


def _zone_manifest(spark: SparkSession, base: str, run_id: str, summary: T.StructType, extract: T.StructType,
                   names: DataFrame) -> DataFrame:
    """Write the manifest of what lies in a run's folder, and return it."""
    manifest = (_manifest_part(spark, f"{base}/zone_summary", summary, "zone_summary", run_id, names,
                               key="zone_code")
                .unionByName(_manifest_part(spark, f"{base}/zone_extract", extract, "zone_extract",
                                            run_id, names)))
    manifest.write.mode("overwrite").parquet(f"{base}/manifest_zone")
    return spark.read.parquet(f"{base}/manifest_zone").select(*MANIFEST_COLUMNS)


def _stored_groups(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The groups in a folder of written reports: their data rows, and when the last file was written."""
    rows = spark.read.schema(schema).parquet(path).select(F.col(key).alias("group_key"), "_metadata.file_modification_time")
    return rows.groupBy("group_key").agg(F.count(F.lit(1)).alias("stored_rows"),
                                         F.max("file_modification_time").alias("modified_at"))


def resume_zone_reports(lines: DataFrame, rules: DataFrame, run_id: str, as_of: dt.datetime, out_root: str) -> DataFrame:
    """Finish an interrupted ``complete_zone_reports`` with the same parameters.

    What each group should hold is compared with what lies on storage. Only groups that
    are missing or have another number of rows are written, and the manifest once every
    group is whole. Returns one row per group and kind: what was found, whether it was
    written again, and what is stored now. Resuming a whole run writes no report.
    """
    spark = lines.sparkSession
    summary, extract, names = _zone_reports(lines, rules, as_of)
    base = f"{out_root.rstrip('/')}/{run_id}"
    _open_manifest(spark, f"{base}/manifest_zone")
    extract_rows, statuses = extracts.zone_parts(lines, rules)
    reports = []
    for kind, rows, schema, key in (("zone_summary", cut_lineage(summary), summary.schema, "zone_code"),
                                    ("zone_extract", extract_rows, extract.schema, "group_key")):
        path = f"{base}/{kind}"
        # The folder may not be there yet.
        spark.createDataFrame([], schema).write.mode("append").partitionBy("group_key").parquet(path)
        stored = _stored_groups(spark, path, schema, key)
        found = (F.when(F.col("stored_rows").isNull(), "missing").when(F.col("stored_rows") != F.col("n_rows"), "incomplete")
                 .otherwise("whole"))
        groups = cut_lineage(rows.groupBy("group_key").agg(F.count(F.lit(1)).alias("n_rows"))
                             .join(stored, "group_key", "left").select("group_key", "n_rows", found.alias("found")))
        missing = groups.filter("found <> 'whole'")
        lacking = lambda df: df.join(missing.select("group_key"), "group_key", "left_semi").select(df.columns)
        if kind == "zone_extract":
            n_rows = missing.agg(F.sum("n_rows")).first()[0] or 0
            extracts.write_extracts(lacking(rows), path, n_rows, lacking(statuses), whole=False)
        else:
            _write_groups(lacking(rows), path, [F.col("group_key"), F.col("position")], whole=False)
        reports.append(groups.join(_stored_groups(spark, path, schema, key), "group_key").withColumn("kind", F.lit(kind)))
    manifest = _zone_manifest(spark, base, run_id, summary.schema, extract.schema, names).select("kind", "group_key", "path")
    return reports[0].unionByName(reports[1]).join(manifest, ["kind", "group_key"]).select(
        "kind", "group_key", "n_rows", "found", (F.col("found") != "whole").alias("rewritten"), "stored_rows", "path", "modified_at")


def complete_division_reports(lines: DataFrame, rules: DataFrame, run_id: str,
                              as_of: dt.datetime, out_root: str) -> DataFrame:
    """Write every division extract and division summary of a run; return the manifest."""
    spark = lines.sparkSession
    summary = funnel.division_summary(lines, rules).withColumn("group_key", F.col("division_code"))
    extract = extracts.division_extract(lines, rules)
    labels = dimensions.division_labels(lines)
    names = (file_names(labels, "division_extract", "division_code", "division_name", as_of)
             .unionByName(file_names(labels, "division_summary", "division_code",
                                     "division_name", as_of)))
    base = f"{out_root.rstrip('/')}/{run_id}"
    sum_path, ext_path = f"{base}/division_summary", f"{base}/division_extract"
    _open_manifest(spark, f"{base}/manifest_division")
    _write_groups(summary, sum_path, [F.col("group_key")])
    rows, statuses = extracts.division_parts(lines, rules)
    extracts.write_extracts(rows, ext_path, clean_division_lines(lines).count(), statuses)
    manifest = (_manifest_part(spark, ext_path, extract.schema, "division_extract", run_id, names)
                .unionByName(_manifest_part(spark, sum_path, summary.schema, "division_summary",
                                            run_id, names, key="division_code")))
    manifest.write.mode("overwrite").parquet(f"{base}/manifest_division")
    return spark.read.parquet(f"{base}/manifest_division").select(*MANIFEST_COLUMNS)
