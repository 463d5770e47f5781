"""Table readers with fixed schemas, the tracker loader and the column check.

The tracker is a flat export with one row per request line. Its columns are
fixed here once; after loading, every job works on these names and types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from samplefunnel.functions.text import strip_ws

_S = T.StringType()

# Tracker columns in export order; all text except the row order and quantity.
TRACKER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("row_ord", T.LongType()), ("source_file", _S), ("request_id", _S),
    ("hcp_sap_code", _S), ("hcp_code", _S), ("hcp_name", _S), ("item_code", _S),
    ("sku", _S), ("quantity", T.LongType()), ("division_code", _S), ("affiliate", _S),
    ("division_name", _S), ("request_date", _S), ("month", _S), ("invoice_no", _S),
    ("invoice_date", _S), ("dispatch_date", _S), ("delivery_date", _S),
    ("docket_no", _S), ("transporter", _S), ("status", _S), ("rto_reason", _S),
    ("created_by", _S), ("rep_hq", _S), ("area_manager", _S), ("area_code", _S),
    ("zone_manager", _S), ("zone_code", _S), ("zone_email", _S), ("area_email", _S),
    ("rep_email", _S), ("area_hq", _S),
)
TRACKER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRACKER_FIELDS])

# Columns the summaries need.
SUMMARY_COLUMNS = ("request_id", "status", "rto_reason", "rep_hq", "rep_email",
                   "area_manager", "area_code", "area_email", "zone_manager",
                   "zone_code", "zone_email", "hcp_code")
# Further columns the extracts need.
EXTRACT_COLUMNS = ("hcp_sap_code", "hcp_name", "item_code", "sku", "quantity",
                   "division_code", "affiliate", "division_name", "request_date",
                   "month", "invoice_no", "invoice_date", "dispatch_date",
                   "delivery_date", "docket_no", "transporter", "created_by")
REQUIRED_COLUMNS = SUMMARY_COLUMNS + EXTRACT_COLUMNS
# May be absent; read as null then.
OPTIONAL_COLUMNS = ("area_hq",)

# Text values that mean "no value" in exported sheets (compared after trimming).
NULL_TOKENS = ("NA", "N/A", "None", "null", "#N/A")

RULE_SCHEMA = T.StructType([
    T.StructField("rule_ord", T.LongType()), T.StructField("status_1", _S),
    T.StructField("status_2", _S), T.StructField("status_3", _S),
    T.StructField("status_4", _S), T.StructField("final_answer", _S),
])


class MissingColumnsError(ValueError):
    """Raised before any work when required columns are absent."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required tracker columns: " + ", ".join(self.missing))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, names: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Stop before any job runs, naming every missing column."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing)


def creator_column(columns: Sequence[str], fallback: str = "rep_email") -> str:
    """The first column whose name mentions 'created by' (any case), else ``fallback``."""
    for name in columns:
        low = name.lower()
        if "created by" in low or "created_by" in low:
            return name
    return fallback


def conform_tracker(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Check the columns, then project the tracker onto its fixed schema.

    Optional columns that are absent become typed nulls; extra columns are
    dropped, so every later job sees the same names and types.
    """
    require_columns(df, list(required))
    cols = []
    for name, dtype in TRACKER_FIELDS:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_lines(spark: SparkSession, root: str, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The stored, typed tracker table under ``root``."""
    return conform_tracker(read_table(spark, root, "request_lines"), required)


def read_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_rules")


def null_tokens_to_null(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """In text columns, values whose trimmed text is a null token become null."""
    def is_null_token(c: Column) -> Column:
        held = F.lit(False)  # few texts hold a token at all, and only those are trimmed
        for token in tokens:
            held = held | c.contains(token)
        return held & strip_ws(c).isin(*tokens)

    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in ("source_file",):
            c = F.col(f.name)
            out.append(F.when(is_null_token(c), F.lit(None).cast("string"))
                       .otherwise(c).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def tracker_load(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet",
                 null_tokens: Sequence[str] = NULL_TOKENS, options: dict | None = None) -> DataFrame:
    """Load tracker export files into the typed tracker table.

    Null tokens become nulls, all other text is kept byte for byte. Repeats are kept and
    ``row_ord`` keeps ordering the rows. CSV files may have their columns in any order,
    each under its own name; see ``samplefunnel.sources.exports`` for original headers.
    Write the result with ``write_tracker`` so later jobs read the typed table.
    """
    if fmt == "csv":
        from samplefunnel.sources.exports import load_csv  # which needs this module
        return load_csv(spark, paths, null_tokens=null_tokens, options=options)
    typed = conform_tracker(spark.read.options(**(options or {})).format(fmt).load(paths))
    return null_tokens_to_null(typed, null_tokens)


def write_tracker(df: DataFrame, path: str) -> DataFrame:
    """Store the typed tracker table, replacing an earlier copy at ``path``, and read it from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_check(df: DataFrame) -> DataFrame:
    """One row per required tracker column: whether it is present, and the creator column."""
    spark = df.sparkSession
    present = set(df.columns)
    creator = creator_column(df.columns)
    rows = [(name, name in present, creator) for name in REQUIRED_COLUMNS]
    schema = "column_name string, present boolean, creator_column string"
    return spark.createDataFrame(rows, schema)
