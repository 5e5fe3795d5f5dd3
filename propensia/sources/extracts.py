"""The bank's raw extracts: declared schemas, readers and the CSV sink.

Every reader applies an explicit schema, so nothing is inferred and only the
columns a plan uses are scanned.  Parquet and CSV extracts are supported;
CSV values that parse as NaN are turned into nulls, since Spark orders NaN
above every number and would break comparisons such as ``x > 3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "cust_no"

_I, _D, _S = T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column types of the eight extracts.
SCHEMAS: dict[str, T.StructType] = {
    "cust_profile": _schema((KEY, _S), ("age", _I), ("children_cnt", _I), ("cust_start_dt", _I),
                            ("edu_code", _I), ("gender_code", _S), ("income_range_code", _I),
                            ("work_mths", _I)),
    "recent_dates": _schema((KEY, _S), ("cc_recent_dt", _I), ("fx_recent_dt", _I),
                            ("ln_recent_dt", _I), ("wm_recent_dt", _I)),
    "wm_txn": _schema((KEY, _S), ("txn_dt", _I), ("cust_risk_code", _I),
                      ("invest_type_code", _I), ("wm_txn_amt", _D)),
    "cc_apply": _schema((KEY, _S), ("txn_dt", _I)),
    "fx_txn": _schema((KEY, _S), ("txn_dt", _I), ("fx_txn_amt", _D)),
    "ln_apply": _schema((KEY, _S), ("txn_dt", _I), ("ln_amt", _D), ("ln_use_code", _I)),
    "web_visits": _schema((KEY, _S), ("visitdate", _I), ("visittime", _S), ("page", _S)),
    "target_cust": _schema((KEY, _S), ("cc_ind", _I), ("fx_ind", _I), ("ln_ind", _I),
                           ("wm_ind", _I)),
}

# Day column of each dated extract.
DAY_COLUMNS = {"wm_txn": "txn_dt", "cc_apply": "txn_dt", "fx_txn": "txn_dt",
               "ln_apply": "txn_dt", "web_visits": "visitdate"}

# Product logs keyed by product code, with their amount column (None: every row counts).
PRODUCT_LOGS = {"cc": ("cc_apply", None), "fx": ("fx_txn", "fx_txn_amt"),
                "ln": ("ln_apply", "ln_amt"), "wm": ("wm_txn", "wm_txn_amt")}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def _nan_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = [F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in schema.fields]
    return df.select(*cols)


def read_extract(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema (``fmt`` is parquet or csv)."""
    schema = SCHEMAS[name]
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        return _nan_to_null(spark.read.schema(schema).parquet(path), schema)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unknown format {fmt}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV scan with a header; explicit schema when given, else inferred types."""
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
        return _nan_to_null(df, df.schema)
    return _nan_to_null(reader.schema(schema).csv(path), schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV with a header and no row index, in parallel parts."""
    df.write.mode(mode).option("header", "true").csv(path)


def read_targets(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                 validate: bool = False) -> DataFrame:
    """The target list; with ``validate`` a null or repeated key fails the job."""
    targets = read_extract(spark, base_dir, "target_cust", fmt)
    if validate:
        check_unique_key(targets, KEY, "target_cust")
    return targets


def check_unique_key(df: DataFrame, key: str, what: str) -> None:
    """Raise if ``key`` is null or repeated; one aggregate over the table."""
    row = (df.groupBy(key).count()
           .agg(F.sum(F.when(F.col(key).isNull(), F.col("count")).otherwise(0)).alias("nulls"),
                F.count_if(F.col("count") > 1).alias("repeated"))
           .first())
    if row is not None and ((row["nulls"] or 0) > 0 or (row["repeated"] or 0) > 0):
        raise ValueError(f"{what}: {row['nulls'] or 0} null and {row['repeated'] or 0} "
                         f"repeated values of {key}")
