"""The four marts: annual metrics, cumulative metrics, wage detail and permit
detail. Each has a declared schema and key and changes as a whole or not at all:
every write adds a version to its folder (see ``versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housegap.sources.versions import current_version, write_version

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


MART_SCHEMAS = {
    "annual_metrics": _schema(
        ("Area", S), ("Code", L), ("Year", L), ("Total_Wages", L), ("Real_Total_Wages", D),
        ("Change_Real_Wage", D), ("Total_Permits", D), ("Change_Permit", D), ("Wage_Index", D),
        ("Permit_Index", D), ("Zoning_Pressure", D)),
    "cumulative_metrics": _schema(
        ("Area", S), ("Code", L), ("Year", L), ("Real_Total_Wages", D), ("Total_Permits", D),
        ("Base_Wage", D), ("Base_Permits", D), ("Cumul_Wage_Index", D), ("Cumul_Permit_Index", D),
        ("Structural_Gap", D)),
    "wages_metrics": _schema(
        ("Area", S), ("Code", L), ("Year", L), ("Quarter", L), ("Total_Wages", L)),
    "permits_metrics": _schema(
        ("Area", S), ("Code", L), ("Year", L), ("Quarter", L), ("Month", L), ("Total_Permits", L)),
}
MART_KEYS = {
    "annual_metrics": ("Code", "Year"),
    "cumulative_metrics": ("Code", "Year"),
    "wages_metrics": ("Code", "Year", "Quarter"),
    "permits_metrics": ("Code", "Year", "Quarter", "Month"),
}
# Marts of quarterly and monthly detail, which a run without rebuilt detail leaves alone.
DETAIL_MARTS = ("wages_metrics", "permits_metrics")
#: Application and folder that each view shows.
_REGISTERED: dict[str, tuple[str, str]] = {}


def mart_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame to the mart's declared columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMAS[name]])


def read_mart(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a mart with its declared schema; one that doesn't exist is empty."""
    latest = current_version(spark, mart_path(out_dir, name))
    if latest is None:
        return spark.createDataFrame([], MART_SCHEMAS[name])
    return spark.read.schema(MART_SCHEMAS[name]).parquet(latest)


def register_marts(spark: SparkSession, out_dir: str) -> None:
    """Make each mart readable in SQL by its name, in this session.

    The names show the marts as they are now; publishing through this session
    renews them. A later session registers the same folder again.
    """
    for name in MART_SCHEMAS:
        read_mart(spark, out_dir, name).createOrReplaceTempView(name)
        _REGISTERED[name] = (spark.sparkContext.applicationId, out_dir)


def write_mart(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Replace a whole mart by ``df`` and read it back."""
    write_version(conform(df, name), mart_path(out_dir, name))
    mart = read_mart(spark, out_dir, name)
    if _REGISTERED.get(name) == (spark.sparkContext.applicationId, out_dir):
        mart.createOrReplaceTempView(name)
    return mart


def init_marts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Create each missing mart as an empty typed table; existing ones keep their rows.

    Returns one row per mart and column: mart, position (from 1), column_name,
    column_type, created and rows (of the mart).
    """
    report = []
    for name, schema in MART_SCHEMAS.items():
        created = current_version(spark, mart_path(out_dir, name)) is None
        if created:
            write_mart(spark, spark.createDataFrame([], schema), out_dir, name)
        rows = read_mart(spark, out_dir, name).count()
        report += [(name, i, f.name, f.dataType.simpleString(), created, rows) for i, f in enumerate(schema, start=1)]
    return spark.createDataFrame(report, "mart string, position bigint, column_name string, "
                                         "column_type string, created boolean, rows bigint")


def replace_by_key(spark: SparkSession, out_dir: str, name: str, batch: DataFrame) -> tuple[int, int, int]:
    """Replace the mart rows whose key occurs in ``batch`` by all batch rows, repeats included.

    ``batch`` is read more than once, so it should be a stored table. Returns how many
    rows were deleted and inserted, and how many the mart has now.
    """
    keys = list(MART_KEYS[name])
    batch = conform(batch, name)
    before = read_mart(spark, out_dir, name)
    survivors = before.join(batch.select(*keys).distinct(), keys, "left_anti").select(*before.columns)
    held, inserted = before.count(), batch.count()
    after = write_mart(spark, survivors.unionByName(batch), out_dir, name).count()
    return held + inserted - after, inserted, after
