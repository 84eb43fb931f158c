"""Gold: the star schema built from Silver, and the reports read through it.

Star reports aggregate the fact to its foreign keys first (partial aggregation on
the map side), then join the small aggregate to the dimensions and roll it up. The
joins therefore touch one row per key combination instead of one per payment, and
the result equals joining every fact row and aggregating afterwards. Join strategy
is left to Spark: a dimension is broadcast only when its measured size is under the
adaptive broadcast threshold; otherwise the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.keys import hash_key
from paystar.operators import dimensional as dims
from paystar.plans.silver import silver
from paystar.sources.scratch import materialize


def silver_once(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Silver written once to scratch Parquet, for jobs that read it several times. With ``columns``, only
    these are shuffled and written."""
    return materialize(silver(spark, source_dir).select(*(columns or "*")), "silver")

MONEY = "decimal(28,2)"


def dim_recipient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state recipient dimension."""
    return dims.dim_recipient(silver(spark, source_dir))


def dim_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer dimension keyed on the normalised name."""
    return dims.dim_manufacturer(silver(spark, source_dir))


def dim_nature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nature-of-payment dimension with the high-scrutiny flag."""
    return dims.dim_nature(silver(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gapless calendar over the payment dates."""
    return dims.dim_date(silver(spark, source_dir))


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrow payment fact."""
    return dims.fact_payment(silver(spark, source_dir))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash keys of the manufacturer norm alone and of (norm, program year)."""
    pairs = silver(spark, source_dir).select("manufacturer_name_norm", "program_year").distinct()
    return pairs.select(
        "manufacturer_name_norm",
        "program_year",
        hash_key("manufacturer_name_norm").alias("single_sk"),
        hash_key("manufacturer_name_norm", "program_year").alias("pair_sk"),
    )


def high_scrutiny_spend(fact: DataFrame, dim_manufacturer: DataFrame, dim_nature: DataFrame) -> DataFrame:
    """Per (manufacturer, program year): payments, total spend and high-scrutiny spend."""
    per_key = fact.groupBy("manufacturer_sk", "nature_sk", "program_year").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").alias("amount")
    )
    joined = per_key.join(
        dim_manufacturer.select("manufacturer_sk", "manufacturer_key"), "manufacturer_sk", "left"
    ).join(dim_nature.select("nature_sk", "is_high_scrutiny"), "nature_sk", "left")
    return joined.groupBy("manufacturer_key", "program_year").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.coalesce(
            F.sum(F.when(F.col("is_high_scrutiny"), F.col("amount"))).cast(MONEY), F.lit(0).cast(MONEY)
        ).alias("high_scrutiny_amount"),
    )


def high_scrutiny_spend_by_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much high-scrutiny spend each manufacturer reported per program year."""
    s = silver_once(spark, source_dir)
    return high_scrutiny_spend(dims.fact_payment(s), dims.dim_manufacturer(s), dims.dim_nature(s))


def orphan_keys(fact: DataFrame, dimensions: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per fact key column: fact rows and distinct values with no row in its dimension."""
    parts = []
    for key_column, (dim_key, dim) in dimensions.items():
        per_value = fact.groupBy(key_column).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_value.join(dim.select(F.col(dim_key).alias(key_column)), key_column, "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_orphan_keys"),
            ).select(F.lit(key_column).alias("key_column"), "orphan_rows", "distinct_orphan_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referential integrity of the star: fact rows whose foreign key has no dimension row."""
    s = silver_once(spark, source_dir)
    return orphan_keys(
        dims.fact_payment(s),
        {
            "recipient_sk": ("recipient_sk", dims.dim_recipient(s)),
            "manufacturer_sk": ("manufacturer_sk", dims.dim_manufacturer(s)),
            "nature_sk": ("nature_sk", dims.dim_nature(s)),
            "date_sk": ("date_sk", dims.dim_date(s)),
        },
    )


def spend_by_nature_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and spend per calendar month and nature, through the date and nature dimensions."""
    s = silver_once(spark, source_dir)
    per_key = dims.fact_payment(s).groupBy("date_sk", "nature_sk").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").alias("amount")
    )
    joined = per_key.join(dims.dim_date(s).select("date_sk", "year_month"), "date_sk", "left").join(
        dims.dim_nature(s).select("nature_sk", "nature_of_payment", "is_high_scrutiny"), "nature_sk", "left"
    )
    return joined.groupBy("year_month", "nature_of_payment").agg(
        F.max("is_high_scrutiny").alias("is_high_scrutiny"),
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
    )


def month_end_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manufacturer, the share of spend paid on the last day of a month."""
    s = silver_once(spark, source_dir)
    per_key = dims.fact_payment(s).groupBy("manufacturer_sk", "date_sk").agg(F.sum("amount_usd").alias("amount"))
    joined = per_key.join(dims.dim_date(s).select("date_sk", "is_month_end"), "date_sk", "left").join(
        dims.dim_manufacturer(s).select("manufacturer_sk", "manufacturer_key"), "manufacturer_sk", "left"
    )
    agg = joined.groupBy("manufacturer_key").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("is_month_end"), F.col("amount"))).cast(MONEY), F.lit(0).cast(MONEY)).alias(
            "month_end_amount"
        ),
    )
    return agg.withColumn(
        "share",
        F.when(
            F.col("total_amount").isNotNull() & (F.col("total_amount") != 0),
            F.col("month_end_amount").cast("double") / F.col("total_amount").cast("double"),
        ),
    )
