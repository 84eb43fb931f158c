"""Ownership interests of physicians beside the payments they receive from the same manufacturer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.keys import row_digest
from paystar.functions.parse import parse_amount
from paystar.functions.text import clean_text, company_name_norm, id_present
from paystar.operators.cleanse import is_deletion
from paystar.sources import extracts, landing

MONEY = "decimal(28,2)"
DATASET = "OWNRSHP"


def ownership_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """Well-formed records of the accepted ownership files in a landing folder."""
    files = landing.manifest_scan(spark, landing_root, DATASET, None)
    good, _ = extracts.split_quarantine(extracts.csv_scan(spark, [r["path"] for r in files.select("path").collect()]))
    return good


def current_interests(records: DataFrame) -> DataFrame:
    """One interest per ``Record_ID``, from the file that was published last, unless it is deleted there.

    Among records tied on the date a deletion wins, then the least digest of the row.
    """
    published = F.try_to_date(F.regexp_extract("_source_file", landing.NAME_CONTRACT, 3), "MMddyyyy")
    columns = [c for c in records.columns if not c.startswith("_")]
    newest = Window.partitionBy("Record_ID").orderBy(published.desc_nulls_last(), is_deletion("Change_Type").desc(), row_digest(*columns))
    first = records.withColumn("_rank", F.row_number().over(newest)).where((F.col("_rank") == 1) & ~is_deletion("Change_Type"))
    return first.select(
        F.col("Physician_Profile_ID").alias("physician_profile_id"),
        company_name_norm(clean_text("Submitting_Applicable_Manufacturer_or_Applicable_GPO_Name")).alias("manufacturer_key"),
        parse_amount("Value_of_Interest").alias("value"),
    )


def ownership_overlap(interests: DataFrame, silver: DataFrame) -> DataFrame:
    """Physicians who hold interests in a manufacturer that also pays them, with both sums.

    Each side is summed up per physician and manufacturer before they meet. Missing and blank ids and
    names match nothing; sums are NULL where no amount is known.
    """
    pair = ["physician_profile_id", "manufacturer_key"]
    held = interests.where(id_present(pair[0]) & id_present(pair[1])).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("interests"), F.sum("value").cast(MONEY).alias("interest_value")
    )
    payments = silver.select(F.col("recipient_profile_id").alias(pair[0]), F.col("manufacturer_name_norm").alias(pair[1]), "amount_usd")
    paid = payments.groupBy(*pair).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").cast(MONEY).alias("total_amount"))
    return held.join(paid, pair)
