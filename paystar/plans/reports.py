"""Audit reports over Silver and Bronze.

Every report is one or two aggregations whose partial (map-side) stage collapses
hot keys before the shuffle: a manufacturer holding a tenth of all rows, or the
``UNKNOWN`` recipient, never sends more than one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.keys import row_digest
from paystar.operators import cleanse
from paystar.operators.conform import conform_general as conform_general_rows
from paystar.operators.conform import conform_research as conform_research_rows
from paystar.operators.conform import union_sources as union_frames
from paystar.plans.silver import silver
from paystar.sources.catalog import PEER_MANUFACTURERS, read_payments, read_table
from paystar.sources.scratch import materialize

MONEY = "decimal(28,2)"


def _zero() -> "F.Column":
    return F.lit(0).cast(MONEY)


def approx_distinct_recipients_by_manufacturer(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact payment count and a HyperLogLog++ estimate of distinct recipients per manufacturer.

    The sketch is merged across partitions, so no task ever holds a manufacturer's
    full set of recipients.
    """
    return (
        silver(spark, source_dir)
        .groupBy(F.col("manufacturer_name_norm").alias("manufacturer_key"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.approx_count_distinct("recipient_key", rsd).cast("double").alias("estimated_recipients"),
        )
    )


def approx_amount_quantiles_by_nature(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per nature of payment.

    ``percentile_approx`` keeps a mergeable quantile summary per partition; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group size, and every
    returned value is one of the group's amounts.
    """
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        silver(spark, source_dir)
        .where(F.col("amount_usd").isNotNull())
        .groupBy("nature_of_payment")
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
        .select(
            "nature_of_payment",
            "amounts",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_recipients(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` recipients with the largest total per manufacturer (ties by key)."""
    per_pair = payments.groupBy("manufacturer_name_norm", "recipient_key").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").cast(MONEY).alias("total_amount")
    )
    w = Window.partitionBy("manufacturer_name_norm").orderBy(
        F.col("total_amount").desc(), F.col("recipient_key").asc()
    )
    ranked = per_pair.where(F.col("total_amount").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        F.col("manufacturer_name_norm").alias("manufacturer_key"),
        "rank",
        "recipient_key",
        "total_amount",
        "payments",
    )


def top_recipients_by_manufacturer(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For each manufacturer, the ten recipients that received the most money from it."""
    return top_recipients(silver(spark, source_dir), k)


def recipient_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recipient: payments, total, distinct paying manufacturers, first and last date."""
    return (
        silver(spark, source_dir)
        .groupBy("recipient_key")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_usd").cast(MONEY).alias("total_amount"),
            F.count_distinct("manufacturer_name_norm").alias("manufacturers"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )


def state_specialty_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, spend and distinct recipients per recipient state and specialty."""
    return (
        silver(spark, source_dir)
        .groupBy("recipient_state", "recipient_specialty")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_usd").cast(MONEY).alias("total_amount"),
            F.count_distinct("recipient_key").alias("recipients"),
        )
    )


def disputed_payments_by_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manufacturer and program year: payments, disputed payments and disputed spend."""
    disputed = F.col("dispute_indicator") == F.lit("Yes")
    return (
        silver(spark, source_dir)
        .groupBy(F.col("manufacturer_name_norm").alias("manufacturer_key"), "program_year")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(disputed).alias("disputed"),
            F.coalesce(F.sum(F.when(disputed, F.col("amount_usd"))).cast(MONEY), _zero()).alias("disputed_amount"),
        )
    )


def manufacturer_alias_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported name and id under each normalised manufacturer.

    ``collect_set`` aggregates partially, so only distinct values cross the shuffle.
    """
    return (
        silver(spark, source_dir)
        .groupBy(F.col("manufacturer_name_norm").alias("manufacturer_key"))
        .agg(
            F.sort_array(F.collect_set("manufacturer_name")).alias("names"),
            F.sort_array(F.collect_set("manufacturer_id")).alias("ids"),
            F.count(F.lit(1)).alias("payments"),
        )
    )


def program_year_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments dated outside their program year (a narrow filter, no shuffle)."""
    s = silver(spark, source_dir)
    apart = F.col("program_year") - F.year("payment_date")
    return s.where(
        F.col("payment_date").isNotNull() & F.col("program_year").isNotNull() & (apart != 0)
    ).select(
        "payment_id",
        "program_year",
        "payment_date",
        "manufacturer_name_norm",
        "amount_usd",
        apart.alias("years_apart"),
    )


def peer_share_by_nature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each peer manufacturer's spend within a nature of payment and its share of the peer total."""
    peers = read_table(spark, source_dir, PEER_MANUFACTURERS)
    kept = cleanse.peer_filter(silver(spark, source_dir), "manufacturer_name", peers)
    per_pair = kept.groupBy("nature_of_payment", F.col("manufacturer_name_norm").alias("manufacturer_key")).agg(
        F.sum("amount_usd").cast(MONEY).alias("amount")
    )
    nature_total = F.sum("amount").over(Window.partitionBy("nature_of_payment"))
    return per_pair.withColumn(
        "share",
        F.when(
            nature_total.isNotNull() & (nature_total != 0),
            F.col("amount").cast("double") / nature_total.cast("double"),
        ),
    )


def peer_filter(spark: SparkSession, source_dir: str, enabled: bool = True) -> DataFrame:
    """General-payment rows reported by a configured peer manufacturer."""
    general, _ = read_payments(spark, source_dir)
    peers = read_table(spark, source_dir, PEER_MANUFACTURERS)
    kept = cleanse.peer_filter(general, "manufacturer_name", peers, enabled=enabled)
    return kept.select("record_id", "ingest_source_file", "manufacturer_name")


def bronze_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids occurring more than once in Bronze general payments.

    First collapses exact repeats (partial aggregation keeps copies map-side), then
    rolls the distinct versions up per record id. A digest stands for the whole row, so
    its free text is not shuffled.
    """
    general, _ = read_payments(spark, source_dir)
    rows = general.select("record_id", "ingest_run_id", "ingest_source_file", row_digest(*general.columns).alias("_row"))
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("record_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct("ingest_run_id").alias("loads"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.sort_array(F.collect_set("ingest_source_file")).alias("source_files"),
    )
    return per_id.where(F.col("rows") >= 2)


def restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids carried by two or more loads: load count and span, and change types."""
    general, _ = read_payments(spark, source_dir)
    per_load = general.groupBy("record_id", "ingest_timestamp").agg(
        F.collect_set("change_type").alias("_types")
    )
    per_id = per_load.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("ingest_timestamp").alias("first_loaded"),
        F.max("ingest_timestamp").alias("last_loaded"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_types")))).alias("change_types"),
        F.sort_array(F.max_by("_types", "ingest_timestamp")).alias("last_change_types"),
    )
    return per_id.where(F.col("loads") >= 2)


STUDY_COLUMNS = ("name_of_study", "clinical_trial_id", "expenditure_category")


def research_study_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study attributes of each current research payment, from its winning version.

    The attributes travel through the version ranking as one struct column, which the
    ordering ignores, so the winner is the one Silver keeps.
    """
    general, research = read_payments(spark, source_dir)
    study = F.struct(*[F.col(c) for c in STUDY_COLUMNS]).alias("_study")
    conformed = union_frames([conform_general_rows(general), conform_research_rows(research, carry=[study])])
    current = cleanse.latest_version(conformed, then_by=[F.col(f"_study.{c}").asc_nulls_first() for c in STUDY_COLUMNS])
    return current.where(F.col("payment_category") == "RESEARCH").select(
        "payment_id", *[F.col("_study")[c].alias(c) for c in STUDY_COLUMNS]
    )


def recipient_specialty_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of each recipient's specialty along its dated Silver payments."""
    from paystar.operators.history import attribute_history

    dated = silver(spark, source_dir).where(F.col("payment_date").isNotNull())
    hist = attribute_history(
        dated.select("recipient_key", "recipient_specialty", "payment_date", "payment_id"),
        key="recipient_key",
        attribute="recipient_specialty",
        order=["payment_date", "payment_id"],
        date="payment_date",
    )
    return hist.select(
        "recipient_key",
        "version",
        F.col("recipient_specialty").alias("specialty"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def round_amount_spend_by_manufacturer(spark: SparkSession, source_dir: str, unit: int = 100) -> DataFrame:
    """Per manufacturer: payments and spend, and those paid in whole multiples of ``unit``
    dollars (a round-number pattern auditors review beside period-end payments)."""
    amount = F.col("amount_usd")
    is_round = amount.isNotNull() & (amount != 0) & ((amount % F.lit(unit)) == 0)
    return (
        silver(spark, source_dir)
        .groupBy(F.col("manufacturer_name_norm").alias("manufacturer_key"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_usd").cast(MONEY).alias("total_amount"),
            F.count_if(is_round).alias("round_payments"),
            F.coalesce(F.sum(F.when(is_round, amount)).cast(MONEY), _zero()).alias("round_amount"),
        )
    )


def recipient_concentration_by_manufacturer(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per manufacturer: total spend, recipients paid, and the spend and share of its ``k``
    largest recipients (concentration of a manufacturer's money in a few recipients).

    Built from per (manufacturer, recipient) partial aggregates; the ranking keeps ``k``
    rows per manufacturer on each side of the shuffle.
    """
    s = materialize(silver(spark, source_dir).select("manufacturer_name_norm", "recipient_key", "amount_usd"), "silver")
    per_manufacturer = s.groupBy(F.col("manufacturer_name_norm").alias("manufacturer_key")).agg(
        F.sum("amount_usd").cast(MONEY).alias("total_amount"),
        F.count_distinct("recipient_key").alias("recipients"),
    )
    top = top_recipients(s, k).groupBy("manufacturer_key").agg(F.sum("total_amount").cast(MONEY).alias("top_amount"))
    joined = per_manufacturer.join(top, per_manufacturer["manufacturer_key"].eqNullSafe(top["manufacturer_key"]), "left")
    total = F.col("total_amount")
    return joined.select(
        per_manufacturer["manufacturer_key"],
        "total_amount",
        "recipients",
        F.coalesce(F.col("top_amount"), _zero()).alias("top_amount"),
        F.when(total.isNotNull() & (total != 0), F.col("top_amount").cast("double") / total.cast("double")).alias(
            "top_share"
        ),
    )


def spend_by_form_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, spend and paying manufacturers per program year and form of payment."""
    return (
        silver(spark, source_dir)
        .groupBy("program_year", "form_of_payment")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_usd").cast(MONEY).alias("total_amount"),
            F.count_distinct("manufacturer_name_norm").alias("manufacturers"),
        )
    )
