"""What auditors look for in Silver payments: risk rules, repeated reports, restated figures,
recipients without an id, spend of corporate families and recipients that stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.dimensional import HIGH_SCRUTINY_NATURES, dim_recipient
from paystar.operators.ranking import running_counts, same_group

MONEY = "decimal(28,2)"
UNKNOWN = "UNKNOWN"

#: Columns that a new load changes even where it repeats a payment as it was.
LOAD_COLUMNS = ("change_type", "_ingest_timestamp", "_ingest_run_id")


def risk_scores(silver: DataFrame) -> DataFrame:
    """Per payment: ``risk_score`` (rules met), ``rules`` (their names, sorted) and ``evidence``.

    ``high_scrutiny``: the nature of payment is under high scrutiny. ``period_end``: paid on the last
    day of a month. ``round_amount``: a positive multiple of 100. ``unusual_amount``: at least 99% of
    the amounts of the same nature are less. Rules about a missing amount or date are not met.
    """
    amount, date = F.col("amount_usd"), F.col("payment_date")
    ranked = running_counts(silver, ["nature_of_payment"], "amount_usd")
    least = ranked.where(F.col("below") * 100 >= F.col("total") * 99).groupBy("nature_of_payment").agg(F.min("amount_usd").alias("least"))
    scored = silver.join(least, same_group(silver, least, ["nature_of_payment"]), "left")
    rules = {
        "high_scrutiny": (silver["nature_of_payment"].isin(list(HIGH_SCRUTINY_NATURES)), silver["nature_of_payment"]),
        "period_end": (date == F.last_day(date), date.cast("string")),
        "round_amount": ((amount > 0) & (amount % 100 == 0), amount.cast("string")),
        "unusual_amount": (amount >= F.col("least"), F.concat(amount.cast("string"), F.lit(" from "), F.col("least").cast("string"))),
    }
    met = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, (rule, _) in rules.items())))
    texts = F.concat_ws("; ", *(F.when(rule, F.concat(F.lit(f"{name}: "), value)) for name, (rule, value) in rules.items()))
    return scored.select("payment_id", F.size(met).alias("risk_score"), met.alias("rules"), F.nullif(texts, F.lit("")).alias("evidence"))


def suspected_duplicates(silver: DataFrame, days: int = 7) -> DataFrame:
    """Groups of payments of the same amount by one manufacturer to one recipient, each at most
    ``days`` after the one before.

    Payments are first put together by date, so the window over a group holds one row per day,
    however often the group repeats.
    """
    same = ["recipient_key", "manufacturer_name_norm", "amount_usd"]
    known = silver.where(F.col("amount_usd").isNotNull() & F.col("payment_date").isNotNull() & (F.col("recipient_key") != UNKNOWN))
    per_day = known.groupBy(*same, "payment_date").agg(F.count(F.lit(1)).alias("n"), F.collect_list("payment_id").alias("ids"))
    in_order = Window.partitionBy(*same).orderBy("payment_date")
    gap = F.date_diff("payment_date", F.lag("payment_date").over(in_order))
    runs = per_day.withColumn("begins", F.coalesce(gap > days, F.lit(True)).cast("int")).withColumn("run", F.sum("begins").over(in_order))
    groups = runs.groupBy(*same, "run").agg(
        F.min("payment_date").alias("first_date"), F.max("payment_date").alias("last_date"), F.sum("n").alias("payments"),
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("payment_ids"),
    )
    return groups.where(F.col("payments") > 1).select(
        "recipient_key", F.col("manufacturer_name_norm").alias("manufacturer_key"), "amount_usd", "first_date", "last_date", "payments",
        "payment_ids", (F.col("amount_usd") * (F.col("payments") - 1)).cast(MONEY).alias("surplus_amount"),
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Payments that differ between two states of Silver: ``change`` (``inserted``, ``deleted`` or
    ``updated``), the ``changed_columns`` of updated ones, and the amount in either state.

    What a load changes anyway (:data:`LOAD_COLUMNS`) is not compared.
    """
    compared = sorted(c for c in before.columns if c != "payment_id" and c not in LOAD_COLUMNS)
    old = before.select(F.col("payment_id").alias("old_id"), F.struct(*compared).alias("old"))
    new = after.select(F.col("payment_id").alias("new_id"), F.struct(*compared).alias("new"))
    both = old.join(new, old["old_id"].eqNullSafe(new["new_id"]), "full")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared)))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.size(differ) > 0, "updated")
    return both.select(
        F.coalesce("old_id", "new_id").alias("payment_id"), change.alias("change"),
        F.when(change == "updated", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.amount_usd").alias("old_amount_usd"), F.col("new.amount_usd").alias("new_amount_usd"),
    ).where(F.col("change").isNotNull())


def match_unknown_recipients(silver: DataFrame, entities: DataFrame) -> DataFrame:
    """Payments without a recipient id: how many known recipients have the same first name, last
    name and state (``candidates``; case doesn't matter), and which one if there is just one.

    ``entities`` names the real recipient (``component_id``) behind each ``recipient_key`` (``node_id``).
    Known names are brought down to one row each before payments meet them.
    """
    names = [F.upper(c).alias(c) for c in ("recipient_first_name", "recipient_last_name", "recipient_state")]
    name = ["recipient_first_name", "recipient_last_name", "recipient_state"]
    unknown = silver.where(F.col("recipient_key") == UNKNOWN).select("payment_id", *names)
    seen = silver.where(F.col("recipient_key") != UNKNOWN).select(F.col("recipient_key").alias("node_id"), *names).dropna().distinct()
    people = seen.join(entities, "node_id").select("component_id", *name).distinct()
    known = people.groupBy(*name).agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("one"))
    return unknown.join(known, name, "left").select(
        "payment_id", F.coalesce("n", F.lit(0)).alias("candidates"), F.when(F.col("n") == 1, F.col("one")).alias("matched_recipient")
    )


def family_spend(silver: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Spend per corporate family, and the recipients that several of its entities paid.

    ``crosswalk`` gives manufacturers (``manufacturer_name_norm``) a ``family``; one without an entry is
    its own. Payments without a manufacturer form the family NULL. A name with two families is an error.
    """
    entries = crosswalk.select(F.col("manufacturer_name_norm").alias("entity"), "family").distinct()
    twice = entries.groupBy("entity").count().where(F.col("count") > 1).limit(5).collect()
    if twice:
        raise ValueError(f"names with two families: {sorted(r['entity'] for r in twice)}")
    per_pair = silver.groupBy(F.col("manufacturer_name_norm").alias("entity"), "recipient_key").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").alias("amount")
    )

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(entries, "entity", "left").withColumn("family", F.coalesce("family", "entity"))

    per_recipient = placed(per_pair).groupBy("family", "recipient_key").agg(
        F.sum("payments").alias("payments"), F.sum("amount").alias("amount"), F.count("entity").alias("payers")
    )
    spend = per_recipient.groupBy("family").agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("recipients"),
        F.count_if((F.col("payers") > 1) & (F.col("recipient_key") != UNKNOWN)).alias("shared_recipients"),
    )
    names = silver.select(F.col("manufacturer_name_norm").alias("entity")).distinct()
    members = placed(names).groupBy("family").agg(F.array_sort(F.collect_set("entity")).alias("entities"))
    joined = spend.join(members, same_group(spend, members, ["family"]))
    return joined.select(spend["family"], "entities", "payments", "total_amount", "recipients", "shared_recipients")


def peer_comparison(silver: DataFrame) -> DataFrame:
    """What each recipient received in a program year beside its peers: recipients of the same class
    and specialty in that year, itself included. Medians and ranks are exact; equal totals share a rank."""
    known = silver.where((F.col("recipient_key") != UNKNOWN) & F.col("program_year").isNotNull() & F.col("amount_usd").isNotNull())
    totals = known.groupBy("recipient_key", "program_year").agg(F.sum("amount_usd").cast(MONEY).alias("total_amount"))
    rows = totals.join(dim_recipient(silver).select("recipient_key", "recipient_class", "specialty"), "recipient_key")
    peers = ["program_year", "recipient_class", "specialty"]
    counts = running_counts(rows, peers, "total_amount")
    # The median is the mean of the values at these two places, which are one if the number is odd.
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1

    def value_at(place: Column) -> Column:
        return F.min(F.when(F.col("below") + F.col("count") >= place, F.col("total_amount"))).cast("double")

    medians = counts.groupBy(*peers).agg(((value_at(lower) + value_at(upper)) / 2).alias("median_amount"))
    ranked = rows.join(counts, same_group(rows, counts, [*peers, "total_amount"])).select(
        *(rows[c] for c in ("recipient_key", *peers, "total_amount")), F.col("total").alias("peers"),
        (F.col("total") - F.col("below") - F.col("count") + 1).alias("peer_rank"),
    )
    times = F.when(F.col("median_amount") > 0, F.col("total_amount").cast("double") / F.col("median_amount"))
    return ranked.join(medians, same_group(ranked, medians, peers)).select(
        "recipient_key", ranked["program_year"], ranked["recipient_class"], ranked["specialty"], "total_amount", "peers", "median_amount",
        times.alias("times_median"), "peer_rank",
    )
