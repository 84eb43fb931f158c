"""Entity resolution: group identifiers that co-occur on payment rows.

Every row of both payment tables contributes, deleted versions included. Rows first
collapse to distinct id combinations, so repeated rows cost nothing downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.text import clean_text, company_name_norm, id_present
from paystar.operators.graph import connected_components
from paystar.sources.catalog import read_payments


def _node(prefix: str, col: str, present) -> F.Column:
    return F.when(present, F.concat(F.lit(prefix), F.col(col)))


def _graph(rows: DataFrame, node_cols: list[str]) -> DataFrame:
    """Nodes and star edges (first present node to each other) of distinct node tuples."""
    combos = rows.select(*node_cols).distinct()
    nodes = combos.select(F.explode(F.array(*node_cols)).alias("node")).where(F.col("node").isNotNull())
    ordered = F.filter(F.array(*node_cols), lambda x: x.isNotNull())
    hub = ordered[0]
    edges = combos.select(hub.alias("a"), F.explode(F.slice(ordered, 2, len(node_cols))).alias("b"))
    return connected_components(nodes, edges)


def recipient_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of PHYS:/NPI:/HOSP: ids that appear together on payment rows."""
    general, research = read_payments(spark, source_dir)
    cols = ["recipient_profile_id", "recipient_npi", "teaching_hospital_id"]
    rows = general.select(*cols).unionByName(research.select(*cols))
    tagged = rows.select(
        _node("PHYS:", "recipient_profile_id", id_present("recipient_profile_id")).alias("p"),
        _node("NPI:", "recipient_npi", id_present("recipient_npi")).alias("n"),
        _node("HOSP:", "teaching_hospital_id", id_present("teaching_hospital_id")).alias("h"),
    )
    return _graph(tagged, ["p", "n", "h"])


def manufacturer_id_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of manufacturer ids and normalised names that appear together on payment rows."""
    general, research = read_payments(spark, source_dir)
    cols = ["manufacturer_id", "manufacturer_name"]
    rows = general.select(*cols).unionByName(research.select(*cols))
    norm = company_name_norm(clean_text("manufacturer_name"))
    tagged = rows.select(
        F.when(F.col("manufacturer_id").isNotNull(), F.concat(F.lit("ID:"), F.col("manufacturer_id"))).alias("i"),
        F.when(norm.isNotNull(), F.concat(F.lit("NAME:"), norm)).alias("n"),
    )
    return _graph(tagged, ["i", "n"])
