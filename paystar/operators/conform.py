"""Conform source extracts onto the common payment grain and stack them.

A mapping lists ``(output_column, source_column)`` pairs in output order; a literal
takes the place of a source column where a dataset lacks it. Source columns are
resolved regardless of case, so the same mapping serves any header spelling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output columns of the payment grain, in order.
PAYMENT_COLUMNS: tuple[str, ...] = (
    "payment_id",
    "payment_category",
    "program_year",
    "payment_date",
    "amount_usd",
    "number_of_payments",
    "nature_of_payment",
    "form_of_payment",
    "recipient_profile_id",
    "recipient_type",
    "recipient_npi",
    "recipient_first_name",
    "recipient_last_name",
    "recipient_specialty",
    "recipient_city",
    "recipient_state",
    "teaching_hospital_id",
    "teaching_hospital_name",
    "manufacturer_id",
    "manufacturer_name",
    "manufacturer_state",
    "related_product_indicator",
    "dispute_indicator",
    "delay_in_publication",
    "change_type",
    "_ingest_timestamp",
    "_ingest_run_id",
)

# Payment grain -> column of the landed payment tables (short snake-case names).
LANDED_COLUMNS: dict[str, str] = {
    "payment_id": "record_id",
    "program_year": "program_year",
    "payment_date": "date_of_payment",
    "amount_usd": "total_amount_usd",
    "number_of_payments": "number_of_payments",
    "nature_of_payment": "nature_of_payment",
    "form_of_payment": "form_of_payment",
    "recipient_profile_id": "recipient_profile_id",
    "recipient_type": "recipient_type",
    "recipient_npi": "recipient_npi",
    "recipient_first_name": "recipient_first_name",
    "recipient_last_name": "recipient_last_name",
    "recipient_specialty": "recipient_specialty",
    "recipient_city": "recipient_city",
    "recipient_state": "recipient_state",
    "teaching_hospital_id": "teaching_hospital_id",
    "teaching_hospital_name": "teaching_hospital_name",
    "manufacturer_id": "manufacturer_id",
    "manufacturer_name": "manufacturer_name",
    "manufacturer_state": "manufacturer_state",
    "related_product_indicator": "related_product_indicator",
    "dispute_indicator": "dispute_status",
    "delay_in_publication": "delay_in_publication",
    "change_type": "change_type",
    "_ingest_timestamp": "ingest_timestamp",
    "_ingest_run_id": "ingest_run_id",
}

# Payment grain -> column of the published CSV extracts (source header names).
EXTRACT_COLUMNS: dict[str, str] = {
    "payment_id": "Record_ID",
    "program_year": "Program_Year",
    "payment_date": "Date_of_Payment",
    "amount_usd": "Total_Amount_of_Payment_USDollars",
    "number_of_payments": "Number_of_Payments_Included_in_Total_Amount",
    "nature_of_payment": "Nature_of_Payment_or_Transfer_of_Value",
    "form_of_payment": "Form_of_Payment_or_Transfer_of_Value",
    "recipient_profile_id": "Covered_Recipient_Profile_ID",
    "recipient_type": "Covered_Recipient_Type",
    "recipient_npi": "Covered_Recipient_NPI",
    "recipient_first_name": "Covered_Recipient_First_Name",
    "recipient_last_name": "Covered_Recipient_Last_Name",
    "recipient_specialty": "Covered_Recipient_Specialty_1",
    "recipient_city": "Recipient_City",
    "recipient_state": "Recipient_State",
    "teaching_hospital_id": "Teaching_Hospital_ID",
    "teaching_hospital_name": "Teaching_Hospital_Name",
    "manufacturer_id": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID",
    "manufacturer_name": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name",
    "manufacturer_state": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_State",
    "related_product_indicator": "Related_Product_Indicator",
    "dispute_indicator": "Dispute_Status_for_Publication",
    "delay_in_publication": "Delay_in_Publication_Indicator",
    "change_type": "Change_Type",
    "_ingest_timestamp": "_ingest_timestamp",
    "_ingest_run_id": "_ingest_run_id",
}

# Landed table column -> source header name, for every column of the published extracts
# (general and research). Quality expectations are declared against the landed names.
LANDED_TO_SOURCE: dict[str, str] = {
    **{LANDED_COLUMNS[k]: EXTRACT_COLUMNS[k] for k in LANDED_COLUMNS if not k.startswith("_")},
    "contextual_information": "Contextual_Information",
    "program_year": "Program_Year",
    "payment_publication_date": "Payment_Publication_Date",
    "name_of_study": "Name_of_Study",
    "clinical_trial_id": "ClinicalTrials_Gov_Identifier",
    "expenditure_category": "Expenditure_Category1",
}

GENERAL_LITERALS: dict[str, str] = {"payment_category": "GENERAL"}
RESEARCH_LITERALS: dict[str, str] = {
    "payment_category": "RESEARCH",
    "number_of_payments": "1",
    "nature_of_payment": "Research",
}


def resolve_column(df: DataFrame, name: str, aliases: Mapping[str, str] | None = None) -> str:
    """The frame's column whose name equals ``name`` ignoring case, else that of its alias."""
    lowered = {c.lower(): c for c in df.columns}
    if name.lower() in lowered:
        return lowered[name.lower()]
    alias = {k.lower(): v for k, v in (aliases or {}).items()}.get(name.lower())
    if alias is not None and alias.lower() in lowered:
        return lowered[alias.lower()]
    raise ValueError(f"column {name!r} not found among {df.columns}")


def conform(
    df: DataFrame,
    mapping: Mapping[str, str],
    literals: Mapping[str, str],
    columns: Sequence[str] = PAYMENT_COLUMNS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """One ``select``: each output column is a literal string or a renamed source column.

    Values are not changed; a literal wins over a mapped column of the same name.
    ``carry`` appends extra expressions after the grain (for example a struct of
    dataset-specific attributes that should travel with each version).
    """
    out: list[Column] = []
    for name in columns:
        if name in literals:
            out.append(F.lit(literals[name]).cast("string").alias(name))
        else:
            out.append(F.col(resolve_column(df, mapping[name])).alias(name))
    return df.select(*out, *carry)


def conform_general(df: DataFrame, mapping: Mapping[str, str] = LANDED_COLUMNS) -> DataFrame:
    """General-payment rows on the payment grain, tagged ``GENERAL``."""
    return conform(df, mapping, GENERAL_LITERALS)


def conform_research(
    df: DataFrame, mapping: Mapping[str, str] = LANDED_COLUMNS, carry: Sequence[Column] = ()
) -> DataFrame:
    """Research-payment rows on the payment grain, tagged ``RESEARCH``, with one payment
    and nature ``Research`` on every row. Study columns are not carried unless asked."""
    return conform(df, mapping, RESEARCH_LITERALS, carry=carry)


def union_sources(frames: Sequence[DataFrame | None]) -> DataFrame:
    """Bag union by column name; a column a source lacks becomes NULL.

    ``None`` entries stand for absent sources and are skipped; no source at all is an error.
    """
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("union_sources: every source is absent")
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
