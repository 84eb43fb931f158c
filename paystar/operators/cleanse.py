"""Silver-layer cleansing: padding, typing, recipient and manufacturer keys,
current-version selection and the peer-manufacturer filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.keys import row_digest
from paystar.functions.parse import parse_amount, parse_int, parse_mdy_date
from paystar.functions.text import LEGAL_SUFFIXES, clean_text, company_name_norm, id_present, peer_match_key

# Descriptive text columns whose padding is trimmed and whose blanks become NULL.
# Ids and change_type are deliberately left as reported.
CLEANED_COLUMNS: tuple[str, ...] = (
    "nature_of_payment",
    "form_of_payment",
    "recipient_specialty",
    "recipient_city",
    "recipient_state",
    "manufacturer_name",
    "teaching_hospital_name",
    "recipient_first_name",
    "recipient_last_name",
)

DELETION = "DELETE"


def clean_strings(df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS) -> DataFrame:
    """Trim U+0020 padding and turn ``''`` into NULL in the listed columns; absent ones are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_text(c) for c in present})


def cast_types(df: DataFrame) -> DataFrame:
    """Amount to ``decimal(18,2)``, count and year to ``int``, ``MM/dd/yyyy`` text to a date.

    Junk becomes NULL; nothing raises under ANSI mode.
    """
    return df.withColumns(
        {
            "program_year": parse_int("program_year"),
            "payment_date": parse_mdy_date("payment_date"),
            "amount_usd": parse_amount("amount_usd"),
            "number_of_payments": parse_int("number_of_payments"),
        }
    )


def recipient_key(
    profile_id: str | Column = "recipient_profile_id",
    hospital_id: str | Column = "teaching_hospital_id",
    npi: str | Column = "recipient_npi",
) -> Column:
    """``PHYS:<profile>``, else ``HOSP:<hospital>``, else ``NPI:<npi>``, else ``UNKNOWN``.

    Blank ids (NULL or only spaces) count as absent; present ids are appended as given.
    """
    def col(c: str | Column) -> Column:
        return F.col(c) if isinstance(c, str) else c

    return (
        F.when(id_present(profile_id), F.concat(F.lit("PHYS:"), col(profile_id)))
        .when(id_present(hospital_id), F.concat(F.lit("HOSP:"), col(hospital_id)))
        .when(id_present(npi), F.concat(F.lit("NPI:"), col(npi)))
        .otherwise(F.lit("UNKNOWN"))
    )


def add_recipient_key(df: DataFrame) -> DataFrame:
    """Adds ``recipient_key`` (see :func:`recipient_key`)."""
    return df.withColumn("recipient_key", recipient_key())


def add_manufacturer_norm(df: DataFrame, suffixes: tuple[str, ...] = LEGAL_SUFFIXES) -> DataFrame:
    """Adds ``manufacturer_name_norm``, keeping the reported name beside it."""
    return df.withColumn("manufacturer_name_norm", company_name_norm("manufacturer_name", suffixes))


def is_deletion(change_type: str | Column = "change_type") -> Column:
    """Upper-cased (not trimmed) change type equals ``DELETE``; NULL counts as ``''``."""
    c = F.col(change_type) if isinstance(change_type, str) else change_type
    return F.upper(F.coalesce(c, F.lit(""))) == F.lit(DELETION)


def compared_columns(df: DataFrame, key: str = "payment_id") -> list[str]:
    """The columns that tell tied versions of one key apart: all but the key, the load time,
    helper columns named ``_v_*`` and nested values."""
    skip = {key, "_ingest_timestamp", "_is_deletion"}
    nested = ("map", "array", "struct", "binary")
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and not f.name.startswith("_v_") and f.dataType.typeName() not in nested
    ]


#: What versions of one payment are ranked by, newest first.
RANK_COLUMNS = ("_ingest_timestamp", "_v_year", "_is_deletion", "_v_digest")


def latest_version(
    df: DataFrame, key: str = "payment_id", keep_deletions: bool = False, then_by: Sequence[Column] = (), keep_rank: bool = False,
    group: str | None = None,
) -> DataFrame:
    """One current version per ``key``; the payment is dropped when that version is a deletion.

    Versions are ordered by load time, then program year (as an integer, NULL oldest);
    among those tied on both, a deletion wins, then the least digest of the whole row, so
    the choice does not depend on input order. The digest is taken before the shuffle:
    only its 16 bytes and the columns that the caller uses move, not every column compared.

    An older non-deleted version never replaces a newer deletion. NULL keys form one
    group. Works on raw conformed rows (program year still text) as well as typed ones,
    so it can run before any cleaning: only the year is parsed for the ordering.
    ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    shuffle, so only one row per key and map task crosses the network, however hot the
    key. With ``keep_deletions`` the winning tombstones are returned too, flagged by
    ``_is_deletion`` (used by incremental merges). ``then_by`` orders versions that are
    equal in every compared column. ``keep_rank`` keeps :data:`RANK_COLUMNS`, to compare with later loads.
    ``group`` names a column that tells keys apart as well as ``key`` does; rows are then shuffled by it.
    """
    year = df.schema["program_year"].dataType
    typed_year = parse_int("program_year") if year.typeName() == "string" else F.col("program_year")
    digest = F.unhex(row_digest(*compared_columns(df, key)))
    flagged = df.withColumns({"_is_deletion": is_deletion(), "_v_year": typed_year, "_v_digest": digest})
    newest_first = [F.col(c).desc_nulls_last() for c in RANK_COLUMNS[:3]]
    w = Window.partitionBy(group or key).orderBy(*newest_first, "_v_digest", *then_by)
    ranked = flagged.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1)
    ranked = ranked.drop("_version_rank", *([] if keep_rank else ["_v_year", "_v_digest"]))
    if keep_rank:
        ranked = ranked.withColumn("_v_digest", F.lower(F.hex("_v_digest")))
    if keep_deletions:
        return ranked
    return ranked.filter(~F.col("_is_deletion")).drop("_is_deletion")


def prepare_payments(df: DataFrame) -> DataFrame:
    """Clean, type and key conformed payment rows (row by row)."""
    return df.transform(clean_strings).transform(cast_types).transform(add_recipient_key).transform(add_manufacturer_norm)


def peer_filter(
    df: DataFrame,
    name_column: str,
    peers: Sequence[str] | DataFrame | None,
    peer_column: str = "peer_name",
    enabled: bool = True,
) -> DataFrame:
    """Keep rows whose trimmed, upper-cased name equals a peer name treated the same way.

    NULL names drop. A disabled filter or an empty peer list keeps every row. A peer
    list given as a DataFrame is applied as a left-semi join; Spark broadcasts it only
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    if not enabled or peers is None:
        return df
    if isinstance(peers, DataFrame):
        keys = peers.select(peer_match_key(peer_column).alias("_peer_key")).where(F.col("_peer_key").isNotNull())
        if keys.limit(1).count() == 0:
            return df
        keys = keys.distinct()
        return df.join(keys, peer_match_key(name_column) == F.col("_peer_key"), "left_semi")
    wanted = sorted({p.strip(" ").upper() for p in peers if p is not None})
    if not wanted:
        return df
    return df.filter(peer_match_key(name_column).isin(wanted))


def clean_text_column(name: str) -> Column:
    """``clean_text`` of one column, keeping its name."""
    return clean_text(name).alias(name)
