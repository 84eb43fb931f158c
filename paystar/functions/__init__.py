"""Column expressions used by the operators: text cleaning, strict parsing, hash keys."""

from paystar.functions.keys import hash_key
from paystar.functions.parse import parse_amount, parse_int, parse_mdy_date
from paystar.functions.text import (
    LEGAL_SUFFIXES,
    clean_text,
    company_name_norm,
    id_present,
    peer_match_key,
)

__all__ = [
    "LEGAL_SUFFIXES",
    "clean_text",
    "company_name_norm",
    "hash_key",
    "id_present",
    "parse_amount",
    "parse_int",
    "parse_mdy_date",
    "peer_match_key",
]
