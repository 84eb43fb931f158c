"""Oracle SQL (DuckDB) for entity resolution: transitive closure by a recursive CTE."""

from __future__ import annotations

from paystar.functions.text import LEGAL_SUFFIXES


def _components(tagged: str, cols: list[str]) -> str:
    nodes = " UNION ".join(f"SELECT {c} AS node FROM tagged WHERE {c} IS NOT NULL" for c in cols)
    pairs = " UNION ".join(
        f"SELECT {a} AS a, {b} AS b FROM tagged WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for i, a in enumerate(cols)
        for b in cols[i + 1:]
    )
    return (
        f"WITH RECURSIVE tagged AS ({tagged}), nodes AS ({nodes}), "
        f"pairs AS ({pairs}), edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs), "
        "reach(node, other) AS (SELECT node, node FROM nodes UNION "
        "SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a) "
        "SELECT node AS node_id, min(other) AS component_id FROM reach GROUP BY node"
    )


def _present(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '[^ ]'), false)"


RECIPIENT_ENTITY_RESOLUTION_SQL = _components(
    "SELECT CASE WHEN " + _present("recipient_profile_id") + " THEN 'PHYS:' || recipient_profile_id END AS p, "
    "CASE WHEN " + _present("recipient_npi") + " THEN 'NPI:' || recipient_npi END AS n, "
    "CASE WHEN " + _present("teaching_hospital_id") + " THEN 'HOSP:' || teaching_hospital_id END AS h "
    "FROM (SELECT recipient_profile_id, recipient_npi, teaching_hospital_id FROM general_payments UNION ALL "
    "SELECT recipient_profile_id, recipient_npi, teaching_hospital_id FROM research_payments)",
    ["p", "n", "h"],
)


def _norm(c: str) -> str:
    out = f"trim(upper(nullif(trim({c}, ' '), '')), ' ')"
    for suffix in LEGAL_SUFFIXES:
        out = f"regexp_replace({out}, ',?\\s+(?:{suffix})$', '')"
    return f"trim({out}, ' ')"


MANUFACTURER_ID_CLUSTERS_SQL = _components(
    "SELECT CASE WHEN manufacturer_id IS NOT NULL THEN 'ID:' || manufacturer_id END AS i, "
    f"'NAME:' || {_norm('manufacturer_name')} AS n "
    "FROM (SELECT manufacturer_id, manufacturer_name FROM general_payments UNION ALL "
    "SELECT manufacturer_id, manufacturer_name FROM research_payments)",
    ["i", "n"],
)
