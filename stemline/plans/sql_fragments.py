"""DuckDB SQL fragments that state the parsing and checking rules independently of Spark.

The reference SQL beside each job is built from these, so a job and its
reference SQL share the rules but not the implementation.
"""

from __future__ import annotations

FEATURES = ("SepalLength", "PetalLength", "SepalWidth", "PetalWidth")
SLOTS = ("PetalLength", "PetalWidth", "SepalLength", "SepalWidth")
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def num(x: str) -> str:
    """Measurement text to DOUBLE: trimmed number or 'NaN', else NULL."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN CAST({t} AS DOUBLE) END)"
    )


def usable(x: str) -> str:
    """Present, not NaN, finite and not negative."""
    return f"COALESCE({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}) AND {x} >= 0, false)"


def all_usable(cols) -> str:
    return "(" + " AND ".join(usable(c) for c in cols) + ")"


def has_content(x: str) -> str:
    return f"COALESCE(regexp_matches({x}, '\\S'), false)"


def is_object(x: str) -> str:
    return f"(CASE WHEN json_valid({x}) THEN json_type({x}) = 'OBJECT' ELSE false END)"


def json_measurement(x: str, name: str) -> str:
    k = f"json_type({x}, '$.{name}')"
    return (
        f"(CASE WHEN {k} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string({x}, '$.{name}') AS DOUBLE) "
        f"WHEN {k} = 'VARCHAR' THEN {num(f'json_extract_string({x}, {chr(39)}$.{name}{chr(39)})')} END)"
    )


def json_label(x: str) -> str:
    return f"(CASE WHEN json_type({x}, '$.flower') = 'VARCHAR' THEN json_extract_string({x}, '$.flower') END)"


def parsed_messages_cte(name: str = "pm", keep_blank: bool = False) -> str:
    """CTE of messages parsed as landed readings (non-blank ones unless ``keep_blank``)."""
    obj = is_object("value")
    meas = ", ".join(f"CASE WHEN {obj} THEN {json_measurement('value', f)} END AS {f}" for f in FEATURES)
    return (
        f"{name} AS (SELECT topic, kafka_partition, msg_offset, msg_key, ts, {meas}, "
        f"CASE WHEN {obj} THEN {json_label('value')} END AS flower, value, "
        f"CASE WHEN NOT {obj} THEN value END AS _corrupt_record FROM messages"
        + ("" if keep_blank else f" WHERE {has_content('value')}")
        + ")"
    )


def status_cte(name: str = "st") -> str:
    """CTE of observations with measurements as DOUBLE and a status column."""
    cast = ", ".join(f"{num(f)} AS d_{f}" for f in FEATURES)
    ok = all_usable([f"d_{f}" for f in FEATURES])
    return (
        f"o_ AS (SELECT *, {cast} FROM observations), "
        f"{name} AS (SELECT *, CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt' "
        f"WHEN NOT {ok} THEN 'unusable_measurement' WHEN flower IS NULL THEN 'missing_label' "
        f"ELSE 'ok' END AS status FROM o_)"
    )


def naive_bayes_ctes(train: str, test: str, rid: str) -> str:
    """CTEs ``nb_m`` (parameters per label) and ``nb_s`` (score per test row and label).

    ``train`` and ``test`` are relations with columns label, f0..f3 (slot
    order); ``test`` also has the unique row key ``rid``.
    """
    return (
        f"nb_c AS (SELECT label, count(*) AS n, sum(f0) s0, sum(f1) s1, sum(f2) s2, sum(f3) s3 FROM {train} GROUP BY label), "
        "nb_i AS (SELECT *, row_number() OVER (ORDER BY n DESC, label) - 1 AS li, sum(n) OVER () AS nn, "
        "count(*) OVER () AS k FROM nb_c), "
        "nb_m AS (SELECT label, li, ln((n + 1) / (nn + k)) AS prior, "
        + ", ".join(f"ln((s{i} + 1) / (s0 + s1 + s2 + s3 + 4)) AS t{i}" for i in range(4))
        + " FROM nb_i), "
        f"nb_s AS (SELECT x.{rid} AS rid, m.label AS cand, m.li, "
        "m.prior + (x.f0 * m.t0 + x.f1 * m.t1 + x.f2 * m.t2 + x.f3 * m.t3) AS score "
        f"FROM {test} x, nb_m m), "
        "nb_p AS (SELECT rid, cand AS predicted_label FROM (SELECT *, row_number() OVER "
        "(PARTITION BY rid ORDER BY score DESC, li) AS r FROM nb_s) WHERE r = 1)"
    )


def usable_slots_cte(name: str = "us") -> str:
    """Usable observations (status ok) with slot-ordered features f0..f3 and a unique row key."""
    return (
        status_cte("st") + ", "
        f"{name} AS (SELECT row_number() OVER () AS rid, obs_id, batch_id, station, landed_at, flower AS label, "
        + ", ".join(f"d_{s} AS f{i}" for i, s in enumerate(SLOTS))
        + " FROM st WHERE status = 'ok')"
    )


def utc(x: str) -> str:
    """A time column as UTC wall-clock time (``utc_tables`` already converted the tables)."""
    return x


# Time columns of each table, stored as instants (TIMESTAMP WITH TIME ZONE).
TIME_COLUMNS = {
    "messages": "ts",
    "observations": "landed_at",
    "specimens": "updated_at",
    "specimen_updates": "updated_at",
}


def utc_tables(sql: str) -> str:
    """Run ``sql`` over the tables with their time columns as UTC wall-clock TIMESTAMPs.

    Same-named CTEs shadow the tables, so results carry plain UTC timestamps
    (as Spark returns them in a UTC session) whatever DuckDB's time zone is.
    """
    ctes = ", ".join(
        f"{t} AS (SELECT * REPLACE ({c} AT TIME ZONE 'UTC' AS {c}) FROM {t})" for t, c in TIME_COLUMNS.items()
    )
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes}, {body[5:]}"
    return f"WITH {ctes} {body}"
