"""DuckDB SQL fragments for the reference SQL kept beside each report.

Each report that can be stated in SQL carries a ``*_SQL`` constant computing
the same rows in DuckDB over the landed tables (registered as views under
their names); the tests compare the two. These helpers spell the shared
rules once: the lenient integer reading, the trip-date key, run-id
validity, clock minutes, and XXH64 (seed 42) for texts of up to seven bytes.
"""

from __future__ import annotations


def lenient_int(x: str) -> str:
    """SQL: text read as int (spaces around, optional sign, digits, optional fraction)."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?)', 1) || "
        f"COALESCE(NULLIF(regexp_extract({x}, '^\\s*[+-]?(\\d*)', 1), ''), '0') AS INTEGER) END)"
    )


def trip_date(x: str) -> str:
    """SQL: ``dd/MM/yyyy`` text to a DATE, NULL unless exactly that shape and a real day."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') "
        f"THEN CAST(TRY_STRPTIME({x}, '%d/%m/%Y') AS DATE) END)"
    )


def date_key(d: str) -> str:
    """SQL: DATE to its yyyyMMdd integer key."""
    return f"(CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER))"


def trip_date_key(x: str) -> str:
    return date_key(trip_date(x))


def run_ts(x: str) -> str:
    """SQL: run id to its UTC instant (TIMESTAMPTZ), NULL when malformed or impossible."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}-\\d{{2}}-\\d{{2}}Z$') "
        f"AND TRY_CAST(substr({x}, 18, 2) AS INTEGER) < 60 AND TRY_CAST(substr({x}, 15, 2) AS INTEGER) < 60 "
        f"THEN CAST(TRY_STRPTIME(substr({x}, 1, 19) || '+00:00', '%Y-%m-%dT%H-%M-%S%z') AS TIMESTAMPTZ) END)"
    )


def clock_minutes(x: str) -> str:
    """SQL: ``HH:mm`` (00-23, 00-59) to minutes after midnight, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^([01]\\d|2[0-3]):[0-5]\\d$') "
        f"THEN CAST(substr({x}, 1, 2) AS INTEGER) * 60 + CAST(substr({x}, 4, 2) AS INTEGER) END)"
    )


def iso_weekday(d: str) -> str:
    return f"(CAST(isodow({d}) AS INTEGER))"


def key_date(k: str) -> str:
    return f"(make_date(CAST({k} // 10000 AS BIGINT), CAST(({k} // 100) % 100 AS BIGINT), CAST({k} % 100 AS BIGINT)))"


# Public XXH64 primes.
P1 = 11400714785074694791
P2 = 14029467366897019727
P3 = 1609587929392839161
P5 = 2870177450012600261
M64 = 18446744073709551615


def _mul(a: str, b: int) -> str:
    return f"(({a}) * {b}::UHUGEINT) % 18446744073709551616::UHUGEINT"


def _rotl(a: str, r: int) -> str:
    return f"(((({a}) << {r}) | (({a}) >> {64 - r})) & {M64}::UHUGEINT)"


def xxh64_cte(source: str, col: str = "code", name: str = "hashed") -> str:
    """SQL CTE text: ``name(code, sk)`` = XXH64, seed 42, of each distinct text of ``source.col``.

    Covers texts of up to seven UTF-8 bytes (one 4-byte lane plus single
    bytes, or single bytes only); longer texts get NULL. NULL hashes to 42.
    """
    steps = []
    steps.append(
        f"{name}_0 AS (SELECT DISTINCT {col} AS code, encode({col}) AS b, octet_length(encode({col})) AS n, "
        f"(42 + {P5} + octet_length(encode({col})))::UHUGEINT % 18446744073709551616::UHUGEINT AS h "
        f"FROM {source} WHERE {col} IS NOT NULL)"
    )

    def hexbyte(i: str) -> str:
        return f"(('0x' || substr(hex(b), ({i}) * 2 + 1, 2))::INTEGER)::UHUGEINT"

    lane = f"({hexbyte('0')} + {hexbyte('1')} * 256 + {hexbyte('2')} * 65536 + {hexbyte('3')} * 16777216)"
    after_lane = _mul(_rotl(f"xor(h, {_mul(lane, P1)})", 23), P2)
    steps.append(
        f"{name}_1 AS (SELECT code, b, n, CASE WHEN n >= 4 THEN "
        f"(({after_lane}) + {P3}::UHUGEINT) % 18446744073709551616::UHUGEINT ELSE h END AS h, "
        f"CASE WHEN n >= 4 THEN 4 ELSE 0 END AS p FROM {name}_0 WHERE n <= 7)"
    )
    prev = f"{name}_1"
    for k in range(2, 10):
        nxt = f"{name}_{k}"
        step = _mul(_rotl(f"xor(h, {_mul(hexbyte('p'), P5)})", 11), P1)
        steps.append(
            f"{nxt} AS (SELECT code, b, n, CASE WHEN p < n THEN {step} ELSE h END AS h, "
            f"CASE WHEN p < n THEN p + 1 ELSE p END AS p FROM {prev})"
        )
        prev = nxt
    a1 = _mul("xor(h, h >> 33)", P2)
    steps.append(f"{name}_a AS (SELECT code, {a1} AS h FROM {prev})")
    a2 = _mul("xor(h, h >> 29)", P3)
    steps.append(f"{name}_b AS (SELECT code, {a2} AS h FROM {name}_a)")
    steps.append(
        f"{name} AS (SELECT code, CAST(CASE WHEN xor(h, h >> 32) >= 9223372036854775808::UHUGEINT "
        f"THEN CAST(xor(h, h >> 32) AS HUGEINT) - 18446744073709551616::HUGEINT "
        f"ELSE CAST(xor(h, h >> 32) AS HUGEINT) END AS BIGINT) AS sk FROM {name}_b)"
    )
    return ",\n".join(steps)


def operator_dimension_ctes(sync: bool = True, stamp: str = "TIMESTAMPTZ '2025-10-16 03:00:00+00'",
                            register: str = "operator_snapshots WHERE run_id = (SELECT run_id FROM latest_run)") -> str:
    """SQL CTEs ``latest_run``, ``src`` and ``dim`` (the company rows of ``register`` merged into the dimension)."""
    code = lenient_int("tipo_de_dia")
    merged_cols = "sk_empresa, codigo_empresa, nome_empresa, _data_processamento"
    ctes = [
        "latest_run AS (SELECT run_id FROM run_folders WHERE dataset = 'empresa_operadora' "
        f"AND has_success_marker AND {run_ts('run_id')} IS NOT NULL ORDER BY run_id DESC LIMIT 1)",
        f"src_rows AS (SELECT CAST({code} AS VARCHAR) AS code, descricao FROM {register})",
        "src_codes AS (SELECT code, min(descricao) AS nome FROM src_rows GROUP BY code)",
        xxh64_cte("src_codes", "code", "h"),
        "src AS (SELECT CASE WHEN s.code IS NULL THEN 42 ELSE h.sk END AS sk_empresa, s.code AS codigo_empresa, "
        "s.nome AS nome_empresa FROM src_codes s LEFT JOIN h ON s.code = h.code)",
        "prior AS (SELECT * FROM operator_dim_prior)",
        # matched and source-only rows
        f"m1 AS (SELECT s.sk_empresa, s.codigo_empresa, s.nome_empresa, {stamp} AS _data_processamento "
        "FROM src s" + (")" if sync else " LEFT JOIN prior p ON s.codigo_empresa = p.codigo_empresa)"),
        # target-only rows kept
        "m2 AS (SELECT p.sk_empresa, p.codigo_empresa, p.nome_empresa, p._data_processamento FROM prior p "
        "WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.codigo_empresa = p.codigo_empresa)"
        + (" AND NOT COALESCE(p.sk_empresa <> -1, FALSE))" if sync else ")"),
        f"merged AS (SELECT {merged_cols} FROM m1 UNION ALL SELECT {merged_cols} FROM m2)",
    ]
    if sync:
        ctes.append(
            "dim AS (SELECT sk_empresa, CASE WHEN sk_empresa = -1 THEN 'UNKNOWN' ELSE codigo_empresa END AS codigo_empresa, "
            "CASE WHEN sk_empresa = -1 THEN 'Empresa Desconhecida' ELSE nome_empresa END AS nome_empresa, "
            f"CASE WHEN sk_empresa = -1 THEN {stamp} ELSE _data_processamento END AS _data_processamento FROM merged "
            "UNION ALL SELECT -1, 'UNKNOWN', 'Empresa Desconhecida', "
            f"{stamp} WHERE NOT EXISTS (SELECT 1 FROM merged WHERE sk_empresa = -1))"
        )
    else:
        ctes.append("dim AS (SELECT * FROM merged)")
    return ",\n".join(ctes)


def keyed_trips_ctes() -> str:
    """SQL CTEs through ``kt``: trip_log rows with ``sk_data`` and ``sk_empresa`` as the fact has them."""
    return operator_dimension_ctes() + ",\n" + (
        "dim_key AS (SELECT codigo_empresa, min(sk_empresa) AS sk FROM dim WHERE codigo_empresa IS NOT NULL "
        "GROUP BY codigo_empresa),\n"
        f"kt AS (SELECT t.*, {trip_date_key('t.viagem')} AS sk_data, COALESCE(d.sk, -1) AS sk_empresa "
        "FROM trip_log t LEFT JOIN dim_key d ON t.empresa_operadora = d.codigo_empresa)"
    )
