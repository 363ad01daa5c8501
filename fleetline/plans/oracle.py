"""DuckDB SQL stating the results of the queries that SQL can express.

Tables are registered as views under their names (readings, trip_records,
boundaries, target_lists).  The SQL is written independently of the Spark
code: Java whitespace is spelled out as an explicit character class, numbers
are parsed with DuckDB's own casts behind the same textual rules.  Tests
compare each query with its SQL.
"""

# Java whitespace (Character.isWhitespace) as an explicit RE2 class: ASCII
# controls tab..CR and FS..US, space, and the Unicode space separators except
# the no-break spaces U+00A0, U+2007 and U+202F.
_JWS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_JWS}+|{_JWS}+$', '', 'g')"


def _trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _lenient_int(x: str) -> str:
    t = _trim_ws(x)
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)') "
        rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        rf"coalesce(nullif(regexp_extract({t}, '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END"
    )


def _java_double(x: str) -> str:
    t = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        rf"THEN TRY_CAST({t} AS DOUBLE) "
        rf"WHEN {t} IN ('NaN', '+NaN', '-NaN') THEN 'NaN'::DOUBLE "
        rf"WHEN {t} IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE "
        rf"WHEN {t} = '-Infinity' THEN '-Infinity'::DOUBLE END"
    )


def _finite(x: str) -> str:
    t = _trim_ws(x)
    return rf"CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '')"


def _epoch_ms(x: str) -> str:
    t = _trim_ws(x)
    ms = rf"CASE WHEN regexp_full_match({t}, '\d+') THEN TRY_CAST({t} AS BIGINT) END"
    return f"(CASE WHEN {ms} >= 946684800000 AND {ms} < 4102444800000 THEN {ms} END)"


def _distinct_null(x: str) -> str:
    return f"(count(DISTINCT {x}) + max(CASE WHEN {x} IS NULL THEN 1 ELSE 0 END))::BIGINT"


FEED_COLUMNS = [
    "vehicle__identification__id", "metadata__time__epoch", "location__country__code",
    "location__city__name", "location__latitude__value", "location__longitude__value",
    "mobility__heading__angle", "mobility__speed__value", "metadata__provider__name",
    "location__state__name", "vehicle__hv_battery__voltage",
    "vehicle__hv_battery__charging_duration", "vehicle__hv_battery__energy",
    "manufacturer__fuel__type", "vehicle__hv_battery__temperature",
    "manufacturer__hv_battery__capacity",
]
TRIP_COLUMNS = [
    "trip_id", "vehicle__identification__id", "start_epoch", "end_epoch", "ways_id",
    "linestring", "traffic_count", "intersection_count",
]
NUMERIC_COLUMNS = [
    "location__latitude__value", "location__longitude__value", "mobility__heading__angle",
    "mobility__speed__value", "vehicle__hv_battery__voltage",
    "vehicle__hv_battery__charging_duration", "vehicle__hv_battery__energy",
    "vehicle__hv_battery__temperature", "manufacturer__hv_battery__capacity",
    "location__altitude__value",
]
READING_COLUMNS = [
    "vehicle__identification__id", "metadata__time__epoch", "location__country__code",
    "location__city__name", "location__state__name", "location__latitude__value",
    "location__longitude__value", "mobility__heading__angle", "mobility__speed__value",
    "metadata__provider__name", "vehicle__hv_battery__voltage",
    "vehicle__hv_battery__charging_duration", "vehicle__hv_battery__energy",
    "manufacturer__fuel__type", "vehicle__hv_battery__temperature",
    "manufacturer__hv_battery__capacity", "location__altitude__value",
]


def _coverage(table: str, cols: list[str]) -> str:
    parts = [
        f"SELECT {i + 1} AS ordinal, '{c}' AS \"column\", "
        f"count(*) FILTER (WHERE {_present(c)}) * 100.0 / nullif(count(*), 0) AS coverage FROM {table}"
        for i, c in enumerate(cols)
    ]
    return " UNION ALL ".join(parts)


def _coverage_by(group: str, cols: list[str]) -> str:
    parts = [
        f"SELECT {group}, '{c}' AS \"column\", count(*)::BIGINT AS rows, "
        f"count(*) FILTER (WHERE {_present(c)}) * 100.0 / count(*) AS coverage "
        f"FROM readings GROUP BY {group}"
        for c in cols
    ]
    return " UNION ALL ".join(parts)


def _numeric_stats() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = _finite(c)
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_present(c)})::BIGINT AS present, "
            f"count({v})::BIGINT AS parsed, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM readings"
        )
    return " UNION ALL ".join(parts)


def _spec_parts() -> str:
    return (
        f"SELECT list_name, ord::INTEGER AS ord, "
        f"{_strip('CASE WHEN strpos(spec, chr(59)) > 0 THEN split_part(spec, chr(59), 1) ELSE spec END')} AS city, "
        f"{_strip('CASE WHEN strpos(spec, chr(59)) > 0 THEN split_part(spec, chr(59), 2) END')} AS state "
        f"FROM target_lists"
    )


def _ends_ci(value: str, suffix: str) -> str:
    return f"coalesce(suffix(lower({value}), lower({suffix})), {value} IS NULL AND {suffix} IS NULL)"


def _matched(list_name: str) -> str:
    cols = ", ".join(f"r.{c}" for c in READING_COLUMNS + ["source_file"])
    return (
        f"SELECT {cols}, t.ord AS target_ord, t.city AS target_city, t.state AS target_state "
        f"FROM readings r JOIN ({_spec_parts()}) t ON t.list_name = '{list_name}' "
        f"AND {_ends_ci(_strip('r.location__city__name'), 't.city')} "
        f"AND {_ends_ci(_strip('r.location__state__name'), 't.state')}"
    )


_TEMP = "vehicle__hv_battery__temperature"
# 2-D WKT polygon body in RE2 syntax: rings of "x y" pairs in parentheses.
_WKT_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_WKT_PT = r"\s*" + _WKT_NUM + r"\s+" + _WKT_NUM + r"\s*"
_WKT_RING = r"\s*\(" + _WKT_PT + "(," + _WKT_PT + r")*\)\s*"
_WKT_POLY = r"\s*\(" + _WKT_RING + "(," + _WKT_RING + r")*\)\s*"
_READ_COLS = ", ".join(READING_COLUMNS)

ORACLE_SQL: dict[str, str] = {
    "load_readings": "SELECT * FROM readings",
    "load_trips": "SELECT * FROM trip_records",
    "parse_city_specs": _spec_parts(),
    "city_distribution": (
        "SELECT location__city__name, count(*)::BIGINT AS count FROM readings GROUP BY 1"
    ),
    "vehicle_count": f"SELECT {_distinct_null('vehicle__identification__id')} AS vehicles FROM readings",
    "coverage_report": _coverage("readings", FEED_COLUMNS),
    "trip_coverage_report": _coverage("trip_records", TRIP_COLUMNS),
    "battery_temperature_stats": (
        f"SELECT count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
        f"min(v) AS min, max(v) AS max FROM (SELECT {_lenient_int(_TEMP)} AS v FROM readings "
        f"WHERE {_present(_TEMP)})"
    ),
    "battery_temperature_stats_by_city": (
        f"SELECT location__city__name, count(v)::BIGINT AS count, avg(v) AS mean, "
        f"stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT location__city__name, "
        f"CASE WHEN {_present(_TEMP)} THEN {_lenient_int(_TEMP)} END AS v FROM readings) GROUP BY 1"
    ),
    "temperature_values": (
        f"SELECT {_TEMP} AS raw, CASE WHEN {_present(_TEMP)} THEN {_lenient_int(_TEMP)} END AS parsed, "
        f"count(*)::BIGINT AS rows FROM readings GROUP BY 1"
    ),
    "vehicles_per_city": (
        f"SELECT location__city__name, count(*)::BIGINT AS rows, "
        f"{_distinct_null('vehicle__identification__id')} AS vehicles FROM readings GROUP BY 1"
    ),
    "city_spelling_variants": (
        f"SELECT location__city__name AS city_raw, location__state__name AS state_raw, "
        f"{_strip('location__city__name')} AS city_stripped, "
        f"{_strip('location__state__name')} AS state_stripped, count(*)::BIGINT AS rows "
        f"FROM readings GROUP BY 1, 2"
    ),
    "city_state_distribution": (
        f"SELECT lower({_strip('location__city__name')}) AS city_key, "
        f"lower({_strip('location__state__name')}) AS state_key, count(*)::BIGINT AS rows, "
        f"{_distinct_null('vehicle__identification__id')} AS vehicles FROM readings GROUP BY 1, 2"
    ),
    "coverage_by_provider": _coverage_by("metadata__provider__name", FEED_COLUMNS),
    "coverage_by_city": _coverage_by("location__city__name", FEED_COLUMNS),
    "numeric_column_stats": _numeric_stats(),
    "vehicle_activity": (
        f"SELECT vehicle__identification__id, count(*)::BIGINT AS rows, "
        f"count(DISTINCT source_file)::BIGINT AS files, count(t)::BIGINT AS timed_rows, "
        f"make_timestamp(min(t) * 1000) AS first_time, make_timestamp(max(t) * 1000) AS last_time, "
        f"count(*) / (SELECT count(*) FROM readings)::DOUBLE AS share "
        f"FROM (SELECT *, {_epoch_ms('metadata__time__epoch')} AS t FROM readings) GROUP BY 1"
    ),
    "vehicles_across_cities": (
        f"SELECT vehicle__identification__id, count(DISTINCT k)::BIGINT AS cities, count(*)::BIGINT AS rows "
        f"FROM (SELECT *, nullif(lower({_strip('location__city__name')}), '') AS k FROM readings "
        f"WHERE {_present('vehicle__identification__id')}) GROUP BY 1 HAVING count(DISTINCT k) >= 2"
    ),
    "ev_fleet_profile": (
        f"SELECT upper({_strip('manufacturer__fuel__type')}) AS fuel_key, count(*)::BIGINT AS rows, "
        f"{_distinct_null('vehicle__identification__id')} AS vehicles, "
        f"count(*) FILTER (WHERE {_present(_TEMP)}) / count(*)::DOUBLE AS temperature_share, "
        f"count(*) FILTER (WHERE {_present('vehicle__hv_battery__voltage')}) / count(*)::DOUBLE AS voltage_share "
        f"FROM readings GROUP BY 1"
    ),
    "readings_per_file": (
        f"SELECT source_file, count(*)::BIGINT AS rows, "
        f"{_distinct_null('vehicle__identification__id')} AS vehicles, count(t)::BIGINT AS timed_rows, "
        f"make_timestamp(min(t) * 1000) AS first_time, make_timestamp(max(t) * 1000) AS last_time "
        f"FROM (SELECT *, {_epoch_ms('metadata__time__epoch')} AS t FROM readings) GROUP BY 1"
    ),
    "readings_per_hour": (
        f"SELECT lower({_strip('location__city__name')}) AS city_key, "
        f"lower({_strip('location__state__name')}) AS state_key, "
        f"make_timestamp((t // 3600000) * 3600000000) AS hour, count(*)::BIGINT AS rows, "
        f"{_distinct_null('vehicle__identification__id')} AS vehicles "
        f"FROM (SELECT *, {_epoch_ms('metadata__time__epoch')} AS t FROM readings) "
        f"WHERE t IS NOT NULL GROUP BY 1, 2, 3"
    ),
    "readings_per_provider_hour": (
        f"SELECT metadata__provider__name, make_timestamp((t // 3600000) * 3600000000) AS hour, "
        f"count(*)::BIGINT AS rows, {_distinct_null('vehicle__identification__id')} AS vehicles "
        f"FROM (SELECT *, {_epoch_ms('metadata__time__epoch')} AS t FROM readings) "
        f"WHERE t IS NOT NULL GROUP BY 1, 2"
    ),
    "late_readings": (
        f"SELECT * EXCLUDE (t) FROM (SELECT *, {_epoch_ms('metadata__time__epoch')} AS t, "
        r"strptime(regexp_extract(source_file, '(\d{8}T\d{2})', 1), '%Y%m%dT%H') AS delivery_hour, "
        f"(epoch_ms(strptime(regexp_extract(source_file, '(\\d{{8}}T\\d{{2}})', 1), '%Y%m%dT%H')) - "
        f"{_epoch_ms('metadata__time__epoch')}) / 60000.0 AS lateness_minutes FROM readings) "
        f"WHERE t IS NOT NULL AND delivery_hour IS NOT NULL AND lateness_minutes > 60"
    ),
    "duplicate_readings": (
        f"SELECT {_READ_COLS}, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files "
        f"FROM readings GROUP BY ALL HAVING count(*) >= 2"
    ),
    "dedup_readings": f"SELECT {_READ_COLS}, min(source_file) AS source_file FROM readings GROUP BY ALL",
    "truncated_ways_report": (
        "SELECT count(*)::BIGINT AS trips, count(ways_id)::BIGINT AS ways_present, "
        "count(*) FILTER (WHERE length(ways_id) > 10)::BIGINT AS ways_cut, "
        "count(*) FILTER (WHERE length(ways_id) > 10 AND regexp_full_match(substr(ways_id, 10, 2), '[0-9][0-9]'))::BIGINT AS ways_split "
        "FROM trip_records"
    ),
    "simplify_trips": (
        "SELECT trip_id, vehicle__identification__id, start_epoch, end_epoch, "
        "substr(ways_id, 1, 10) AS ways_id FROM trip_records"
    ),
    "match_cities": _matched("extract_first"),
    "allocate_id_blocks": (
        "WITH t AS (SELECT * FROM (" + _spec_parts() + ") WHERE list_name = 'extract_first'), "
        "m AS (SELECT target_ord, count(*) AS n FROM (" + _matched("extract_first") + ") GROUP BY 1), "
        "c AS (SELECT t.ord, t.city, t.state, coalesce(m.n, 0)::BIGINT AS rows FROM t LEFT JOIN m ON m.target_ord = t.ord) "
        "SELECT ord, city, state, rows, "
        "(35000000000 + coalesce(sum(rows + 10) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS first_id, "
        "(35000000000 + coalesce(sum(rows + 10) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + rows - 1)::BIGINT AS last_id "
        "FROM c"
    ),
    "trip_way_stats": (
        "WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trip_records), "
        "w AS (SELECT trip_id, CASE WHEN ways_id IS NULL THEN NULL ELSE "
        "list_filter(list_transform(string_split(ways_id, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '[0-9]+')) END AS toks, "
        "linestring, start_epoch, end_epoch FROM t) "
        "SELECT trip_id, len(toks)::INTEGER AS ways, "
        "len(list_distinct(list_transform(toks, lambda x: x::DECIMAL(38,0))))::INTEGER AS distinct_ways, "
        "CASE WHEN linestring IS NULL OR trim(linestring) = '' OR upper(linestring) LIKE '%EMPTY%' THEN NULL "
        "WHEN trim(regexp_extract(linestring, '(?i)^\\s*LINESTRING\\s*\\((.*)\\)\\s*$', 1)) = '' THEN 0 "
        "ELSE len(string_split(regexp_extract(linestring, '(?i)^\\s*LINESTRING\\s*\\((.*)\\)\\s*$', 1), ',')) END::INTEGER AS vertices, "
        "CASE WHEN regexp_full_match(trim(start_epoch), '[0-9]+') AND regexp_full_match(trim(end_epoch), '[0-9]+') "
        "THEN (trim(end_epoch)::BIGINT - trim(start_epoch)::BIGINT) / 1000.0 END AS duration_s FROM w"
    ),
    "trip_readings": (
        "WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, vehicle__identification__id AS v, "
        "CASE WHEN regexp_full_match(trim(start_epoch), '[0-9]+') THEN trim(start_epoch)::BIGINT END AS s, "
        "CASE WHEN regexp_full_match(trim(end_epoch), '[0-9]+') THEN trim(end_epoch)::BIGINT END AS e "
        "FROM trip_records), "
        f"r AS (SELECT vehicle__identification__id AS v, {_epoch_ms('metadata__time__epoch')} AS ms FROM readings) "
        "SELECT t.trip_id, CASE WHEN t.v IS NOT NULL AND t.v <> '' AND t.s IS NOT NULL AND t.e IS NOT NULL AND t.s <= t.e "
        "THEN (SELECT count(*) FROM r WHERE r.v = t.v AND r.ms BETWEEN t.s AND t.e) END::BIGINT AS readings FROM t"
    ),
    "trip_segments": (
        f"WITH p AS (SELECT vehicle__identification__id AS v, {_epoch_ms('metadata__time__epoch')} AS t FROM readings "
        f"WHERE {_present('vehicle__identification__id')}), "
        "d AS (SELECT v, t, count(*) AS n FROM p WHERE t IS NOT NULL GROUP BY v, t), "
        "q AS (SELECT v, t, n, CASE WHEN t - lag(t) OVER (PARTITION BY v ORDER BY t) <= 600000 THEN 0 ELSE 1 END AS f "
        "FROM d), "
        "s AS (SELECT v, t, n, sum(f) OVER (PARTITION BY v ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM q) "
        "SELECT v AS vehicle__identification__id, seg::INTEGER AS segment, make_timestamp(min(t) * 1000) AS start_time, "
        "make_timestamp(max(t) * 1000) AS end_time, sum(n)::BIGINT AS readings FROM s GROUP BY v, seg"
    ),
    "assign_node_ids": (
        "SELECT *, (1 + row_number() OVER (ORDER BY source_file ASC NULLS FIRST, metadata__time__epoch ASC NULLS FIRST, "
        "vehicle__identification__id ASC NULLS FIRST, location__country__code ASC NULLS FIRST, "
        "location__city__name ASC NULLS FIRST, location__state__name ASC NULLS FIRST, "
        "location__latitude__value ASC NULLS FIRST, location__longitude__value ASC NULLS FIRST, "
        "mobility__heading__angle ASC NULLS FIRST, mobility__speed__value ASC NULLS FIRST, "
        "metadata__provider__name ASC NULLS FIRST, vehicle__hv_battery__voltage ASC NULLS FIRST, "
        "vehicle__hv_battery__charging_duration ASC NULLS FIRST, vehicle__hv_battery__energy ASC NULLS FIRST, "
        "manufacturer__fuel__type ASC NULLS FIRST, vehicle__hv_battery__temperature ASC NULLS FIRST, "
        "manufacturer__hv_battery__capacity ASC NULLS FIRST, location__altitude__value ASC NULLS FIRST))::BIGINT AS node_id "
        "FROM readings"
    ),
    "coordinate_quality": (
        "WITH c AS (SELECT location__latitude__value AS la, location__longitude__value AS lo, "
        f"{_java_double('location__latitude__value')} AS y, {_java_double('location__longitude__value')} AS x "
        "FROM readings) "
        "SELECT CASE "
        "WHEN la IS NULL OR lo IS NULL "
        "OR regexp_replace(la, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '' "
        "OR regexp_replace(lo, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '' THEN 'missing' "
        "WHEN y IS NULL OR x IS NULL THEN 'unparsable' "
        "WHEN isnan(y) OR isnan(x) OR isinf(y) OR isinf(x) OR abs(y) > 90 OR abs(x) > 180 THEN 'out_of_range' "
        "ELSE 'valid' END AS status, count(*)::BIGINT AS rows FROM c GROUP BY 1"
    ),
    "load_boundaries": (
        "WITH b AS (SELECT name, wkt, "
        "CASE WHEN regexp_full_match(wkt, '(?i)\\s*POLYGON" + _WKT_POLY + "') THEN 'POLYGON' "
        "WHEN regexp_full_match(wkt, '(?i)\\s*MULTIPOLYGON\\s*\\(" + _WKT_POLY + "(," + _WKT_POLY + ")*\\)\\s*') "
        "THEN 'MULTIPOLYGON' END AS k, "
        "regexp_extract_all(wkt, '\\(([^()]*)\\)', 1) AS rings, "
        "regexp_extract_all(wkt, '\\(\\s*(\\([^()]*\\)(?:\\s*,\\s*\\([^()]*\\))*)\\s*\\)', 1) AS parts "
        "FROM boundaries), "
        "c AS (SELECT *, k IS NOT NULL AND len(parts) >= 1 AND (k = 'MULTIPOLYGON' OR len(parts) = 1) AND "
        "list_bool_and(list_transform(rings, lambda r: len(string_split(r, ',')) >= 4 AND "
        "list_transform(string_split(trim(string_split(r, ',')[1]), ' '), lambda v: v::DOUBLE) = "
        "list_transform(string_split(trim(string_split(r, ',')[-1]), ' '), lambda v: v::DOUBLE))) AS ok FROM b) "
        "SELECT name, coalesce(ok, false) AS valid, CASE WHEN ok THEN k END AS kind, "
        "CASE WHEN ok THEN len(parts) END::INTEGER AS polygons, CASE WHEN ok THEN len(rings) END::INTEGER AS rings, "
        "CASE WHEN ok THEN list_sum(list_transform(rings, lambda r: len(string_split(r, ',')))) END::INTEGER AS vertices "
        "FROM c"
    ),
}

_PART_RE = r"\(\s*(\([^()]*\)(?:\s*,\s*\([^()]*\))*)\s*\)"
_RING_RE = r"\(([^()]*)\)"
ORACLE_SQL["boundary_edges"] = (
    "WITH v AS (" + ORACLE_SQL["load_boundaries"] + "), "
    "u AS (SELECT b.name, b.wkt FROM boundaries b JOIN v ON v.name = b.name AND v.valid), "
    f"p AS (SELECT name, unnest(regexp_extract_all(wkt, '{_PART_RE}', 1)) AS part, "
    f"generate_subscripts(regexp_extract_all(wkt, '{_PART_RE}', 1), 1) AS polygon FROM u), "
    f"r AS (SELECT name, polygon, unnest(regexp_extract_all(part, '{_RING_RE}', 1)) AS ring_text, "
    f"generate_subscripts(regexp_extract_all(part, '{_RING_RE}', 1), 1) AS ring FROM p), "
    "q AS (SELECT name, polygon, ring, list_transform(string_split(ring_text, ','), "
    r"lambda t: list_transform(regexp_split_to_array(trim(t), '\s+'), lambda c: c::DOUBLE)) AS pts FROM r), "
    "e AS (SELECT name, polygon, ring, unnest(range(1, len(pts))) AS edge, pts FROM q) "
    "SELECT name, polygon::INTEGER AS polygon, ring::INTEGER AS ring, edge::INTEGER AS edge, "
    "pts[edge][1] AS x1, pts[edge][2] AS y1, pts[edge + 1][1] AS x2, pts[edge + 1][2] AS y2 FROM e"
)

ORACLE_SQL["unmatched_targets"] = (
    "WITH v AS (" + ORACLE_SQL["load_boundaries"] + "), "
    "t AS (SELECT s.list_name, s.ord, s.city, coalesce(s.state, '') AS state, l.spec FROM ("
    + _spec_parts() + ") s JOIN target_lists l ON l.list_name = s.list_name AND l.ord = s.ord), "
    "m AS (SELECT t.list_name, t.ord, count(r.location__city__name)::BIGINT AS rows FROM t LEFT JOIN readings r "
    f"ON {_ends_ci(_strip('r.location__city__name'), 't.city')} "
    f"AND {_ends_ci(_strip('r.location__state__name'), 't.state')} GROUP BY 1, 2) "
    "SELECT t.list_name, t.ord, t.spec, m.rows, "
    "EXISTS (SELECT 1 FROM v WHERE v.valid AND v.name = t.city) AS has_boundary "
    "FROM t JOIN m USING (list_name, ord) "
    "WHERE m.rows = 0 OR NOT EXISTS (SELECT 1 FROM v WHERE v.valid AND v.name = t.city)"
)


def _inside_polygon(point: str) -> str:
    """Whether a point is strictly inside one polygon, over the edges ``e`` of that polygon."""
    cross = f"((e.x2 - e.x1) * ({point}.y - e.y1) - (e.y2 - e.y1) * ({point}.x - e.x1))"
    return (
        f"sum(CASE WHEN (e.y1 <= {point}.y AND {point}.y < e.y2 AND {cross} > 0) "
        f"OR (e.y2 <= {point}.y AND {point}.y < e.y1 AND {cross} < 0) THEN 1 ELSE 0 END) % 2 = 1 "
        f"AND NOT bool_or({cross} = 0 AND {point}.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
        f"AND {point}.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"
    )


def _containment(name_expr: str) -> str:
    """Readings numbered by rid, with has_boundary and inside for the entry named by name_expr."""
    return (
        "WITH e AS (" + ORACLE_SQL["boundary_edges"] + "), "
        "names AS (SELECT DISTINCT name FROM e), "
        "r AS (SELECT *, row_number() OVER () AS rid, "
        f"{_java_double('location__latitude__value')} AS y, {_java_double('location__longitude__value')} AS x, "
        f"{name_expr} AS bname FROM readings), "
        f"h AS (SELECT DISTINCT rid FROM (SELECT r.rid, {_inside_polygon('r')} AS ins "
        "FROM r JOIN e ON e.name = r.bname WHERE isfinite(r.x) AND isfinite(r.y) GROUP BY r.rid, e.polygon) WHERE ins) "
        "SELECT r.*, coalesce(r.bname IN (SELECT name FROM names), false) AS has_b, "
        "h.rid IS NOT NULL AS ins FROM r LEFT JOIN h ON h.rid = r.rid"
    )


ORACLE_SQL["match_boundaries"] = (
    f"SELECT {_READ_COLS}, source_file, has_b AS has_boundary, CASE WHEN has_b THEN ins END AS inside "
    f"FROM ({_containment(_strip('location__city__name'))})"
)
_FIRST_VALIDATION = (
    "(SELECT " + _strip("spec") + " FROM target_lists WHERE list_name = 'validate_high' ORDER BY ord LIMIT 1)"
)
ORACLE_SQL["points_in_boundary"] = (
    f"SELECT {_READ_COLS}, source_file FROM ({_containment(_FIRST_VALIDATION)}) WHERE ins"
)


def _inside_any() -> str:
    """(rid, name) for every reading strictly inside every usable entry, plus the reading's city."""
    return (
        "WITH e AS (" + ORACLE_SQL["boundary_edges"] + "), "
        "bb AS (SELECT name, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax, "
        "min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax FROM e GROUP BY name), "
        "r AS (SELECT row_number() OVER () AS rid, location__city__name AS city, "
        f"{_java_double('location__latitude__value')} AS y, {_java_double('location__longitude__value')} AS x "
        "FROM readings), "
        "c AS (SELECT r.rid, bb.name FROM r JOIN bb ON isfinite(r.x) AND isfinite(r.y) "
        "AND r.x > bb.xmin AND r.x < bb.xmax AND r.y > bb.ymin AND r.y < bb.ymax), "
        f"h AS (SELECT DISTINCT rid, name, city FROM (SELECT c.rid, c.name, any_value(r.city) AS city, {_inside_polygon('r')} AS ins "
        "FROM c JOIN r USING (rid) JOIN e ON e.name = c.name GROUP BY c.rid, c.name, e.polygon) WHERE ins) "
        "SELECT bb.name, h.rid, h.city FROM bb LEFT JOIN h ON h.name = bb.name"
    )


ORACLE_SQL["boundary_retention"] = (
    "SELECT name, count(rid)::BIGINT AS inside_rows, (SELECT count(*) FROM readings)::BIGINT AS total_rows, "
    "count(rid) / nullif((SELECT count(*) FROM readings), 0)::DOUBLE AS ratio "
    f"FROM ({_inside_any()}) GROUP BY name"
)
ORACLE_SQL["boundary_city_crosscheck"] = (
    "SELECT name, count(rid)::BIGINT AS inside_rows, "
    f"count(rid) FILTER (WHERE {_strip('city')} IS NULL OR NOT suffix(lower({_strip('city')}), lower(name)))::BIGINT "
    "AS mismatched_rows "
    f"FROM ({_inside_any()}) GROUP BY name"
)


def _validation_report(list_name: str) -> str:
    return (
        "WITH e AS (" + ORACLE_SQL["boundary_edges"] + "), "
        "names AS (SELECT DISTINCT name FROM e), "
        f"t AS (SELECT ord, city FROM ({_spec_parts()}) WHERE list_name = '{list_name}'), "
        "r AS (SELECT row_number() OVER () AS rid, location__city__name AS c, location__state__name AS s, "
        f"{_java_double('location__latitude__value')} AS y, {_java_double('location__longitude__value')} AS x "
        "FROM readings), "
        f"m AS (SELECT t.ord, t.city, r.* FROM t JOIN r ON {_ends_ci(_strip('r.c'), 't.city')} AND r.s IS NOT NULL), "
        f"h AS (SELECT ord, rid, bool_or(kept) AS kept FROM (SELECT m.ord, m.rid, {_inside_polygon('m')} AS kept "
        "FROM m JOIN e ON e.name = m.city WHERE isfinite(m.x) AND isfinite(m.y) GROUP BY m.ord, m.rid, e.polygon) GROUP BY ord, rid), "
        "agg AS (SELECT t.ord, t.city, count(m.rid)::BIGINT AS input_rows, "
        "count(h.rid) FILTER (WHERE h.kept)::BIGINT AS kept_rows "
        "FROM t LEFT JOIN m ON m.ord = t.ord LEFT JOIN h ON h.ord = m.ord AND h.rid = m.rid GROUP BY t.ord, t.city) "
        "SELECT ord::INTEGER AS ord, city, city IN (SELECT name FROM names) AS has_boundary, input_rows, kept_rows, "
        "CASE WHEN input_rows > 0 THEN floor((kept_rows * 20000 + input_rows) / (2 * input_rows)) / 100.0 END "
        "AS kept_percent FROM agg"
    )


ORACLE_SQL["validate_cities"] = _validation_report("validate_high")


def _rejects(list_name: str) -> str:
    return (
        "WITH e AS (" + ORACLE_SQL["boundary_edges"] + "), "
        "names AS (SELECT DISTINCT name FROM e), "
        f"t AS (SELECT ord, city FROM ({_spec_parts()}) WHERE list_name = '{list_name}'), "
        "r AS (SELECT *, row_number() OVER () AS rid, "
        f"{_java_double('location__latitude__value')} AS y, {_java_double('location__longitude__value')} AS x "
        "FROM readings), "
        "m AS (SELECT t.ord AS list_ord, t.city, r.* FROM t JOIN r ON "
        f"{_ends_ci(_strip('r.location__city__name'), 't.city')} AND r.location__state__name IS NOT NULL), "
        f"h AS (SELECT list_ord, rid, bool_or(kept) AS kept FROM (SELECT m.list_ord, m.rid, {_inside_polygon('m')} AS kept "
        "FROM m JOIN e ON e.name = m.city WHERE isfinite(m.x) AND isfinite(m.y) GROUP BY m.list_ord, m.rid, e.polygon) GROUP BY list_ord, rid), "
        "z AS (SELECT m.*, CASE WHEN m.city NOT IN (SELECT name FROM names) THEN 'no_boundary' "
        "WHEN m.x IS NULL OR m.y IS NULL THEN 'bad_coordinates' "
        "WHEN NOT coalesce(h.kept, false) THEN 'outside' END AS reason "
        "FROM m LEFT JOIN h ON h.list_ord = m.list_ord AND h.rid = m.rid) "
        f"SELECT {_READ_COLS}, source_file, list_ord::INTEGER AS list_ord, city, reason FROM z WHERE reason IS NOT NULL"
    )


ORACLE_SQL["boundary_rejects"] = _rejects("validate_high")


def _extract_validate_report(list_name: str, start: int) -> str:
    return (
        "WITH e AS (" + ORACLE_SQL["boundary_edges"] + "), "
        "names AS (SELECT DISTINCT name FROM e), "
        f"t AS (SELECT ord, city, state FROM ({_spec_parts()}) WHERE list_name = '{list_name}'), "
        "r AS (SELECT row_number() OVER () AS rid, location__city__name AS c, location__state__name AS s, "
        f"{_java_double('location__latitude__value')} AS y, {_java_double('location__longitude__value')} AS x "
        "FROM readings), "
        f"m AS (SELECT t.ord, t.city, r.* FROM t JOIN r ON {_ends_ci(_strip('r.c'), 't.city')} "
        f"AND {_ends_ci(_strip('r.s'), 't.state')}), "
        f"h AS (SELECT ord, rid, bool_or(kept) AS kept FROM (SELECT m.ord, m.rid, {_inside_polygon('m')} AS kept "
        "FROM m JOIN e ON e.name = m.city WHERE isfinite(m.x) AND isfinite(m.y) GROUP BY m.ord, m.rid, e.polygon) GROUP BY ord, rid), "
        "agg AS (SELECT t.ord, t.city, t.state, count(m.rid)::BIGINT AS extracted, "
        "count(h.rid) FILTER (WHERE h.kept)::BIGINT AS kept "
        "FROM t LEFT JOIN m ON m.ord = t.ord LEFT JOIN h ON h.ord = m.ord AND h.rid = m.rid "
        "GROUP BY t.ord, t.city, t.state) "
        "SELECT ord::INTEGER AS ord, city, state, extracted, "
        f"({start} + coalesce(sum(extracted + 10) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT "
        "AS first_id, city IN (SELECT name FROM names) AS has_boundary, kept, "
        "CASE WHEN extracted > 0 THEN floor((kept * 20000 + extracted) / (2 * extracted)) / 100.0 END AS kept_percent "
        "FROM agg"
    )


ORACLE_SQL["extract_and_validate_cities"] = _extract_validate_report("extract_first", 35_000_000_000)



def _clean_sql() -> str:
    texts = {"vehicle__identification__id", "location__country__code", "location__city__name", "location__state__name",
             "metadata__provider__name", "manufacturer__fuel__type"}
    others = [c for c in READING_COLUMNS if c != "source_file"]
    time = _epoch_ms(_strip("metadata__time__epoch"))
    shown = ["vehicle__identification__id", "reading_time", "location__country__code", "location__city__name", "location__state__name",
             *NUMERIC_COLUMNS[:4], "metadata__provider__name", *NUMERIC_COLUMNS[4:7], "manufacturer__fuel__type", *NUMERIC_COLUMNS[7:]]
    value = {c: f"nullif({_strip(c)}, '')" if c in texts else _finite(_strip(c)) for c in shown}
    value["reading_time"] = f"make_timestamp({time} * 1000)"
    lat, lon = value["location__latitude__value"], value["location__longitude__value"]
    return (
        f"WITH d AS (SELECT {', '.join(others)}, min(source_file) AS source_file FROM readings GROUP BY ALL) "
        f"SELECT {', '.join(f'{value[c]} AS {c}' for c in shown)}, source_file FROM d "
        f"WHERE {value['vehicle__identification__id']} IS NOT NULL AND {time} IS NOT NULL "
        f"AND abs({lat}) <= 90 AND abs({lon}) <= 180"
    )


ORACLE_SQL["clean_readings"] = _clean_sql()

ORACLE_SQL["charging_sessions"] = f"""
WITH r AS (
  SELECT vehicle__identification__id AS v, {_epoch_ms(_strip('metadata__time__epoch'))} AS t,
    {_finite(_strip('vehicle__hv_battery__charging_duration'))} AS d, {_finite(_strip('vehicle__hv_battery__energy'))} AS e
  FROM readings
), m AS (
  SELECT v, t, max(d) FILTER (WHERE d > 0) AS d, min(e) AS low, max(e) AS high
  FROM r WHERE v <> '' AND t IS NOT NULL GROUP BY v, t
), o AS (
  SELECT *, count(*) FILTER (WHERE d IS NULL) OVER (PARTITION BY v ORDER BY t) AS run FROM m
), s AS (
  SELECT v, run, min(t) AS a, max(t) AS b, count(*) AS n, max(d) AS d, min(low) AS low, max(high) AS high
  FROM o WHERE d IS NOT NULL GROUP BY v, run
)
SELECT v AS vehicle__identification__id, row_number() OVER (PARTITION BY v ORDER BY a)::INTEGER AS session,
  make_timestamp(a * 1000) AS start_time, make_timestamp(b * 1000) AS end_time, n::BIGINT AS moments,
  d AS charging_duration, low AS energy_min, high AS energy_max
FROM s
"""

# Distances follow the haversine formula over neighbouring points of a line.
_LINE_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_LINE_POINT = rf"\s*{_LINE_NUMBER}\s+{_LINE_NUMBER}\s*"
TRIP_ENERGY_USE = f"""
WITH t AS (
  SELECT DISTINCT ON (trip_id) trip_id, vehicle__identification__id AS v,
    {_epoch_ms(_strip('start_epoch'))} AS a, {_epoch_ms(_strip('end_epoch'))} AS b,
    CASE WHEN regexp_full_match(linestring, '(?i)\\s*LINESTRING\\s*\\({_LINE_POINT}(,{_LINE_POINT})+\\)\\s*')
      THEN list_transform(string_split(regexp_extract(linestring, '\\((.*)\\)', 1), ','),
        lambda p: list_transform(string_split_regex(trim(p), '\\s+'), lambda n: radians(n::DOUBLE))) END AS p
  FROM trip_records
), m AS (
  SELECT vehicle__identification__id AS v, {_epoch_ms(_strip('metadata__time__epoch'))} AS t,
    max({_finite(_strip('vehicle__hv_battery__energy'))}) AS e
  FROM readings WHERE vehicle__identification__id <> '' GROUP BY 1, 2
  HAVING t IS NOT NULL AND e IS NOT NULL
), j AS (
  SELECT trip_id, count(m.t) AS moments, arg_min(e, m.t) AS energy_start, arg_max(e, m.t) AS energy_end
  FROM t LEFT JOIN m ON t.v = m.v AND m.t BETWEEN t.a AND t.b GROUP BY 1
), k AS (
  SELECT trip_id, list_sum(list_transform(range(1, len(p)), lambda i: 2 * 6371 * asin(sqrt(
    sin((p[i + 1][2] - p[i][2]) / 2) ** 2 + cos(p[i][2]) * cos(p[i + 1][2]) * sin((p[i + 1][1] - p[i][1]) / 2) ** 2)))) AS distance_km
  FROM t
)
SELECT trip_id, moments, energy_start, energy_end,
  CASE WHEN moments > 1 THEN energy_start - energy_end END AS energy_used, distance_km,
  CASE WHEN distance_km > 0 AND moments > 1 THEN (energy_start - energy_end) / distance_km END AS energy_per_km
FROM j JOIN k USING (trip_id)
"""
ORACLE_SQL["trip_energy_use"] = TRIP_ENERGY_USE

READINGS_BY_DAY = f"""
WITH r AS (
  SELECT * EXCLUDE (source_file), min(source_file) AS f FROM readings GROUP BY ALL
), d AS (
  SELECT *, make_timestamp({_epoch_ms(_strip('metadata__time__epoch'))} * 1000)::DATE AS day FROM r
)
SELECT day, count(*)::BIGINT AS readings, count(DISTINCT nullif(vehicle__identification__id, ''))::BIGINT AS vehicles,
  min(f) AS first_file, max(f) AS last_file
FROM d GROUP BY day
"""
ORACLE_SQL["publish_readings_by_day"] = READINGS_BY_DAY
