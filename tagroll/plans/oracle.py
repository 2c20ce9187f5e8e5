"""DuckDB SQL stating what the replay jobs return, used by the tests.

Each constant is plain SQL over views named after the tables (telemetry,
heartbeats, resolutions, ...). It states the result by brute force: window
functions over whole partitions and a range join for the heartbeat lookup,
which is fine for test-sized data and is exactly what the Spark jobs avoid.
"""

from __future__ import annotations


def replay_sql(d: int = 60000, g: int = 0, time_col: str = "arrival_ms", include_open: bool = False,
               hb_match=("tag_set", "name", "clazz", "id"), select: str | None = None) -> str:
    """Brute-force statement of the replay at one resolution."""
    t_filter = "" if time_col == "arrival_ms" else f" AND {time_col} IS NOT NULL"
    closed = "TRUE" if include_open else f"ws + {d} + {g} <= pmax"
    on = " AND ".join(f"w.{c} IS NOT DISTINCT FROM h.{c}" for c in hb_match)
    out = select or """tag_set, name, clazz AS myclass, ref_site_id, asset_id, site_date,
       CASE WHEN fresh THEN value END AS value, latest_value, ts, id,
       ws AS window_start_ms, ws + {d} AS window_end_ms""".format(d=d)
    return f"""
WITH t AS (
  SELECT * FROM telemetry
  WHERE name IS DISTINCT FROM 'Edge_Heartbeat'{t_filter}
  QUALIFY row_number() OVER (PARTITION BY part, seq) = 1
), tw AS (
  SELECT *, {time_col} - (({time_col} % {d}) + {d}) % {d} AS ws,
         max({time_col}) OVER (PARTITION BY part ORDER BY seq
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st,
         max({time_col}) OVER (PARTITION BY part) AS pmax
  FROM t
), kept AS (
  SELECT *, count(*) OVER (PARTITION BY tag_set, name, clazz, id, ws) AS readings,
         max(ts) OVER (PARTITION BY tag_set, name, clazz, id, ws) AS max_ts
  FROM tw WHERE NOT coalesce(ws + {d} + {g} <= st, FALSE) AND {closed}
), w AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY tag_set, name, clazz, id, ws ORDER BY seq DESC) = 1
), hb AS (
  SELECT * FROM heartbeats QUALIFY row_number() OVER (PARTITION BY part, seq) = 1
), j AS (
  SELECT w.*, h.arrival_ms AS hb_arrival_ms, h.ts AS hb_ts, h.deleted AS hb_deleted,
         h.seq IS NOT NULL AS hb_present, w.ws + {d} + {g} AS now_ms
  FROM w LEFT JOIN hb h ON {on} AND h.arrival_ms <= w.ws + {d} + {g}
  QUALIFY row_number() OVER (PARTITION BY w.part, w.seq
                             ORDER BY h.arrival_ms DESC NULLS LAST, h.seq DESC NULLS LAST) = 1
), s AS (
  SELECT *,
    coalesce(hb_present AND NOT hb_deleted AND now_ms - hb_ts BETWEEN 0 AND 300000, FALSE) AS fresh,
    CASE WHEN NOT hb_present THEN 'none' WHEN hb_deleted THEN 'deleted'
         WHEN hb_ts IS NULL THEN 'unknown' WHEN now_ms - hb_ts < 0 THEN 'future'
         WHEN now_ms - hb_ts > 300000 THEN 'stale' ELSE 'fresh' END AS state,
    CASE WHEN hb_present AND NOT hb_deleted THEN now_ms - hb_ts END AS age_ms
  FROM j
)
SELECT {out} FROM s
"""


DOWNSAMPLE_REPLAY_SQL = replay_sql()


# Telemetry and heartbeats with repeated stored copies counted once.
_T = "(SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY part, seq) = 1)"
_H = "(SELECT * FROM heartbeats QUALIFY row_number() OVER (PARTITION BY part, seq) = 1)"
_READINGS = f"(SELECT * FROM {_T} WHERE name IS DISTINCT FROM 'Edge_Heartbeat')"
_KEYS_EQ = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ("tag_set", "name", "clazz", "id"))


def multi_replay_sql(select: str = "*") -> str:
    """The replay at every row of the resolutions table (three fixed rows)."""
    parts = []
    for name, d in (("one_minute_telem", 60000), ("fifteen_minute_telem", 900000), ("one_hour_telem", 3600000)):
        inner = replay_sql(d, 0, select="""'{n}' AS resolution, *, clazz AS myclass,
            CASE WHEN fresh THEN value END AS out_value, ws AS window_start_ms,
            ws + {d} AS window_end_ms""".format(n=name, d=d))
        parts.append(f"SELECT {select} FROM ({inner}) "
                     f"WHERE resolution IN (SELECT name FROM resolutions)")
    return "\nUNION ALL\n".join(parts)


_MULTI_COLS = """resolution, tag_set, name, myclass, ref_site_id, asset_id, site_date, out_value AS value,
  latest_value, ts, id, window_start_ms, window_end_ms"""

MULTI_RESOLUTION_REPLAY_SQL = multi_replay_sql(_MULTI_COLS)

ROUTE_BY_RESOLUTION_SQL = multi_replay_sql("'aggregation.' || resolution || '.json' AS topic, " + _MULTI_COLS)

UPSERT_ROLLUP_TABLE_SQL = MULTI_RESOLUTION_REPLAY_SQL

WRITE_RESULTS_IDEMPOTENT_SQL = DOWNSAMPLE_REPLAY_SQL

BACKFILL_WITH_OPEN_WINDOWS_SQL = replay_sql(include_open=True)

DOWNSAMPLE_EVENT_TIME_REPLAY_SQL = replay_sql(time_col="ts")

DOWNSAMPLE_DEVICE_HEARTBEAT_SQL = replay_sql(hb_match=("tag_set", "id"))

_WINDOW_STATE = replay_sql(select="tag_set, name, clazz AS myclass, id, ws AS window_start_ms, state, age_ms, "
                                  "fresh, value, ts, max_ts, readings, ref_site_id")

WINDOW_HEARTBEAT_STATE_SQL = f"SELECT tag_set, name, myclass, id, window_start_ms, state, age_ms FROM ({_WINDOW_STATE})"

HEARTBEAT_STATE_COUNTS_SQL = f"""
WITH s AS ({multi_replay_sql("resolution, readings, state")})
SELECT r.name AS resolution, count(s.resolution) AS output_rows,
       count(*) FILTER (WHERE s.readings > 1) AS from_several,
       count(*) FILTER (WHERE s.state = 'fresh') AS fresh, count(*) FILTER (WHERE s.state = 'stale') AS stale,
       count(*) FILTER (WHERE s.state = 'future') AS future,
       count(*) FILTER (WHERE s.state = 'deleted') AS deleted,
       count(*) FILTER (WHERE s.state = 'unknown') AS unknown, count(*) FILTER (WHERE s.state = 'none') AS none
FROM resolutions r LEFT JOIN s ON s.resolution = r.name
GROUP BY r.name
"""

ENCODE_RECORDS_SQL = replay_sql(select="""
  json_object('tagSet', tag_set, 'name', name, 'clazz', clazz, 'id', id) AS key,
  json_object('tagSet', tag_set, 'name', name, 'myclass', clazz, 'refSiteId', ref_site_id,
              'assetId', asset_id, 'siteDate', site_date,
              'value', CASE WHEN fresh AND NOT isnan(value) THEN value END,
              'latestValue', CASE WHEN NOT isnan(latest_value) THEN latest_value END, 'ts', ts, 'id', id) AS value,
  ws AS window_start_ms""")

SITE_WINDOW_ROLLUP_SQL = f"""
SELECT ref_site_id, window_start_ms, count(*) AS tags, count(value) FILTER (WHERE fresh) AS valued
FROM ({_WINDOW_STATE}) GROUP BY ALL
"""

LAST_FRESH_VALUE_SQL = f"""
SELECT tag_set, name, myclass, id, window_start_ms, value, latest_value, ts FROM (
  {replay_sql(select="tag_set, name, clazz AS myclass, id, ws AS window_start_ms, value, latest_value, ts, fresh")}
) WHERE fresh AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag_set, name, myclass, id ORDER BY window_start_ms DESC) = 1
"""

TAG_FRESHNESS_HOURLY_SQL = f"""
SELECT tag_set, name, myclass, id, window_start_ms - window_start_ms % 3600000 AS hour_start_ms,
       count(*) AS windows, count(*) FILTER (WHERE state = 'fresh') AS fresh_windows,
       count(*) FILTER (WHERE state = 'fresh') / count(*) AS fresh_ratio
FROM ({_WINDOW_STATE}) GROUP BY ALL
"""

NEVER_FRESH_TAGS_SQL = f"""
WITH c AS (SELECT tag_set, name, myclass, id, state, count(*) AS n FROM ({_WINDOW_STATE}) GROUP BY ALL)
SELECT tag_set, name, myclass, id, sum(n)::BIGINT AS windows, arg_min(state, (-n, state)) AS most_common_state
FROM c GROUP BY ALL HAVING count(*) FILTER (WHERE state = 'fresh') = 0
"""

FRESHNESS_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT *, lag(window_start_ms) OVER w AS prev_window_start_ms, lag(state = 'fresh') OVER w AS prev_fresh
  FROM ({_WINDOW_STATE}) WINDOW w AS (PARTITION BY tag_set, name, myclass, id ORDER BY window_start_ms)
)
SELECT tag_set, name, myclass, id, window_start_ms, prev_window_start_ms, state = 'fresh' AS to_fresh, state
FROM s WHERE prev_fresh IS NOT NULL AND prev_fresh <> (state = 'fresh')
"""

OUT_OF_ORDER_WINNERS_SQL = f"""
SELECT tag_set, name, myclass, id, window_start_ms, ts AS winner_ts, max_ts, readings
FROM ({_WINDOW_STATE}) WHERE ts IS NOT NULL AND ts < max_ts
"""

DROP_HEARTBEATS_SQL = f"SELECT * FROM {_READINGS}"

DEDUPE_REDELIVERED_SQL = f"SELECT * FROM {_T}"

PASSTHROUGH_SQL = f"""SELECT part, seq, tag_set, name, clazz AS myclass, ref_site_id, asset_id, site_date,
  value, latest_value, ts, id FROM {_READINGS}"""

TUMBLING_WINDOW_SQL = f"""
SELECT t.part, t.seq, r.name AS resolution,
       t.arrival_ms - ((t.arrival_ms % r.duration_ms) + r.duration_ms) % r.duration_ms AS window_start_ms,
       t.arrival_ms - ((t.arrival_ms % r.duration_ms) + r.duration_ms) % r.duration_ms + r.duration_ms
         AS window_end_ms
FROM {_READINGS} t CROSS JOIN resolutions r
"""

LATEST_PER_WINDOW_SQL = f"""
WITH w AS (SELECT *, arrival_ms - ((arrival_ms % 60000) + 60000) % 60000 AS ws FROM {_READINGS})
SELECT tag_set, name, clazz, id, ws AS window_start_ms, ws + 60000 AS window_end_ms, part, seq,
       ref_site_id, asset_id, site_date, value, latest_value, ts,
       count(*) OVER (PARTITION BY tag_set, name, clazz, id, ws) AS readings
FROM w QUALIFY row_number() OVER (PARTITION BY tag_set, name, clazz, id, ws ORDER BY seq DESC) = 1
"""

DROP_LATE_SQL = f"""
WITH w AS (
  SELECT part, seq, arrival_ms, arrival_ms - ((arrival_ms % 60000) + 60000) % 60000 + 60000 AS window_end_ms,
         max(arrival_ms) OVER (PARTITION BY part ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS stream_time_ms
  FROM {_READINGS})
SELECT *, coalesce(window_end_ms <= stream_time_ms, FALSE) AS late FROM w
"""

EMIT_ON_CLOSE_SQL = replay_sql(select="tag_set, name, clazz, id, ws AS window_start_ms, "
                                      "ws + 60000 AS window_end_ms, part, seq")

_LAST_HB = f"""(SELECT * FROM {_H} WHERE arrival_ms <= {{at}}
  QUALIFY row_number() OVER (PARTITION BY tag_set, name, clazz, id ORDER BY arrival_ms DESC, seq DESC) = 1)"""

LATEST_HEARTBEAT_SQL = f"""SELECT tag_set, name, clazz, id, ts, arrival_ms, seq
FROM {_LAST_HB.format(at=9223372036854775807)} WHERE NOT deleted"""

HEARTBEAT_COMPACTION_SQL = f"""SELECT part, seq, arrival_ms, tag_set, name, clazz, id, ts, deleted
FROM {_LAST_HB.format(at=9223372036854775807)}"""

HEARTBEAT_TABLE_AS_OF_SQL = f"""SELECT tag_set, name, clazz, id, ts, arrival_ms, seq, 1772424000000 AS at_ms
FROM {_LAST_HB.format(at=1772424000000)} WHERE NOT deleted"""

HEARTBEAT_IS_FRESH_SQL = f"""SELECT tag_set, name, clazz, id, deleted,
  CASE WHEN NOT deleted THEN 1772424000000 - ts END AS age_ms,
  coalesce(NOT deleted AND 1772424000000 - ts BETWEEN 0 AND 300000, FALSE) AS fresh
FROM {_LAST_HB.format(at=1772424000000)}"""

JOIN_HEARTBEAT_SQL = f"""
WITH e AS ({replay_sql(select="tag_set, name, clazz, id, ws AS window_start_ms")}),
cur AS ({LATEST_HEARTBEAT_SQL})
SELECT a.tag_set, a.name, a.clazz, a.id, a.window_start_ms, b.ts AS heartbeat_ts, b.id IS NOT NULL
       OR b.tag_set IS NOT NULL OR b.name IS NOT NULL AS matched
FROM e a LEFT JOIN cur b ON {_KEYS_EQ}
"""

JOIN_HEARTBEAT_ASOF_SQL = replay_sql(select="tag_set, name, clazz, id, ws AS window_start_ms, "
                                            "hb_arrival_ms, hb_ts, hb_deleted")

FUTURE_HEARTBEATS_SQL = f"""SELECT part, seq, tag_set, name, clazz, id, arrival_ms, ts, ts - arrival_ms AS ahead_ms
FROM {_H} WHERE NOT deleted AND ts IS NOT NULL AND ts > arrival_ms"""

HEARTBEAT_OUTAGES_SQL = f"""
WITH s AS (SELECT *, lag(arrival_ms) OVER (PARTITION BY tag_set, name, clazz, id ORDER BY arrival_ms, seq) AS p
           FROM {_H} WHERE NOT deleted)
SELECT tag_set, name, clazz, id, p AS gap_start_ms, arrival_ms AS gap_end_ms, arrival_ms - p AS gap_ms
FROM s WHERE arrival_ms - p > 300000
"""

ORPHAN_HEARTBEATS_SQL = f"""
SELECT a.tag_set, a.name, a.clazz, a.id, count(*) AS heartbeat_rows, max(a.arrival_ms) AS last_arrival_ms
FROM {_H} a WHERE NOT EXISTS (SELECT 1 FROM telemetry b WHERE {_KEYS_EQ})
GROUP BY ALL
"""

TAGS_WITHOUT_HEARTBEAT_SQL = f"""
SELECT a.tag_set, a.name, a.clazz, a.id, count(*) AS records, min(a.arrival_ms) AS first_arrival_ms,
       max(a.arrival_ms) AS last_arrival_ms
FROM {_READINGS} a WHERE NOT EXISTS (SELECT 1 FROM heartbeats b WHERE {_KEYS_EQ})
GROUP BY ALL
"""

HEARTBEAT_NAME_NEAR_MISSES_SQL = f"""
SELECT name, count(*) AS records, count(DISTINCT (tag_set, name, clazz, id)) AS tags FROM {_T}
WHERE name <> 'Edge_Heartbeat'
  AND regexp_replace(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), ' +', '_', 'g') = 'edge_heartbeat'
GROUP BY name
"""

TAG_CATALOG_SQL = f"""
SELECT tag_set, name, clazz, id, max(part) AS part, count(*) AS records, min(arrival_ms) AS first_arrival_ms,
       max(arrival_ms) AS last_arrival_ms, arg_max(struct_pack(r := ref_site_id, a := asset_id), seq).r AS ref_site_id,
       arg_max(struct_pack(r := ref_site_id, a := asset_id), seq).a AS asset_id
FROM {_READINGS} GROUP BY ALL
"""

TAG_ATTRIBUTE_CHANGES_SQL = f"""
WITH s AS (
  SELECT *, lag(ref_site_id) OVER w AS prev_ref_site_id, lag(asset_id) OVER w AS prev_asset_id,
         row_number() OVER w AS rn
  FROM {_T} WINDOW w AS (PARTITION BY tag_set, name, clazz, id ORDER BY seq))
SELECT part, seq, tag_set, name, clazz, id, prev_ref_site_id, ref_site_id, prev_asset_id, asset_id
FROM s WHERE rn > 1 AND (prev_ref_site_id IS DISTINCT FROM ref_site_id OR prev_asset_id IS DISTINCT FROM asset_id)
"""

MISSING_WINDOWS_SQL = f"""
WITH w AS (SELECT DISTINCT tag_set, name, clazz, id, arrival_ms - ((arrival_ms % 60000) + 60000) % 60000 AS ws
           FROM {_READINGS}),
s AS (SELECT *, lag(ws) OVER (PARTITION BY tag_set, name, clazz, id ORDER BY ws) AS p FROM w)
SELECT tag_set, name, clazz, id, p + 60000 AS gap_start_ms, ws AS gap_end_ms, (ws - p) // 60000 - 1 AS missing
FROM s WHERE ws - p > 60000
"""

INGEST_LAG_STATS_SQL = f"""
SELECT part, count(*) AS records, min(arrival_ms - ts) AS min_lag_ms, max(arrival_ms - ts) AS max_lag_ms,
       avg(arrival_ms - ts) AS avg_lag_ms, count(*) FILTER (WHERE arrival_ms - ts > 300000) AS over_5_min,
       count(*) FILTER (WHERE arrival_ms - ts < 0) AS ahead
FROM {_READINGS} WHERE ts IS NOT NULL GROUP BY part
"""

TOP_TAGS_BY_RECORDS_SQL = f"""
WITH c AS (SELECT part, tag_set, name, clazz, id, count(*) AS records FROM {_T} GROUP BY ALL)
SELECT part, CAST(row_number() OVER (PARTITION BY part ORDER BY records DESC, tag_set ASC NULLS FIRST,
       name ASC NULLS FIRST, clazz ASC NULLS FIRST, id ASC NULLS FIRST) AS INTEGER) AS rank,
       tag_set, name, clazz, id, records
FROM c QUALIFY rank <= 10
"""

PRODUCER_RETRY_DUPLICATES_SQL = f"""
WITH t AS (SELECT *, CASE WHEN value = 0 THEN 0.0 ELSE value END AS v,
                  CASE WHEN latest_value = 0 THEN 0.0 ELSE latest_value END AS lv FROM {_T}),
g AS (SELECT *, first_value(seq) OVER w AS orig_seq, first_value(arrival_ms) OVER w AS orig_arrival,
             first_value(part) OVER w AS orig_part
      FROM t WINDOW w AS (PARTITION BY tag_set, name, clazz, id, ref_site_id, asset_id, site_date, v, lv, ts
                          ORDER BY part, seq))
SELECT part, seq, orig_seq, arrival_ms - orig_arrival AS delay_ms FROM g
WHERE NOT (part = orig_part AND seq = orig_seq)
"""

def _late_counts(name: str, d: int) -> str:
    return f"""
SELECT part, '{name}' AS resolution, count(*) AS records,
       count(*) FILTER (WHERE coalesce(ws + {d} <= st, FALSE)) AS late
FROM (SELECT *, arrival_ms - ((arrival_ms % {d}) + {d}) % {d} AS ws,
             max(arrival_ms) OVER (PARTITION BY part ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS st FROM {_READINGS})
WHERE '{name}' IN (SELECT name FROM resolutions)
GROUP BY part"""


LATE_RECORD_COUNTS_SQL = "\nUNION ALL\n".join(
    _late_counts(n, d) for n, d in (("one_minute_telem", 60000), ("fifteen_minute_telem", 900000),
                                     ("one_hour_telem", 3600000)))

PARTITION_PROGRESS_SQL = f"""
WITH w AS (
  SELECT *, arrival_ms - ((arrival_ms % 60000) + 60000) % 60000 AS ws,
         max(arrival_ms) OVER (PARTITION BY part ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS st, max(arrival_ms) OVER (PARTITION BY part) AS pmax
  FROM {_READINGS}),
pw AS (SELECT DISTINCT part, tag_set, name, clazz, id, ws, pmax FROM w WHERE NOT coalesce(ws + 60000 <= st, FALSE)),
pp AS (SELECT part, max(arrival_ms) AS stream_time_ms, count(*) AS records FROM w GROUP BY part)
SELECT pp.part, stream_time_ms, records,
       (SELECT count(*) FROM pw WHERE pw.part = pp.part AND ws + 60000 > pmax) AS open_windows,
       (SELECT count(*) FROM pw WHERE pw.part = pp.part AND ws + 60000 <= pmax) AS closed_windows
FROM pp
"""

OPEN_WINDOW_SNAPSHOT_SQL = f"""
WITH tw AS (
  SELECT *, arrival_ms - ((arrival_ms % 60000) + 60000) % 60000 AS ws,
         max(arrival_ms) OVER (PARTITION BY part ORDER BY seq
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st,
         max(arrival_ms) OVER (PARTITION BY part) AS pmax
  FROM {_READINGS})
SELECT part, tag_set, name, clazz AS myclass, id, ws AS window_start_ms, ws + 60000 AS window_end_ms, seq,
       arrival_ms, value, latest_value, ts, pmax AS stream_time_ms
FROM tw WHERE NOT coalesce(ws + 60000 <= st, FALSE) AND ws + 60000 > pmax
QUALIFY row_number() OVER (PARTITION BY tag_set, name, clazz, id, ws ORDER BY seq DESC) = 1
"""

WINDOW_CLOSE_DELAYS_SQL = f"""
WITH recs AS (SELECT DISTINCT part, seq, arrival_ms AS t FROM {_READINGS}),
res AS (SELECT name AS resolution, duration_ms AS d, coalesce(grace_ms, 0) AS g FROM resolutions),
win AS (SELECT DISTINCT res.resolution, res.d, res.g, recs.part, t - ((t % d) + d) % d AS ws
        FROM recs CROSS JOIN res),
closing AS (
  SELECT win.resolution, win.part, win.ws, arg_min(recs.t, recs.seq) - (win.ws + win.d + win.g) AS delay
  FROM win JOIN recs ON recs.part = win.part AND recs.t >= win.ws + win.d + win.g
  GROUP BY win.resolution, win.part, win.ws, win.d, win.g)
SELECT resolution, part, count(*) AS windows_closed, min(delay) AS min_delay_ms, avg(delay) AS avg_delay_ms,
       max(delay) AS max_delay_ms
FROM closing GROUP BY resolution, part
"""

WINDOW_CONFIGURATIONS_SQL = """
SELECT name, duration_ms, 0::BIGINT AS grace_ms, 'telemetry-window-aggregation-store-' || name AS store_name,
       'aggregation.' || name || '.json' AS topic FROM resolutions
"""

# ------------------------------------------------------------- wire records

_WIRE = """(SELECT *, try(decode(key)) AS ks, try(decode(value)) AS vs FROM {table}
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)"""


def _json_type(doc: str, path: str | None = None) -> str:
    if path is None:
        return f"CASE WHEN coalesce(json_valid({doc}), FALSE) THEN json_type({doc}) END"
    return f"CASE WHEN coalesce(json_valid({doc}), FALSE) THEN json_type({doc}, '{path}') END"


def _classified(table: str, heartbeat: bool, variant: bool = False) -> str:
    reading_ok = ("IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')" if not variant
                  else "NOT IN ('OBJECT', 'ARRAY')")
    tomb = "value IS NULL" if heartbeat else "FALSE"
    return f"""(SELECT *,
  CASE WHEN coalesce({_json_type('ks')} <> 'OBJECT', TRUE) THEN 'key'
       WHEN json_extract_string(ks, '$.name') IS NULL THEN 'name'
       WHEN {tomb} THEN NULL
       WHEN value IS NULL THEN 'value'
       WHEN coalesce({_json_type('vs')} <> 'OBJECT', TRUE) THEN 'object'
       WHEN NOT coalesce({_json_type('vs', '$.value')} {reading_ok}, TRUE) THEN 'reading'
       WHEN NOT coalesce({_json_type('vs', '$.latesValue')} {reading_ok}, TRUE) THEN 'reading2'
       WHEN NOT coalesce({_json_type('vs', '$.ts')} IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE) THEN 'ts'
  END AS reason
FROM {_WIRE.format(table=table)})"""


_ARRIVAL = "(epoch_us(\"timestamp\") // 1000)"

READ_TELEMETRY_SQL = f"""SELECT topic, "partition" AS part, "offset" AS seq, {_ARRIVAL} AS arrival_ms, key, value
FROM {_WIRE.format(table='telemetry_wire')}"""

READ_HEARTBEATS_SQL = f"""SELECT "partition" AS part, "offset" AS seq, {_ARRIVAL} AS arrival_ms, key, value,
  value IS NULL AS deleted FROM {_WIRE.format(table='heartbeat_wire')}"""

_KEY_COLS = """json_extract_string(ks, '$.tagSet') AS tag_set, json_extract_string(ks, '$.name') AS name,
  json_extract_string(ks, '$.clazz') AS clazz, json_extract_string(ks, '$.id') AS id"""

DECODE_TELEMETRY_SQL = f"""SELECT "partition" AS part, "offset" AS seq, {_ARRIVAL} AS arrival_ms, {_KEY_COLS},
  json_extract_string(vs, '$.refSiteId') AS ref_site_id, json_extract_string(vs, '$.assetId') AS asset_id,
  json_extract_string(vs, '$.siteDate') AS site_date, CAST(json_extract(vs, '$.value') AS DOUBLE) AS value,
  CAST(json_extract(vs, '$.latesValue') AS DOUBLE) AS latest_value, CAST(json_extract(vs, '$.ts') AS BIGINT) AS ts
FROM {_classified('telemetry_wire', False)} WHERE reason IS NULL"""

DECODE_HEARTBEATS_SQL = f"""SELECT "partition" AS part, "offset" AS seq, {_ARRIVAL} AS arrival_ms, {_KEY_COLS},
  CASE WHEN value IS NOT NULL THEN CAST(json_extract(vs, '$.ts') AS BIGINT) END AS ts, value IS NULL AS deleted
FROM {_classified('heartbeat_wire', True)} WHERE reason IS NULL"""

REJECT_MALFORMED_SQL = f"""
SELECT topic, "partition" AS part, "offset" AS seq, {_ARRIVAL} AS arrival_ms, key, value
FROM {_classified('telemetry_wire', False)} WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition" AS part, "offset" AS seq, {_ARRIVAL} AS arrival_ms, key, value
FROM {_classified('heartbeat_wire', True)} WHERE reason IS NOT NULL
"""

REJECT_COUNTS_SQL = f"""
WITH a AS (
  SELECT topic, "partition" AS part, {_ARRIVAL} AS arrival_ms, reason, FALSE AS tomb
  FROM {_classified('telemetry_wire', False)}
  UNION ALL
  SELECT topic, "partition" AS part, {_ARRIVAL} AS arrival_ms, reason, value IS NULL AND reason IS NULL AS tomb
  FROM {_classified('heartbeat_wire', True)})
SELECT topic, part, arrival_ms - ((arrival_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms,
       count(*) AS records, count(reason) AS rejected, count(*) FILTER (WHERE tomb) AS tombstones
FROM a GROUP BY ALL
"""

READING_TYPE_PROFILE_SQL = f"""
SELECT CASE WHEN value IS NULL OR coalesce({_json_type('vs')} <> 'OBJECT', TRUE) THEN 'unparsed'
            WHEN json_type(vs, '$.value') IS NULL THEN 'absent'
            WHEN json_type(vs, '$.value') = 'NULL' THEN 'null'
            WHEN json_type(vs, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(vs, '$.value') = 'VARCHAR' THEN 'string'
            WHEN json_type(vs, '$.value') = 'BOOLEAN' THEN 'boolean' ELSE 'other' END AS value_type,
       count(*) AS records
FROM {_WIRE.format(table='telemetry_wire')} GROUP BY 1
"""

KEY_ENCODING_VARIANTS_SQL = f"""
SELECT {_KEY_COLS.replace(' AS ', ' AS ')}, count(DISTINCT key) AS variants, count(*) AS records
FROM {_WIRE.format(table='telemetry_wire')}
WHERE coalesce({_json_type('ks')} = 'OBJECT', FALSE) AND json_extract_string(ks, '$.name') IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT key) > 1
"""

DOWNSAMPLE_WIRE_REPLAY_SQL = f"""
WITH telemetry AS ({DECODE_TELEMETRY_SQL}), heartbeats AS ({DECODE_HEARTBEATS_SQL})
SELECT 'aggregation.one_minute_telem.json' AS topic, key, value, window_start_ms FROM ({ENCODE_RECORDS_SQL})
"""


def _wire_multi() -> str:
    parts = []
    for name, d in (("one_minute_telem", 60000), ("fifteen_minute_telem", 900000), ("one_hour_telem", 3600000)):
        enc = replay_sql(d, 0, select=f"""'{name}' AS resolution, 'aggregation.{name}.json' AS topic,
  json_object('tagSet', tag_set, 'name', name, 'clazz', clazz, 'id', id) AS key,
  json_object('tagSet', tag_set, 'name', name, 'myclass', clazz, 'refSiteId', ref_site_id,
              'assetId', asset_id, 'siteDate', site_date,
              'value', CASE WHEN fresh AND NOT isnan(value) THEN value END,
              'latestValue', CASE WHEN NOT isnan(latest_value) THEN latest_value END, 'ts', ts, 'id', id) AS value,
  ws AS window_start_ms""")
        parts.append(f"SELECT * FROM ({enc}) WHERE resolution IN (SELECT name FROM resolutions)")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH telemetry AS ({DECODE_TELEMETRY_SQL}), heartbeats AS ({DECODE_HEARTBEATS_SQL})
{body}
"""


MULTI_RESOLUTION_LIVE_SQL = _wire_multi()

PASSTHROUGH_STREAM_SQL = f"""
SELECT part, seq, tag_set, name, clazz AS myclass, ref_site_id, asset_id, site_date, value, latest_value, ts, id
FROM ({DECODE_TELEMETRY_SQL}) WHERE name IS DISTINCT FROM 'Edge_Heartbeat'
"""

HEARTBEAT_SNAPSHOT_STREAM_SQL = f"""
SELECT tag_set, name, clazz, id, ts, arrival_ms, seq FROM ({DECODE_HEARTBEATS_SQL})
QUALIFY row_number() OVER (PARTITION BY tag_set, name, clazz, id ORDER BY arrival_ms DESC, seq DESC) = 1
  AND NOT deleted
"""

CLOCK_STEP_BACKS_SQL = f"""
WITH s AS (SELECT part, seq, arrival_ms, lag(seq) OVER w AS prev_seq, lag(arrival_ms) OVER w AS prev_arrival_ms
           FROM {_T} WINDOW w AS (PARTITION BY part ORDER BY seq))
SELECT part, seq, arrival_ms, prev_seq, prev_arrival_ms, prev_arrival_ms - arrival_ms AS step_back_ms
FROM s WHERE arrival_ms < prev_arrival_ms
"""

READING_SENTINELS_SQL = f"""
SELECT tag_set, name, clazz, id, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(*) FILTER (WHERE value = 0 AND CAST(value AS VARCHAR) = '-0.0') AS negative_zero_values,
       count(*) FILTER (WHERE value = 1e9) AS sentinel_values
FROM {_READINGS} GROUP BY ALL
HAVING count(*) FILTER (WHERE value IS NULL OR isnan(value) OR value = 1e9
                        OR (value = 0 AND CAST(value AS VARCHAR) = '-0.0')) > 0
"""

STALE_STREAKS_SQL = f"""
WITH s AS (SELECT *, sum(CASE WHEN state = 'fresh' THEN 1 ELSE 0 END)
                     OVER (PARTITION BY tag_set, name, myclass, id ORDER BY window_start_ms
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM ({_WINDOW_STATE}))
SELECT tag_set, name, myclass, id, min(window_start_ms) AS first_window_start_ms,
       max(window_start_ms) AS last_window_start_ms, count(*) AS windows
FROM s WHERE state <> 'fresh' GROUP BY tag_set, name, myclass, id, run
"""
