"""Reference SQL for the jobs, written for DuckDB over the stored tables.

Each constant states, in plain SQL over views named like the tables
(``stored_readings``, ``mote_locations``, ...), what one job returns.  The
tests run it next to the Spark job and compare the rows; the statements are
written independently of the Spark code, straight from the definitions.
"""

from __future__ import annotations

DAY_US = 86_400_000_000

# ---- shared fragments -------------------------------------------------------

VALID_STORED = r"""
valid AS (
    SELECT doc_id, read_time,
           TRY_CAST(split_part(trim(sensor_key), '-', 1) AS BIGINT) AS sensor_id,
           sensor_type, CAST(measurement AS DOUBLE) AS measurement
    FROM stored_readings
    WHERE regexp_full_match(trim(sensor_key), '\d+-[0-3]')
      AND TRY_CAST(split_part(trim(sensor_key), '-', 2) AS INTEGER) = sensor_type
      AND measurement IS NOT NULL AND isfinite(measurement)
)"""

PLACES = r"""
loc AS (
    SELECT TRY_CAST(regexp_extract(file_name, 'space_(\d+)\.[^/]*$', 1) AS BIGINT) AS space_id,
           string_split(regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g'), ' ') AS f
    FROM mote_locations
),
valid_loc AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS sensor_id, space_id,
           TRY_CAST(f[2] AS DOUBLE) AS x, TRY_CAST(f[3] AS DOUBLE) AS y
    FROM loc
    WHERE space_id IS NOT NULL AND len(f) = 3
      AND regexp_full_match(f[1], '\d+')
      AND regexp_full_match(f[2], '[+-]?(\d+(\.\d*)?|\.\d+)')
      AND regexp_full_match(f[3], '[+-]?(\d+(\.\d*)?|\.\d+)')
),
placed AS (
    SELECT sensor_id, space_id, x, y FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY space_id, x, y) AS rn
        FROM valid_loc) WHERE rn = 1
),
spaces AS (
    SELECT space_id, municipality,
           CASE WHEN lower(trim(privacy)) IN ('public', 'private') THEN lower(trim(privacy)) END AS privacy
    FROM space_registry
)"""

SLOT = "CAST(floor((((epoch_us(read_time) - 1) % 86400000000) + 86400000000) % 86400000000 / 900000000) AS INTEGER)"


def _rounded(source: str, column: str = "measurement", out: str = "rounded") -> str:
    """Round ``column`` of ``source`` to one decimal, half to even on the binary value."""
    return f"""(
    SELECT * EXCLUDE (a_, s_, e_, f_, r_, k_),
           CASE WHEN a_ >= 1e15 THEN {column} WHEN {column} < 0 THEN -(k_ / 10.0) ELSE k_ / 10.0 END AS {out}
    FROM (SELECT *, f_ + CASE WHEN r_ > 0.5 OR (r_ = 0.5 AND (e_ > 0 OR (e_ = 0 AND f_ % 2 = 1)))
                              THEN 1 ELSE 0 END AS k_
          FROM (SELECT *, s_ - f_ AS r_
                FROM (SELECT *, floor(s_) AS f_, (a_ * 8 - s_) + a_ * 2 AS e_
                      FROM (SELECT *, a_ * 8 + a_ * 2 AS s_
                            FROM (SELECT *, abs({column}) AS a_ FROM {source})))))
)"""


def _in_period(days: int, now: str) -> str:
    return f"epoch_us(read_time) > (SELECT epoch_us({now})) - {days} * {DAY_US}"


NOW_ALL = "(SELECT max(read_time) FROM stored_readings)"
NOW_TEMPERATURE = "(SELECT max(read_time) FROM valid WHERE sensor_type = 0)"

# ---- statistics ----------------------------------------------------------------


def _stats(level: str, sensor_type: int = 0, days: int = 7, rounded: bool = False) -> str:
    measure = "rounded" if rounded else "measurement"
    sel = f"(SELECT * FROM valid WHERE sensor_type = {sensor_type} AND {_in_period(days, NOW_ALL)})"
    if rounded:
        sel = _rounded(sel)
    aggs = (f"count(*)::BIGINT AS n, min({measure}) AS min_value, max({measure}) AS max_value, "
            f"avg({measure}) AS mean_value")
    if level == "city":
        return f"WITH {VALID_STORED}\nSELECT {aggs} FROM {sel} HAVING count(*) > 0"
    if level == "space":
        return (f"WITH {VALID_STORED}, {PLACES}\nSELECT p.space_id, {aggs}\n"
                f"FROM {sel} r JOIN placed p USING (sensor_id) GROUP BY p.space_id")
    return (f"WITH {VALID_STORED}, {PLACES}\nSELECT s.municipality, {aggs}\n"
            f"FROM {sel} r JOIN placed p USING (sensor_id) JOIN spaces s USING (space_id)\n"
            f"WHERE s.municipality IS NOT NULL GROUP BY s.municipality")


REPORT_STATS_SPACE = _stats("space")
REPORT_STATS_MUNICIPALITY = _stats("municipality")
REPORT_STATS_CITY = _stats("city")
REPORT_STATS_ROUNDED = _stats("municipality", rounded=True)

STATS_ALL_PRESETS = f"""WITH {VALID_STORED}, presets AS (SELECT unnest([1, 2, 7, 30, 365]) AS period_days)
SELECT v.sensor_type, p.period_days::INTEGER AS period_days, count(*)::BIGINT AS n,
       min(measurement) AS min_value, max(measurement) AS max_value, avg(measurement) AS mean_value
FROM valid v JOIN presets p
  ON epoch_us(v.read_time) > (SELECT epoch_us({NOW_ALL})) - p.period_days * {DAY_US}
WHERE v.sensor_type BETWEEN 0 AND 3
GROUP BY v.sensor_type, p.period_days"""

STATS_TYPE_OVERVIEW = f"""WITH {VALID_STORED}, {PLACES}
SELECT r.sensor_type, s.municipality, count(*)::BIGINT AS n, min(measurement) AS min_value,
       max(measurement) AS max_value, avg(measurement) AS mean_value
FROM (SELECT * FROM valid WHERE {_in_period(7, NOW_ALL)}) r
JOIN placed p USING (sensor_id) JOIN spaces s USING (space_id)
WHERE s.municipality IS NOT NULL
GROUP BY r.sensor_type, s.municipality"""

# ---- slots ----------------------------------------------------------------------


def _slots(level: str, privacy: str | None = "public", days: int = 30) -> str:
    keys = {"space": ["s.space_id"], "municipality": ["s.municipality"], "city": []}[level]
    where = "s.privacy IN ('public', 'private')" if privacy is None else f"s.privacy = '{privacy}'"
    if level == "municipality":
        where += " AND s.municipality IS NOT NULL"
    if privacy is None:
        keys = ["s.privacy"] + keys
    key_sql = "".join(k + ", " for k in keys)
    group = ", ".join(keys + ["slot"])
    return f"""WITH {VALID_STORED}, {PLACES},
sel AS (SELECT *, {SLOT} AS slot FROM valid WHERE sensor_type = 0 AND {_in_period(days, NOW_TEMPERATURE)})
SELECT {key_sql}slot, count(*)::BIGINT AS n, avg(measurement) AS mean_value,
       CASE WHEN avg(measurement) < 19.5 THEN 'nighttime' ELSE 'daytime' END AS label
FROM sel r JOIN placed p USING (sensor_id) JOIN spaces s ON s.space_id = p.space_id
WHERE {where}
GROUP BY {group}"""


REPORT_SLOTS_SPACE = _slots("space")
REPORT_SLOTS_MUNICIPALITY = _slots("municipality")
REPORT_SLOTS_CITY = _slots("city")
SLOTS_BOTH_PRIVACY = _slots("municipality", None)

SLOT_GRID = f"""WITH {VALID_STORED}, labels AS ({_slots("municipality").replace("WITH ", "SELECT * FROM (WITH ", 1)})),
all_slots AS (SELECT DISTINCT {SLOT} AS slot FROM valid WHERE sensor_type = 0),
munis AS (SELECT DISTINCT municipality FROM labels)
SELECT m.municipality, a.slot, l.label
FROM munis m CROSS JOIN all_slots a
LEFT JOIN labels l ON l.municipality = m.municipality AND l.slot = a.slot"""

CITY_SUMMARY_LABEL = f"""SELECT slot, label FROM ({REPORT_SLOTS_CITY}) ORDER BY slot DESC LIMIT 1"""

SLOT_OF_READING = f"""WITH {VALID_STORED}
SELECT doc_id, {SLOT} AS slot FROM valid"""

ROUNDED_MEASUREMENTS = f"""WITH {VALID_STORED}
SELECT doc_id, measurement, rounded FROM {_rounded("(SELECT doc_id, measurement FROM valid)")}"""

# ---- frequent values ------------------------------------------------------------------

PANE_US = 30_000_000
WINDOW_PANES = 120
WINDOW_US = PANE_US * WINDOW_PANES


def _temperature_panes(source: str = "valid") -> str:
    return f"""temp AS (SELECT read_time, rounded AS v
          FROM {_rounded(f"(SELECT read_time, measurement FROM {source} WHERE sensor_type = 0)")}),
panes AS (SELECT epoch_us(read_time) - epoch_us(read_time) % {PANE_US} AS p, v,
                 count(*) AS n, max(read_time) AS last
          FROM temp GROUP BY ALL),
win_rows AS (SELECT p, p - i * {PANE_US} AS w, v, n, last FROM panes, range(0, {WINDOW_PANES}) t(i)),
wv AS (SELECT w, v, sum(n)::BIGINT AS n, max(last) AS last FROM win_rows GROUP BY w, v),
wt AS (SELECT w, sum(n)::BIGINT AS total, count(*)::BIGINT AS n_distinct, max(last) AS last_ts
       FROM wv GROUP BY w)"""


def _ts(us: str) -> str:
    return f"(make_timestamp({us}) AT TIME ZONE 'UTC')"


WINDOW_VALUE_COUNTS = f"""WITH {VALID_STORED}, {_temperature_panes()}
SELECT {_ts('w')} AS window_start, {_ts(f'w + {WINDOW_US}')} AS window_end, v AS measurement, n FROM wv"""

WINDOW_DISTINCT_VALUES = f"""WITH {VALID_STORED}, {_temperature_panes()}
SELECT {_ts('w')} AS window_start, {_ts(f'w + {WINDOW_US}')} AS window_end, total, n_distinct, last_ts FROM wt"""

WINDOW_RELATIVE_FREQUENCY = f"""WITH {VALID_STORED}, {_temperature_panes()}
SELECT {_ts('w')} AS window_start, {_ts(f'w + {WINDOW_US}')} AS window_end, v AS measurement,
       wv.n / wt.total AS frequency
FROM wv JOIN wt USING (w)"""


def _frequent(source: str, k: int, with_valid: str) -> str:
    return f"""WITH {with_valid}, {_temperature_panes(source)}
SELECT {_ts('w')} AS window_start, {_ts(f'w + {WINDOW_US}')} AS window_end, v AS measurement,
       wv.n, wt.total, wt.n_distinct, wv.n / wt.total AS frequency, wt.last_ts
FROM wv JOIN wt USING (w)
WHERE wv.n * wt.n_distinct > {k} * wt.total"""


FREQUENT_VALUES = _frequent("valid", 5, VALID_STORED)

FREQUENT_VALUES_PER_BATCH = f"""WITH {VALID_STORED}, {_temperature_panes()},
pw AS (SELECT w, sum(n)::BIGINT AS total, count(*)::BIGINT AS n_distinct,
              max(CASE WHEN p = w + {WINDOW_US - PANE_US} THEN last END) AS last_ts
       FROM win_rows GROUP BY w)
SELECT {_ts('r.p')} AS pane_start, {_ts('r.w')} AS window_start, {_ts(f'r.w + {WINDOW_US}')} AS window_end,
       r.v AS measurement, r.n::BIGINT AS n, pw.total, pw.n_distinct, r.n / pw.total AS frequency, pw.last_ts
FROM win_rows r JOIN pw USING (w)
WHERE pw.last_ts IS NOT NULL AND r.n * pw.n_distinct > 5 * pw.total"""

LATEST_FREQUENT_WINDOW = f"""WITH {VALID_STORED}, {_temperature_panes()},
last_window AS (SELECT max(p) + {PANE_US} - {WINDOW_US} AS w FROM panes)
SELECT {_ts('w')} AS window_start, {_ts(f'w + {WINDOW_US}')} AS window_end, v AS measurement,
       wv.n, wt.total, wt.n_distinct, wv.n / wt.total AS frequency, wt.last_ts
FROM wv JOIN wt USING (w) JOIN last_window USING (w)
WHERE wv.n * wt.n_distinct > 5 * wt.total"""

REPORT_FREQUENT_LATEST = """SELECT measurement, arg_max(frequency, doc_id) AS frequency, max(snap_time) AS snap_time
FROM freq_snapshots
WHERE snap_time = (SELECT max(snap_time) FROM freq_snapshots)
GROUP BY measurement"""

# ---- readings and places -------------------------------------------------------------------

EARLIEST_READINGS = """SELECT row_number() OVER (ORDER BY read_time, doc_id)::BIGINT AS rank, doc_id, read_time,
       sensor_key, CAST(measurement AS DOUBLE) AS measurement
FROM stored_readings ORDER BY read_time, doc_id LIMIT 10"""

LATEST_READINGS = """SELECT row_number() OVER (ORDER BY read_time, doc_id)::BIGINT AS rank, * FROM (
    SELECT doc_id, read_time, sensor_key, CAST(measurement AS DOUBLE) AS measurement
    FROM stored_readings ORDER BY read_time DESC, doc_id DESC LIMIT 10)"""

READINGS_ENRICHED = f"""WITH {VALID_STORED}, {PLACES}
SELECT v.doc_id, v.read_time, v.sensor_id, v.sensor_type, v.measurement, p.space_id, s.municipality, s.privacy
FROM valid v LEFT JOIN placed p USING (sensor_id) LEFT JOIN spaces s ON s.space_id = p.space_id"""

UNPLACED_SENSOR_READINGS = f"""WITH {VALID_STORED}, {PLACES}
SELECT sensor_id, count(*)::BIGINT AS n, min(read_time) AS first_time, max(read_time) AS last_time
FROM valid WHERE sensor_id NOT IN (SELECT sensor_id FROM placed)
GROUP BY sensor_id"""

SPACE_DIMENSION_LOAD = f"""WITH {PLACES}
SELECT p.sensor_id, p.space_id, p.x, p.y, s.municipality, s.privacy
FROM placed p LEFT JOIN spaces s USING (space_id)"""

DUPLICATE_PLACEMENTS = f"""WITH {PLACES}
SELECT sensor_id, count(*)::BIGINT AS n_lines, count(DISTINCT space_id)::BIGINT AS n_spaces,
       min(space_id) AS chosen_space
FROM valid_loc GROUP BY sensor_id HAVING count(*) > 1"""

FAULTY_LOCATION_LINES = r"""SELECT file_name, line, reason FROM (
    SELECT file_name, line,
           CASE WHEN space_id IS NULL THEN 'file'
                WHEN len(f) <> 3 THEN 'fields'
                WHEN NOT regexp_full_match(f[1], '\d+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'sensor'
                WHEN NOT regexp_full_match(f[2], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN 'x'
                WHEN NOT regexp_full_match(f[3], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN 'y'
           END AS reason
    FROM (SELECT file_name, line,
                 TRY_CAST(regexp_extract(file_name, 'space_(\d+)\.[^/]*$', 1) AS BIGINT) AS space_id,
                 string_split(regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g'), ' ') AS f
          FROM mote_locations))
WHERE reason IS NOT NULL"""

UNREGISTERED_SPACES = f"""WITH {PLACES},
located AS (SELECT DISTINCT space_id FROM loc WHERE space_id IS NOT NULL)
SELECT l.space_id,
       (SELECT count(*) FROM placed p WHERE p.space_id = l.space_id)::BIGINT AS n_sensors,
       CASE WHEN r.space_id IS NULL THEN 'missing'
            WHEN r.municipality IS NULL THEN 'municipality'
            ELSE 'privacy' END AS problem
FROM located l LEFT JOIN space_registry r ON r.space_id = l.space_id
WHERE r.space_id IS NULL OR r.municipality IS NULL
   OR lower(trim(r.privacy)) IS NULL OR lower(trim(r.privacy)) NOT IN ('public', 'private')"""

ASSIGN_SPACES_BY_HASH = f"""WITH {PLACES},
located AS (SELECT DISTINCT space_id FROM loc WHERE space_id IS NOT NULL),
hashed AS (SELECT space_id, ('0x' || substr(md5('0:' || space_id::VARCHAR), 1, 8))::UBIGINT::BIGINT AS h
           FROM located)
SELECT space_id,
       [1000, 1030, 1040, 1050, 1060, 1070, 1080, 1081, 1082, 1083,
        1090, 1140, 1150, 1160, 1170, 1180, 1190, 1200, 1210][h % 19 + 1] AS municipality,
       CASE WHEN (h // 19) % 2 = 0 THEN 'private' ELSE 'public' END AS privacy
FROM hashed"""

# ---- line parsing ------------------------------------------------------------------------------

NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}"


def _reading_checks(f: str, first: int) -> dict[str, str]:
    """SQL pieces of a raw line held in list ``f`` starting at 1-based ``first``."""
    d, t, k, m, v = (f"{f}[{first + i}]" for i in range(5))
    ttext = f"({d} || ' ' || regexp_replace({t}, '\\.$', '.000'))"
    stamp = (f"(CASE WHEN regexp_full_match({ttext}, '{TIME_RE}') "
             f"THEN TRY_CAST({ttext} AS TIMESTAMP) AT TIME ZONE 'UTC' END)")
    key_ok = f"regexp_full_match({k}, '\\d+-\\d+')"
    sensor = f"(CASE WHEN {key_ok} THEN TRY_CAST(split_part({k}, '-', 1) AS BIGINT) END)"
    type_no = f"(CASE WHEN {key_ok} THEN TRY_CAST(split_part({k}, '-', 2) AS BIGINT) END)"

    def num(x):
        return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
                f"THEN TRY_CAST({x} AS DOUBLE) END)")
    return {"read_time": stamp, "sensor_id": sensor, "type_no": type_no,
            "measurement": num(m), "voltage": num(v), "type_text": f"split_part({k}, '-', 2)"}


def _reason(lead: list[tuple[str, str]], c: dict[str, str], tail: list[tuple[str, str]]) -> str:
    checks = lead + [
        (f"{c['read_time']} IS NULL", "time"),
        (f"{c['sensor_id']} IS NULL OR {c['type_no']} IS NULL", "key"),
        (f"{c['type_no']} NOT BETWEEN 0 AND 3", "type"),
        (f"{c['measurement']} IS NULL", "measurement"),
        (f"{c['voltage']} IS NULL", "voltage"),
    ] + tail
    return "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for cond, name in checks) + " END"


_STRIP = "string_split(regexp_replace({x}, '^[ \\r]+|[ \\r]+$', '', 'g'), ' ')"

_RAW_C = _reading_checks("f", 1)
_RAW_PARSED = f"""parsed AS (
    SELECT line_no, line, {_RAW_C['read_time']} AS read_time, {_RAW_C['sensor_id']} AS sensor_id,
           CAST({_RAW_C['type_no']} AS INTEGER) AS sensor_type, {_RAW_C['measurement']} AS measurement,
           {_RAW_C['voltage']} AS voltage, {_RAW_C['type_text']} AS type_text,
           {_reason([("len(f) <> 5", "fields")], _RAW_C, [])} AS reason,
           array_to_string(f, ' ') AS trimmed
    FROM (SELECT line_no, line, {_STRIP.format(x='line')} AS f FROM raw_feed)
)"""

PARSE_RAW_LINES = f"""WITH {_RAW_PARSED}
SELECT line_no, read_time, sensor_id, sensor_type, measurement, voltage FROM parsed WHERE reason IS NULL"""

REJECT_RAW_LINES = f"""WITH {_RAW_PARSED}
SELECT line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""


def _tagged(allow_extra: bool) -> str:
    c = _reading_checks("f", 2)
    tag = "(CASE WHEN regexp_full_match(f[1], '\\d+') THEN TRY_CAST(f[1] AS BIGINT) END)"
    count_bad = "len(f) < 6" if allow_extra else "len(f) <> 6"
    lead = [(count_bad, "fields"), (f"{tag} IS NULL OR {tag} NOT BETWEEN 0 AND 3", "tag")]
    tail = [(f"{c['type_no']} <> {tag}", "mismatch")]
    return f"""parsed AS (
    SELECT file_name, landed_at, line, {c['read_time']} AS read_time, {c['sensor_id']} AS sensor_id,
           CAST({c['type_no']} AS INTEGER) AS sensor_type, {c['measurement']} AS measurement,
           {c['voltage']} AS voltage, {_reason(lead, c, tail)} AS reason
    FROM (SELECT file_name, landed_at, line, {_STRIP.format(x='line')} AS f FROM landed_lines)
)"""


PARSE_TAGGED_LINES = f"""WITH {_tagged(False)}
SELECT file_name, read_time, sensor_id, sensor_type, measurement, voltage FROM parsed WHERE reason IS NULL"""

REJECT_TAGGED_LINES = f"""WITH {_tagged(False)}
SELECT file_name, line, reason FROM parsed WHERE reason IS NOT NULL"""

_TOPIC_C = _reading_checks("f", 1)
_TOPIC_PARSED = f"""parsed AS (
    SELECT topic, "partition", "offset", {_TOPIC_C['read_time']} AS read_time, {_TOPIC_C['sensor_id']} AS sensor_id,
           CAST({_TOPIC_C['type_no']} AS INTEGER) AS sensor_type, {_TOPIC_C['measurement']} AS measurement,
           {_TOPIC_C['voltage']} AS voltage,
           {_reason([("txt IS NULL", "encoding"), ("len(f) <> 5", "fields")], _TOPIC_C,
                    [(f"{_TOPIC_C['type_text']} <> topic", "mismatch")])} AS reason
    FROM (SELECT *, {_STRIP.format(x='txt')} AS f
          FROM (SELECT topic, "partition", "offset", try(decode(value)) AS txt FROM topic_feed))
)"""

PARSE_TOPIC_RECORDS = f"""WITH {_TOPIC_PARSED}
SELECT topic, "partition", "offset", read_time, sensor_id, sensor_type, measurement, voltage
FROM parsed WHERE reason IS NULL"""

TOPIC_RECORD_REJECTS = f"""WITH {_TOPIC_PARSED}
SELECT topic, "partition", "offset", reason FROM parsed WHERE reason IS NOT NULL"""

TOPIC_CONSUME_LAND = """SELECT topic, "partition", "offset",
       CASE WHEN txt IS NOT NULL AND len(string_split(txt, ' ')) >= 5
            THEN topic || ' ' || array_to_string(string_split(txt, ' ')[1:5], ' ') END AS line
FROM (SELECT topic, "partition", "offset", try(decode(value)) AS txt FROM topic_feed)
WHERE topic IN ('0', '1', '2', '3')"""

TOPIC_LANDING_FILES = """WITH RECURSIVE landed AS (
    SELECT topic, "partition", "offset", append_time,
           row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset", append_time) AS rn
    FROM topic_feed
    WHERE topic IN ('0', '1', '2', '3') AND len(string_split(try(decode(value)), ' ')) >= 5),
chain(topic, "partition", rn, file_no, opened_at) AS (
    SELECT topic, "partition", rn, 0::BIGINT, append_time FROM landed WHERE rn = 1
    UNION ALL
    SELECT k.topic, k."partition", k.rn,
           CASE WHEN k.append_time > c.opened_at + INTERVAL 30 SECOND THEN c.file_no + 1 ELSE c.file_no END,
           CASE WHEN k.append_time > c.opened_at + INTERVAL 30 SECOND THEN k.append_time ELSE c.opened_at END
    FROM chain c JOIN landed k ON k.topic = c.topic AND k."partition" = c."partition" AND k.rn = c.rn + 1
)
SELECT topic, "partition", file_no, opened_at, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_lines
FROM chain JOIN landed USING (topic, "partition", rn)
GROUP BY topic, "partition", file_no, opened_at"""

FEED_SORT_CLEAN = f"""WITH {_RAW_PARSED}
SELECT line_no, trimmed AS line, read_time,
       row_number() OVER (ORDER BY read_time, line_no)::BIGINT AS seq
FROM parsed WHERE reason IS NULL"""

FEED_PUBLISH_TOPICS = f"""WITH {_RAW_PARSED}
SELECT line_no, row_number() OVER (ORDER BY read_time, line_no)::BIGINT AS seq,
       type_text AS topic, encode(trimmed) AS value
FROM parsed WHERE reason IS NULL"""

FEED_REPLAY_BATCHES = f"""WITH RECURSIVE {_RAW_PARSED},
kept AS (SELECT line_no, epoch_us(read_time) AS t,
                row_number() OVER (ORDER BY read_time, line_no) AS seq
         FROM parsed WHERE reason IS NULL),
chain(seq, anchor, batch_no) AS (
    SELECT seq, t, 1::BIGINT FROM kept WHERE seq = 1
    UNION ALL
    SELECT k.seq,
           CASE WHEN k.t > c.anchor + 30000000 THEN k.t ELSE c.anchor END,
           CASE WHEN k.t > c.anchor + 30000000 THEN c.batch_no + 1 ELSE c.batch_no END
    FROM chain c JOIN kept k ON k.seq = c.seq + 1
)
SELECT k.line_no, c.batch_no, {_ts('c.anchor')} AS batch_start
FROM chain c JOIN kept k USING (seq)"""

# ---- streaming jobs: their final tables ----------------------------------------------------

BACKEND_INGEST_STREAM = f"""WITH {_tagged(False)}
SELECT read_time, sensor_id, sensor_type, measurement, voltage FROM parsed WHERE reason IS NULL"""

STANDALONE_STATS_STREAM = f"""WITH {_tagged(True)}
SELECT read_time, sensor_id, sensor_type, measurement, voltage FROM parsed WHERE reason IS NULL"""


def _slot_stream(allow_extra: bool) -> str:
    return f"""WITH {_tagged(allow_extra)}
SELECT read_time, sensor_id, sensor_type, measurement, voltage, {SLOT} AS slot
FROM parsed WHERE reason IS NULL AND sensor_type = 0"""


BACKEND_SLOT_STREAM = _slot_stream(False)
STANDALONE_SLOT_STREAM = _slot_stream(True)

_STREAM_VALID = f"""{_tagged(False)},
valid AS (SELECT * FROM parsed WHERE reason IS NULL)"""
_STANDALONE_VALID = f"""{_tagged(True)},
valid AS (SELECT * FROM parsed WHERE reason IS NULL)"""

BACKEND_FREQUENT_STREAM = _frequent("valid", 5, _STREAM_VALID)
STANDALONE_FREQUENT_STREAM = _frequent("valid", 2, _STANDALONE_VALID)

BACKEND_FREQUENT_STREAM_PER_BATCH = FREQUENT_VALUES_PER_BATCH.replace(
    f"WITH {VALID_STORED}", f"WITH {_STREAM_VALID}", 1)

STREAM_DAILY_STATS_MUNICIPALITY = f"""WITH {_STREAM_VALID}, {PLACES}
SELECT CAST(read_time AT TIME ZONE 'UTC' AS DATE) AS day, s.municipality, v.sensor_type,
       count(*)::BIGINT AS n, min(measurement) AS min_value, max(measurement) AS max_value,
       avg(measurement) AS mean_value
FROM valid v JOIN placed p USING (sensor_id) JOIN spaces s ON s.space_id = p.space_id
WHERE s.municipality IS NOT NULL
GROUP BY ALL"""

STREAM_SLOT_MEANS = f"""WITH {_STREAM_VALID}, {PLACES}
SELECT s.privacy, s.municipality, {SLOT} AS slot, count(*)::BIGINT AS n, avg(measurement) AS mean_value,
       CASE WHEN avg(measurement) < 19.5 THEN 'nighttime' ELSE 'daytime' END AS label
FROM valid v JOIN placed p USING (sensor_id) JOIN spaces s ON s.space_id = p.space_id
WHERE v.sensor_type = 0 AND s.municipality IS NOT NULL AND s.privacy IS NOT NULL
GROUP BY ALL"""

STREAM_PARSE_TOPIC_RECORDS = PARSE_TOPIC_RECORDS

# ---- upkeep of sensors, readings and the whole route ------------------------------------

FREQUENT_VALUES_DAILY = f"""WITH {VALID_STORED},
panes AS (SELECT epoch_us(read_time) // 21600000000 * 21600000000 AS p, floor(measurement) + 0.0 AS v, count(*) AS n, max(read_time) AS last
          FROM valid WHERE sensor_type = 0 GROUP BY ALL),
wv AS (SELECT p - i * 21600000000 AS w, v, sum(n)::BIGINT AS n, max(last) AS last FROM panes, range(0, 4) t(i) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, v)::INTEGER AS rank, sum(n) OVER (PARTITION BY w)::BIGINT AS total,
                  count(*) OVER (PARTITION BY w)::BIGINT AS n_distinct, max(last) OVER (PARTITION BY w) AS last_ts FROM wv)
SELECT {_ts('w')} AS window_start, {_ts('w + 86400000000')} AS window_end, rank, v AS bucket, n, total, n_distinct,
       n / total AS frequency, last_ts
FROM ranked WHERE n * n_distinct > 2 * total ORDER BY window_start, rank"""

SENSOR_DISPATCH_AUDIT = f"""WITH {PLACES},
counts AS (SELECT sensor_id, count(*) AS n FROM valid_loc GROUP BY sensor_id),
expected AS (SELECT range AS id FROM range(1, 100001))
SELECT coalesce(sensor_id, id) AS sensor_id, coalesce(n, 0)::BIGINT AS n_lines,
       CASE WHEN id IS NULL THEN 'range' WHEN n IS NULL THEN 'unplaced' ELSE 'repeated' END AS problem
FROM counts FULL JOIN expected ON sensor_id = id
WHERE id IS NULL OR n IS NULL OR n > 1"""

SENSOR_OUTAGES = f"""WITH {VALID_STORED},
steps AS (SELECT sensor_id, read_time AS silent_from, lead(read_time) OVER (PARTITION BY sensor_id ORDER BY read_time) AS silent_to
          FROM (SELECT DISTINCT sensor_id, read_time FROM valid))
SELECT * FROM steps
WHERE epoch_us(coalesce(silent_to, {NOW_ALL})) > epoch_us(silent_from) + {DAY_US}"""

READINGS_REPAIR = """SELECT min(doc_id) AS doc_id, sensor_type, read_time, sensor_key, measurement, voltage, count(*)::BIGINT AS n_copies
FROM stored_readings GROUP BY sensor_type, read_time, sensor_key, measurement, voltage"""

RAW_FEED_REPORT = f"""WITH {PLACES}, fed AS ({PARSE_RAW_LINES})
SELECT r.sensor_type, s.municipality, count(*)::BIGINT AS n, min(measurement) AS min_value, max(measurement) AS max_value,
       avg(measurement) AS mean_value
FROM fed r JOIN placed p USING (sensor_id) JOIN spaces s USING (space_id)
WHERE epoch_us(read_time) > (SELECT max(epoch_us(read_time)) FROM fed) - 7 * {DAY_US} AND s.municipality IS NOT NULL
GROUP BY r.sensor_type, s.municipality"""

# ---- condition of sensors, spaces and landing -------------------------------------------

HOUR = "epoch_us(read_time) // 3600000000"

IMPLAUSIBLE_TEMPERATURES = f"""WITH {VALID_STORED},
hourly AS (SELECT *, {HOUR} AS h FROM valid WHERE sensor_type = 0),
medians AS (SELECT h, quantile_disc(measurement, 0.5) AS hour_median FROM hourly GROUP BY h)
SELECT doc_id, sensor_id, read_time, measurement, hour_median
FROM hourly JOIN medians USING (h) WHERE abs(measurement - hour_median) > 10"""

LANDING_LAG_PROFILE = f"""WITH {_STREAM_VALID},
lags AS (SELECT sensor_type, epoch_us(landed_at) - epoch_us(read_time) AS lag FROM valid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY lag) AS r, count(*) OVER (PARTITION BY sensor_type) AS n FROM lags)
SELECT sensor_type, count(*)::BIGINT AS n, min(lag) FILTER (100 * r >= 50 * n) / 1e6 AS lag_p50, min(lag) FILTER (100 * r >= 95 * n) / 1e6 AS lag_p95,
       min(lag) FILTER (100 * r >= 99 * n) / 1e6 AS lag_p99, max(lag) / 1e6 AS lag_max
FROM ranked GROUP BY sensor_type"""

SENSOR_BIAS = f"""WITH {VALID_STORED}, {PLACES},
means AS (SELECT sensor_id, space_id, {HOUR} AS h, avg(measurement) AS mean
          FROM valid JOIN placed USING (sensor_id) WHERE sensor_type = 0 GROUP BY ALL),
gaps AS (SELECT a.sensor_id, a.space_id, a.h, any_value(a.mean) - avg(b.mean) AS gap
         FROM means a JOIN means b ON a.space_id = b.space_id AND a.h = b.h AND a.sensor_id <> b.sensor_id GROUP BY ALL)
SELECT sensor_id, space_id, count(*)::BIGINT AS n_hours, quantile_disc(gap, 0.5) AS bias FROM gaps GROUP BY sensor_id, space_id"""

HEATED_EMPTY_SPACES = f"""WITH {VALID_STORED}, {PLACES},
here AS (SELECT space_id, sensor_type, epoch_us(read_time) AS t, measurement AS m FROM valid JOIN placed USING (sensor_id)),
warm AS (SELECT row_number() OVER () AS id, * FROM here WHERE sensor_type = 0),
known AS (SELECT w.id, w.space_id, any_value(w.m) AS m, bool_and(v.m <= 0) AS idle
          FROM warm w JOIN here v ON v.space_id = w.space_id AND v.sensor_type = 3 AND v.t > w.t - 3600000000 AND v.t <= w.t GROUP BY ALL)
SELECT space_id, count(*)::BIGINT AS n_known, count(*) FILTER (idle)::BIGINT AS n_empty,
       count(*) FILTER (idle AND m >= 19.5)::BIGINT AS n_heated_empty
FROM known GROUP BY space_id"""

BATTERY_OUTLOOK = f"""WITH {PLACES},
recent AS (SELECT TRY_CAST(split_part(trim(sensor_key), '-', 1) AS BIGINT) AS sensor_id, CAST(voltage AS DOUBLE) AS v,
                  (epoch_us(read_time) - epoch_us({NOW_ALL})) / {DAY_US} AS day
           FROM stored_readings
           WHERE regexp_full_match(trim(sensor_key), '\\d+-[0-3]') AND TRY_CAST(split_part(trim(sensor_key), '-', 2) AS INTEGER) = sensor_type
             AND isfinite(voltage) AND epoch_us(read_time) > epoch_us({NOW_ALL}) - 30 * {DAY_US}),
lines AS (SELECT sensor_id, count(*)::BIGINT AS n, regr_slope(v, day) AS slope, regr_intercept(v, day) AS level
          FROM recent WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING max(day) - min(day) >= 1)
SELECT sensor_id, space_id, n, level AS voltage_now, level + 14 * slope AS voltage_ahead FROM lines LEFT JOIN placed USING (sensor_id)"""

READINGS_BACKFILL = f"""WITH fed AS ({PARSE_RAW_LINES}),
known AS (SELECT TRY_CAST(split_part(trim(sensor_key), '-', 1) AS BIGINT) AS sensor_id, * EXCLUDE (doc_id, sensor_key) FROM stored_readings
          WHERE regexp_full_match(trim(sensor_key), '\\d+-[0-3]') AND TRY_CAST(split_part(trim(sensor_key), '-', 2) AS INTEGER) = sensor_type),
narrow AS (SELECT line_no, read_time, sensor_id, sensor_type, CAST(measurement AS FLOAT) AS measurement, CAST(voltage AS FLOAT) AS voltage FROM fed)
SELECT min(line_no) AS line_no, read_time, sensor_id, sensor_type, measurement, voltage
FROM narrow ANTI JOIN known USING (read_time, sensor_id, sensor_type, measurement, voltage)
GROUP BY read_time, sensor_id, sensor_type, measurement, voltage"""

LIVE_SENSOR_STATUS = f"""WITH {_STREAM_VALID}
SELECT sensor_id, sensor_type, read_time, measurement, voltage, landed_at FROM valid WHERE read_time <= landed_at
QUALIFY row_number() OVER (PARTITION BY sensor_id, sensor_type ORDER BY read_time DESC, landed_at DESC, measurement DESC, voltage DESC) = 1"""

LANDING_FILE_LEDGER = f"""WITH {_tagged(False)}
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (reason IS NULL)::BIGINT AS n_readings,
       count(*) FILTER (reason IS NOT NULL)::BIGINT AS n_rejects, (count(*) - count(DISTINCT line))::BIGINT AS n_repeats
FROM parsed GROUP BY file_name"""

FAULTY_TOPIC_LANDING = """SELECT topic, "partition", "offset", value, CASE WHEN txt IS NULL THEN 'encoding' ELSE 'fields' END AS reason
FROM (SELECT *, try(decode(value)) AS txt FROM topic_feed)
WHERE topic IN ('0', '1', '2', '3') AND (txt IS NULL OR len(string_split(txt, ' ')) < 5)"""
