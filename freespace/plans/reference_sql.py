"""Reference SQL (DuckDB dialect) stating what each job over the tables returns.

Each constant is one self-contained query over views named after the tables
(``feed_messages``, ``feed_polls``, ``reading_archive``, ``live_state``,
``rollup_state``). The tests run them with DuckDB and compare the result with
the Spark job's, as an independent statement of the same semantics written
in another engine's dialect. Times are computed in UTC whatever the
connection's zone.
"""

# Decoding a message: a payload that is not a JSON object gives null reading
# columns; a field of the wrong type (a quoted number, a fraction, an int
# beyond the int range) is null on its own.
_DECODED = r"""
payloads AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM feed_messages
),
decoded AS (
    SELECT
        "timestamp" AS ingest_ts,
        "partition" AS ingest_partition,
        "offset" AS ingest_seq,
        timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS ingest_minute,
        j ->> '$.grp_identifiant' AS facility_id,
        j ->> '$.grp_nom' AS facility_name,
        CASE WHEN json_type(j, '$.grp_statut') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_statut' AS INTEGER) END AS status,
        CASE WHEN json_type(j, '$.grp_disponible') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_disponible' AS INTEGER) END AS available,
        CASE WHEN json_type(j, '$.grp_exploitation') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_exploitation' AS INTEGER) END AS capacity,
        CASE WHEN json_type(j, '$.grp_complet') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_complet' AS INTEGER) END AS full_level,
        j ->> '$.grp_horodatage' AS observed_at_text,
        j ->> '$.idobj' AS object_id,
        CASE WHEN json_type(j, '$.location.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j ->> '$.location.lon' AS DOUBLE) END AS longitude,
        CASE WHEN json_type(j, '$.location.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j ->> '$.location.lat' AS DOUBLE) END AS latitude,
        CASE WHEN json_type(j, '$.disponibilite') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.disponibilite' AS INTEGER) END AS availability
    FROM payloads
)"""

_ARCHIVED = _DECODED + r""",
archived AS (
    SELECT *,
        CAST(hour(timezone('UTC', ingest_minute)) AS INTEGER) AS hour_of_day,
        CAST(day(timezone('UTC', ingest_minute)) AS INTEGER) AS day_of_month
    FROM decoded
)"""

# Source time: whole seconds and an explicit Z or +hh:mm offset, else null.
_OBSERVED = r"""CASE WHEN regexp_full_match(observed_at_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
    THEN try_strptime(regexp_replace(observed_at_text, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END"""

_AS_OF = "timezone('UTC', date_trunc('second', timezone('UTC', ingest_ts)))"

_PCT = "100.0 * (CAST(greatest(coalesce(available, 0), 0) AS DOUBLE) / CAST(nullif(capacity, 0) AS DOUBLE))"

_LIVE_SELECT = f"""
    ingest_ts, ingest_partition, ingest_seq, ingest_minute, facility_id, facility_name, status,
    available, capacity, full_level, object_id, longitude, latitude, availability,
    {_OBSERVED} AS observed_at,
    {_PCT} AS available_pct,
    epoch_us({_AS_OF}) - epoch_us({_OBSERVED}) <= 900000000 AS is_fresh"""

_LIVE_CANDIDATES = _DECODED + f""",
candidates AS (
    SELECT {_LIVE_SELECT}
    FROM decoded
    WHERE status > 0 AND facility_id IS NOT NULL
)"""

_LATEST_PER_MINUTE = """QUALIFY row_number() OVER (
    PARTITION BY facility_id, ingest_minute
    ORDER BY ingest_ts DESC, ingest_partition DESC, ingest_seq DESC) = 1"""

_MERGED_LIVE = _LIVE_CANDIDATES + f""",
merged AS (
    SELECT * FROM (
        SELECT ingest_ts, ingest_partition, ingest_seq, ingest_minute, facility_id, facility_name, status,
            available, capacity, full_level, object_id, longitude, latitude, availability,
            observed_at, available_pct, is_fresh
        FROM live_state
        UNION ALL
        SELECT * FROM candidates
    )
    {_LATEST_PER_MINUTE}
),
latest AS (
    SELECT * FROM merged
    QUALIFY row_number() OVER (
        PARTITION BY facility_id
        ORDER BY ingest_minute DESC, ingest_ts DESC, ingest_partition DESC, ingest_seq DESC) = 1
)"""

_DECODED_COLUMNS = """ingest_ts, ingest_partition, ingest_seq, ingest_minute, facility_id, facility_name, status,
    available, capacity, full_level, observed_at_text, object_id, longitude, latitude, availability"""

_GROUP = "hour_of_day, day_of_month, facility_name, facility_id, latitude, longitude"

_INTEGER_ID = r"""CASE WHEN regexp_full_match(facility_id, '\s*[+-]?[0-9]+\s*')
    THEN TRY_CAST(regexp_extract(facility_id, '[+-]?[0-9]+') AS INTEGER) END"""

_ROLLUP = f"""
groups AS (
    SELECT {_GROUP}, avg(availability) AS avg_availability,
        max((ingest_ts, ingest_partition, ingest_seq)) AS last_write
    FROM reading_archive
    GROUP BY ALL
),
rollup AS (
    SELECT hour_of_day, day_of_month, {_INTEGER_ID} AS facility_id, facility_name, latitude, longitude,
        avg_availability
    FROM groups
    WHERE {_INTEGER_ID} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hour_of_day, day_of_month, {_INTEGER_ID} ORDER BY last_write DESC) = 1
)"""

DECODE_MESSAGES = f"WITH {_DECODED}\nSELECT * FROM decoded"

MINUTE_AND_SLOT = """
SELECT "partition" AS ingest_partition, "offset" AS ingest_seq,
    timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS ingest_minute,
    CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
    CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day_of_month
FROM feed_messages"""

ARCHIVE_MESSAGES = f"WITH {_ARCHIVED}\nSELECT * FROM archived"

ACTIVE_READINGS = f"WITH {_DECODED}\nSELECT * FROM decoded WHERE status > 0"

PARSE_OBSERVED_TIME = f"""WITH {_DECODED}
SELECT ingest_partition, ingest_seq, observed_at_text, {_OBSERVED} AS observed_at FROM decoded"""

PERCENT_AVAILABLE = f"""WITH {_DECODED}
SELECT ingest_partition, ingest_seq, available, capacity, {_PCT} AS available_pct FROM decoded"""

FRESHNESS_FLAGS = f"""WITH {_DECODED}
SELECT ingest_partition, ingest_seq, {_OBSERVED} AS observed_at, {_AS_OF} AS as_of,
    epoch_us({_AS_OF}) - epoch_us({_OBSERVED}) <= 900000000 AS is_fresh
FROM decoded"""

LIVE_ROWS = f"WITH {_LIVE_CANDIDATES}\nSELECT * FROM candidates\n{_LATEST_PER_MINUTE}"

LIVE_KEY_REJECTS = f"""WITH {_DECODED}
SELECT {_DECODED_COLUMNS} FROM decoded WHERE status > 0 AND facility_id IS NULL"""

FRESHNESS_SUMMARY = f"""WITH {_LIVE_CANDIDATES}
SELECT facility_id, count(*) AS active_count,
    count(*) FILTER (WHERE is_fresh) AS fresh_count,
    count(*) FILTER (WHERE NOT is_fresh) AS stale_count,
    count(*) FILTER (WHERE is_fresh IS NULL) AS unknown_count,
    max(ingest_ts) AS last_ingest_ts
FROM candidates GROUP BY facility_id"""

STREAM_LIVE_UPSERT = f"WITH {_MERGED_LIVE}\nSELECT * FROM merged"

LATEST_STATUS_PER_FACILITY = f"WITH {_MERGED_LIVE}\nSELECT * FROM latest"

STALE_FACILITIES = f"""WITH {_MERGED_LIVE}
SELECT facility_id, facility_name, ingest_minute, observed_at, is_fresh
FROM latest WHERE is_fresh IS NOT TRUE"""

FACILITY_DIRECTORY = f"""WITH {_DECODED}
SELECT facility_id,
    arg_max_null(facility_name, (ingest_ts, ingest_partition, ingest_seq)) AS facility_name,
    arg_max_null(object_id, (ingest_ts, ingest_partition, ingest_seq)) AS object_id,
    arg_max_null(longitude, (ingest_ts, ingest_partition, ingest_seq)) AS longitude,
    arg_max_null(latitude, (ingest_ts, ingest_partition, ingest_seq)) AS latitude,
    arg_max_null(capacity, (ingest_ts, ingest_partition, ingest_seq)) AS capacity,
    min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(*) AS message_count
FROM decoded WHERE facility_id IS NOT NULL GROUP BY facility_id"""

FACILITY_NAME_HISTORY = f"""WITH {_DECODED}
SELECT facility_id, facility_name, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
    count(*) AS message_count
FROM decoded WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL
GROUP BY facility_id, facility_name"""

SOURCE_LAG_BY_FACILITY = f"""WITH {_DECODED},
lags AS (
    SELECT facility_id, epoch_us(ingest_ts) - epoch_us({_OBSERVED}) AS lag
    FROM decoded WHERE facility_id IS NOT NULL AND {_OBSERVED} IS NOT NULL
)
SELECT facility_id, count(*) AS reading_count, min(lag) AS min_lag_us, max(lag) AS max_lag_us,
    avg(lag) / 1000000.0 AS mean_lag_s
FROM lags GROUP BY facility_id"""

INACTIVE_PERIODS = f"""WITH {_DECODED},
ordered AS (
    SELECT facility_id, ingest_ts, coalesce(status > 0, false) AS active,
        row_number() OVER w AS n,
        sum(CASE WHEN coalesce(status > 0, false) THEN 1 ELSE 0 END) OVER w AS actives,
        lead(ingest_ts) OVER w AS next_ts
    FROM decoded WHERE facility_id IS NOT NULL
    WINDOW w AS (PARTITION BY facility_id ORDER BY ingest_ts, ingest_partition, ingest_seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT facility_id, min(ingest_ts) AS started_at, max(ingest_ts) AS ended_at, count(*) AS reading_count,
    arg_max_null(next_ts, n) AS next_active_at
FROM ordered WHERE NOT active GROUP BY facility_id, actives"""

LATE_ARRIVALS = """
SELECT "partition", "offset", "timestamp", epoch_us(m) - epoch_us("timestamp") AS lateness_us
FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM feed_messages
)
WHERE "timestamp" < m"""

REPEATED_PAYLOADS = """
SELECT value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
    arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM feed_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2"""

PARTITION_OFFSETS = """
SELECT topic, "partition", count(*) AS message_count, min("offset") AS min_offset, max("offset") AS max_offset,
    min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
    count(*) FILTER (WHERE value IS NULL) AS null_values
FROM feed_messages GROUP BY topic, "partition\""""

_TEXT_BAD = "(json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') NOT IN ('NULL', 'VARCHAR'))"
_INT_BAD = (
    "(json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL' AND NOT coalesce("
    "json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(j ->> '$.{f}' AS INTEGER) IS NOT NULL, false))"
)
_COORD_OK = "coalesce(json_type(j, '$.location.{c}') IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT'), true)"
_LOCATION_BAD = (
    "(json_type(j, '$.location') IS NOT NULL AND json_type(j, '$.location') <> 'NULL' AND NOT ("
    "json_type(j, '$.location') = 'OBJECT' AND " + _COORD_OK.format(c="lon") + " AND " + _COORD_OK.format(c="lat") + "))"
)


def _bad(field: str) -> str:
    if field in ("grp_identifiant", "grp_nom", "grp_horodatage", "idobj"):
        return _TEXT_BAD.format(f=field)
    if field == "location":
        return _LOCATION_BAD
    return _INT_BAD.format(f=field)


_WIRE = ["grp_identifiant", "grp_nom", "grp_statut", "grp_disponible", "grp_exploitation",
         "grp_complet", "grp_horodatage", "idobj", "location", "disponibilite"]

QUARANTINE_BAD_MESSAGES = (
    """
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM feed_messages
),
checked AS (
    SELECT "partition", "offset", "timestamp", coalesce(json_type(j) = 'OBJECT', false) AS is_object,
        nullif(concat_ws(',', """
    + ",\n            ".join(f"CASE WHEN {_bad(f)} THEN '{f}' END" for f in _WIRE)
    + """), '') AS bad
    FROM payloads
)
SELECT "partition", "offset", "timestamp",
    CASE WHEN NOT is_object THEN 'unreadable' ELSE 'bad_field' END AS problem,
    CASE WHEN is_object THEN bad END AS fields
FROM checked WHERE NOT is_object OR bad IS NOT NULL"""
)

HOURLY_MEAN = f"SELECT {_GROUP}, avg(availability) AS avg_availability FROM reading_archive GROUP BY ALL"

UNION_SLOT_MEANS = HOURLY_MEAN

ROLLUP_SUMMARY = f"""
SELECT count(*) AS row_count, count(DISTINCT hour_of_day) AS distinct_hours
FROM ({HOURLY_MEAN})"""

ROLLUP_KEY_REJECTS = f"SELECT * FROM ({HOURLY_MEAN}) WHERE {_INTEGER_ID} IS NULL"

ROLLUP_KEY_COLLISIONS = f"""
SELECT hour_of_day, day_of_month, {_INTEGER_ID} AS facility_id, count(*) AS group_count,
    count(DISTINCT facility_name) AS name_count
FROM ({HOURLY_MEAN}) WHERE {_INTEGER_ID} IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

BUILD_ROLLUP = f"WITH {_ROLLUP}\nSELECT * FROM rollup"

ROLLUP_MERGE = f"""WITH {_ROLLUP}
SELECT * FROM rollup
UNION ALL
SELECT s.hour_of_day, s.day_of_month, s.facility_id, s.facility_name, s.latitude, s.longitude, s.avg_availability
FROM rollup_state s ANTI JOIN rollup r USING (hour_of_day, day_of_month, facility_id)"""

_ARCHIVE_COLUMNS = """ingest_ts, ingest_partition, ingest_seq, ingest_minute, facility_id, facility_name, status,
    available, capacity, full_level, observed_at_text, object_id, longitude, latitude, availability,
    hour_of_day, day_of_month"""

ARCHIVE_ROUNDTRIP = f"SELECT {_ARCHIVE_COLUMNS} FROM reading_archive"

_CALENDAR = """SELECT CAST(timezone('UTC', ingest_minute) AS DATE) AS ingest_date, hour_of_day, facility_name,
    facility_id, latitude, longitude, avg(availability) AS avg_availability"""

CALENDAR_HOURLY_MEAN = f"{_CALENDAR}\nFROM reading_archive GROUP BY ALL"

INCREMENTAL_CALENDAR_ROLLUP = f"""WITH {_ARCHIVED},
history AS (
    SELECT ingest_minute, hour_of_day, facility_name, facility_id, latitude, longitude, availability
    FROM reading_archive
    UNION ALL
    SELECT ingest_minute, hour_of_day, facility_name, facility_id, latitude, longitude, availability
    FROM archived
)
SELECT * FROM ({_CALENDAR} FROM history GROUP BY ALL) WHERE ingest_date >= DATE '2026-02-20'"""

ARCHIVE_DEDUP = f"SELECT DISTINCT {_ARCHIVE_COLUMNS} FROM reading_archive"

FULL_ROLLUP = f"""WITH {_ARCHIVED}
SELECT {_GROUP}, avg(availability) AS avg_availability
FROM (SELECT {_GROUP}, availability FROM reading_archive
      UNION ALL SELECT {_GROUP}, availability FROM archived)
GROUP BY ALL"""

STREAM_HOURLY_MEANS = f"""WITH {_ARCHIVED}
SELECT {_GROUP}, avg(availability) AS avg_availability FROM archived GROUP BY ALL"""

REBUILD_LIVE_FROM_ARCHIVE = f"""
SELECT {_LIVE_SELECT}
FROM (SELECT DISTINCT * FROM reading_archive)
WHERE status > 0 AND facility_id IS NOT NULL
{_LATEST_PER_MINUTE}"""

HOURLY_PROFILE = """
SELECT hour_of_day, avg_availability FROM rollup_state
WHERE facility_name = 'Parkhaus Ivelton Cathedral' AND day_of_month = 2
ORDER BY hour_of_day"""

_LABEL = "facility_name || ' - average free spaces at ' || CAST(hour_of_day AS VARCHAR) || 'h: ' || CAST(CAST(round_even(avg_availability, 0) AS BIGINT) AS VARCHAR)"

MAP_POINTS = f"""
SELECT facility_name, latitude, longitude, CAST(round_even(avg_availability, 0) AS BIGINT) AS availability,
    {_LABEL} AS label
FROM rollup_state
WHERE day_of_month = 2 AND hour_of_day = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL"""

SLOT_MEANS = """
SELECT facility_id, facility_name, latitude, longitude, avg_availability FROM rollup_state
WHERE day_of_month = 2 AND hour_of_day = 0"""

ROUNDED_MEANS = """
SELECT hour_of_day, day_of_month, facility_id, avg_availability,
    CAST(round_even(avg_availability, 0) AS BIGINT) AS availability
FROM rollup_state"""

MAP_POINTS_ALL_SLOTS = f"""
SELECT hour_of_day, day_of_month, facility_id, facility_name, latitude, longitude,
    CAST(round_even(avg_availability, 0) AS BIGINT) AS availability, {_LABEL} AS label
FROM rollup_state WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

HOURLY_PROFILE_GRID = """
SELECT facility_id, day_of_month, arg_max_null(facility_name, hour_of_day) AS facility_name,
    CAST(count(*) AS INTEGER) AS hours_present,
    [""" + ", ".join(f"max(avg_availability) FILTER (WHERE hour_of_day = {h})" for h in range(24)) + """] AS hourly_means
FROM rollup_state GROUP BY facility_id, day_of_month"""

POLL_RECORD_COUNTS = """
SELECT poll_id, fetched_at, http_status,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.results') = 'ARRAY'
        THEN CAST(json_array_length(body::JSON, '$.results') AS INTEGER) END AS record_count
FROM feed_polls"""

ARCHIVE_POLLS = r"""
WITH polls AS (
    SELECT poll_id, fetched_at, CAST(json_extract(body::JSON, '$.results') AS JSON[]) AS els
    FROM feed_polls
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.results') = 'ARRAY'
),
elements AS (
    SELECT poll_id, fetched_at, unnest(els) AS j, generate_subscripts(els, 1) - 1 AS pos FROM polls
)
SELECT poll_id, fetched_at AS ingest_ts, 0 AS ingest_partition, CAST(pos AS BIGINT) AS ingest_seq,
    timezone('UTC', date_trunc('minute', timezone('UTC', fetched_at))) AS ingest_minute,
    j ->> '$.grp_identifiant' AS facility_id,
    j ->> '$.grp_nom' AS facility_name,
    CASE WHEN json_type(j, '$.grp_statut') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_statut' AS INTEGER) END AS status,
    CASE WHEN json_type(j, '$.grp_disponible') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_disponible' AS INTEGER) END AS available,
    CASE WHEN json_type(j, '$.grp_exploitation') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_exploitation' AS INTEGER) END AS capacity,
    CASE WHEN json_type(j, '$.grp_complet') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.grp_complet' AS INTEGER) END AS full_level,
    j ->> '$.grp_horodatage' AS observed_at_text,
    j ->> '$.idobj' AS object_id,
    CASE WHEN json_type(j, '$.location.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j ->> '$.location.lon' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.location.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j ->> '$.location.lat' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.disponibilite') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.disponibilite' AS INTEGER) END AS availability,
    CAST(hour(timezone('UTC', fetched_at)) AS INTEGER) AS hour_of_day,
    CAST(day(timezone('UTC', fetched_at)) AS INTEGER) AS day_of_month
FROM elements"""

WEEKDAY_HOUR_AVAILABILITY = f"""WITH {_MERGED_LIVE}
SELECT facility_id, CAST(isodow(timezone('UTC', ingest_minute)) AS INTEGER) AS day_of_week,
    CAST(hour(timezone('UTC', ingest_minute)) AS INTEGER) AS hour_of_day,
    count(*) AS reading_count, avg(available_pct) AS mean_pct, min(available_pct) AS min_pct,
    max(available_pct) AS max_pct
FROM merged GROUP BY ALL"""

FACILITY_CAPACITY_CHANGES = f"""WITH {_DECODED},
ordered AS (
    SELECT facility_id, ingest_ts AS changed_at, ingest_partition, ingest_seq,
        lag(capacity) OVER (PARTITION BY facility_id ORDER BY ingest_ts, ingest_partition, ingest_seq)
            AS previous_capacity,
        capacity
    FROM decoded WHERE facility_id IS NOT NULL AND capacity IS NOT NULL
)
SELECT * FROM ordered WHERE previous_capacity IS NOT NULL AND previous_capacity <> capacity"""

FACILITY_UPTIME = f"""
WITH readings AS ({ARCHIVE_POLLS}),
readable AS (
    SELECT poll_id, CAST(timezone('UTC', fetched_at) AS DATE) AS poll_date
    FROM feed_polls
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.results') = 'ARRAY'
),
day_polls AS (SELECT poll_date, count(*) AS day_polls FROM readable GROUP BY poll_date),
per_poll AS (
    SELECT facility_id, poll_id, CAST(timezone('UTC', ingest_ts) AS DATE) AS poll_date,
        max(CASE WHEN status > 0 THEN 1 ELSE 0 END) AS active
    FROM readings WHERE facility_id IS NOT NULL GROUP BY ALL
)
SELECT facility_id, poll_date, day_polls, count(*) AS polls_seen, CAST(sum(active) AS BIGINT) AS active_polls,
    CAST(sum(active) AS DOUBLE) / day_polls AS uptime
FROM per_poll JOIN day_polls USING (poll_date)
GROUP BY facility_id, poll_date, day_polls"""

FACILITY_GAPS = f"""
WITH readings AS ({ARCHIVE_POLLS}),
numbered AS (
    SELECT poll_id, fetched_at, row_number() OVER (ORDER BY fetched_at, poll_id) AS poll_no
    FROM feed_polls
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.results') = 'ARRAY'
),
seen AS (
    SELECT DISTINCT r.facility_id, n.poll_no
    FROM readings r JOIN numbered n USING (poll_id)
    WHERE r.facility_id IS NOT NULL
),
ordered AS (
    SELECT facility_id, poll_no,
        lag(poll_no) OVER (PARTITION BY facility_id ORDER BY poll_no) AS prev,
        lead(poll_no) OVER (PARTITION BY facility_id ORDER BY poll_no) AS next
    FROM seen
),
stretches AS (
    SELECT facility_id, prev + 1 AS first_no, poll_no - 1 AS final_no, false AS ongoing
    FROM ordered WHERE prev IS NOT NULL AND poll_no - prev > 1
    UNION ALL
    SELECT facility_id, poll_no + 1, (SELECT max(poll_no) FROM numbered), true
    FROM ordered WHERE next IS NULL AND poll_no < (SELECT max(poll_no) FROM numbered)
)
SELECT s.facility_id, a.fetched_at AS first_missing_at, b.fetched_at AS last_missing_at,
    s.final_no - s.first_no + 1 AS missed_polls, s.ongoing
FROM stretches s JOIN numbered a ON a.poll_no = s.first_no JOIN numbered b ON b.poll_no = s.final_no"""

FACILITY_ID_SPELLINGS = rf"""WITH {_DECODED},
spellings AS (
    SELECT facility_id, count(*) AS message_count, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
    FROM decoded WHERE facility_id IS NOT NULL GROUP BY facility_id
),
numbered AS (
    SELECT *, CASE WHEN regexp_full_match(facility_id, '\s*[+-]?[0-9]+\s*') THEN {_INTEGER_ID}
        ELSE TRY_CAST(nullif(regexp_extract(facility_id, '^[^0-9]*([0-9]+)\s*$', 1), '') AS INTEGER) END AS facility_number
    FROM spellings
)
SELECT facility_number, facility_id, CASE WHEN facility_number IS NOT NULL THEN count(*) OVER (PARTITION BY facility_number) END AS spelling_count,
    message_count, first_seen, last_seen
FROM numbered"""

# A car park is an integer facility id.
_CAR_PARKS = _DECODED + f""",
car_parks AS (SELECT {_INTEGER_ID} AS car_park, * FROM decoded WHERE {_INTEGER_ID} IS NOT NULL)"""

_DISTANCE = """2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEARBY_ALTERNATIVES = f"""WITH {_CAR_PARKS},
latest AS (
    SELECT * FROM car_parks
    QUALIFY row_number() OVER (PARTITION BY car_park ORDER BY ingest_ts DESC, ingest_partition DESC, ingest_seq DESC) = 1
),
pairs AS (
    SELECT a.car_park AS facility_id, b.car_park AS alternative_id, {_DISTANCE} AS distance_m,
        b.facility_name AS alternative_name, b.available, b.ingest_ts AS read_at
    FROM latest a JOIN latest b ON a.car_park <> b.car_park AND b.status > 0 AND b.available > b.full_level
)
SELECT facility_id, alternative_id, row_number() OVER (PARTITION BY facility_id ORDER BY distance_m, alternative_id) AS place,
    distance_m, alternative_name, available, read_at
FROM pairs WHERE distance_m <= 1000"""

FREE_SPACES_BY_HOUR = f"""WITH {_CAR_PARKS},
hours AS (
    SELECT unnest(generate_series(min(epoch_us(ingest_ts)) // 3600000000 + 1, max(epoch_us(ingest_ts)) // 3600000000 + 1)) AS h FROM car_parks
),
states AS (
    SELECT h, c.* FROM hours JOIN car_parks c ON epoch_us(c.ingest_ts) < h * 3600000000
    QUALIFY row_number() OVER (PARTITION BY h, car_park ORDER BY ingest_ts DESC, ingest_partition DESC, ingest_seq DESC) = 1
)
SELECT make_timestamptz(h * 3600000000) AS hour_end, count(*) AS known_count, count(*) FILTER (status > 0) AS open_count,
    CAST(coalesce(sum(greatest(coalesce(available, 0), 0)) FILTER (status > 0), 0) AS BIGINT) AS free_spaces,
    CAST(coalesce(sum(coalesce(capacity, 0)) FILTER (status > 0), 0) AS BIGINT) AS capacity
FROM states GROUP BY h"""

DAILY_FEED_REPORT = f"""WITH {_DECODED},
counted AS ({POLL_RECORD_COUNTS}),
polled AS (
    SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS d, count(*) AS polls, count(DISTINCT epoch_us(fetched_at) // 300000000) AS slots,
        count(*) FILTER (record_count IS NULL) AS failed, count(*) FILTER (record_count = 0) AS empty, sum(record_count) AS readings
    FROM counted GROUP BY d
),
sent AS (
    SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS d, count(*) AS messages, count(DISTINCT facility_id) AS facilities
    FROM decoded GROUP BY d
),
unread AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d, count(*) AS n
    FROM payloads WHERE coalesce(json_type(j), '') <> 'OBJECT' GROUP BY d
),
days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT d FROM polled UNION ALL SELECT d FROM sent)
)
SELECT days.d AS report_date, coalesce(polls, 0) AS polls, 288 - coalesce(slots, 0) AS missed_slots, coalesce(failed, 0) AS failed_polls,
    coalesce(empty, 0) AS empty_polls, CAST(coalesce(readings, 0) AS BIGINT) AS polled_readings, coalesce(messages, 0) AS messages,
    coalesce(n, 0) AS unreadable_messages, coalesce(facilities, 0) AS facilities
FROM days LEFT JOIN polled USING (d) LEFT JOIN sent USING (d) LEFT JOIN unread USING (d)"""

STREAM_FULL_PERIODS = f"""WITH {_DECODED},
ordered AS (
    SELECT facility_id, ingest_ts, available, available <= full_level AS is_full, row_number() OVER w AS n,
        sum(CASE WHEN available <= full_level THEN 0 ELSE 1 END) OVER w AS free_readings, lead(ingest_ts) OVER w AS next_ts
    FROM decoded WHERE status > 0 AND facility_id IS NOT NULL AND available IS NOT NULL AND full_level IS NOT NULL
    WINDOW w AS (PARTITION BY facility_id ORDER BY ingest_ts, ingest_partition, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT facility_id, min(ingest_ts) AS started_at, max(ingest_ts) AS ended_at, count(*) AS reading_count, min(available) AS least_available,
    arg_max_null(next_ts, n) AS free_again_at
FROM ordered WHERE is_full GROUP BY facility_id, free_readings"""

STREAM_POLLS_TO_LIVE = f"""WITH polled AS (
    SELECT poll_id, ingest_ts, ingest_seq AS position, * EXCLUDE (poll_id, ingest_ts, ingest_seq) FROM ({ARCHIVE_POLLS})
),
fresh AS (
    SELECT {_LIVE_SELECT.replace("ingest_seq", "0 AS ingest_seq").replace("ingest_partition", "0 AS ingest_part", 1)}, 1 AS published, poll_id, position
    FROM polled WHERE status > 0 AND facility_id IS NOT NULL
),
candidates AS (
    SELECT * EXCLUDE (ingest_part, ingest_seq) FROM fresh
    UNION ALL BY NAME SELECT * EXCLUDE (ingest_partition, ingest_seq), 0 AS published, 0 AS poll_id, 0 AS position FROM live_state
)
SELECT ingest_ts, ingest_minute, facility_id, facility_name, status, available, capacity, full_level, object_id, longitude, latitude,
    availability, observed_at, available_pct, is_fresh
FROM candidates
QUALIFY row_number() OVER (PARTITION BY facility_id, ingest_minute ORDER BY ingest_ts DESC, published DESC, poll_id DESC, position DESC) = 1"""

REFRESH_MAP_DATA = f"""WITH {_ARCHIVED},
extended AS (
    SELECT {_ARCHIVE_COLUMNS} FROM reading_archive
    UNION ALL SELECT {_ARCHIVE_COLUMNS} FROM archived a
    WHERE NOT EXISTS (FROM reading_archive r WHERE r.ingest_partition = a.ingest_partition AND r.ingest_seq = a.ingest_seq)
),
{_ROLLUP.replace("reading_archive", "extended")},
serving AS (
    SELECT * FROM rollup
    UNION ALL BY NAME SELECT * FROM rollup_state s WHERE NOT EXISTS (
        FROM rollup r WHERE r.hour_of_day = s.hour_of_day AND r.day_of_month = s.day_of_month AND r.facility_id = s.facility_id)
)
{MAP_POINTS_ALL_SLOTS.strip().replace("rollup_state", "serving")}"""

STREAM_UNUSUAL_READINGS = f"""WITH {_ARCHIVED},
usual AS (
    SELECT facility_id, hour_of_day, avg(availability) AS usual_mean, stddev_samp(availability) AS usual_sd
    FROM reading_archive WHERE facility_id IS NOT NULL AND availability IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
)
SELECT ingest_partition, ingest_seq, ingest_ts, facility_id, facility_name, hour_of_day, availability, usual_mean, usual_sd
FROM archived JOIN usual USING (facility_id, hour_of_day) WHERE abs(availability - usual_mean) > 3 * usual_sd"""

FIVE_MINUTE_CURVES = f"""WITH {_DECODED},
history AS (
    SELECT {_INTEGER_ID} AS facility_id, availability, epoch_us(ingest_ts) AS at_us, (ingest_ts, ingest_partition, ingest_seq, archived) AS place
    FROM (
        SELECT facility_id, availability, ingest_ts, ingest_partition, ingest_seq, 1 AS archived FROM reading_archive
        UNION ALL SELECT facility_id, availability, ingest_ts, ingest_partition, ingest_seq, 0 FROM decoded
    ) WHERE {_INTEGER_ID} IS NOT NULL
),
marks AS (
    SELECT facility_id, unnest(range((min(at_us) // 86400000000) * 288, (max(at_us) // 86400000000 + 1) * 288)) AS mark FROM history GROUP BY facility_id
),
readings AS (SELECT facility_id, at_us, arg_max_null(availability, place) AS availability FROM history GROUP BY facility_id, at_us),
taken AS (
    SELECT m.facility_id, m.mark, CASE WHEN m.mark * 300000000 - r.at_us <= 900000000 THEN r.availability END AS v
    FROM (SELECT *, mark * 300000000 AS until FROM marks) m ASOF LEFT JOIN readings r ON m.facility_id = r.facility_id AND m.until >= r.at_us
)
SELECT facility_id, CAST(make_timestamp(mark // 288 * 86400000000) AS DATE) AS reading_date, CAST(count(v) AS INTEGER) AS known_count,
    list(v ORDER BY mark) AS free_spaces
FROM taken GROUP BY facility_id, mark // 288"""

REPAIR_AFTER_OUTAGE = f"""WITH {_ARCHIVED},
polled AS (SELECT *, CAST(ingest_seq AS INTEGER) AS position FROM ({ARCHIVE_POLLS})),
missing AS (
    SELECT * FROM polled p WHERE facility_id IS NOT NULL AND NOT EXISTS (
        FROM archived a WHERE a.facility_id = p.facility_id AND epoch_us(a.ingest_ts) // 300000000 = epoch_us(p.ingest_ts) // 300000000)
),
candidates AS (
    SELECT facility_id, ingest_minute, ingest_ts, 1 AS repaired, poll_id, position FROM missing WHERE status > 0
    UNION ALL SELECT facility_id, ingest_minute, ingest_ts, 0, NULL, NULL FROM live_state
    UNION ALL SELECT facility_id, ingest_minute, ingest_ts, 0, NULL, NULL FROM archived WHERE status > 0 AND facility_id IS NOT NULL
),
held AS (
    SELECT poll_id, position FROM candidates
    QUALIFY row_number() OVER (PARTITION BY facility_id, ingest_minute ORDER BY ingest_ts DESC, repaired DESC, poll_id DESC, position DESC) = 1
)
SELECT poll_id, position, ingest_ts, ingest_minute, facility_id, facility_name, status, available, capacity, full_level, observed_at_text,
    object_id, longitude, latitude, availability, (poll_id, position) IN (SELECT (poll_id, position) FROM held WHERE poll_id IS NOT NULL) AS in_live
FROM missing"""

OVERFLOW_TO_NEIGHBOURS = f"""WITH {_CAR_PARKS},
placed AS (
    SELECT * FROM car_parks WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_park ORDER BY ingest_ts DESC, ingest_partition DESC, ingest_seq DESC) = 1
),
pairs AS (SELECT a.car_park AS facility_id, b.car_park AS neighbour_id FROM placed a JOIN placed b ON a.car_park <> b.car_park AND {_DISTANCE} <= 1000),
states AS (
    SELECT car_park AS facility_id, ingest_ts, available <= full_level AS is_full FROM car_parks
    WHERE status > 0 AND available IS NOT NULL AND full_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_park, ingest_ts ORDER BY ingest_partition DESC, ingest_seq DESC) = 1
),
readings AS (
    SELECT p.facility_id, p.neighbour_id, c.ingest_ts, {_PCT} AS pct
    FROM car_parks c JOIN pairs p ON c.car_park = p.neighbour_id WHERE status > 0 AND {_PCT} IS NOT NULL
)
SELECT r.facility_id, r.neighbour_id, CAST(hour(timezone('UTC', r.ingest_ts)) AS INTEGER) AS hour_of_day,
    count(*) FILTER (is_full) AS full_count, count(*) FILTER (NOT is_full) AS other_count,
    avg(pct) FILTER (is_full) AS full_pct, avg(pct) FILTER (NOT is_full) AS other_pct
FROM readings r ASOF JOIN states s ON r.facility_id = s.facility_id AND r.ingest_ts >= s.ingest_ts
GROUP BY ALL"""

RETIRE_OLD_READINGS = """
SELECT CAST(timezone('UTC', ingest_minute) AS DATE) AS ingest_date, hour_of_day, facility_name, facility_id, latitude, longitude,
    count(*) AS reading_count, count(availability) AS value_count, CAST(sum(availability) AS BIGINT) AS availability_sum,
    min(availability) AS least, max(availability) AS greatest
FROM reading_archive WHERE timezone('UTC', ingest_minute) < TIMESTAMP '2026-02-01' GROUP BY ALL"""

# Query name -> reference SQL. Jobs whose output is JSON text (message
# values), approximate (percentiles), a sample (preview) or a forecast have
# no entry; their tests use round trips, bounds or held-out data instead.
REFERENCE_SQL = {
    "poll_record_counts": POLL_RECORD_COUNTS,
    "archive_polls": ARCHIVE_POLLS,
    "decode_messages": DECODE_MESSAGES,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
    "minute_and_slot": MINUTE_AND_SLOT,
    "archive_messages": ARCHIVE_MESSAGES,
    "stream_archive": ARCHIVE_MESSAGES,
    "stream_archive_timed": ARCHIVE_MESSAGES,
    "stream_fanout": ARCHIVE_MESSAGES,
    "active_readings": ACTIVE_READINGS,
    "parse_observed_time": PARSE_OBSERVED_TIME,
    "percent_available": PERCENT_AVAILABLE,
    "freshness_flags": FRESHNESS_FLAGS,
    "live_rows": LIVE_ROWS,
    "live_clustered_export": LIVE_ROWS,
    "stream_live_upsert": STREAM_LIVE_UPSERT,
    "compact_live_table": STREAM_LIVE_UPSERT,
    "weekday_hour_availability": WEEKDAY_HOUR_AVAILABILITY,
    "facility_capacity_changes": FACILITY_CAPACITY_CHANGES,
    "facility_uptime": FACILITY_UPTIME,
    "facility_gaps": FACILITY_GAPS,
    "latest_status_per_facility": LATEST_STATUS_PER_FACILITY,
    "stream_latest_status": LATEST_STATUS_PER_FACILITY,
    "stale_facilities": STALE_FACILITIES,
    "freshness_summary": FRESHNESS_SUMMARY,
    "live_key_rejects": LIVE_KEY_REJECTS,
    "facility_directory": FACILITY_DIRECTORY,
    "facility_name_history": FACILITY_NAME_HISTORY,
    "source_lag_by_facility": SOURCE_LAG_BY_FACILITY,
    "inactive_periods": INACTIVE_PERIODS,
    "late_arrivals": LATE_ARRIVALS,
    "repeated_payloads": REPEATED_PAYLOADS,
    "partition_offsets": PARTITION_OFFSETS,
    "hourly_mean": HOURLY_MEAN,
    "union_slot_means": UNION_SLOT_MEANS,
    "rollup_summary": ROLLUP_SUMMARY,
    "rollup_key_rejects": ROLLUP_KEY_REJECTS,
    "rollup_key_collisions": ROLLUP_KEY_COLLISIONS,
    "build_rollup": BUILD_ROLLUP,
    "rollup_merge": ROLLUP_MERGE,
    "archive_roundtrip": ARCHIVE_ROUNDTRIP,
    "calendar_hourly_mean": CALENDAR_HOURLY_MEAN,
    "incremental_calendar_rollup": INCREMENTAL_CALENDAR_ROLLUP,
    "archive_dedup": ARCHIVE_DEDUP,
    "full_rollup": FULL_ROLLUP,
    "stream_hourly_means": STREAM_HOURLY_MEANS,
    "rebuild_live_from_archive": REBUILD_LIVE_FROM_ARCHIVE,
    "hourly_profile": HOURLY_PROFILE,
    "map_points": MAP_POINTS,
    "slot_means": SLOT_MEANS,
    "rounded_means": ROUNDED_MEANS,
    "map_points_all_slots": MAP_POINTS_ALL_SLOTS,
    "hourly_profile_grid": HOURLY_PROFILE_GRID,
    "facility_id_spellings": FACILITY_ID_SPELLINGS,
    "free_spaces_by_hour": FREE_SPACES_BY_HOUR,
    "daily_feed_report": DAILY_FEED_REPORT,
    "stream_full_periods": STREAM_FULL_PERIODS,
    "stream_polls_to_live": STREAM_POLLS_TO_LIVE,
    "refresh_map_data": REFRESH_MAP_DATA,
    "stream_unusual_readings": STREAM_UNUSUAL_READINGS,
    "five_minute_curves": FIVE_MINUTE_CURVES,
    "repair_after_outage": REPAIR_AFTER_OUTAGE,
    "overflow_to_neighbours": OVERFLOW_TO_NEIGHBOURS,
    "retire_old_readings": RETIRE_OLD_READINGS,
}
