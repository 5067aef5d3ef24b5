"""DuckDB SQL stating what the request-version and feed queries return."""

from requestlens.config import RAW_COLUMNS

PARSED = (
    "coalesce(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'), try_strptime({c}, '%d/%m/%Y %I:%M:%S %p'), "
    "try_strptime({c}, '%m/%d/%Y %H:%M:%S'), try_strptime({c}, '%d/%m/%Y %H:%M:%S'))"
)

_EVENT = (
    "epoch(coalesce(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'), try_strptime({c}, '%d/%m/%Y %I:%M:%S %p'), "
    "try_strptime({c}, '%m/%d/%Y %H:%M:%S'), try_strptime({c}, '%d/%m/%Y %H:%M:%S')))"
)

_OTHER_COLUMNS = [c for c in RAW_COLUMNS if c not in ("unique_key", "status", "closed_date", "created_date")]

NEWEST_SNAPSHOTS_SQL = f"""
SELECT * FROM service_requests
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY
  {_EVENT.format(c='resolution_action_updated_date')} DESC NULLS LAST, (closed_date IS NOT NULL AND closed_date <> '') DESC,
  {", ".join(f"{c} COLLATE C DESC NULLS LAST" for c in ("status", "closed_date", "created_date", *_OTHER_COLUMNS))}) = 1"""

LATEST_REQUEST_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY
      {_EVENT.format(c='resolution_action_updated_date')} DESC NULLS LAST,
      (closed_date IS NOT NULL AND closed_date <> '') DESC,
      status COLLATE C DESC NULLS LAST, closed_date COLLATE C DESC NULLS LAST, created_date COLLATE C DESC NULLS LAST,
      complaint_type COLLATE C DESC NULLS LAST, resolution_action_updated_date COLLATE C DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY unique_key) AS versions
  FROM service_requests)
SELECT unique_key, created_date, closed_date, status, resolution_action_updated_date, complaint_type, versions
FROM ranked WHERE rn = 1"""

UPSERT_STATUS_UPDATES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY
      {_EVENT.format(c='resolution_action_updated_date')} DESC NULLS LAST,
      (closed_date IS NOT NULL AND closed_date <> '') DESC,
      status COLLATE C DESC NULLS LAST, closed_date COLLATE C DESC NULLS LAST, created_date COLLATE C DESC NULLS LAST,
      complaint_type COLLATE C DESC NULLS LAST, resolution_action_updated_date COLLATE C DESC NULLS LAST) AS rn
  FROM service_requests),
req AS (SELECT unique_key, status, closed_date, resolution_action_updated_date,
               {_EVENT.format(c='resolution_action_updated_date')} AS ev FROM ranked WHERE rn = 1),
msg AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY ev DESC NULLS LAST, update_id DESC) AS rn
  FROM (SELECT DISTINCT update_id, unique_key, status, closed_date, resolution_action_updated_date,
               {_EVENT.format(c='resolution_action_updated_date')} AS ev FROM request_updates)),
win AS (SELECT * FROM msg WHERE rn = 1)
SELECT r.unique_key,
  CASE WHEN w.ev > coalesce(r.ev, -1e18) THEN coalesce(w.status, r.status) ELSE r.status END AS status,
  CASE WHEN w.ev > coalesce(r.ev, -1e18) THEN coalesce(w.closed_date, r.closed_date) ELSE r.closed_date END AS closed_date,
  CASE WHEN w.ev > coalesce(r.ev, -1e18) THEN coalesce(w.resolution_action_updated_date, r.resolution_action_updated_date)
       ELSE r.resolution_action_updated_date END AS resolution_action_updated_date,
  CASE WHEN w.ev > coalesce(r.ev, -1e18) THEN w.update_id END AS last_update_id
FROM req r LEFT JOIN win w ON w.unique_key = r.unique_key"""

STREAM_STATUS_UPDATES_SQL = f"""
WITH msg AS (
  SELECT DISTINCT update_id, unique_key, status, closed_date, resolution_action_updated_date,
         {_EVENT.format(c='resolution_action_updated_date')} AS ev FROM request_updates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY ev DESC NULLS LAST, update_id DESC) AS rn,
         count(*) OVER (PARTITION BY unique_key) AS messages FROM msg)
SELECT unique_key, status, closed_date, resolution_action_updated_date, update_id, messages FROM ranked WHERE rn = 1"""

STREAM_HOURLY_CLOSURES_SQL = """
WITH msg AS (
  SELECT DISTINCT update_id, unique_key, status, resolution_action_updated_date FROM request_updates),
closing AS (
  SELECT unique_key, coalesce(try_strptime(resolution_action_updated_date, '%m/%d/%Y %I:%M:%S %p'),
      try_strptime(resolution_action_updated_date, '%d/%m/%Y %I:%M:%S %p'),
      try_strptime(resolution_action_updated_date, '%m/%d/%Y %H:%M:%S'),
      try_strptime(resolution_action_updated_date, '%d/%m/%Y %H:%M:%S')) AS ts
  FROM msg WHERE lower(trim(status)) = 'closed')
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS closures, count(DISTINCT unique_key) AS requests
FROM closing WHERE ts IS NOT NULL GROUP BY 1"""

OPEN_REQUEST_BACKLOG_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY
      {_EVENT.format(c='resolution_action_updated_date')} DESC NULLS LAST,
      (closed_date IS NOT NULL AND closed_date <> '') DESC,
      status COLLATE C DESC NULLS LAST, closed_date COLLATE C DESC NULLS LAST, created_date COLLATE C DESC NULLS LAST,
      complaint_type COLLATE C DESC NULLS LAST, resolution_action_updated_date COLLATE C DESC NULLS LAST,
      borough COLLATE C DESC NULLS LAST, incident_zip COLLATE C DESC NULLS LAST) AS rn
  FROM service_requests),
latest AS (
  SELECT r.*, CASE WHEN regexp_full_match(substr(incident_zip, 1, 5), '[0-9]{{5}}') THEN substr(incident_zip, 1, 5) END AS zip5
  FROM ranked r WHERE rn = 1
    AND complaint_type IN (SELECT complaint_type FROM complaint_types WHERE issue_category IS NOT NULL)),
area AS (
  SELECT l.*, coalesce(upper(l.borough), z.borough) AS borough2
  FROM latest l LEFT JOIN zip_ranges z ON TRY_CAST(l.zip5 AS INTEGER) > z.zip_low AND TRY_CAST(l.zip5 AS INTEGER) < z.zip_high),
timed AS (
  SELECT borough2 AS borough, complaint_type,
    year({PARSED.format(c='created_date')}) * 12 + month({PARSED.format(c='created_date')}) - 1 AS m_from,
    year({PARSED.format(c='closed_date')}) * 12 + month({PARSED.format(c='closed_date')}) - 2 AS m_before,
    (closed_date IS NOT NULL AND closed_date <> '') AS has_closing
  FROM area),
usable AS (SELECT * FROM timed WHERE m_from IS NOT NULL AND (NOT has_closing OR m_before IS NOT NULL)),
bounds AS (SELECT max(m_from) AS last FROM usable),
months AS (
  SELECT u.borough, u.complaint_type, g.m
  FROM usable u, bounds b, generate_series(u.m_from, least(coalesce(u.m_before, b.last), b.last)) AS g(m)
  WHERE coalesce(u.m_before, b.last) >= u.m_from)
SELECT last_day(make_date(CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1)) AS month_end,
       borough, complaint_type, count(*) AS open_requests
FROM months GROUP BY 1, 2, 3"""

AGENCY_CLOSURE_RATE_SQL = f"""
WITH timed AS (
  SELECT agency, unique_key, {PARSED.format(c='created_date')} AS created, {PARSED.format(c='closed_date')} AS closed
  FROM service_requests),
requests AS (
  SELECT agency, CAST(date_trunc('month', created) AS DATE) AS month, unique_key,
    coalesce(bool_or(closed > created AND closed <= created + INTERVAL 7 DAY), false) AS in_time
  FROM timed WHERE created IS NOT NULL GROUP BY 1, 2, 3)
SELECT agency, month, count(*) AS requests, count_if(in_time) AS closed_within_week,
  count_if(in_time) / count(*) AS closure_rate
FROM requests GROUP BY 1, 2"""


STATUS_AT_MONTH_END_SQL = f"""
WITH keys AS (
  SELECT unique_key, date_trunc('month', min({PARSED.format(c='created_date')})) AS created
  FROM service_requests GROUP BY 1),
months AS (
  SELECT unique_key, unnest(generate_series(created, (SELECT date_trunc('month', max(received_at)) FROM request_updates), INTERVAL 1 MONTH)) AS month
  FROM keys WHERE created IS NOT NULL),
known AS (
  SELECT m.unique_key, month, (
    SELECT arg_max(lower(regexp_replace(u.status, '^\\s+|\\s+$', '', 'g')),
                   {{'event': coalesce({_EVENT.format(c='u.resolution_action_updated_date')}, -1e18), 'id': u.update_id}})
    FROM request_updates u
    WHERE u.unique_key = m.unique_key AND u.status IS NOT NULL AND u.received_at < m.month + INTERVAL 1 MONTH) AS known_status
  FROM months m),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY month)
          - row_number() OVER (PARTITION BY unique_key, known_status ORDER BY month) AS run FROM known)
SELECT unique_key, CAST(min(month) AS DATE) AS first_month, CAST(max(month) AS DATE) AS last_month, known_status
FROM marked GROUP BY unique_key, known_status, run"""

STATUS_TRANSITIONS_SQL = f"""
WITH newest AS ({NEWEST_SNAPSHOTS_SQL}),
messages AS (
  SELECT DISTINCT unique_key, update_id, {_EVENT.format(c='resolution_action_updated_date')} AS told,
         lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status FROM request_updates),
marked AS (
  SELECT *, lag(status) OVER (PARTITION BY unique_key ORDER BY told, update_id) AS before
  FROM messages WHERE told IS NOT NULL AND status IS NOT NULL),
stays AS (
  SELECT unique_key, status, told, lead(status) OVER stay AS next_status, lead(told) OVER stay AS until
  FROM marked WHERE before IS DISTINCT FROM status WINDOW stay AS (PARTITION BY unique_key ORDER BY told, update_id))
SELECT n.agency, s.status, s.next_status, count(*) AS transitions, avg(until - told) / 3600 AS mean_hours
FROM stays s LEFT JOIN newest n ON n.unique_key = s.unique_key WHERE next_status IS NOT NULL GROUP BY 1, 2, 3"""

RECONCILE_FEED_SQL = f"""
WITH sides AS (
  SELECT f.unique_key, e.unique_key IS NULL AS unknown, e.status AS export_status, f.status AS feed_status,
         CAST({_EVENT.format(c='e.closed_date')} AS BIGINT) AS export_closing_timestamp,
         CAST({_EVENT.format(c='f.closed_date')} AS BIGINT) AS feed_closing_timestamp,
         coalesce(lower(regexp_replace(e.status, '^\\s+|\\s+$', '', 'g')) = 'closed', false) AS export_closed,
         coalesce(lower(regexp_replace(f.status, '^\\s+|\\s+$', '', 'g')) = 'closed', false) AS feed_closed
  FROM ({STREAM_STATUS_UPDATES_SQL}) f LEFT JOIN ({LATEST_REQUEST_VERSIONS_SQL}) e ON e.unique_key = f.unique_key)
SELECT unique_key,
       CASE WHEN unknown THEN 'unknown_request' WHEN feed_closed AND NOT export_closed THEN 'closed_in_feed_only'
            WHEN export_closed AND NOT feed_closed THEN 'closed_in_export_only' ELSE 'closing_differs' END AS issue,
       export_status, feed_status, export_closing_timestamp, feed_closing_timestamp
FROM sides
WHERE unknown OR feed_closed <> export_closed
   OR (feed_closed AND export_closed AND export_closing_timestamp IS DISTINCT FROM feed_closing_timestamp)"""
