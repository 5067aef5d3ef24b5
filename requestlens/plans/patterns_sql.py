"""DuckDB SQL stating what the queries on patterns in time and space return."""

from requestlens.plans.cleaning_sql import CLEANED_REQUESTS_SQL
from requestlens.plans.feed_sql import NEWEST_SNAPSHOTS_SQL, PARSED

_WITH = f"WITH RECURSIVE cleaned AS ({CLEANED_REQUESTS_SQL})"

CLOSING_TIME_CURVE_SQL = f"""
WITH newest AS ({NEWEST_SNAPSHOTS_SQL}),
bounds AS (SELECT max({PARSED.format(c='created_date')}) AS until FROM service_requests),
timed AS (
  SELECT complaint_type, {PARSED.format(c='created_date')} AS created, {PARSED.format(c='closed_date')} AS closing, until,
         closed_date IS NULL OR closed_date = '' AS unclosed
  FROM newest, bounds
  WHERE complaint_type IN (SELECT complaint_type FROM complaint_types WHERE issue_category IS NOT NULL)),
durations AS (
  SELECT complaint_type, NOT (unclosed OR closing > until) AS closed,
         epoch(CASE WHEN unclosed OR closing > until THEN until ELSE closing END) - epoch(created) AS seconds
  FROM timed WHERE created IS NOT NULL AND (unclosed OR closing > created)),
steps AS (
  SELECT complaint_type, seconds, count(*) FILTER (closed) AS closed,
         sum(count(*)) OVER (PARTITION BY complaint_type ORDER BY seconds DESC) AS lasting
  FROM durations GROUP BY 1, 2)
SELECT complaint_type, hours, CAST((SELECT count(*) FROM durations d WHERE d.complaint_type = s.complaint_type) AS BIGINT) AS requests,
       CAST(coalesce(sum(closed) FILTER (seconds <= hours * 3600), 0) AS BIGINT) AS closed,
       coalesce(product(1 - closed / lasting) FILTER (seconds <= hours * 3600), 1.0) AS open_share
FROM steps s, (SELECT CAST(unnest([1, 6, 24, 72, 168, 336, 720, 2160]) AS INTEGER) AS hours)
GROUP BY 1, 2"""

REQUEST_HOTSPOTS_SQL = f"""{_WITH},
cells AS (
  SELECT complaint_type, CAST(floor(latitude * 200) AS INTEGER) AS lat_cell, CAST(floor(longitude * 200) AS INTEGER) AS lon_cell,
         count(*) AS requests, sum(latitude) AS lat, sum(longitude) AS lon
  FROM cleaned WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2, 3),
dense AS (
  SELECT * FROM (SELECT *, avg(requests) OVER (PARTITION BY complaint_type) AS usual FROM cells) WHERE requests >= 3 * usual),
reach AS (
  SELECT complaint_type, lat_cell, lon_cell, lat_cell AS to_lat, lon_cell AS to_lon FROM dense
  UNION
  SELECT r.complaint_type, r.lat_cell, r.lon_cell, d.lat_cell, d.lon_cell
  FROM reach r JOIN dense d ON d.complaint_type = r.complaint_type AND abs(d.lat_cell - r.to_lat) <= 1 AND abs(d.lon_cell - r.to_lon) <= 1),
spots AS (
  SELECT complaint_type, lat_cell, lon_cell, min({{'lat_cell': to_lat, 'lon_cell': to_lon}}) AS spot FROM reach GROUP BY 1, 2, 3)
SELECT complaint_type, spot.lat_cell AS lat_cell, spot.lon_cell AS lon_cell, count(*) AS cells, CAST(sum(requests) AS BIGINT) AS requests,
       sum(lat) / sum(requests) AS latitude, sum(lon) / sum(requests) AS longitude
FROM spots JOIN dense USING (complaint_type, lat_cell, lon_cell) GROUP BY complaint_type, spot"""

COMPLAINT_BURSTS_SQL = f"""{_WITH},
marked AS (
  SELECT *, coalesce(creation_timestamp - lag(creation_timestamp) OVER place >= 21600, true) AS starts
  FROM cleaned WINDOW place AS (PARTITION BY complaint_type, incident_zip ORDER BY creation_timestamp)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY complaint_type, incident_zip ORDER BY creation_timestamp, starts DESC ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked)
SELECT complaint_type, incident_zip, min(creation_timestamp) AS first_creation_timestamp,
       max(creation_timestamp) AS last_creation_timestamp, count(DISTINCT unique_key) AS requests
FROM numbered GROUP BY complaint_type, incident_zip, burst HAVING count(DISTINCT unique_key) > 1"""

VOLUME_FORECAST_SQL = f"""{_WITH},
dated AS (SELECT issue_category, CAST(make_timestamp(creation_timestamp * 1000000) AS DATE) AS day FROM cleaned),
bounds AS (SELECT min(day) AS first_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS days FROM dated),
daily AS (
  SELECT c.issue_category, CAST(g.number AS INTEGER) AS number, (SELECT count(*) FROM dated d
           WHERE d.issue_category = c.issue_category AND d.day = first_day + CAST(g.number AS INTEGER)) AS requests
  FROM (SELECT DISTINCT issue_category FROM dated) c, bounds, generate_series(0, days - 1) AS g(number)),
states AS (
  SELECT issue_category, 7 AS known, avg(requests) AS level, [r - avg(requests) FOR r IN list(CAST(requests AS DOUBLE) ORDER BY number)] AS season
  FROM daily WHERE number < 7 GROUP BY 1
  UNION ALL
  SELECT s.issue_category, known + 1, level + 0.2 * (requests - level - season[known % 7 + 1]),
         [CASE WHEN i = known % 7 + 1 THEN season[i] + 0.1 * (requests - level - season[i]) ELSE season[i] END FOR i IN range(1, 8)]
  FROM states s JOIN daily d ON d.issue_category = s.issue_category AND d.number = s.known)
SELECT s.issue_category, first_day + CAST(known + g.ahead AS INTEGER) AS day, d.requests,
       greatest(level + season[(known + g.ahead) % 7 + 1], 0) AS predicted_requests
FROM states s CROSS JOIN bounds CROSS JOIN generate_series(0, 27) AS g(ahead)
LEFT JOIN daily d ON d.issue_category = s.issue_category AND d.number = known + g.ahead
WHERE known >= 56 AND (days - known) % 28 = 0"""

VOLUME_CUBE_SQL = f"""{_WITH},
years AS (SELECT *, CAST(year(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_year FROM cleaned)
SELECT concat_ws(',', CASE WHEN grouping(borough) = 1 THEN 'borough' END, CASE WHEN grouping(issue_category) = 1 THEN 'issue_category' END,
                 CASE WHEN grouping(creation_year) = 1 THEN 'creation_year' END) AS summed_over,
       borough, issue_category, creation_year, count(*) AS requests
FROM years GROUP BY CUBE (borough, issue_category, creation_year) HAVING count(*) > 0"""

ADDRESS_MATCHES_SQL = """
WITH RECURSIVE located AS (
  SELECT unique_key, substr(incident_zip, 1, 5) AS zip, incident_address,
         trim(regexp_replace(upper(incident_address), '\\s+', ' ', 'g'), ' ') AS plain
  FROM service_requests
  WHERE regexp_matches(incident_address, '[0-9]') AND regexp_full_match(substr(incident_zip, 1, 5), '[0-9]{5}')),
kinds AS (SELECT unnest(['AVE', 'BLVD', 'CT', 'DR', 'LN', 'PKWY', 'PL', 'RD', 'ST']) AS short,
                 unnest(['AVENUE', 'BOULEVARD', 'COURT', 'DRIVE', 'LANE', 'PARKWAY', 'PLACE', 'ROAD', 'STREET']) AS full_name),
named AS (
  SELECT l.*, CASE WHEN short IS NULL THEN plain ELSE left(plain, length(plain) - length(short)) || full_name END AS address
  FROM located l LEFT JOIN kinds ON short = list_last(string_split(plain, ' '))),
addresses AS (
  SELECT zip, address, count(DISTINCT unique_key) AS known,
         list_filter(string_split(address, ' '), lambda w: regexp_matches(w, '[0-9]')) AS numbers
  FROM named GROUP BY zip, address),
near AS (
  SELECT a.zip, a.address, b.address AS other
  FROM addresses a JOIN addresses b ON a.zip = b.zip AND a.numbers = b.numbers AND levenshtein(a.address, b.address) <= 2),
reach AS (
  SELECT zip, address, address AS other FROM addresses
  UNION
  SELECT r.zip, r.address, n.other FROM reach r JOIN near n ON n.zip = r.zip AND n.address = r.other),
ranked AS (
  SELECT r.zip, r.address, r.other, row_number() OVER (PARTITION BY r.zip, r.address ORDER BY a.known DESC, r.other COLLATE C) AS place
  FROM reach r JOIN addresses a ON a.zip = r.zip AND a.address = r.other)
SELECT n.zip AS incident_zip, incident_address, r.other AS building, count(DISTINCT unique_key) AS requests
FROM named n JOIN ranked r ON r.zip = n.zip AND r.address = n.address AND r.place = 1 GROUP BY 1, 2, 3"""
