"""DuckDB SQL stating what the cleaning queries return, over the raw tables
registered as views under their own names. Tests compare the Spark results
with these statements."""

# Parsed dates: the four layouts, first valid whole-text reading wins.
_PARSE = (
    "coalesce(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'), "
    "try_strptime({c}, '%d/%m/%Y %I:%M:%S %p'), "
    "try_strptime({c}, '%m/%d/%Y %H:%M:%S'), "
    "try_strptime({c}, '%d/%m/%Y %H:%M:%S'))"
)

PARSED_TIMESTAMPS_SQL = f"""
SELECT unique_key, created_date, closed_date,
       CAST(epoch({_PARSE.format(c='created_date')}) AS BIGINT) AS creation_timestamp,
       CAST(epoch({_PARSE.format(c='closed_date')}) AS BIGINT) AS closing_timestamp
FROM service_requests
"""

NORMALIZED_ZIP_SQL = """
CASE WHEN regexp_full_match(substr(incident_zip, 1, 5), '[0-9]{5}') THEN substr(incident_zip, 1, 5) END
"""

CLEANED_REQUESTS_SQL = f"""
WITH listed AS (
    SELECT complaint_type, issue_category FROM complaint_types WHERE issue_category IS NOT NULL
), base AS (
    SELECT s.*, l.issue_category,
           upper(s.city) AS up_city, upper(s.borough) AS up_borough,
           {NORMALIZED_ZIP_SQL} AS zip5
    FROM service_requests s JOIN listed l ON s.complaint_type = l.complaint_type
), area AS (
    SELECT b.*, r.borough AS range_borough
    FROM base b LEFT JOIN zip_ranges r
      ON TRY_CAST(b.zip5 AS INTEGER) > r.zip_low AND TRY_CAST(b.zip5 AS INTEGER) < r.zip_high
), complete AS (
    SELECT *, coalesce(up_city, range_borough) AS city2, coalesce(up_borough, range_borough) AS borough2
    FROM area
), kept AS (
    SELECT * FROM complete
    WHERE city2 IS NOT NULL AND city2 <> '' AND closed_date IS NOT NULL AND closed_date <> ''
      AND zip5 IS NOT NULL AND latitude IS NOT NULL
), parsed AS (
    SELECT *, {_PARSE.format(c='created_date')} AS created_ts, {_PARSE.format(c='closed_date')} AS closed_ts
    FROM kept
), timed AS (
    SELECT *, CAST(epoch(created_ts) AS BIGINT) AS creation_timestamp,
              CAST(epoch(closed_ts) AS BIGINT) AS closing_timestamp
    FROM parsed
)
SELECT unique_key, closing_timestamp, creation_timestamp,
       CAST(closing_timestamp - creation_timestamp AS DOUBLE) / 3600 AS time_to_resolve_in_hrs,
       agency, agency_name, open_data_channel_type, status, complaint_type, borough2 AS borough,
       CAST(month(created_ts) AS INTEGER) AS creation_month, CAST(day(created_ts) AS INTEGER) AS creation_day,
       CAST(hour(created_ts) AS INTEGER) AS creation_hour,
       CAST(month(closed_ts) AS INTEGER) AS closing_month, CAST(day(closed_ts) AS INTEGER) AS closing_day,
       CAST(hour(closed_ts) AS INTEGER) AS closing_hour,
       issue_category, zip5 AS incident_zip, city2 AS city,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
       created_date, substr(created_date, 12, 11) AS creation_time,
       closed_date, substr(closed_date, 12, 11) AS closing_time
FROM timed
WHERE CAST(closing_timestamp - creation_timestamp AS DOUBLE) / 3600 > 0
"""

_WITH_CLEANED = f"WITH cleaned AS ({CLEANED_REQUESTS_SQL})\n"

READ_RAW_REQUESTS_SQL = "SELECT * FROM service_requests"

NORMALIZE_NAMES_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS original_name,
       trim(regexp_replace(lower(column_name), '[^a-z0-9]+', '_', 'g'), '_') AS normalized_name
FROM information_schema.columns WHERE table_name = 'service_requests'"""

DROP_COLUMNS_SQL = """
SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, incident_zip, city, status,
       due_date, borough, open_data_channel_type, latitude, longitude
FROM service_requests"""

_MISSING_COLUMNS = (
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "descriptor",
    "location_type", "incident_zip", "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "address_type", "city", "landmark", "facility_type",
    "status", "due_date", "resolution_description", "resolution_action_updated_date", "community_board", "bbl",
    "borough", "x_coordinate_state_plane", "y_coordinate_state_plane", "open_data_channel_type",
    "park_facility_name", "park_borough", "vehicle_type", "taxi_company_borough", "taxi_pick_up_location",
    "bridge_highway_name", "bridge_highway_direction", "road_ramp", "bridge_highway_segment", "latitude",
    "longitude", "location",
)
_KEPT_COLUMNS = (
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "incident_zip",
    "city", "status", "due_date", "borough", "open_data_channel_type", "latitude", "longitude",
)

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing, "
    f"count(*) - count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS present FROM service_requests"
    for c in _MISSING_COLUMNS
)

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing, "
    f"count(*) AS total, count(*) > 0 AND "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS DOUBLE) / count(*) >= 0.25 AS dropped "
    f"FROM service_requests"
    for c in _KEPT_COLUMNS
)

CATEGORIZE_REQUESTS_SQL = """
SELECT s.unique_key, s.complaint_type, c.issue_category
FROM service_requests s JOIN complaint_types c ON s.complaint_type = c.complaint_type
WHERE c.issue_category IS NOT NULL"""

DROP_INCOMPLETE_SQL = """
SELECT unique_key, city, closed_date, incident_zip, latitude, borough FROM service_requests
WHERE city IS NOT NULL AND city <> '' AND closed_date IS NOT NULL AND closed_date <> ''
  AND incident_zip IS NOT NULL AND latitude IS NOT NULL"""

_TIMED = f"WITH timed AS ({PARSED_TIMESTAMPS_SQL})\n"

KEEP_POSITIVE_DURATION_SQL = _TIMED + """
SELECT unique_key, creation_timestamp, closing_timestamp,
       CAST(closing_timestamp - creation_timestamp AS DOUBLE) / 3600 AS time_to_resolve_in_hrs
FROM timed WHERE CAST(closing_timestamp - creation_timestamp AS DOUBLE) / 3600 > 0"""

RESOLUTION_HOURS_SQL = _TIMED + """
SELECT unique_key, CAST(closing_timestamp - creation_timestamp AS DOUBLE) / 3600 AS time_to_resolve_in_hrs FROM timed"""

MONTH_AND_DAY_SQL = _TIMED + """
SELECT unique_key,
  CAST(month(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_month,
  CAST(day(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_day,
  CAST(month(make_timestamp(closing_timestamp * 1000000)) AS INTEGER) AS closing_month,
  CAST(day(make_timestamp(closing_timestamp * 1000000)) AS INTEGER) AS closing_day
FROM timed"""

HOUR_OF_DAY_SQL = _TIMED + """
SELECT unique_key,
  CAST(hour(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_hour,
  CAST(hour(make_timestamp(closing_timestamp * 1000000)) AS INTEGER) AS closing_hour
FROM timed"""

TIME_OF_DAY_TEXT_SQL = """
SELECT unique_key, substr(created_date, 12, 11) AS creation_time, substr(closed_date, 12, 11) AS closing_time
FROM service_requests"""

UPPERCASE_COLUMNS_SQL = "SELECT unique_key, upper(city) AS city, upper(borough) AS borough FROM service_requests"

NORMALIZE_ZIP_SQL = f"SELECT unique_key, incident_zip AS raw_zip, {NORMALIZED_ZIP_SQL} AS incident_zip FROM service_requests"

IMPUTE_AREA_FROM_ZIP_SQL = f"""
WITH z AS (SELECT unique_key, upper(city) AS city, upper(borough) AS borough, {NORMALIZED_ZIP_SQL} AS zip5
           FROM service_requests)
SELECT z.unique_key, z.zip5 AS incident_zip, coalesce(z.city, r.borough) AS city, coalesce(z.borough, r.borough) AS borough
FROM z LEFT JOIN zip_ranges r ON TRY_CAST(z.zip5 AS INTEGER) > r.zip_low AND TRY_CAST(z.zip5 AS INTEGER) < r.zip_high"""

ZIP_LABELS_SQL = """
WITH n AS (SELECT unique_key, incident_zip AS raw_zip,
                  CASE WHEN regexp_full_match(trim(incident_zip), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trim(incident_zip) AS DOUBLE) END AS x FROM service_requests)
SELECT unique_key, raw_zip,
       CASE WHEN x = floor(x) AND x BETWEEN 0 AND 99999 THEN lpad(CAST(CAST(x AS BIGINT) AS VARCHAR), 5, '0') END AS zip_label
FROM n"""

SELECT_CANONICAL_SQL = CLEANED_REQUESTS_SQL
LOAD_CLEANED_REQUESTS_SQL = CLEANED_REQUESTS_SQL

SLICE_REQUESTS_SQL = _WITH_CLEANED + """
SELECT unique_key, borough, issue_category, agency, complaint_type, time_to_resolve_in_hrs
FROM cleaned WHERE borough = 'BROOKLYN'"""

CAST_COLUMNS_SQL = _WITH_CLEANED + """
SELECT unique_key, creation_timestamp, closing_timestamp, time_to_resolve_in_hrs, creation_month, creation_day,
       creation_hour, closing_month, closing_day, closing_hour, latitude, longitude FROM cleaned"""

CREATION_YEAR_SQL = _WITH_CLEANED + """
SELECT unique_key, creation_timestamp, CAST(year(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_year
FROM cleaned"""

MONTH_LABELS_SQL = _WITH_CLEANED + """
SELECT unique_key, creation_month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][creation_month] AS month_label
FROM cleaned"""

WRITE_CLEANED_TABLE_SQL = _WITH_CLEANED + """
SELECT unique_key, time_to_resolve_in_hrs, creation_timestamp, closing_timestamp, complaint_type, issue_category,
       agency, borough, incident_zip, city, CAST(year(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_year
FROM cleaned"""

_ANNOTATED = f"""
WITH listed AS (SELECT complaint_type, issue_category FROM complaint_types WHERE issue_category IS NOT NULL),
base AS (
  SELECT s.*, l.issue_category IS NOT NULL AS is_listed, upper(s.city) AS up_city, upper(s.borough) AS up_borough,
         {NORMALIZED_ZIP_SQL} AS zip5
  FROM service_requests s LEFT JOIN listed l ON s.complaint_type = l.complaint_type),
area AS (
  SELECT b.*, coalesce(b.up_city, r.borough) AS city2, coalesce(b.up_borough, r.borough) AS borough2
  FROM base b LEFT JOIN zip_ranges r
    ON TRY_CAST(b.zip5 AS INTEGER) > r.zip_low AND TRY_CAST(b.zip5 AS INTEGER) < r.zip_high),
timed AS (
  SELECT *, CAST(epoch({_PARSE.format(c='closed_date')}) AS BIGINT)
            - CAST(epoch({_PARSE.format(c='created_date')}) AS BIGINT) AS dur FROM area),
annotated AS (
  SELECT *, CASE
    WHEN NOT is_listed THEN 'type'
    WHEN NOT (city2 IS NOT NULL AND city2 <> '' AND closed_date IS NOT NULL AND closed_date <> ''
              AND zip5 IS NOT NULL AND latitude IS NOT NULL) THEN 'incomplete'
    WHEN NOT coalesce(dur > 0, false) THEN 'duration' END AS reason
  FROM timed)
"""

ROW_COUNTS_SQL = _ANNOTATED + """
SELECT 1 AS stage_order, 'raw' AS stage, count(*) AS rows FROM annotated
UNION ALL SELECT 2, 'listed_type', count(*) FILTER (WHERE reason IS NULL OR reason <> 'type') FROM annotated
UNION ALL SELECT 3, 'complete', count(*) FILTER (WHERE reason IS NULL OR reason = 'duration') FROM annotated
UNION ALL SELECT 4, 'positive_duration', count(*) FILTER (WHERE reason IS NULL) FROM annotated"""

QUARANTINE_REJECTED_REQUESTS_SQL = _ANNOTATED + """
SELECT unique_key, reason, created_date, closed_date, complaint_type, incident_zip FROM annotated WHERE reason IS NOT NULL"""
