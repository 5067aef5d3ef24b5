"""DuckDB SQL stating what the trend queries return, built on the cleaned-table SQL."""

from requestlens.plans.cleaning_sql import CLEANED_REQUESTS_SQL

_WITH = f"WITH cleaned AS ({CLEANED_REQUESTS_SQL})\n"

TYPE_COUNTS_SQL = _WITH + "SELECT complaint_type, count(*) AS requests FROM cleaned GROUP BY 1"


def major_boroughs_sql(min_count: int = 5000) -> str:
    return _WITH + f"""
SELECT borough, count(*) AS requests FROM cleaned WHERE borough IS NOT NULL
GROUP BY 1 HAVING count(*) > {min_count}"""


def borough_type_counts_sql(min_count: int = 5000) -> str:
    return _WITH + f"""
, major AS (SELECT borough FROM cleaned WHERE borough IS NOT NULL GROUP BY 1 HAVING count(*) > {min_count})
SELECT c.borough, c.complaint_type, count(*) AS requests
FROM cleaned c JOIN major m ON c.borough = m.borough GROUP BY 1, 2"""


def complaint_type_report_sql(min_count: int = 5000) -> str:
    return _WITH + f"""
, major AS (SELECT borough FROM cleaned WHERE borough IS NOT NULL GROUP BY 1 HAVING count(*) > {min_count})
SELECT 'ALL' AS scope, complaint_type, count(*) AS requests FROM cleaned GROUP BY 2
UNION ALL
SELECT c.borough AS scope, c.complaint_type, count(*) AS requests
FROM cleaned c JOIN major m ON c.borough = m.borough GROUP BY 1, 2"""


CALENDAR_VOLUME_REPORT_SQL = _WITH + """
SELECT issue_category, 'hour' AS period, creation_hour AS value, CAST(NULL AS VARCHAR) AS month_label, count(*) AS requests
FROM cleaned GROUP BY 1, 3
UNION ALL
SELECT issue_category, 'day', creation_day, NULL, count(*) FROM cleaned GROUP BY 1, 3
UNION ALL
SELECT issue_category, 'month', creation_month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][creation_month], count(*)
FROM cleaned GROUP BY 1, 3"""

HOURLY_VOLUME_SQL = _WITH + "SELECT issue_category, creation_hour, count(*) AS requests FROM cleaned GROUP BY 1, 2"
DAILY_VOLUME_SQL = _WITH + "SELECT issue_category, creation_day, count(*) AS requests FROM cleaned GROUP BY 1, 2"
MONTHLY_VOLUME_SQL = _WITH + """
SELECT issue_category, creation_month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][creation_month] AS month_label,
       count(*) AS requests
FROM cleaned GROUP BY 1, 2"""

DISTINCT_VALUES_SQL = _WITH + """
SELECT DISTINCT column_name, value FROM (
  SELECT 'agency' AS column_name, agency AS value FROM cleaned
  UNION ALL SELECT 'borough', borough FROM cleaned
  UNION ALL SELECT 'complaint_type', complaint_type FROM cleaned
  UNION ALL SELECT 'open_data_channel_type', open_data_channel_type FROM cleaned
  UNION ALL SELECT 'incident_zip', incident_zip FROM cleaned
) WHERE value IS NOT NULL"""

RESOLUTION_BY_TYPE_SQL = _WITH + """
SELECT complaint_type, avg(time_to_resolve_in_hrs) AS mean_hours, count(*) AS requests FROM cleaned GROUP BY 1"""

RESOLUTION_BY_AGENCY_TYPE_SQL = _WITH + """
SELECT agency, complaint_type, avg(time_to_resolve_in_hrs) AS mean_hours, count(*) AS requests
FROM cleaned GROUP BY 1, 2"""

RESOLUTION_TIME_REPORT_SQL = _WITH + """
SELECT 'ALL' AS scope, complaint_type, avg(time_to_resolve_in_hrs) AS mean_hours, count(*) AS requests
FROM cleaned GROUP BY 2
UNION ALL
SELECT agency, complaint_type, avg(time_to_resolve_in_hrs), count(*) FROM cleaned WHERE agency IS NOT NULL GROUP BY 1, 2"""

GROUPED_SERIES_BY_BOROUGH_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY borough ASC NULLS FIRST) AS INTEGER) AS position,
       borough AS key, CAST(count(*) AS DOUBLE) AS value
FROM cleaned GROUP BY borough"""

YEAR_OVER_YEAR_SQL = _WITH + """
, yearly AS (
  SELECT complaint_type, CAST(year(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_year,
         count(*) AS requests, avg(time_to_resolve_in_hrs) AS mean_hours
  FROM cleaned GROUP BY 1, 2)
SELECT y.complaint_type, y.creation_year, y.requests, y.mean_hours,
       p.requests AS prev_requests, p.mean_hours AS prev_mean_hours,
       CAST(y.requests AS DOUBLE) / p.requests - 1 AS requests_change
FROM yearly y LEFT JOIN yearly p ON p.complaint_type = y.complaint_type AND p.creation_year = y.creation_year - 1"""


def popular_types_sql(top_n: int = 13) -> str:
    return f"""
WITH counts AS (SELECT complaint_type, count(*) AS requests FROM service_requests
                WHERE complaint_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, complaint_type) AS INTEGER) AS rank,
       complaint_type, requests, (SELECT count(*) FROM counts) AS distinct_types
FROM counts ORDER BY requests DESC, complaint_type LIMIT {top_n}"""


def peaks_per_group_sql(top_n: int = 3) -> str:
    return _WITH + f"""
, items AS (
  SELECT 'category_hour' AS group_kind, issue_category AS group_value, CAST(creation_hour AS VARCHAR) AS item,
         creation_hour AS item_number FROM cleaned
  UNION ALL SELECT 'category_month', issue_category, CAST(creation_month AS VARCHAR), creation_month FROM cleaned
  UNION ALL SELECT 'borough_type', borough, complaint_type, NULL FROM cleaned WHERE borough IS NOT NULL
), counts AS (
  SELECT group_kind, group_value, item, item_number, count(*) AS requests FROM items
  WHERE group_value IS NOT NULL GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY group_kind, group_value
             ORDER BY requests DESC, item_number ASC NULLS LAST, item ASC) AS INTEGER) AS rank FROM counts
)
SELECT group_kind, group_value, item, requests, rank FROM ranked WHERE rank <= {top_n}"""


DISTINCT_ZIPS_PER_TYPE_SQL = _WITH + """
SELECT complaint_type, count(DISTINCT incident_zip) AS zip_codes, count(*) AS requests FROM cleaned GROUP BY 1"""

UNION_YEARS_SQL = _WITH + """
SELECT unique_key, creation_timestamp, complaint_type, issue_category, borough, time_to_resolve_in_hrs
FROM cleaned WHERE year(make_timestamp(creation_timestamp * 1000000)) IN (2018, 2019)"""

TRAIN_TEST_SPLIT_SQL = _WITH + """
, b AS (SELECT unique_key, CAST(CAST(('0x' || substr(md5('12345:' || unique_key), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
        FROM cleaned)
SELECT unique_key, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM b"""

ONE_HOT_ENCODE_SQL = _WITH + """
SELECT unique_key, creation_month, creation_day, creation_hour, time_to_resolve_in_hrs AS label,
       list_sort(list_filter([
          CASE WHEN agency IS NOT NULL THEN 'agency=' || agency END,
          CASE WHEN borough IS NOT NULL THEN 'borough=' || borough END,
          CASE WHEN complaint_type IS NOT NULL THEN 'complaint_type=' || complaint_type END,
          CASE WHEN open_data_channel_type IS NOT NULL THEN 'open_data_channel_type=' || open_data_channel_type END
       ], lambda x: x IS NOT NULL)) AS active_features
FROM cleaned"""

READ_FEATURE_TABLE_SQL = ONE_HOT_ENCODE_SQL

RESOLUTION_QUANTILE_BOUNDS_SQL = _WITH + """
SELECT complaint_type, count(*) AS requests, min(time_to_resolve_in_hrs) AS min_hours,
       max(time_to_resolve_in_hrs) AS max_hours FROM cleaned GROUP BY 1"""

# Still-open requests of listed types, one per key, as scoring reads them.
OPEN_REQUESTS_SQL = """
WITH listed AS (SELECT complaint_type FROM complaint_types WHERE issue_category IS NOT NULL),
z AS (
  SELECT s.*, upper(s.city) AS up_city, upper(s.borough) AS up_borough,
         CASE WHEN regexp_full_match(substr(incident_zip, 1, 5), '[0-9]{5}') THEN substr(incident_zip, 1, 5) END AS zip5,
         s.complaint_type IN (SELECT complaint_type FROM listed) AS is_listed
  FROM service_requests s),
a AS (
  SELECT z.*, coalesce(z.up_city, r.borough) AS city2
  FROM z LEFT JOIN zip_ranges r ON TRY_CAST(z.zip5 AS INTEGER) > r.zip_low AND TRY_CAST(z.zip5 AS INTEGER) < r.zip_high),
t AS (
  SELECT *, CAST(epoch(coalesce(try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p'),
        try_strptime(created_date, '%d/%m/%Y %I:%M:%S %p'), try_strptime(created_date, '%m/%d/%Y %H:%M:%S'),
        try_strptime(created_date, '%d/%m/%Y %H:%M:%S'))) AS BIGINT) AS creation_timestamp FROM a),
closed_keys AS (SELECT DISTINCT unique_key FROM service_requests WHERE closed_date IS NOT NULL AND closed_date <> '')
SELECT DISTINCT unique_key FROM t
WHERE is_listed AND city2 IS NOT NULL AND city2 <> '' AND zip5 IS NOT NULL AND latitude IS NOT NULL
  AND creation_timestamp IS NOT NULL AND (closed_date IS NULL OR closed_date = '')
  AND unique_key NOT IN (SELECT unique_key FROM closed_keys)"""

RESOLUTION_BY_CHANNEL_SQL = _WITH + """
SELECT open_data_channel_type, complaint_type, avg(time_to_resolve_in_hrs) AS mean_hours, count(*) AS requests
FROM cleaned GROUP BY 1, 2"""

MONTHLY_RESOLUTION_TREND_SQL = _WITH + """
, m AS (
  SELECT issue_category, CAST(year(make_timestamp(creation_timestamp * 1000000)) AS INTEGER) AS creation_year,
         creation_month, count(*) AS requests, avg(time_to_resolve_in_hrs) AS mean_hours
  FROM cleaned GROUP BY 1, 2, 3)
SELECT a.issue_category, a.creation_year, a.creation_month, a.requests, a.mean_hours,
       a.mean_hours - b.mean_hours AS mean_hours_change
FROM m a LEFT JOIN m b ON b.issue_category = a.issue_category
  AND b.creation_year * 12 + b.creation_month = a.creation_year * 12 + a.creation_month - 1"""

REPEAT_PROBLEM_RATE_SQL = _WITH + """
, spots AS (
  SELECT *, radians(latitude) AS lat, radians(longitude) AS lon
  FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
followed AS (
  SELECT a.agency, a.complaint_type, EXISTS (
    SELECT 1 FROM spots b
    WHERE b.complaint_type = a.complaint_type AND b.unique_key <> a.unique_key
      AND b.creation_timestamp > a.closing_timestamp AND b.creation_timestamp <= a.closing_timestamp + 2592000
      AND 2 * 6371000 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 50) AS came_back
  FROM spots a)
SELECT agency, complaint_type, count(*) AS requests, count(*) FILTER (came_back) AS returned,
       count(*) FILTER (came_back) / count(*) AS return_rate
FROM followed GROUP BY 1, 2"""
