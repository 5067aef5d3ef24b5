"""DuckDB SQL stating what the ZIP profile queries return."""

from requestlens.plans.cleaning_sql import CLEANED_REQUESTS_SQL

_WITH = f"WITH cleaned AS ({CLEANED_REQUESTS_SQL}),\n listed AS (SELECT complaint_type FROM complaint_types WHERE issue_category IS NOT NULL)\n"

ZIP_TYPE_COUNTS_SQL = _WITH + """
SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2"""

ZIP_TYPE_GRID_SQL = _WITH + """
SELECT z.zip_code, l.complaint_type, CAST(0 AS BIGINT) AS requests
FROM (SELECT DISTINCT incident_zip AS zip_code FROM cleaned WHERE incident_zip IS NOT NULL) z, listed l"""

DENSE_ZIP_TYPE_COUNTS_SQL = _WITH + """
, pairs AS (SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2)
SELECT z.zip_code, l.complaint_type, coalesce(p.requests, 0) AS requests
FROM (SELECT DISTINCT incident_zip AS zip_code FROM cleaned WHERE incident_zip IS NOT NULL) z
CROSS JOIN listed l
LEFT JOIN pairs p ON p.zip_code = z.zip_code AND p.complaint_type = l.complaint_type"""

ZIP_PROFILES_SQL = _WITH + """
, pairs AS (SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2)
, dense AS (
  SELECT z.zip_code, l.complaint_type, coalesce(p.requests, 0) AS requests
  FROM (SELECT DISTINCT incident_zip AS zip_code FROM cleaned WHERE incident_zip IS NOT NULL) z
  CROSS JOIN listed l
  LEFT JOIN pairs p ON p.zip_code = z.zip_code AND p.complaint_type = l.complaint_type)
SELECT zip_code, list(requests ORDER BY complaint_type COLLATE C) AS counts, CAST(sum(requests) AS BIGINT) AS total
FROM dense GROUP BY 1"""

ZIP_COUNT_MAPS_SQL = _WITH + """
, pairs AS (SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2)
SELECT zip_code, map_from_entries(list((complaint_type, requests) ORDER BY complaint_type COLLATE C)) AS type_counts,
       list(requests ORDER BY complaint_type COLLATE C) AS counts
FROM pairs GROUP BY 1"""

LARGEST_ZIP_TYPE_COUNT_SQL = _WITH + """
SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2
ORDER BY requests DESC, zip_code COLLATE C, complaint_type COLLATE C LIMIT 1"""

PROFILE_VECTORS_SQL = _WITH + """
, pairs AS (SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2)
, dense AS (
  SELECT z.zip_code, l.complaint_type, coalesce(p.requests, 0) AS requests
  FROM (SELECT DISTINCT incident_zip AS zip_code FROM cleaned WHERE incident_zip IS NOT NULL) z
  CROSS JOIN listed l
  LEFT JOIN pairs p ON p.zip_code = z.zip_code AND p.complaint_type = l.complaint_type)
SELECT zip_code, list(CAST(requests AS DOUBLE) ORDER BY complaint_type COLLATE C) AS features FROM dense GROUP BY 1"""

SCALE_PROFILES_SQL = _WITH + """
, pairs AS (SELECT incident_zip AS zip_code, complaint_type, count(*) AS requests FROM cleaned GROUP BY 1, 2)
, dense AS (
  SELECT z.zip_code, l.complaint_type, CAST(coalesce(p.requests, 0) AS DOUBLE) AS x
  FROM (SELECT DISTINCT incident_zip AS zip_code FROM cleaned WHERE incident_zip IS NOT NULL) z
  CROSS JOIN listed l
  LEFT JOIN pairs p ON p.zip_code = z.zip_code AND p.complaint_type = l.complaint_type)
, scaled AS (
  SELECT zip_code, complaint_type,
         CASE WHEN max(x) OVER w = min(x) OVER w THEN 0.5
              ELSE (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w) END AS v
  FROM dense WINDOW w AS (PARTITION BY complaint_type))
SELECT zip_code, list(v ORDER BY complaint_type COLLATE C) AS features FROM scaled GROUP BY 1"""

SAMPLE_ROWS_SQL = SCALE_PROFILES_SQL.replace(
    "SELECT zip_code, list(v ORDER BY complaint_type COLLATE C) AS features FROM scaled GROUP BY 1",
    "SELECT zip_code, list(v ORDER BY complaint_type COLLATE C) AS features FROM scaled "
    "WHERE CAST(('0x' || substr(md5('123:' || zip_code), 1, 8)) AS UBIGINT) % 100 < 10 GROUP BY 1",
)
