"""Reference SQL (DuckDB dialect) for the status-line checks.

The other oracles live beside their jobs; these state the line validity rules
with DuckDB's strict JSON functions, independent of Spark's parser.  Times are
returned as UTC wall-clock timestamps, as Spark returns them in a UTC session.
"""

STATUS_OBJECT_SQL = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"

DROP_CONTROL_MESSAGES_SQL = f"""
SELECT seq, arrived_at AT TIME ZONE 'UTC' AS arrived_at, value FROM feed
WHERE {STATUS_OBJECT_SQL} AND CASE WHEN {STATUS_OBJECT_SQL} THEN json_type(value, '$.text') = 'VARCHAR' END
"""

BROKEN_FEED_LINES_SQL = f"""
SELECT seq, arrived_at AT TIME ZONE 'UTC' AS arrived_at, value FROM feed WHERE NOT {STATUS_OBJECT_SQL}
"""

STREAM_COUNTRY_COUNTS_SQL = f"""
SELECT CASE WHEN {STATUS_OBJECT_SQL} THEN json_extract_string(value, '$.place.country') END AS country,
       count(*) AS count FROM feed
WHERE {STATUS_OBJECT_SQL} AND CASE WHEN {STATUS_OBJECT_SQL} THEN json_type(value, '$.text') = 'VARCHAR' END
GROUP BY 1
"""

PARSE_FEED_LINES_SQL = f"""
SELECT seq,
  CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS post_id,
  CASE WHEN ok AND json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text,
  CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.user.id') AS BIGINT) END AS user_id,
  CASE WHEN ok THEN json_extract_string(value, '$.place.country') END AS country,
  CASE WHEN ok THEN json_extract_string(value, '$.lang') END AS lang,
  CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
  CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat,
  CASE WHEN ok AND json_type(value, '$.entities.hashtags') = 'ARRAY'
       THEN json_extract_string(value, '$.entities.hashtags[*].text') END AS hashtags,
  CASE WHEN NOT ok THEN value END AS corrupt_record
FROM (SELECT seq, value, {STATUS_OBJECT_SQL} AS ok FROM feed)
"""

ARCHIVE_FEED_STREAM_SQL = f"""
SELECT seq,
  CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS post_id,
  CASE WHEN ok THEN try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')
    AT TIME ZONE 'UTC' END AS created_at,
  CASE WHEN ok THEN json_extract_string(value, '$.text') END AS text,
  CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.user.id') AS BIGINT) END AS user_id,
  CASE WHEN ok THEN json_extract_string(value, '$.place.country') END AS country,
  CASE WHEN ok THEN json_extract_string(value, '$.lang') END AS lang,
  CASE WHEN ok THEN coalesce(json_type(value, '$.coordinates') = 'OBJECT', false) END AS has_geo,
  value
FROM (SELECT seq, value, CASE WHEN {STATUS_OBJECT_SQL} THEN json_type(value, '$.text') = 'VARCHAR'
                              ELSE false END AS ok FROM feed)
WHERE ok
"""

STREAM_DAILY_POSTS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, count(*) AS posts FROM ({ARCHIVE_FEED_STREAM_SQL})
WHERE created_at IS NOT NULL GROUP BY 1
"""
