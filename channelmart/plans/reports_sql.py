"""DuckDB SQL stating what the report queries return, over the input tables as views.

Tests run each statement in DuckDB and compare it with the Spark query of the
same name. Types are cast to the Spark result types.
"""

# Staged rows and the message fact, as common table expressions.
_BASE = """
WITH stg AS (
  SELECT message_id, channel_name,
         timezone('UTC', message_date) AS message_timestamp,
         trim(coalesce(message_text, ''), ' ') AS message_text,
         has_media, image_path,
         CAST(coalesce(views, 0) AS INTEGER) AS views,
         CAST(coalesce(forwards, 0) AS INTEGER) AS forwards,
         loaded_at
  FROM raw_messages
  WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date IS NOT NULL
), fct AS (
  SELECT message_id, channel_name,
         CASE WHEN contains(lower(upper(channel_name)), 'lobelia') THEN 'Cosmetics & Health Products'
              WHEN contains(lower(upper(channel_name)), 'tikvah') THEN 'General Promotions & Pharma'
              WHEN contains(lower(upper(channel_name)), 'medical') THEN 'Medical Education & Tips'
              WHEN contains(lower(upper(channel_name)), 'quora') OR contains(lower(upper(channel_name)), 'doctor')
                THEN 'Doctors & Health Announcements'
              ELSE 'Other / Unknown' END AS channel_category,
         CAST(message_timestamp AS DATE) AS date_key,
         message_timestamp, message_text, has_media, image_path, views, forwards, loaded_at
  FROM stg
)
"""

_PRODUCT = (
    "(contains(lower(upper(message_text)), 'pill') OR contains(lower(upper(message_text)), 'cream') OR "
    "contains(lower(upper(message_text)), 'drug') OR contains(lower(upper(message_text)), 'medicine') OR "
    "contains(lower(upper(message_text)), 'cosmetic'))"
)

STAGED_MESSAGES_SQL = _BASE + "SELECT * FROM stg"

CHANNEL_DIMENSION_SQL = _BASE + """
SELECT channel_name, any_value(channel_category) AS channel_category, count(*) AS total_messages
FROM fct GROUP BY channel_name ORDER BY total_messages DESC, channel_name
"""

DATE_DIMENSION_SQL = _BASE + """
SELECT DISTINCT date_key, CAST(year(date_key) AS INTEGER) AS year,
       CAST(month(date_key) AS INTEGER) AS month, CAST(weekofyear(date_key) AS INTEGER) AS week,
       CAST(day(date_key) AS INTEGER) AS day_of_month,
       rpad(dayname(date_key), 9, ' ') AS day_name,
       dayofweek(date_key) IN (0, 6) AS is_weekend
FROM fct ORDER BY date_key
"""

MESSAGE_FACT_SQL = _BASE + """
SELECT message_id, channel_name, channel_category, date_key, message_timestamp, message_text,
       has_media, image_path, views, forwards, loaded_at,
       CAST(NULL AS VARCHAR[]) AS detected_objects, CAST(NULL AS INTEGER) AS object_count
FROM fct
"""

KEYWORD_MATCHES_SQL = _BASE + f"SELECT message_id, channel_name, message_text FROM fct WHERE {_PRODUCT}"

TOP_PRODUCTS_SQL = _BASE + f"""
SELECT message_text, count(*) AS count FROM fct WHERE {_PRODUCT}
GROUP BY message_text ORDER BY count DESC, message_text LIMIT 10
"""

TOP_PRODUCTS_LABELED_SQL = _BASE + """
SELECT message_text, count(*) AS count, substring(message_text, 1, 30) || '...' AS short_text
FROM fct
WHERE contains(lower(upper(message_text)), 'pill') OR contains(lower(upper(message_text)), 'cream')
   OR contains(lower(upper(message_text)), 'drug') OR contains(lower(upper(message_text)), 'medicine')
GROUP BY message_text ORDER BY count DESC, message_text LIMIT 10
"""

TRENDS_DAILY_SQL = _BASE + """
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(weekofyear(date_key) AS INTEGER) AS week, rpad(dayname(date_key), 9, ' ') AS day_name,
       dayofweek(date_key) IN (0, 6) AS is_weekend, count(*) AS message_count
FROM fct GROUP BY date_key ORDER BY year, month, week, date_key
"""

TRENDS_MONTHLY_SQL = _BASE + """
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       count(*) AS count, strftime(min(date_key), '%Y-%m') AS year_month
FROM fct GROUP BY 1, 2 ORDER BY 1, 2
"""

TRENDS_WEEKLY_SQL = _BASE + """
SELECT CAST(isoyear(date_key) AS INTEGER) AS iso_year, CAST(weekofyear(date_key) AS INTEGER) AS week,
       CAST(date_trunc('week', date_key) AS DATE) AS week_start, count(*) AS message_count
FROM fct GROUP BY 1, 2, 3 ORDER BY week_start
"""

CHANNEL_DAILY_ACTIVITY_SQL = _BASE + """
SELECT channel_name, date_key, count(*) AS messages, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(forwards) AS BIGINT) AS total_forwards
FROM fct GROUP BY 1, 2
"""

CATEGORY_SHARE_SQL = _BASE + """
SELECT channel_category, count(DISTINCT channel_name) AS channels, count(*) AS messages,
       count(*) / sum(count(*)) OVER () AS share
FROM fct GROUP BY 1 ORDER BY messages DESC, channel_category
"""

KEYWORD_MENTIONS_SQL = _BASE + """
SELECT k.keyword, count(f.channel_name) AS messages, count(DISTINCT f.channel_name) AS channels
FROM (VALUES ('pill'), ('cream'), ('drug'), ('medicine'), ('cosmetic')) k(keyword)
LEFT JOIN fct f ON contains(lower(upper(f.message_text)), k.keyword)
GROUP BY k.keyword
"""

KEYWORD_MENTIONS_MONTHLY_SQL = _BASE + """
SELECT CAST(year(f.date_key) AS INTEGER) AS year, CAST(month(f.date_key) AS INTEGER) AS month,
       k.keyword, count(*) AS messages
FROM (VALUES ('pill'), ('cream'), ('drug'), ('medicine'), ('cosmetic')) k(keyword)
JOIN fct f ON contains(lower(upper(f.message_text)), k.keyword)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

TOP_PRODUCTS_BY_CHANNEL_SQL = _BASE + f"""
SELECT channel_name, CAST(rank AS INTEGER) AS rank, message_text, count FROM (
  SELECT channel_name, message_text, count(*) AS count,
         row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, message_text) AS rank
  FROM fct WHERE {_PRODUCT} GROUP BY 1, 2
) WHERE rank <= 3
"""

PRODUCT_REPOSTS_SQL = _BASE + f"""
SELECT message_text, count(DISTINCT channel_name) AS channels, count(*) AS messages,
       min(message_timestamp) AS first_seen, max(message_timestamp) AS last_seen
FROM fct WHERE {_PRODUCT} GROUP BY 1 HAVING count(DISTINCT channel_name) >= 2
"""

MEDIA_MIX_SQL = _BASE + """
SELECT channel_name, count(*) AS messages, count(*) FILTER (WHERE has_media) AS media_messages,
       count(*) FILTER (WHERE image_path IS NOT NULL AND image_path <> '') AS image_messages,
       (count(*) FILTER (WHERE has_media)) / count(*) AS media_share
FROM fct GROUP BY 1
"""

ENGAGEMENT_BY_CHANNEL_SQL = _BASE + """
SELECT channel_name, count(*) AS messages, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(forwards) AS BIGINT) AS total_forwards, sum(views) / count(*) AS avg_views,
       max(views) AS max_views
FROM fct GROUP BY 1 ORDER BY total_views DESC, channel_name
"""

ENGAGEMENT_MONTHLY_SQL = _BASE + """
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       count(*) AS messages, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(forwards) AS BIGINT) AS total_forwards, sum(views) / count(*) AS avg_views
FROM fct GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_VIEWED_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY views DESC, channel_name, message_id) AS INTEGER) AS rank,
       channel_name, message_id, views
FROM (SELECT channel_name, message_id, max(views) AS views FROM fct GROUP BY 1, 2)
ORDER BY views DESC, channel_name, message_id LIMIT 10
"""

POSTING_HOUR_SQL = _BASE + """
SELECT CAST(isodow(message_timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(message_timestamp) AS INTEGER) AS hour, count(*) AS messages
FROM fct GROUP BY 1, 2
"""

# Latest successful detection per image and the enriched fact.
_DETECTIONS = """
, ok AS (
  SELECT image_path, message_id, run_at, class_ids FROM detector_output WHERE error IS NULL
), latest AS (
  SELECT * FROM ok WHERE (image_path, run_at) IN (SELECT image_path, max(run_at) FROM ok GROUP BY 1)
), det AS (
  SELECT l.image_path, min(l.message_id) AS message_id,
         coalesce(list_sort(list_distinct(list(c.class_name) FILTER (WHERE c.class_name IS NOT NULL))), []) AS detected_objects
  FROM latest l
  LEFT JOIN (SELECT image_path, run_at, unnest(class_ids) AS class_id FROM latest) b
    ON b.image_path = l.image_path AND b.run_at = l.run_at
  LEFT JOIN object_classes c ON c.class_id = b.class_id
  GROUP BY l.image_path
), enriched AS (
  SELECT f.*, d.detected_objects,
         CAST(len(d.detected_objects) AS INTEGER) AS object_count
  FROM (SELECT * FROM fct) f
  LEFT JOIN det d ON d.message_id = f.message_id AND d.image_path = f.image_path
)
"""

DETECTION_SUMMARY_SQL = _BASE + _DETECTIONS + """
SELECT image_path, message_id, detected_objects, CAST(len(detected_objects) AS INTEGER) AS object_count
FROM det
"""

CHANNEL_VISUALS_SQL = _BASE + _DETECTIONS + """
SELECT channel_category, CAST(sum(object_count) AS BIGINT) AS total_objects,
       avg(object_count) AS avg_objects_per_message, count(*) AS message_count_with_images
FROM enriched WHERE object_count > 0 GROUP BY 1 ORDER BY total_objects DESC, channel_category
"""

VISUAL_STATS_BY_CHANNEL_SQL = _BASE + _DETECTIONS + """
SELECT channel_name, CAST(sum(object_count) AS BIGINT) AS total_objects,
       avg(object_count) AS avg_objects, count(*) AS messages_with_detections
FROM enriched WHERE object_count > 0 GROUP BY 1 ORDER BY total_objects DESC, channel_name
"""

OBJECT_FREQUENCY_SQL = _BASE + _DETECTIONS + """
SELECT object_name, count(*) AS messages,
       count(*) / (SELECT count(*) FROM enriched WHERE detected_objects IS NOT NULL) AS share
FROM (SELECT unnest(detected_objects) AS object_name FROM enriched WHERE detected_objects IS NOT NULL)
GROUP BY 1 ORDER BY messages DESC, object_name
"""

OBJECTS_BY_CATEGORY_SQL = _BASE + _DETECTIONS + """
SELECT channel_category, object_name, count(*) AS messages
FROM (SELECT channel_category, unnest(detected_objects) AS object_name FROM enriched
      WHERE len(detected_objects) > 0)
GROUP BY 1, 2
"""

CHANNEL_LIFECYCLE_SQL = _BASE + """
SELECT channel_name, min(date_key) AS first_day, max(date_key) AS last_day,
       count(DISTINCT date_key) AS active_days, count(*) AS messages
FROM fct GROUP BY 1
"""
