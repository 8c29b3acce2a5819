"""DuckDB SQL stating what load-monitoring queries return, over the input tables as views."""

# Posting-to-load lag per channel; loaded_at is a UTC+3 wall clock.
LOAD_LAG_SQL = """
WITH lag AS (
  SELECT channel_name,
         (epoch_us(loaded_at) - 3 * 3600000000 - epoch_us(message_date)) / 3600000000.0 AS lag_hours
  FROM raw_messages
  WHERE channel_name IS NOT NULL AND message_date IS NOT NULL
)
SELECT channel_name, count(*) AS rows, avg(lag_hours) AS avg_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours > 720) AS late_rows
FROM lag GROUP BY channel_name
"""
