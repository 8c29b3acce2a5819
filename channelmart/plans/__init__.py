"""Runnable jobs and reports. Each public function takes ``(spark, tables_dir)``.

``tables_dir`` holds one ``<name>.parquet`` per input table. Jobs that write
tables put them in a fresh folder under the session's checkpoint root.
"""
