SELECT * EXCLUDE (file_name) FROM ({ingest_log_csv})
