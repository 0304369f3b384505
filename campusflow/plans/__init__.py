"""Ready-to-run jobs. Each takes ``(spark, tables_dir)``, loads the tables it needs from that
folder with their declared schemas and returns the operator's result as a DataFrame. Jobs that
produce new tables also write them below the session's checkpoint folder."""
