"""Models trained on historical fleet data, per machine in SQL or fleet-wide with Spark ML."""
