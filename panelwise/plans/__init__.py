"""The workloads: named queries of (spark, data_dir) and the SQL that states their expected results."""
