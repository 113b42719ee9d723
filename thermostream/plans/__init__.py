"""Jobs over one folder of telemetry tables: each takes ``(spark, data_dir)``.

``batch`` holds the reports computed directly from the tables; ``pipeline``
holds the jobs that run the streaming stages and the catalog.
"""
