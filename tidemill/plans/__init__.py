"""End-to-end jobs, each a single function that reads its sources and persists its results.

Every job is called as ``job(spark, data_dir, options)``, plus job-specific keyword arguments. A
streaming job starts its query, awaits termination, and returns the result read back from storage.
"""
