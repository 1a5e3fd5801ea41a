"""End-to-end jobs.

Each job reads the tables it needs from a data folder of ``<name>.parquet``
tables (or a catalog table by name), runs the operators and returns a
DataFrame; jobs that publish results also write them as tables.
"""
