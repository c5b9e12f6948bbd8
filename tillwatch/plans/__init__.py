"""End-to-end jobs: each takes a SparkSession and the folder holding the feeds.

Every job reads the feeds it needs from ``data_dir`` (one Parquet file per
feed), builds its plan from the operators and returns the result DataFrame.
Jobs whose output is a published table also write it, under a new folder of the
session's shared checkpoint folder, and return the table as written.
"""
