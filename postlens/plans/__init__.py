"""Named end-to-end jobs.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; jobs that save a
report or model take an output folder (by default a fresh folder under the
cluster's checkpoint root) and return the saved result read back.
"""
