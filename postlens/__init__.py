"""postlens: Spark-native analytics for archives and streams of social posts.

The package is a set of plain functions from DataFrame to DataFrame (or Column
to Column).  Nothing is collected to the driver except small, size-checked
dictionaries (keyword taxonomies, term and track lists) that become literals or
broadcast sides.

Sub-packages
------------
sources    readers for the post archive, raw lines, term lists and dictionaries
sinks      report writers and readers (JSON Lines, CSV)
functions  Column functions: text cleaning, keyword labels, score parsing, tokens
operators  DataFrame operators: counts and roll-ups, contains join, labelling,
           track filter, age bands, classifiers, chart tables, dictionary checks
plans      named end-to-end jobs over a folder of tables
streaming  Structured Streaming capture, running counts and archiving
"""

__version__ = "0.1.0"
