"""commitscope: Spark-native analytics over commit histories, web-server logs and text.

The package is a catalogue of DataFrame operators.  Each operator takes one or
more DataFrames and returns a lazy DataFrame, so Catalyst can push filters and
column selections into the scans and plan the shuffles.  ``commitscope.jobs``
wires the operators to stored tables: every job takes a SparkSession and the
folder holding the tables.
"""

__version__ = "0.1.0"
