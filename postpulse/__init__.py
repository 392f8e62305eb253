"""postpulse: sentiment analytics for social posts on Apache Spark.

Posts about tracked topics are matched against a catalog of keyword searches,
landed as text rows in a raw table, cleaned and typed into a master table,
queued and scored for sentiment, and served next to the averages of their
language and topic.  Every step is a DataFrame-to-DataFrame function so that
Catalyst plans the whole job; the ``plans`` package wires them to table
folders and the ``streaming`` package runs the incremental variants.
"""

__version__ = "0.1.0"
