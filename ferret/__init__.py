"""ferret: search, evaluation, recommendation and link analysis as Spark jobs.

Every public function maps DataFrames to DataFrames.  Sources parse raw text
tables (collection files, topics, judgments, runs, ratings, web archives and
adjacency files), operators build and search inverted indexes, evaluate ranked
runs, predict ratings and rank link graphs, and plans chain them into the jobs a
data team runs end to end.
"""

__version__ = "0.1.0"
