"""textloom: text-corpus analytics on Spark DataFrames.

Word counts, inverted indexes, line and shard analytics, corpus preparation
(cleaning, packing, replication, chunking) and their streaming forms, all
expressed as DataFrame plans so that Catalyst and Tungsten do the work.
"""

__version__ = "0.1.0"
