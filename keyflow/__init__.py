"""keyflow: Spark DataFrame jobs for keyed event logs.

Records of a partitioned, append-only log (topic, partition, offset, ts, key,
value) are read as batch or streaming DataFrames and turned into typed tables,
per-key aggregates, changelogs, time-bounded joins, windowed reductions and
monitoring reports.  All work is expressed with the DataFrame API so that
Catalyst and the Spark scheduler plan, shuffle and spill it.
"""

__version__ = "0.1.0"
