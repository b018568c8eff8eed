"""cdcweave: a Spark-native change-data-capture engine.

It keeps per-customer and global dimension tables current from landed
change-feed pages and catalogue snapshots, appends a replay-safe audit log
and tracks per-tenant offsets. Every operator is a DataFrame -> DataFrame
function; the jobs in :mod:`cdcweave.plans` and :mod:`cdcweave.streaming`
wire them to landed tables and to the lake.
"""

__version__ = "0.1.0"
