"""supplywatch: software supply-chain risk analytics on Spark.

The library turns landed API responses (package registry snapshots, a CVE feed
and code-host activity) into typed entity tables, flags risky packages, keeps
their change history as a type 2 slowly changing dimension, and rolls the
results up into daily health scores, review queues and dashboard queries.

Every operator is a function from DataFrames to a DataFrame built on Spark's
own expressions, so Catalyst can prune, push down and fuse the whole job.
"""

__version__ = "0.1.0"
