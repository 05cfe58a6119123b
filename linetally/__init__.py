"""linetally: batch and streaming analytics over line-oriented logs on Spark.

The library turns raw text lines (web access logs, mobile traffic records, free
text, integer pairs, saved count files and file-system listings) into typed
tables, counts, rankings and routed outputs. Every operator is a function from
DataFrame to DataFrame built from Spark's own column expressions, so Catalyst
plans, prunes and distributes the work; only sinks and job functions trigger
actions. ``python -m linetally list`` names every job.
"""

__version__ = "0.1.0"
