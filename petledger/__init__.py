"""petledger: retail pet-store sales analytics on Spark.

Raw export lines are typed leniently, numbered deterministically, shaped into a
star schema (six dimensions and a fact table, first line wins per key) and
summarised into report tables. Every job is a DataFrame plan; Spark does the
partitioning, shuffling and scheduling.
"""

__version__ = "0.1.0"
