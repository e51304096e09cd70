"""A star-schema sales warehouse on Apache Spark.

Raw sales (bronze) are enriched into silver, loaded into four type-1 dimensions
with dense surrogate keys and a fact table at the grain of those keys, and kept
up to date batch by batch from landed CSV increment files.  Everything runs as
DataFrame jobs on stock Spark and Parquet.
"""

from lakestar.model import CAR_SALES, Dimension, Fact, Star

__all__ = ["CAR_SALES", "Dimension", "Fact", "Star"]
