"""tallystar: a sales analytics engine on Spark.

It cleans raw sales extracts, builds a star schema (customer, product, seller,
region and calendar dimensions around a sales fact), checks data quality, and
answers analytical questions as DataFrame plans: views, rankings, measures and
period-over-period comparisons.
"""

__all__ = ["schema"]
