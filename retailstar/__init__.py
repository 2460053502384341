"""retailstar: an online shop's data warehouse on Spark.

Loads and validates raw shop tables, models them as a star schema
(customer and product dimensions, a sales fact), keeps that schema current
from change feeds (batch or Structured Streaming), and publishes sales,
churn, demand, discount and growth reports, all as DataFrame plans.
"""

__version__ = "0.1.0"
