"""shopledger: a Spark-native revenue warehouse for messy online-shop feeds.

Seven delivered feeds (orders, order lines, payments, refunds, customers,
daily exchange rates and marketing clicks) are landed as all-text raw
tables with lineage and a row hash, staged into one typed version per key,
enriched by business rules, joined into a revenue mart with amounts in US
dollars, and queried through a small semantic model of named metrics,
dimensions and filters. Data-quality checks run along the way.

Every step is a DataFrame function; Spark plans and runs the work.
"""

__version__ = "0.1.0"
