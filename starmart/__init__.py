"""starmart: a Spark-native sales star-schema engine.

Loads order and sales extracts, builds a star schema of customer, employee,
product, shipper and date dimensions around an order-line fact, maintains
slowly changing dimensions, and answers dashboard and analytic reports.
Everything is expressed with DataFrame operations so that Catalyst plans the
joins, aggregations and shuffles.
"""

__version__ = "0.1.0"
