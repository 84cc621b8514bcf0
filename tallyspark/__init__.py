"""Retail sales analytics on Spark.

Reports, data-quality audits, document-rule checks, keyed loads, SQL views and
live dashboard figures over a sales fact table and its product and customer
dimensions, written as DataFrame transformations so that Catalyst plans them.
"""

__version__ = "0.1.0"
