"""filingweave: build and query a company property graph from disclosure exports on Spark.

Wide disclosure workbooks are reshaped into staging tables, counterparty
names are cleaned and split, people are told from companies, and node and
edge tables link listed companies to their shareholders, officers,
suppliers, customers, products and industries. Graph operators load,
update, query and export the result. Everything is DataFrame code that
Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
