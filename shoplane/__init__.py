"""shoplane: Spark jobs for an online shop's data flows.

The package turns the shop's raw inputs (a product catalog, the keyed product
feed, client request events, published recommendations, a product deny list,
price and stock draws, search queries and broker metrics) into the tables its
teams use: a moderated catalog, search results, recommendations, request
statistics and traffic dashboards.

Operators are functions from DataFrames to DataFrames built from Spark's own
DataFrame, Structured Streaming and MLlib operators, so Catalyst plans and
distributes the work.  Only ``sources`` (readers, writers and stored
tables), ``streaming`` (running queries) and the named jobs in ``plans``
(which save what they publish) touch storage.
"""

__all__ = ["schemas"]
