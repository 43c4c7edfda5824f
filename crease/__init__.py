"""crease: cricket match data turned into queryable Spark tables.

Match documents (JSON), ball-by-ball CSV lines and fetched statistics pages
go in; bronze, silver and analytic tables come out. Every job is a plain
DataFrame plan so Catalyst and adaptive execution choose the physical
strategy; Python runs on executors only where HTML must be parsed.
"""

__all__ = ["jobs"]
