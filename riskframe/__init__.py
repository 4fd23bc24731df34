"""riskframe: fraud analytics on card payments, built on Spark DataFrames.

The package loads and validates payment and account tables, prices payments
in US dollars, profiles accounts, builds model features, trains and evaluates
a boosted-tree fraud classifier and turns fraud probabilities into actions.
Every step is a DataFrame (or MLlib) operation that runs on a cluster.
"""

__version__ = "0.1.0"
