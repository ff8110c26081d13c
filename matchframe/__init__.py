"""matchframe: football match analytics on Spark.

Ingests landed results files with bookmaker odds, expected-goals (xG)
schedule scrapes, shot lists and player match logs; reconciles team names
between sources; builds lag-safe rolling form features; and scores outcome
models against the bookmakers' implied probabilities on time-ordered
holdouts.  Every step is a DataFrame transformation, so the same code runs on
a laptop and on a cluster.
"""

__version__ = "0.1.0"
