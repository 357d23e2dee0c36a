"""courtcast: head-to-head basketball analytics on Spark.

Builds strength-adjusted team profiles, recent-form sequences and paired
training sets from game results, rankings, conference memberships and seeds;
trains and compares win-probability models with Spark MLlib; scores every
possible bracket matchup in batch; and computes each team's exact odds of
reaching every round of a knockout tournament.

Every step is a function from DataFrames to DataFrames, so one plan serves any
number of leagues, seasons and brackets at once.
"""

__all__ = ["sources", "functions", "operators", "plans", "models", "streaming"]
