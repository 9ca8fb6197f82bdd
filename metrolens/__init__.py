"""metrolens: regional housing-market analytics on Spark.

Loads county population, household survey, employment, building-permit, rent and
macro series tables, conforms them to one county / metro / state geography, and
computes growth, migration, decile scores, leaderboards and market summaries as
Spark DataFrame plans.
"""

__version__ = "0.1.0"
