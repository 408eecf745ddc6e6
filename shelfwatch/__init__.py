"""Ecosystem survey analytics on Spark.

Turns trawl-survey tows, catches and measured fish, plus commercial landings
from three reporting eras, into stratified biomass and abundance, landings by
area and species, community indicators and their trends, and gradient-forest
threshold analyses. Every operator is a function from DataFrames to
DataFrames; `shelfwatch.plans.jobs` wires them to tables on disk.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
