"""topicfolio: research-portfolio analytics on Spark.

From harvested publication records and a roster of researchers, the library
attributes each authorship to an organisational unit (overrides, regex alias
rules, institutions), then measures each unit's specialisation (location
quotient), growth, critical mass and opportunity gaps per topic, and writes
dashboard-ready exports.  Every operator is a function from DataFrames to a
DataFrame, so a whole job is one Spark plan.
"""

__version__ = "0.1.0"
