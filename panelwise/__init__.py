"""panelwise: Spark DataFrame operators for cleaning and analysing panel data.

Panel data has one row per entity per period (countries by year, locations
by day).  The package provides operators that find and remove duplicate
rows, fill missing labels from an entity's other rows, interpolate gaps,
and compute rates, peaks, running totals, cohorts and highest-against-lowest
rankings, plus two public-health workloads built from them.
"""

__version__ = "0.1.0"
