"""Company-registry star schema on Spark.

Raw registry text (companies, their computed metrics, their activity lists and
the division-to-sector sheet) is cleaned, turned into thirteen dimensions with
dense surrogate keys and one company fact table, and written out, all as
distributed DataFrame jobs. See the README for the module map.
"""

__version__ = "0.1.0"
