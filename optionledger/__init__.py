"""Option sales costing and profit on Spark.

The library turns landed vehicle option sales, option cost files and the
vehicle line mapping into clean, costed and curated layers, checks the data
along the way, and reports profit. Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["DEFAULT_RUN_DATE", "DEFAULT_COST_RATIO"]

from optionledger.settings import DEFAULT_COST_RATIO, DEFAULT_RUN_DATE
