"""propensia: customer propensity analytics on Spark.

From a bank's customer profiles, last-activity dates and product logs, the
library builds point-in-time recency and frequency features with forward
labels, picks a look-alike training cohort by exact nearest-neighbour
matching, trains boosted trees with MLlib, scores a target population and
reports classification quality.  Every step is a DataFrame-to-DataFrame
function, so the work is planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"
