"""pitlane: race-results analytics on Spark.

Loads and audits race-result feeds, builds driver, team and circuit features
from race history, trains win classifiers and lap regressors, and scores whole
tables of race requests into ranked leaderboards.  Every step is a Spark
DataFrame plan; see README.md for the module map.
"""

__version__ = "0.1.0"
