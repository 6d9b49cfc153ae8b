"""cohortlens: Spark-native cohort analytics.

DataFrame-in, DataFrame-out operators that link and clean records from many
sources, select a study cohort, build descriptive tables with significance
tests, estimate Kaplan-Meier curves and fit logistic and Cox models.  Every
step whose size grows with the data runs as a Spark job; only per-model
coefficient vectors and small contingency tables are handled in Python.
"""

__version__ = "0.1.0"
