"""General DataFrame operators: linkage, cohort rules, summaries, tests, survival, models."""
