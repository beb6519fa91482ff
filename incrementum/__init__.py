"""incrementum: paid-media incrementality measurement on Spark.

Reported attribution, exposed and control cohorts, propensity scores,
greedy caliper matching, balance checks, lift and incremental CPA, and budget
scenarios, as DataFrame jobs. See `incrementum.jobs` for the named jobs and
`incrementum.plans` for the composable operators behind them.
"""
