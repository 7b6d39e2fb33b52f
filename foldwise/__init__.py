"""foldwise: hyperparameter experiments and experiment-log analytics on Spark.

The package turns a labelled table into stratified holdouts and folds, draws
search trials, cross-validates classifiers with MLlib, and reduces the wide
per-run metric logs those searches write into summaries, leaderboards,
fold-stability reports and density grids.  Every operator is a function from
DataFrames to DataFrames so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
