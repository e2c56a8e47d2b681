"""skiff: move machine-learning datasets from raw files to evaluated models on Spark.

The library has three areas, each a set of plain DataFrame-to-DataFrame operators:

* file staging: list trees, plan balanced copy tasks, copy, sync, move, fan out and
  delete trees, and keep checkpoint ledgers and status logs as tables;
* dataset preparation: scan labelled image folders, decode, augment, normalise,
  shuffle, shard and batch images reproducibly;
* training and evaluation: score, evaluate and fit linear classifiers data-parallel,
  and keep runs, parameters and metrics as tables.

``skiff.plans`` holds ready-made jobs over a folder of Parquet tables; ``skiff.streaming``
holds the incremental versions of the jobs that watch logs as they grow.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
