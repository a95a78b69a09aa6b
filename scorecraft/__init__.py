"""scorecraft: explainable yes/no outcome modelling on Spark.

The package profiles and cleans a labelled table, splits its rows into a High and a Low
segment with a Gini tree, learns supervised bins per segment, ranks features by weight of
evidence and information value, fits one L2 logistic scorecard per segment, tunes cutoffs,
compares the result with one pooled model and scores new rows. Every step is a DataFrame
operator; fitted state is a handful of small tables.

Sub-packages:

- ``sources``: declared schemas, validated reads, the stored-model tables and versioned outputs.
- ``functions``: column expressions shared by operators (level text, metrics, grades).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: the runnable jobs, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs for deliveries, outcome changes and scoring.
"""

__version__ = "0.1.0"
