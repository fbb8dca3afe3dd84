"""rankloom: search ranking, text mining and recommendation jobs on Spark DataFrames.

Sub-packages:

* ``functions``  - Column-level building blocks (text cleaning, tags, dates, grades).
* ``sources``    - readers and writers for the text formats the jobs exchange.
* ``operators``  - DataFrame-in / DataFrame-out operators (search, ranking, stats,
  features, models, recommendation, graphs, topics, LambdaMART).
* ``plans``      - the named jobs: each takes ``(spark, data_dir)``, reads the
  tables it needs and returns its result DataFrame.
* ``streaming``  - Structured Streaming jobs over message and log tables.
"""

__version__ = "0.1.0"
