"""Air-quality and weather analytics on Apache Spark.

Packages, in dependency order:

* ``functions``: column expressions.
* ``sources``: readers and writers for Parquet, text dumps and relational databases.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``learning``: machine learning models.
* ``plans``: batch jobs that combine operators and store their results.
* ``streaming``: Structured Streaming equivalents of the batch jobs.
* ``queries``: single-call entry points over a directory of input tables.
* ``commands`` and ``cli``: the command-line interface.
"""

__version__ = "0.1.0"
