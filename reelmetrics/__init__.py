"""Film-ratings analytics on Spark.

Ratings, a film catalogue and viewer demographics go in; ranked reports,
catalogue and viewer dimensions, data-quality checks, delivery ingestion,
train/test splits and rating models come out. Every job is a DataFrame plan
built from Spark's own operators, so Catalyst prunes columns, pushes filters
into the Parquet scan and picks the join strategy from runtime statistics.

Layout:

* ``sources``   - table loading, typed text readers and delivered-line parsing
* ``functions`` - column expressions (genre decoding, age bands, release years, days)
* ``operators`` - reusable DataFrame operators (rating statistics, top-k, positions, sessions)
* ``plans``     - the queries themselves, one function per report or job
* ``streaming`` - Structured Streaming versions of the delivery jobs
* ``sinks``     - writers for report documents, text lines and tables
* ``jobs``      - one ``(spark, data_dir)`` entry point per query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
