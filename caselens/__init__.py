"""caselens: court-decision analytics and attorney recommendation on Spark.

The package is organised by role:

* ``sources``   – reading the corpus and lookup tables, writing subsets.
* ``functions`` – reusable ``Column`` builders (predicates, text, JSON, formatting).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks.
* ``plans``     – whole jobs that read tables from a folder and return a result.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
