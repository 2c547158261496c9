"""cohortkit: Spark DataFrame operators and jobs for tables of case records.

Ingest CSV exports and staged image files, clean and deduplicate case rows,
classify them by rules, publish them as a partitioned and bucketed Parquet
table, rank and compare cohorts, cluster them with k-means, apply revisions,
and compute the report tables behind the project's charts.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark ships them to executors.

    Python UDFs and grouped functions defined here then run on executors that
    do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
