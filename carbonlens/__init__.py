"""carbonlens: energy and CO2 emissions analytics on Apache Spark.

The package turns raw yearly energy and emissions tables into a clean star
schema, checks their quality, keeps a current-state fact up to date from a
daily delta feed (batch and Structured Streaming), computes indicators such
as top emitters and the shift to renewables, and forecasts emissions for
every country in parallel.

Layout:

* ``sources``   - declared schemas, raw table readers, CSV/Parquet/JDBC sinks
                  and a versioned table store.
* ``functions`` - column expressions: name canonicalisation, rounding,
                  parsing, safe division.
* ``operators`` - reusable DataFrame-to-DataFrame operators (keep-first,
                  unpivot, ranks, quantiles, quality rules, windows).
* ``plans``     - the jobs: warehouse, indicators, quality, feed and
                  forecasting.
* ``streaming`` - Structured Streaming ingestion of the delta feed.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Grouped-map and pandas UDFs then run on executors that do not have the
    package installed (the same effect as shipping it with ``--py-files``).
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
