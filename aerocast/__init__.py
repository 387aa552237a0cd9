"""aerocast: weather time-series analytics and one-hour temperature forecasting on Spark.

The package turns gridded reanalysis messages into an hourly history table, normalizes live
weather-API payloads into the same variable names and units, derives lag, calendar, wind and solar
features, trains a polynomial regression that predicts the 2 m air temperature one hour ahead, and
scores both tables and streams with the same Column expressions.

Layout:

- ``functions``: Column builders (calendar cycles, wind, solar energy, units, time formats, JSON).
- ``sources``: table readers, the payload and topic sources, grid files, CSV and registry files.
- ``operators``: DataFrame -> DataFrame steps (history, lags, observations, warm-up, stations, serving).
- ``plans``: end-to-end batch jobs that read a folder of tables and return a result DataFrame.
- ``streaming``: Structured Streaming versions of the live jobs, with checkpoints.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's task functions to executors by value, so they need not have it installed."""
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
