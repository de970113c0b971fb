"""pollwise: Spark-native analytics for the error of pre-election polls.

Polls measure a share (the Democratic two-party vote) in units (states)
nested in divisions and regions, over election cycles; the true result is
known afterwards.  The library prepares the poll feed, splits poll error
into national, regional, divisional, state and pollster components,
forecasts and backtests that error from one cycle to the next, and
summarises fitted estimates or large tables of sampled draws.

Every operator is a ``DataFrame -> DataFrame`` function built from the
Spark SQL / DataFrame API so that Catalyst plans it and the work is spread
over partitions; nothing is collected to the driver except a handful of
scalar sizes and model parameters.

Sub-packages
------------
sources     declared schemas, readers and writers, the estimates store,
            the keyed poll-version table
functions   column expressions (log-odds, points, normal and t laws)
operators   cleaning, counting, keys, cells, estimators, draws, statistics,
            the hierarchical model and the backtest
plans       whole jobs and one runnable entry per named table
streaming   the poll feed as Structured Streaming queries
"""

__version__ = "0.1.0"
