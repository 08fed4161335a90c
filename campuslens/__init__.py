"""campuslens: product analytics for a school mobile app, built on Spark DataFrames.

The package turns raw launch, page-view, session, camera and API logs into typed
tables and reports: active users, device mix, module usage, retention, lifecycle
segments, page conversion, exit rates, navigation paths and tag-based
recommendations.  Every operator is a function from DataFrames to a DataFrame;
the caller chooses the sink.

Layout:
  functions/  column expressions shared by the operators (places, devices, dates, rates)
  sources/    table loading, ingest of raw rows, and report sinks
  operators/  the report and profile operators, grouped by subject
  plans/      jobs that read a table folder and run one report or a whole daily run
  streaming/  Structured Streaming jobs for live ingest and recommendations
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
