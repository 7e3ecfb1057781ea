"""thermostar: a Spark warehouse for climate temperature-change indicators.

The library reads wide indicator files (one text column per year), reshapes
them into long time series, classifies areas and reporting periods, checks
integrity, builds a star schema with dense surrogate keys and derives annual,
seasonal and continental reports.  It also applies a feed of revised series,
in batch or as a Structured Streaming job.

Every function takes and returns Spark DataFrames; only sinks touch storage.
"""

__version__ = "0.1.0"
