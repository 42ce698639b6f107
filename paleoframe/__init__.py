"""paleoframe: profiling, cleaning, star-schema loading and reporting of fossil occurrence
records on Spark DataFrames."""

__version__ = "0.1.0"
