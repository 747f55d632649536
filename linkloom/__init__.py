"""Link analysis on Apache Spark: rank pages by their links and explain the result."""

__version__ = "0.1.0"
