"""Company fundamentals on Spark: from raw listings and pages to validated annual facts."""

__version__ = "0.2.0"
