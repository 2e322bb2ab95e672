"""martlens: retail analytics and recommendations as Spark DataFrame jobs.

The library turns three retail tables (customers, products, transaction lines)
and a landing folder of uploaded files into cleaned tables, features, reports,
segments, recommendations, model outputs and table profiles.  Every operator
is a plain function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and stays lazy until the caller writes or collects.
"""

__version__ = "0.1.0"
