"""pagepulse: windowed clickstream analytics on Spark.

Page views are joined to user genders taken from a changelog, summed and
counted per hopping event-time window, gender and page, ranked, and published.
Every step is a DataFrame-to-DataFrame function, so the same code runs as a
batch replay over Parquet and, where it makes sense, under Structured
Streaming.
"""

__version__ = "0.1.0"
