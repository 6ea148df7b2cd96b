"""vitrine: Spark-native analytics for a product catalogue of mobile phones.

The library turns fetched shop pages and a topic of JSON listing messages into a
typed variant table (one row per product, colour and memory option), profiles and
cleans that table, answers market questions, and trains price models with MLlib.

Layout:
    sources/    readers and writers: tables, listing messages, HTML pages, CSV
    functions/  Column -> Column parsers and encoders (all JVM-side expressions)
    operators/  DataFrame -> DataFrame jobs: normalize, profile, clean, insights,
                statistics, features, modelling
    streaming/  Structured Streaming versions of decode and normalize
    plans/      end-to-end jobs that take (spark, table_folder) and return a DataFrame
"""

__version__ = "0.1.0"
