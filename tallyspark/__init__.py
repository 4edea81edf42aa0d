"""tallyspark: Spark-native cleaning, validation and reporting for three business domains.

* viewing    -- streaming-video viewers, titles, sessions and reviews: two cleaning
                profiles (strict and imputing) and the watch-time, rating and
                audience reports built on them.
* retail     -- order lines with text dates: date repair, quarterly sales, discount
                impact, segment rankings and employee profitability.
* restaurant -- QR-ordering tables: line pricing from a change export, order totals,
                payment settlement, integrity checks, KPI views and reports, and
                streaming maintenance of order state.

Every job is a function from DataFrames to a DataFrame built from Spark's own
expressions; the ``*_job(spark, data_dir)`` wrappers read the raw tables from a
folder of Parquet files and call them.
"""

__version__ = "0.1.0"
