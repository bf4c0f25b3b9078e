"""Jobs: each reads the tables it needs from a folder of Parquet tables and returns a DataFrame.

Every job function takes ``(spark, data_dir)``; ``data_dir`` holds ``<table>.parquet`` for the
tables named in its docstring. Jobs that publish data write under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote.
"""
