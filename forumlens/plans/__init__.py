"""Jobs over the named input tables of a data folder.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``<data_dir>/<table>.parquet`` and returns the result as a DataFrame.
Jobs with a side effect (a written table or text output) have a separate
``write_*``/``run_*`` function that takes the output location as well.
"""
