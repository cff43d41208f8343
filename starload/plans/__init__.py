"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per input (``arrivals_raw``, ``city_demographics``,
``airport_list``, ``label_texts``), and returns a DataFrame.
"""
