"""Building training text: filtering, de-duplication, decontamination, archives and tokens.

Every operator takes DataFrames and parameters and returns a DataFrame; the modules
named after tables (`documents`, `web`, `vectors`) hold the ready-made jobs over a
folder of Parquet tables.
"""
