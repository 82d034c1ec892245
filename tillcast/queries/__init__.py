"""Predefined queries that take a SparkSession and a data folder and return a DataFrame.

Each query derives its data from the folder's input tables. Queries that write results use a
temporary warehouse and return the written data; call `tillcast.plans` to use a persistent warehouse.

The accompanying `.sql` files contain equivalent queries in plain SQL. The tests run them in
DuckDB and compare the results.
"""
