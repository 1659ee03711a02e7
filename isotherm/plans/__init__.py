"""Predefined plans. Each takes a SparkSession and the directory of input tables, and uses the default settings.

Plans that can be expressed in SQL have a matching ``<PLAN_NAME>_SQL`` constant. It holds a straightforward DuckDB
reference query over views named after the tables, which the tests use to verify the plan's output.
"""
