"""Analytics pipelines, one package per subject area.

Each package contains plain `DataFrame -> DataFrame` transformations, a `jobs` module that runs them on an
input directory, and reference queries under `sql/` that define each job's expected output for the tests.
"""
