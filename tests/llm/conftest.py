"""Fixtures for the corpus operators: one local session and small tables the tests build."""

from tests.conftest import data_dir, spark

__all__ = ["data_dir", "spark"]
