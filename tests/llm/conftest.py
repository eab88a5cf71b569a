"""The session and data fixtures of the other tests."""

from tests.conftest import data_root, spark
