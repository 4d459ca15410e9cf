"""Test suite. Set the TEST_DATA_DIR environment variable to the directory of sample tables."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
