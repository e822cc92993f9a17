"""Library tests. Point TEST_DATA_DIR at the input tables and run `python -m pytest`."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
