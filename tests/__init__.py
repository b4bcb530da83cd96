import pytest

pytest.register_assert_rewrite("tests.result_columns", "tests.support")
