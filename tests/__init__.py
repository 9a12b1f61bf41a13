"""Tests for the airshed package."""

import pytest

pytest.register_assert_rewrite("tests.support")
