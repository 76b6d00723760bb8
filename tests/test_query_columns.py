"""Check that queries preserve the column names and types that downstream consumers rely on."""

from pathlib import Path

import pytest

EXPECTED_COLUMN_LINES = (
    Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in EXPECTED_COLUMN_LINES)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_returns_expected_schema(outcome, data_sets, name):
    columns, _ = outcome(name, data_sets["recorded"])
    assert columns == dict(map(str.split, EXPECTED_COLUMNS[name].split(", ")))
