"""Tests for landing and loading many small files. All data, including corrupt lines, is synthetic."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from py4j.clientserver import ClientServerConnection

from tests.support import write_landing_file
from tiffin.execution import input_paths
from tiffin.plans import loads
from tiffin.schemas import ORDERS


@pytest.fixture
def jvm_calls(monkeypatch) -> list[str]:
    calls = []
    original_send = ClientServerConnection.send_command

    def record_and_send(connection, command):
        calls.append(command)
        return original_send(connection, command)

    monkeypatch.setattr(ClientServerConnection, "send_command", record_and_send)
    return calls


def make_file_lines(spark, num_files: int):
    """Generate three lines per file. The first file lands on 2 March and the rest on 1 March."""
    return spark.range(3 * num_files).selectExpr(
        f"format_string('%04d.csv', id % {num_files}) AS file_path",
        f"make_timestamp_ntz(2024, 3, if(id % {num_files} = 0, 2, 1), 0, 0, 0) AS landed_at",
        "-id AS line_no",
        "concat('é', id) AS line",
    )


def dropped(zone) -> list[tuple[str, int]]:
    paths = sorted(Path(zone.drop_folder(ORDERS).removeprefix("file:")).glob("*.csv"))
    modified_days = (
        datetime.fromtimestamp(path.stat().st_mtime, timezone.utc).day for path in paths
    )
    return [(path.read_text("utf-8"), day) for path, day in zip(paths, modified_days)]


def test_input_paths_returns_all_files_in_large_listing(spark, tmp_path):
    for i in range(1100):
        (tmp_path / f"a, {i}.csv").touch()
    paths = input_paths(spark.read.format("binaryFile").load(str(tmp_path))).collect()
    assert {path.rpartition("/")[2] for (path,) in paths} == {
        f"a,%20{n}.csv" for n in range(1100)
    }


def test_files_with_corrupt_records_are_joined_without_path_literals(
    zone, warehouse, jvm_calls
):
    for i in range(5):
        write_landing_file(zone, ORDERS, f"{i}.csv", f"order_id\n{i}\nno number\n")
    loads.update_bronze(zone, warehouse, [ORDERS])
    assert (
        warehouse.table(ORDERS.bronze).count()
        == warehouse.table(ORDERS.quarantine).count()
        == 5
    )
    assert not any("\nlit\n" in call and "/3.csv\n" in call for call in jvm_calls)
