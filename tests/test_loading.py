"""Tests for typed tables, column length limits and database loads."""

import uuid

import pytest
from tillhouse.sources.warehouse import TableNameConflictError, Warehouse
from tillhouse.tables import SELLERS

WIDEST_STATE = "😀" * 5


def test_rejects_table_name_conflict_between_warehouses(spark, tmp_path):
    prefix = f"shared_{uuid.uuid4().hex}_"
    first, second = (
        Warehouse(spark, str(tmp_path / root), prefix)
        for root in ("first é 100%", "second")
    )
    for _ in range(2):
        first.create_typed_tables([SELLERS])
    with pytest.raises(TableNameConflictError, match="prefix of its own"):
        second.create_typed_tables([SELLERS])
