"""End-to-end CLI tests, from synthetic input files through lake reconciliation."""

from __future__ import annotations

import pytest

from tests.support import to_local_path
from tierlake.cli import main
from tierlake.schemas import GOLD_SALES, QUARANTINED_ORDERS, SILVER_SALES


def test_stages_run_individually_and_reconcile_sets_exit_code(lake, database, capsys):
    def run(command, *args):
        return main([command, lake.root, *args])

    run("generate", "--date", "2026-09-01")
    assert run("reconcile", database) == 1
    for command in ("silver", "gold", "replay", "compact", "resume"):
        assert run(command) == 0
    assert run("reconcile", database) == 0
    run("sql", database, "SELECT * FROM gold_sales", "--format", "csv")
    status, _, path = capsys.readouterr().out.splitlines()[-1].partition(" ")
    assert status == "SUCCEEDED"
    assert (
        lake.spark.read.csv(path, header=True).count()
        == lake.read(GOLD_SALES).count()
        > 0
    )


def test_ingests_local_files_into_lake(lake, tmp_path):
    contents = {
        "drop/raw/customers/ingest_date=2026-01-01/c.csv": 'state,city,name,customer_id\nSP,,"é",1',
        "drop/raw/products/ingest_date=2026-01-01/p.csv": "product_id,name,category,price\n2,,,1.5",
        "drop/raw/orders/ingest_date=2026-01-02/o.csv": (
            "order_id,customer_id,product_id,quantity,order_date\r\n7,1,2,4,\r\n8,1,2,two,\r\n"
        ),
        "old/quarantine/rejected_orders/data=2024-05-01/r.json": '[\n {"order_id": 3.0}\n]',
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content.encode())
    main(["deliver", lake.root, str(tmp_path / "drop")])
    main(["import-archive", lake.root, str(tmp_path / "old")])
    main(["stream", lake.root])
    assert lake.read(SILVER_SALES).select(
        "order_id", "name_customer", "line_total"
    ).collect() == [(7, "é", 6.0)]
    assert lake.read(QUARANTINED_ORDERS).select(
        "order_id", "ingest_date"
    ).collect() == [(3, "2024-05-01")]


def test_rejects_invalid_date_before_writing(lake):
    with pytest.raises(SystemExit):
        main(["backfill", lake.root, "--first", "yesterday"])
    assert not to_local_path(lake.root).exists()


def test_error_rates_and_rules_are_configurable(lake, database, tmp_path):
    main(["simulate", lake.root, database, "--quantity-rate", "1", "--key-rate", "0"])
    assert lake.read(QUARANTINED_ORDERS).count() == 500
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        '[{"name": "first", "label": "the first order", "condition": "order_id = 1"}]'
    )
    main(["backfill", lake.root, "--rules", str(rules_path), "--raw", lake.root])
    assert lake.read(QUARANTINED_ORDERS).select("rejection_reasons").collect() == [
        (["the first order"],)
    ]
