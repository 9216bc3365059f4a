from gatehouse import cli


def test_cli_records_and_gates_a_store(spark, scratch, capsys):
    import pytest

    from gatehouse.sources.control_store import ControlStore
    from tests.conftest import sf_dir

    data = sf_dir("sf0.001")
    cli.main(["record", scratch, data])
    store = ControlStore(spark, scratch)
    assert store.completion().count() > 0
    with pytest.raises(SystemExit) as stopped:
        cli.main(["gate", scratch, data, "--run-id", "r1", "--as-of", "2026-11-01T00:00:00Z"])
    assert stopped.value.code in (1, 2)
    try:
        cli.main(["gate", scratch, data, "--run-id", "r2", "--as-of", "2026-11-01T00:00:00Z", "--allow-unusable-ids"])
    except SystemExit as breach:
        assert breach.code == 1
    assert store.ledger().where("trigger_run_id = 'r2'").count() > 0
