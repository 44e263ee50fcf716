"""Tests for loading raw messages. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from millwatch.jobs import loading
from millwatch.operators import decoding
from millwatch.schemas import MESSAGES_SCHEMA, column_names
from millwatch.sources.history import open_quarantine_table, open_readings_table
from tests.checking import to_tuples
from tests.frames import make_df

GOOD, BROKEN = b'{"value": 7}', b'{"value'


def write_source_payloads(spark, base_dir, payloads):
    rows = [
        {
            "seq": seq,
            "topic": "telemetry/a/b/c",
            "payload": payload,
            "arrival_ts": seq * 10**8 + 1,
        }
        for seq, payload in enumerate(payloads)
    ]
    rows = [[row[name] for name in column_names(MESSAGES_SCHEMA)] for row in rows]
    make_df(spark, rows, MESSAGES_SCHEMA).write.parquet(f"{base_dir}/source")
    return [f"{base_dir}/{name}" for name in ("source", "readings", "quarantine")]


@pytest.mark.parametrize("payloads", [[GOOD, BROKEN, GOOD], [GOOD], [BROKEN]])
def test_each_message_is_written_to_one_table_without_intermediate_copy(
    spark, tmp_path, monkeypatch, payloads
):
    monkeypatch.setattr(
        loading, "as_work_table", lambda df: pytest.fail("written twice")
    )
    source, output, quarantine = write_source_payloads(spark, tmp_path, payloads)
    readings = loading.load_messages(spark, source, output, quarantine).select(
        "seq", "value"
    )
    rejects = open_quarantine_table(spark, quarantine).read().select("seq", "payload")
    expected = [
        (seq, 7.0 if payload == GOOD else payload)
        for seq, payload in enumerate(payloads)
    ]
    assert sorted(to_tuples(readings) + to_tuples(rejects)) == expected
    assert not list(tmp_path.rglob("_staged-*"))
    with pytest.raises(FileExistsError):
        loading.load_messages(spark, source, output, quarantine)


def test_readings_are_committed_only_after_rejects_are_quarantined(
    spark, tmp_path, monkeypatch
):
    def crash(df):
        raise InterruptedError

    source, output, quarantine = write_source_payloads(spark, tmp_path, [GOOD, BROKEN])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(decoding, "rejected", crash)
        loading.load_messages(spark, source, output, quarantine)
    assert open_readings_table(spark, output).last_commit() is None
    assert loading.load_messages(spark, source, output, quarantine).count() == 1
