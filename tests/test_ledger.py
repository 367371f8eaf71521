"""Ledger folds against a direct replay of the events in order."""

import datetime as dt

import pandas as pd

from cadastre.operators import ledger
from cadastre.tables import read_table


def replay_runs(events: pd.DataFrame) -> dict:
    """The in-place updates, applied one event at a time (a brute-force replay)."""
    runs = {}
    for e in events.sort_values("event_id").itertuples():
        if e.kind == "start":
            if e.id_execucao in runs:
                continue
            if e.force:
                for other in runs.values():
                    if other["snapshot_date"] == e.snapshot_date and other["status"] == "EM_EXECUCAO":
                        other.update(status="FALHA", data_fim_execucao=e.event_time,
                                     erro_mensagem="Interrompida por --force")
            runs[e.id_execucao] = dict(snapshot_date=e.snapshot_date, status="EM_EXECUCAO",
                                       data_inicio_execucao=e.event_time, data_fim_execucao=None,
                                       total_arquivos=None, arquivos_processados=None, arquivos_falha=None,
                                       total_registros=None, duracao_segundos=None, erro_mensagem=None)
            continue
        r = runs.get(e.id_execucao)
        if r is None:
            continue
        r["status"] = e.status
        for c in ("total_arquivos", "arquivos_processados", "arquivos_falha", "total_registros"):
            v = getattr(e, c)
            if not pd.isna(v):
                r[c] = int(v)
        if isinstance(e.erro_mensagem, str) and e.erro_mensagem:
            r["erro_mensagem"] = e.erro_mensagem[:4000]
        if e.status in ("SUCESSO", "FALHA", "CANCELADO"):
            r["data_fim_execucao"] = e.event_time
            secs = (e.event_time - r["data_inicio_execucao"]).total_seconds()
            r["duracao_segundos"] = int(round(secs))
    return runs


def test_run_ledger_matches_replay(spark, sf001):
    events = read_table(spark, sf001, "run_events")
    got = {r["id_execucao"]: r.asDict() for r in ledger.run_ledger(events).collect()}
    expected = replay_runs(events.toPandas())
    assert set(got) == set(expected)
    for run_id, exp in expected.items():
        row = got[run_id]
        for col, value in exp.items():
            value = None if value is None or (not isinstance(value, str) and pd.isna(value)) else value
            if isinstance(value, pd.Timestamp):
                value = value.to_pydatetime()
            assert row[col] == value, (run_id, col, row[col], value)


def test_forced_start_stops_running_run(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, 1, t, dt.date(2025, 1, 1), "start", False, "EM_EXECUCAO", None, None, None, None, None),
        (2, 2, t + dt.timedelta(seconds=5), dt.date(2025, 1, 1), "start", True, "EM_EXECUCAO", None, None, None, None, None),
        (3, 2, t + dt.timedelta(seconds=9), None, "update", None, "SUCESSO", 3, 3, 0, 10, None),
        (4, 1, t + dt.timedelta(seconds=12), None, "update", None, "EM_EXECUCAO", None, 1, None, None, ""),
        (5, 9, t, None, "update", None, "SUCESSO", None, None, None, None, None),
    ]
    schema = ("event_id bigint, id_execucao bigint, event_time timestamp_ntz, snapshot_date date, kind string, "
              "force boolean, status string, total_arquivos int, arquivos_processados int, arquivos_falha int, "
              "total_registros bigint, erro_mensagem string")
    got = {r["id_execucao"]: r for r in ledger.run_ledger(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["status"] == "EM_EXECUCAO"
    assert got[1]["data_fim_execucao"] == t + dt.timedelta(seconds=5)
    assert got[1]["erro_mensagem"] == "Interrompida por --force"
    assert got[1]["duracao_segundos"] is None and got[1]["arquivos_processados"] == 1
    assert got[2]["status"] == "SUCESSO" and got[2]["duracao_segundos"] == 4


def test_downloads_coalesce(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, t, dt.date(2025, 1, 1), "A.zip", "Grp", "BAIXADO", 10, "p", None),
            (2, t + dt.timedelta(hours=1), dt.date(2025, 1, 1), "A.zip", "Other", "FALHA", None, None, "boom")]
    schema = ("event_id bigint, event_time timestamp_ntz, snapshot_date date, nome_arquivo string, "
              "grupo_arquivo string, status string, tamanho_bytes bigint, caminho_local string, erro_mensagem string")
    r = ledger.upsert_downloads(spark.createDataFrame(rows, schema)).collect()[0]
    assert (r["status"], r["tamanho_bytes"], r["caminho_local"], r["grupo_arquivo"]) == ("FALHA", 10, "p", "Grp")
    assert r["data_inicio"] == t and r["erro_mensagem"] == "boom"


def test_snapshot_states(spark):
    runs = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "FALHA"), (dt.date(2025, 2, 1), "FALHA"), (dt.date(2025, 2, 1), "EM_EXECUCAO"),
         (dt.date(2025, 3, 1), "SUCESSO"), (dt.date(2025, 3, 1), "EM_EXECUCAO")], "snapshot_date date, status string")
    dates = spark.createDataFrame([(dt.date(2025, 4, 1),)], "snapshot_date date")
    got = {r[0]: r[1] for r in ledger.snapshot_states(runs, dates).collect()}
    assert got == {dt.date(2025, 1, 1): "pending", dt.date(2025, 2, 1): "busy", dt.date(2025, 3, 1): "done",
                   dt.date(2025, 4, 1): "pending"}
    assert {r[1] for r in ledger.snapshot_states(runs, dates, force=True).collect()} == {"pending"}


def _value(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_file_ledger_matches_replay(spark, sf001):
    events = read_table(spark, sf001, "file_events")
    expected = {}
    for e in events.toPandas().sort_values("event_id").itertuples():
        f = expected.get(e.id_arquivo)
        if f is None:
            expected[e.id_arquivo] = dict(
                id_execucao=e.id_execucao, grupo_arquivo=_value(e.grupo_arquivo), nome_arquivo=_value(e.nome_arquivo),
                status=e.status, data_inicio=_value(e.event_time), data_fim=None, total_registros=None,
                registros_invalidos=None, erro_mensagem=None)
            continue
        f["status"], f["data_fim"] = e.status, _value(e.event_time)
        for c in ("total_registros", "registros_invalidos"):
            if _value(getattr(e, c)) is not None:
                f[c] = int(getattr(e, c))
        if isinstance(e.erro_mensagem, str) and e.erro_mensagem:
            f["erro_mensagem"] = e.erro_mensagem[:2000]
    got = {r["id_arquivo"]: r.asDict() for r in ledger.file_ledger(events).collect()}
    assert set(got) == set(expected)
    for fid, exp in expected.items():
        for col, value in exp.items():
            assert got[fid][col] == value, (fid, col)


def test_downloads_match_replay(spark, sf001):
    events = read_table(spark, sf001, "download_events")
    expected = {}
    for e in events.toPandas().sort_values("event_id").itertuples():
        key = (e.snapshot_date, e.nome_arquivo)
        d = expected.setdefault(key, dict(grupo_arquivo=e.grupo_arquivo, data_inicio=_value(e.event_time),
                                          tamanho_bytes=None, caminho_local=None))
        d["status"], d["data_fim"] = e.status, _value(e.event_time)
        d["erro_mensagem"] = _value(e.erro_mensagem)[:2000] if _value(e.erro_mensagem) else _value(e.erro_mensagem)
        if _value(e.tamanho_bytes) is not None:
            d["tamanho_bytes"] = int(e.tamanho_bytes)
        if _value(e.caminho_local) is not None:
            d["caminho_local"] = e.caminho_local
    got = {(r["snapshot_date"], r["nome_arquivo"]): r.asDict() for r in ledger.upsert_downloads(events).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        for col, value in exp.items():
            assert got[key][col] == value, (key, col)
