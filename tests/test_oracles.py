"""Jobs compared with the DuckDB statements kept beside them."""

import duckdb
import pytest

from turnwise.plans import ingest_jobs, reply_jobs, store_jobs

TABLES = ["speech_hooks", "audio_fetches", "agent_replies", "tts_renders", "response_store", "service_log", "hangup_phrases"]

CASES = [
    (reply_jobs.tts_status_daily, reply_jobs.TTS_STATUS_DAILY_SQL),
    (reply_jobs.voice_usage, reply_jobs.VOICE_USAGE_SQL),
    (store_jobs.replayed_store_writes, store_jobs.REPLAYED_STORE_WRITES_SQL),
    (store_jobs.store_key_anomalies, store_jobs.STORE_KEY_ANOMALIES_SQL),
    (ingest_jobs.host_traffic_daily, ingest_jobs.HOST_TRAFFIC_DAILY_SQL),
]


def duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, job, sql):
    names, want = duck(base, sql)
    got_df = job(spark, base)
    got = [tuple(norm(r[c]) for c in names) for r in got_df.collect()]
    key = lambda row: tuple((v is None, str(v)) for v in row)
    assert sorted(got, key=key) == sorted([tuple(norm(v) for v in r) for r in want], key=key)
