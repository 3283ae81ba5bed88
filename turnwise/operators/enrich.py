"""Enrichment through user-supplied answer and speech functions.

Spark deduplicates the inputs, spreads the calls over ``parallelism`` tasks
(which also caps concurrent calls to the backends), captures raised errors as
data and joins results back. The functions run in Python workers on Arrow
batches; filters and projections happen before them, in the JVM.

Function signatures:
- ``agent_fn(payload: str) -> str``: payload is the JSON object {"message": q}.
- ``tts_fn(payload: str, voice_id: str) -> (status: int, audio: bytes)``: payload
  is the JSON object {"text": answer}.

Calls are at-least-once: a retried task calls again. Callers write the result
before using it twice, so results never depend on repeated calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_TEXT = "empty text"


def _message(exc: BaseException) -> str:
    return str(exc) or type(exc).__name__


def generate_answers(
    questions: DataFrame, agent_fn: Callable[[str], str], parallelism: int, question_col: str = "question"
) -> DataFrame:
    """One agent reply per distinct non-blank question: question, body, error."""
    distinct = (
        questions.select(F.col(question_col).alias("question"))
        .where(F.col("question").isNotNull() & (F.col("question") != ""))
        .distinct()
        .select("question", F.to_json(F.struct(F.col("question").alias("message"))).alias("_payload"))
        .repartition(parallelism)
    )

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, errors = [], []
            for payload in pdf["_payload"]:
                try:
                    bodies.append(agent_fn(payload))
                    errors.append(None)
                except Exception as exc:
                    bodies.append(None)
                    errors.append(_message(exc))
            yield pd.DataFrame({"question": pdf["question"], "body": bodies, "error": errors})

    return distinct.mapInPandas(call, "question string, body string, error string")


def synthesize_audio(
    answers: DataFrame,
    tts_fn: Callable[[str, str], tuple[int, bytes]],
    voice_id: str,
    parallelism: int,
    id_col: str = "reply_id",
    answer_col: str = "answer",
) -> DataFrame:
    """Speech for each reply's answer: id, status, audio, error.

    Each distinct non-empty answer is synthesized once and shared by every reply
    with that answer. Blank answers get no call and error 'empty text'. A status
    other than 200 is an error 'status N' with no audio.
    """
    texts = (
        answers.select(F.col(answer_col).alias("answer"))
        .where(F.col("answer").isNotNull() & (F.col("answer") != ""))
        .distinct()
        .select("answer", F.to_json(F.struct(F.col("answer").alias("text"))).alias("_payload"))
        .repartition(parallelism)
    )

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, audios, errors = [], [], []
            for payload in pdf["_payload"]:
                try:
                    status, audio = tts_fn(payload, voice_id)
                    status = None if status is None else int(status)
                    ok = status == 200
                    statuses.append(status)
                    audios.append(bytes(audio or b"") if ok else None)
                    errors.append(None if ok else f"status {status}")
                except Exception as exc:
                    statuses.append(None)
                    audios.append(None)
                    errors.append(_message(exc))
            yield pd.DataFrame(
                {"answer": pdf["answer"], "status": pd.array(statuses, dtype="Int32"), "audio": audios, "error": errors}
            )

    rendered = texts.mapInPandas(call, "answer string, status int, audio binary, error string")
    base = answers.select(F.col(id_col), F.col(answer_col).alias("answer"))
    joined = base.join(rendered, "answer", "left")
    blank = F.coalesce(F.col("answer") == "", F.lit(True))
    return joined.select(
        id_col,
        F.when(~blank, F.col("status")).alias("status"),
        F.when(~blank, F.col("audio")).alias("audio"),
        F.when(blank, F.lit(EMPTY_TEXT)).otherwise(F.col("error")).alias("error"),
    )
