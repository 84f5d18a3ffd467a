"""Hooks for the caller's own embedding and language models.

A model is given as a factory that returns a client; the factory runs once per Spark
task (so connections and credentials stay on executors and out of plans), and the
client is called with lists of strings, one Arrow batch at a time:

* embedding client: ``list[str] -> list[list[float]]``
* answer client: ``list[str] (prompts) -> list[str] (answers)``

Model calls are repeated if Spark retries a task and may not be deterministic, so jobs
persist model output before reusing it. Repeated texts are embedded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeqa.schemas import DEFAULT_DIM, FALLBACK_ANSWER, STATUS_ERROR, STATUS_OK

EmbedClient = Callable[[list[str]], list[list[float]]]
AnswerClient = Callable[[list[str]], list[str]]


class ModelEmbedder:
    """Embed texts with a caller's model, in Arrow batches of at most ``batch_size``.

    With ``on_error="raise"`` a failing call fails the job (as an index build must);
    with ``"null"`` the texts of a failing call get a null vector, which answering
    reports as an error for those questions only.
    """

    def __init__(self, make_client: Callable[[], EmbedClient], dim: int, batch_size: int = 64, on_error: str = "raise"):
        self.make_client = make_client
        self.dim = dim
        self.batch_size = batch_size
        self.on_error = on_error

    def embed(self, text: Column) -> Column:
        make_client, size, on_error = self.make_client, self.batch_size, self.on_error

        @pandas_udf("array<double>")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            client = make_client()
            for texts in batches:
                out: list = [None] * len(texts)
                present = [i for i, t in enumerate(texts) if t is not None]
                for start in range(0, len(present), size):
                    chunk = present[start : start + size]
                    try:
                        vectors = client([texts.iloc[i] for i in chunk])
                    except Exception:
                        if on_error == "raise":
                            raise
                        continue
                    for i, v in zip(chunk, vectors):
                        out[i] = [float(x) for x in v]
                yield pd.Series(out)

        return run(text)


def embed_distinct(df: DataFrame, text_col: str, embedder, out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` by embedding each distinct text once and joining the vectors back."""
    texts = df.select(text_col).filter(F.col(text_col).isNotNull()).distinct()
    vectors = texts.select(text_col, embedder.embed(F.col(text_col)).alias(out_col))
    return df.join(vectors, text_col, "left")


def generate_answers(
    prompts: DataFrame, make_client: Callable[[], AnswerClient], batch_size: int = 16, key: str = "question_id"
) -> DataFrame:
    """``key, answer, status`` from each row's ``prompt`` with the caller's language model.

    A failing batch is retried row by row; a row that still fails gets the fixed
    fallback answer and status ``error``, so one bad question never fails the job.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        for pdf in batches:
            answers: list = []
            statuses: list = []
            texts = pdf["prompt"].tolist()
            for start in range(0, len(texts), batch_size):
                chunk = texts[start : start + batch_size]
                try:
                    got = list(client(chunk))
                    if len(got) != len(chunk):
                        raise ValueError("the model returned a different number of answers")
                    answers += [str(a) for a in got]
                    statuses += [STATUS_OK] * len(chunk)
                except Exception:
                    for p in chunk:
                        try:
                            answers.append(str(client([p])[0]))
                            statuses.append(STATUS_OK)
                        except Exception:
                            answers.append(FALLBACK_ANSWER)
                            statuses.append(STATUS_ERROR)
            yield pd.DataFrame({key: pdf[key], "answer": answers, "status": statuses})

    key_type = prompts.schema[key].dataType.simpleString()
    return prompts.select(key, "prompt").mapInPandas(run, f"{key} {key_type}, answer string, status string")


def local_hashing_client(dim: int = DEFAULT_DIM, pattern: str = "[a-z0-9]+") -> Callable[[], EmbedClient]:
    """Factory of an offline embedding client with the default embedder's vectors.

    It stands in for a hosted model in runs without network access. The factory and its
    client are closures, so they ship to executors by value.
    """

    def make() -> EmbedClient:
        import hashlib
        import math
        import re

        token = re.compile(pattern)

        def embed(texts: list[str]) -> list[list[float]]:
            out = []
            for t in texts:
                counts = [0] * dim
                for tok in token.findall(t.lower()):
                    counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1
                norm = math.sqrt(sum(c * c for c in counts))
                out.append([c / norm if norm else 0.0 for c in counts])
            return out

        return embed

    return make


def extractive_client(marker: str = "Context:\n", separator: str = "\n\n") -> Callable[[], AnswerClient]:
    """Factory of an offline answer client: the first context passage of each prompt."""

    def make() -> AnswerClient:
        def answer(prompts: list[str]) -> list[str]:
            out = []
            for p in prompts:
                if marker not in p:
                    raise ValueError("prompt without context")
                out.append(p.split(marker, 1)[1].split(separator, 1)[0])
            return out

        return answer

    return make
