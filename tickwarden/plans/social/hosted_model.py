"""The models that annotate posts: a hosted service, or a replay of its recorded replies."""

import hashlib
import json
import math
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.joins import bloom_prefilter
from tickwarden.operators.selection import top_n_per_key
from tickwarden.operators.sweeps import Rows, map_partition_rows

API_KEY_ENV_VAR = "TICKWARDEN_MODEL_KEY"
HTTP_OK = 200
# The HTTP statuses that fault the caller's key, not the texts. They end a run instead of using up its tries.
AUTH_ERROR_STATUSES = (401, 403)
# A task that is lost pays again for what it had asked, so each is given little.
REQUESTS_PER_TASK = 20
RESPONSE_SCHEMA = """text_hash string, attempt int, http_status int, latency_ms bigint, sentiment_score double,
    tokens_count bigint, embedding array<float>"""


class Model(Protocol):
    def answer(self, requests: DataFrame, requests_per_minute: float) -> DataFrame:
        """The `REPLIES` to `requests`, each a batch of `texts` at one `attempt`. A text may get none."""


class Annotation(NamedTuple):
    sentiment_score: float
    tokens_count: int
    embedding: list[float]


# Takes the texts of one batch, and raises `OSError` if the service fails or does not answer.
ModelClient = Callable[[Sequence[str]], Sequence[Annotation]]


@dataclass(frozen=True)
class HttpModelClient:
    """A service that answers `{"texts": [...]}` with `{"results": [...]}`, one `Annotation` object each.

    The key is read from the executor's environment, so it is never part of a job.
    """

    endpoint: str
    timeout_seconds: float = 60.0

    def __call__(self, texts: Sequence[str]) -> list[Annotation]:
        headers = {
            "Content-Type": "application/json",
            "Authorization": f"Bearer {os.environ[API_KEY_ENV_VAR]}",
        }
        request = urllib.request.Request(
            self.endpoint, json.dumps({"texts": list(texts)}).encode(), headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            results = json.load(response)["results"]
        return [
            Annotation(*(result[name] for name in Annotation._fields))
            for result in results
        ]


@dataclass(frozen=True)
class ServiceModel:
    """Makes one `call` per request from the executors. A task waits `retry_seconds`, doubled each time, to retry."""

    call: ModelClient
    retry_seconds: float = 1.0

    def answer(self, requests: DataFrame, requests_per_minute: float) -> DataFrame:
        tasks = math.ceil(requests.count() / REQUESTS_PER_TASK) or 1
        spacing = (
            60
            * min(tasks, requests.sparkSession.sparkContext.defaultParallelism)
            / requests_per_minute
        )
        queues = (
            requests.select("attempt", "texts")
            .repartition(tasks)
            .sortWithinPartitions("attempt")
        )
        return map_partition_rows(
            queues,
            partial(_send_requests, self.call, spacing, self.retry_seconds),
            RESPONSE_SCHEMA,
        )


@dataclass(frozen=True)
class RecordedModel:
    """Answers a text's nth attempt with the nth of its recorded `replies`. Nothing is sent, so no rate applies."""

    replies: DataFrame

    def answer(self, requests: DataFrame, requests_per_minute: float) -> DataFrame:
        asked = requests.select("attempt", F.explode("texts")).select(
            F.sha2("col", 256).alias("text_hash"), "attempt"
        )
        last_attempt = requests.agg(F.max("attempt")).first()[0] or 1
        replies = bloom_prefilter(self.replies, asked, ["text_hash"])
        numbered = top_n_per_key(
            replies, ["text_hash"], ["reply_id"], last_attempt, "reply_no"
        )
        # A plain equality would become a join key, for which the numbered replies would be shuffled again.
        return (
            asked.join(numbered, "text_hash")
            .filter("reply_no - attempt = 0")
            .drop("reply_id", "reply_no")
        )


def _send_requests(
    call: ModelClient, spacing: float, retry_seconds: float, requests: Rows
) -> Rows:
    """Send one task's requests, spaced so that all running tasks together keep to the rate."""
    began = time.monotonic()
    for attempt, texts in requests:
        _sleep_until(began + retry_seconds * (2 ** (attempt - 1) - 1))
        sent = time.monotonic()
        try:
            status, annotations = HTTP_OK, call(texts)
        except OSError as error:
            status = error.code if isinstance(error, urllib.error.HTTPError) else None
            if status in AUTH_ERROR_STATUSES:
                raise PermissionError(
                    f"the model service refused the key with status {status}"
                ) from error
            annotations = [(None, None, None)] * len(texts)
        latency_ms = round(1000 * (time.monotonic() - sent))
        for text, annotation in zip(texts, annotations, strict=True):
            yield hashlib.sha256(
                text.encode()
            ).hexdigest(), attempt, status, latency_ms, *annotation
        _sleep_until(sent + spacing)


def _sleep_until(instant: float) -> None:
    time.sleep(max(instant - time.monotonic(), 0))
