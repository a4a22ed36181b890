"""Incrementally maintained token totals by source, language and tokenizer version.

Every change is a signed ledger entry: +1 document and its tokens for an insert, the negation for a
delete, and the difference for an update. Totals are additive, so each batch aggregates its own entries
and adds them to the previous totals without recounting any text.
"""

import base64
import hashlib
import uuid
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.batches import map_texts, lengths_to_offsets, get_byte_buffers
from tickwarden.operators.projection import union_by_name
from tickwarden.sinks.folder import Folder
from tickwarden.workspace import materialize, scratch_space

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
ENTRIES_SCHEMA = f"doc_id bigint, {TOTALS_SCHEMA}"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"
ASCII_SPACES = list(b" \t\n\v\f\r")
# Possible first bytes of a UTF-8 whitespace character.
SPACE_LEAD_BYTES = [*ASCII_SPACES, 0xC2, 0xE1, 0xE2, 0xE3]


class TokenCounter:
    """Counts tokens using a `.tiktoken` rank file. `version` includes a hash of the file's contents."""

    def __init__(self, path: str):
        self._ranks = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(self._ranks).hexdigest()[:8]}"
        )

    def __call__(self, texts: pa.StringArray) -> np.ndarray:
        # A token always starts at the last space before a word, so split there and encode each distinct chunk once.
        data, offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = np.isin(data[:-1], ASCII_SPACES, kind="sort") & ~np.isin(
            data[1:], SPACE_LEAD_BYTES, kind="sort"
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = map(
            self._encoding.encode_ordinary,
            chunks.dictionary.to_numpy(zero_copy_only=False),
        )
        token_counts = np.fromiter(map(len, encoded), np.int64)[
            chunks.indices.to_numpy()
        ]
        return np.diff(
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def count_tokens(docs: DataFrame, counters: Sequence[TokenCounter]) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and `tokens` per row and counter. Null text has zero tokens."""

    def count_batch(texts: pa.StringArray) -> list:
        return [np.column_stack([counter(texts) for counter in counters]).tolist()]

    doc_counts = map_texts(
        docs, count_batch, "counts array<bigint>", keep=("doc_id", "source", "lang")
    )
    counts_by_version = F.map_from_arrays(
        F.lit([counter.version for counter in counters]), "counts"
    )
    return doc_counts.select(
        "doc_id",
        "source",
        "lang",
        F.explode(counts_by_version).alias("tokenizer", "tokens"),
    )


class TokenRollup:
    """A ledger of token count changes and its totals, stored in a directory. Supports one writer at a time.

    Each batch writes its entries and the new totals to a staging directory, then commits both with a single
    rename to a name derived from the batch id. Failed batches have no effect, and commits are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def totals(self) -> DataFrame:
        """Return `documents` and `tokens` per `source`, `lang` and `tokenizer`.

        Null is a valid grouping key. Groups with no remaining documents are omitted.
        """
        return self._read(self._batches()[-1:], "totals", TOTALS_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return all signed entries. A document's entries sum to its contribution to the totals."""
        return self._read(self._batches(), "entries", ENTRIES_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return False without reading it if its id was already committed.

        `deletes` (`doc_id`) are applied first and remove a document for all tokenizers; unknown ids are
        ignored. Rows of `counts`, as returned by `count_tokens`, then upsert the count, source and language
        for each document and tokenizer. For duplicate keys, the row with the highest count is kept. Rows
        with a null id or tokenizer are ignored, and a null count is treated as zero.
        """
        batches = self._batches()
        suffix = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        if any(name.endswith(suffix) for name in batches):
            return False

        empty_df = self._read([], "entries", ENTRIES_SCHEMA)
        staging_dir = f"batches/_draft-{uuid.uuid4().hex}"
        try:
            with scratch_space(self._spark):
                entries = self._entries(
                    empty_df if counts is None else counts,
                    empty_df if deletes is None else deletes,
                )
                entries = materialize(
                    entries.sortWithinPartitions("doc_id"),
                    self._folder.child(f"{staging_dir}/entries"),
                )
            totals = _sum_net_counts(
                self.totals().unionByName(entries.drop("doc_id")), GROUP_KEYS
            )
            totals.write.parquet(self._folder.child(f"{staging_dir}/totals"))
            if self._batches() != batches:
                raise RuntimeError(
                    f"another writer committed to {self._folder.path} during batch {batch_id}"
                )
            self._folder.move(staging_dir, f"batches/{len(batches):010d}-{suffix}")
        finally:
            self._folder.discard(staging_dir)
        return True

    def _entries(self, counts: DataFrame, deletes: DataFrame) -> DataFrame:
        """Compute the batch's deltas: its new counts minus the ledger's current counts for the affected documents."""
        upserts = counts.filter("doc_id IS NOT NULL AND tokenizer IS NOT NULL")
        upserts = upserts.groupBy(
            F.col("doc_id").cast("bigint").alias("doc_id"), "tokenizer"
        ).agg(
            F.expr(
                "max(struct(bigint(coalesce(tokens, 0)) AS tokens, source, lang)) AS stated"
            )
        )
        upserts = materialize(
            upserts.selectExpr("doc_id", "tokenizer", "stated.*", "1L AS documents")
        )

        affected_keys = union_by_name(
            [
                upserts.selectExpr("doc_id AS id", "tokenizer AS version"),
                deletes.selectExpr("doc_id AS id"),
            ]
        )
        # Parquet min/max statistics prune batches outside this id range, which for new documents is all of them.
        entries_in_range = self.ledger().filter(
            F.col("doc_id").between(
                *affected_keys.agg(F.min("id"), F.max("id")).first()
            )
        )
        join_condition = F.expr(
            "doc_id = id AND (version IS NULL OR version = tokenizer)"
        )
        retractions = entries_in_range.join(affected_keys, join_condition, "left_semi")
        retractions = retractions.withColumns(
            {"documents": -F.col("documents"), "tokens": -F.col("tokens")}
        )
        return _sum_net_counts(
            upserts.unionByName(retractions), ("doc_id", *GROUP_KEYS)
        )

    def _batches(self) -> list[str]:
        return self._folder.names_in("batches")

    def _read(self, batches: Sequence[str], table: str, schema: str) -> DataFrame:
        paths = [self._folder.child(f"batches/{batch}/{table}") for batch in batches]
        return self._spark.read.schema(schema).parquet(*paths)


def _sum_net_counts(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    net_counts = entries.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return net_counts.filter("documents != 0 OR tokens != 0")
