"""Versioned model storage.

A store holds numbered versions, and the latest is the current model. Saving commits a complete new
version, replacing the model atomically. A stream that loaded an earlier version keeps reading it,
so old versions are retained and cleanup is left to the operator.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from topicmill.cluster.scratch import write_table
from topicmill.functions.text import Tokenizer
from topicmill.operators.model import (
    TERM_COUNTS_SCHEMA,
    TOPICS_SCHEMA,
    Model,
    ModelSize,
    merge_term_counts,
)
from topicmill.operators.scoring import (
    POSTINGS_SCHEMA,
    TilingConfig,
    WeightIndex,
    shard_posting_lists,
)
from topicmill.operators.serving import INDEX_SCHEMA, TOTALS_SCHEMA, ServingTables
from topicmill.storage.commits import CommitLog
from topicmill.storage.counters import CounterTable


class _Manifest(NamedTuple):
    size: ModelSize
    tokenizer: Tokenizer
    list_shards: int
    updates: Sequence[str] = ()


class _VersionedStore:
    """Stores versions as Parquet tables plus a manifest, sharding posting lists per ``tiling``."""

    def __init__(
        self, spark: SparkSession, path: str, tiling: TilingConfig = TilingConfig()
    ):
        self.spark = spark
        self.tiling = tiling
        self.commits = CommitLog(spark, path, "version")

    def _resolve(self, version: int | None) -> int:
        version = self.commits.latest() if version is None else version
        if version is None or version not in self.commits:
            raise FileNotFoundError(f"no such model under {self.commits.root}")
        return version

    def _table(self, version: int, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.commits.path(version)}/{name}"
        )

    def _lists(self, version: int, name: str, schema: str, n_shards: int) -> DataFrame:
        return self._table(
            version, name, f"{schema}, shard int" if n_shards > 1 else schema
        )

    def _write_manifest(self, directory: str, manifest: _Manifest) -> None:
        metadata = {
            "size": asdict(manifest.size),
            "stop_words": sorted(manifest.tokenizer.stop_words),
            "unicode": manifest.tokenizer.unicode,
            "list_shards": manifest.list_shards,
            "updates": list(manifest.updates),
        }
        self.commits.files.write_text(
            f"{directory}/manifest.json", json.dumps(metadata)
        )

    def _read_manifest(self, version: int) -> _Manifest:
        path = f"{self.commits.path(version)}/manifest.json"
        metadata = json.loads(self.commits.files.read_text(path))
        tokenizer = Tokenizer(frozenset(metadata["stop_words"]), metadata["unicode"])
        size = ModelSize(**metadata["size"])
        return _Manifest(
            size, tokenizer, metadata.get("list_shards", 1), metadata["updates"]
        )


class ModelStore(_VersionedStore):
    """Stores topic models. Each version has raw counts, and ``totals`` and ``index`` for serving."""

    def replace(
        self, counts: DataFrame, tokenizer: Tokenizer, updates: Sequence[str] = ()
    ) -> Model:
        """Save a new version built only from the given term counts and return the stored model."""
        version = self.commits.next_number()
        with self.commits.commit(version) as staging_dir:
            model = Model.from_tally(
                counts,
                tokenizer,
                write=lambda df, name: write_table(df, f"{staging_dir}/{name}"),
            )
            serving = ServingTables.of(model)
            serving.totals.write.parquet(f"{staging_dir}/totals")
            serving.index.write.parquet(f"{staging_dir}/index")
            n_shards = self.tiling.shards_for(model.size.postings, model.size.topics)
            if n_shards > 1:
                postings = self.spark.read.schema(POSTINGS_SCHEMA).parquet(
                    f"{staging_dir}/index"
                )
                shard_posting_lists(postings, n_shards).write.parquet(
                    f"{staging_dir}/lists"
                )
            self._write_manifest(
                staging_dir, _Manifest(model.size, tokenizer, n_shards, updates)
            )
        return self.load(version)

    def update(self, deltas: DataFrame, name: str) -> Model:
        """Merge term count deltas into the model, unless update ``name`` was already applied."""
        model, updates = self.load(), self.updates()
        if name in updates:
            return model
        return self.replace(
            merge_term_counts(model.tally, deltas), model.tokenizer, [*updates, name]
        )

    def updates(self) -> list[str]:
        """List the names of updates applied to the latest model; empty if there is no model."""
        version = self.commits.latest()
        return [] if version is None else list(self._read_manifest(version).updates)

    def load(self, version: int | None = None) -> Model:
        """Load the given model version, defaulting to the latest."""
        version = self._resolve(version)
        size, tokenizer, n_shards, _ = self._read_manifest(version)
        term_counts = self._table(version, "tally", TERM_COUNTS_SCHEMA)
        topics = self._table(version, "topics", TOPICS_SCHEMA)
        postings = self._lists(
            version, "lists" if n_shards > 1 else "index", POSTINGS_SCHEMA, n_shards
        )
        return Model(term_counts, topics, size, tokenizer, version, postings, n_shards)

    def serving_tables(self, version: int | None = None) -> ServingTables:
        """Load the stored ``totals`` and ``index`` tables."""
        version = self._resolve(version)
        totals = self._table(version, "totals", TOTALS_SCHEMA)
        return ServingTables(totals, self._table(version, "index", INDEX_SCHEMA))


class WeightStore(_VersionedStore):
    """Stores fitted word weights, such as those of the naive Bayes or log-ratio classifier."""

    def replace(self, index: WeightIndex) -> WeightIndex:
        """Save the weights as a new version and return the stored index."""
        version = self.commits.next_number()
        index = index.in_shards(
            self.tiling.shards_for(index.size.postings, index.size.topics)
        )
        with self.commits.commit(version) as staging_dir:
            index.lists.write.parquet(f"{staging_dir}/lists")
            index.topics.write.parquet(f"{staging_dir}/topics")
            self._write_manifest(
                staging_dir, _Manifest(index.size, index.tokenizer, index.n_shards)
            )
        return self.load(version)

    def load(self, version: int | None = None) -> WeightIndex:
        """Load the given version of the weights, defaulting to the latest."""
        version = self._resolve(version)
        size, tokenizer, n_shards, _ = self._read_manifest(version)
        topics = self._table(version, "topics", f"{TOPICS_SCHEMA}, divisor double")
        postings = self._lists(
            version, "lists", f"{POSTINGS_SCHEMA}, scale double", n_shards
        )
        return WeightIndex(
            postings, topics, size, tokenizer, is_stored=True, n_shards=n_shards
        )


def totals_table(spark: SparkSession, path: str) -> CounterTable:
    """Return a table of cumulative ``word_count`` per ``topic``, retaining zero-count topics."""
    return CounterTable(
        spark, path, "topic string", ["word_count"], fan_in=2, keep_zeros=True
    )
