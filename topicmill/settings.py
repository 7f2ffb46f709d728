"""Application-wide configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from topicmill.functions.text import ENGLISH_STOP_WORDS, Tokenizer
from topicmill.operators.classify import Rule
from topicmill.operators.leaderboards import LEADERBOARD_SIZE
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.messages import ENGLISH

_ENDPOINT_KEYS = (
    "corpus",
    "archive",
    "message_log",
    "quarantine",
    "snapshot_mirror",
    "serving_totals",
    "serving_index",
)


class MissingSetting(ValueError):
    """Raised when a job requires an optional setting that is not configured."""


@dataclass(frozen=True)
class Settings:
    """Data locations and classification settings.

    ``corpus`` is a comments table, or a text dump whose invalid lines go to ``quarantine``.
    Lines from ``archive`` are published to ``message_log``, which the classifier reads.
    ``output_path`` stores labels, counts, snapshots and checkpoints. If ``batch_interval``
    (seconds) is set, streams run until stopped; otherwise they stop after processing all available
    data. Models are published to and imported from ``serving_totals`` and ``serving_index``.
    """

    corpus: Endpoint
    archive: Endpoint
    message_log: Endpoint
    model_path: str
    output_path: str
    quarantine: Endpoint | None = None
    snapshot_mirror: Endpoint | None = None
    serving_totals: Endpoint | None = None
    serving_index: Endpoint | None = None
    tokenizer: Tokenizer = Tokenizer()
    rule: Rule = Rule()
    language: str = ENGLISH
    batch_interval: float | None = None
    leaderboard_size: int = LEADERBOARD_SIZE
    feed_skip: int = 1
    preview_rows: int = 0

    def serving_tables(self) -> tuple[Endpoint, Endpoint]:
        """Return the serving totals and index endpoints, raising if either is not configured."""
        if not (self.serving_totals and self.serving_index):
            raise MissingSetting(
                "the settings name no serving_totals and serving_index"
            )
        return self.serving_totals, self.serving_index

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping, with nested mappings for endpoints, tokenizer and rule."""
        nested = {
            name: Endpoint(**config[name])
            for name in _ENDPOINT_KEYS
            if config.get(name)
        }
        tokenizer_config = dict(config.get("tokenizer", {}))
        stop_words = frozenset(tokenizer_config.pop("stop_words", ENGLISH_STOP_WORDS))
        nested["tokenizer"] = Tokenizer(stop_words, **tokenizer_config)
        nested["rule"] = Rule(**config.get("rule", {}))
        return cls(**{**config, **nested})

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Read settings from a JSON file."""
        return cls.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
