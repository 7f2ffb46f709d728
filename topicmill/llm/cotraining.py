"""A quality classifier that is co-trained on two views of a document.

The *text* view uses content features: discriminative terms and repetition. The *page* view uses
only metadata: source, language, size and layout. Each has one logistic regression per target
label. As in Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998), each
view scores all unlabelled documents, its most confident predictions become pseudo-labels for the
other, and both are refitted. The views are calibrated on held-out labels and their log odds summed.

Term counting, pseudo-labelling and scoring run as distributed Spark jobs. Only the regressions are
fitted on the driver, on a bounded sample of labelled rows and a bounded number of pseudo-labels.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.scratch import scratch_scope
from topicmill.llm.chunks import Columns, map_text_chunks, with_computed_columns
from topicmill.llm.frames import (
    to_keyed_documents,
    sample_labels,
    materialize,
    from_keyed_documents,
)
from topicmill.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from topicmill.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WordSpans,
    to_list_array,
    flatten_lists,
    list_lengths,
    segment_ids,
    segment_sums,
    ngram_hashes,
)
from topicmill.operators.ranking import top_n_per_group

TARGET_LABELS = ("low_quality", "toxic")
VIEWS = ("text", "page")

_STEM_BYTES = 5
_CATEGORY_BUCKETS = 1024
_N_NUMERIC_FEATURES = {"text": 4, "page": 8}
_L2_PENALTY = 0.05
_LAYOUT_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*<>@^_|~{}[]=\\",
    "\n",
]
_BYTE_TO_LAYOUT_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_LAYOUT_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_FEATURE_SCHEMA = ", ".join(
    f"{view}_ids array<int>, {view}_numbers array<double>" for view in VIEWS
)


class TrainingConfig(NamedTuple):
    """Limits and thresholds for training.

    At most ``max_labelled`` labels are used, and one in ``calibrate_one_in`` is held out. Up to
    ``max_terms`` terms are selected per target, each with a G statistic of at least
    ``min_evidence``. Each co-training round raises a view's pseudo-label quota per target and class
    by ``guesses_per_exchange``. A pseudo-label's calibrated probability must reach ``confidence``.
    """

    max_labelled: int = 20_000
    calibrate_one_in: int = 5
    max_terms: int = 1000
    min_evidence: float = 12.0
    exchanges: int = 3
    guesses_per_exchange: int = 200
    confidence: float = 0.98


class _ViewClassifier(NamedTuple):
    """A calibrated logistic regression for one view and one target label."""

    view: str
    weights: np.ndarray
    shift: float

    def log_odds(self, features: Columns) -> np.ndarray:
        n_ids = len(self.weights) - _N_NUMERIC_FEATURES[self.view]
        return (
            _build_design_matrix(features, self.view, n_ids).scores(self.weights)
            + self.shift
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Hashed ``terms``, a classifier per target and view, and each target's prior log odds."""

    terms: np.ndarray
    judges: dict[tuple[str, str], _ViewClassifier]
    priors: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1, ``toxic`` 0 or 1).

        Null labels and labels with no matching document are ignored. If an id has several labels,
        the worst is used. Without labels the classifier flags nothing as low quality or toxic.
        """
        targets = labels.groupBy("doc_id").agg(
            (F.min("quality") == 0).alias("low_quality"),
            (F.max("toxic") == 1).alias("toxic"),
        )
        is_holdout = F.pmod(F.hash("doc_id"), F.lit(config.calibrate_one_in)) == 0
        with scratch_scope(docs.sparkSession):
            sample = sample_labels(docs, targets, config.max_labelled)
            rows = docs.select("doc_id", "text", _hash_categorical_features()).join(
                sample, "doc_id", "left"
            )
            rows = rows.withColumn("labelled", F.coalesce(*TARGET_LABELS).isNotNull())
            rows = rows.withColumn("held_out", F.col("labelled") & is_holdout)
            terms = _select_discriminative_terms(
                rows.filter("labelled AND NOT held_out"), config
            )
            features = with_computed_columns(
                rows, lambda chunk: _extract_features(chunk, terms), _FEATURE_SCHEMA
            )
            features = materialize(features.drop("text", "categories"), "features")

            examples = features.filter("labelled").toArrow().sort_by("doc_id")
            model = cls._taught(terms, examples, None)
            for iteration in range(1, config.exchanges + 1):
                quota = iteration * config.guesses_per_exchange
                pseudo_labels = model._guesses(
                    features.filter("NOT labelled"), config.confidence, quota
                )
                model = cls._taught(terms, examples, pseudo_labels)
            return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``p_low_quality``, ``p_toxic`` and ``kept``, replacing any columns with those names.

        A document is kept unless either probability exceeds 0.5 or its text is null or blank. A
        null ``source`` or ``lang`` is its own category. Rows are scored independently, so null ids,
        duplicate ids and duplicate rows are allowed. Empty input returns an empty result.
        """
        return from_keyed_documents(
            self._scored(docs),
            docs,
            *(f"p_{target}" for target in TARGET_LABELS),
            "kept",
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``score`` marks as ``kept``, with their columns unchanged."""
        return from_keyed_documents(self._scored(docs).filter("kept"), docs)

    def _scored(self, docs: DataFrame) -> DataFrame:
        terms = self.terms
        classifiers = self.judges
        priors = self.priors

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            features = _extract_features(chunk, terms)
            # Both calibrated views include the prior, so subtract it once to avoid double counting.
            probabilities = {
                f"p_{target}": sigmoid(
                    sum(classifiers[target, v].log_odds(features) for v in VIEWS)
                    - prior
                )
                for target, prior in priors.items()
            }
            is_acceptable = np.max(list(probabilities.values()), axis=0) <= 0.5
            return {**probabilities, "kept": is_acceptable & features["has_words"]}

        rows = to_keyed_documents(docs).select(
            "*", _hash_categorical_features("other.")
        )
        return with_computed_columns(
            rows, score_chunk, "p_low_quality double, p_toxic double, kept boolean"
        )

    @classmethod
    def _taught(
        cls, terms: np.ndarray, examples: pa.Table, pseudo_labels: pa.Table | None
    ) -> QualityClassifier:
        """Fit each view on the labelled examples and the other view's pseudo-labels."""
        classifiers, priors = {}, {}
        for target in TARGET_LABELS:
            labelled = examples.rename_columns({target: "truth"}).filter(
                examples[target].is_valid()
            )
            holdout_set = labelled.filter(labelled["held_out"])
            n_positive = pc.sum(labelled["truth"], min_count=0).as_py()
            priors[target] = math.log(
                (n_positive + 1) / (len(labelled) - n_positive + 1)
            )
            for view, n_ids in zip(VIEWS, (len(terms), _CATEGORY_BUCKETS)):
                train_tables = [labelled.filter(~pc.field("held_out"))]
                if pseudo_labels is not None:
                    from_other_view = (pc.field("flaw") == target) & (
                        pc.field("view") != view
                    )
                    train_tables.append(pseudo_labels.filter(from_other_view))
                columns = [f"{view}_ids", f"{view}_numbers", "truth"]
                train_set = pa.concat_tables(
                    [table.select(columns) for table in train_tables]
                )
                classifiers[target, view] = _fit_view_classifier(
                    view, n_ids, train_set, holdout_set
                )
        return cls(terms, classifiers, priors)

    def _guesses(
        self, unlabelled: DataFrame, confidence: float, quota: int
    ) -> pa.Table:
        """Return the ``quota`` most confident pseudo-labelled rows per view, target and class."""
        classifiers = self.judges
        min_margin = math.log(confidence / (1 - confidence))

        def pseudo_label_batch(
            batch: pa.RecordBatch, target: str, view: str, label: bool
        ) -> pa.RecordBatch:
            margins = np.round(
                classifiers[target, view].log_odds(batch) * (1 if label else -1), 9
            )
            threshold = max(min_margin, np.sort(margins)[-quota:][0])
            confident = batch.append_column("margin", pa.array(margins)).filter(
                margins >= threshold
            )
            for name, value in (("flaw", target), ("view", view), ("truth", label)):
                confident = confident.append_column(
                    name, pa.repeat(value, len(confident))
                )
            return confident

        groups = [
            (*target_view, label)
            for target_view in classifiers
            for label in (False, True)
        ]
        candidates = unlabelled.drop(*TARGET_LABELS, "labelled", "held_out").mapInArrow(
            lambda batches: (
                pseudo_label_batch(batch, *group)
                for batch in batches
                for group in groups
            ),
            f"doc_id bigint, {_FEATURE_SCHEMA}, margin double, flaw string, view string, truth boolean",
        )
        group_cols = ["flaw", "view", "truth"]
        pseudo_labels = top_n_per_group(
            candidates, group_cols, [F.desc("margin"), "doc_id"], quota
        ).toArrow()
        return pseudo_labels.sort_by(
            [(name, "ascending") for name in (*group_cols, "rank")]
        )


def _fit_view_classifier(
    view: str, n_ids: int, train_set: pa.Table, holdout_set: pa.Table
) -> _ViewClassifier:
    """Fit a regression, then calibrate its slope and intercept on held-out labels (Platt scaling)."""
    weights = fit_logistic(
        _build_design_matrix(train_set, view, n_ids),
        _get_targets(train_set),
        _L2_PENALTY,
    )
    logits = _build_design_matrix(holdout_set, view, n_ids).scores(weights)
    calibration_matrix = DesignMatrix.of_numbers(logits, np.ones(len(logits)))
    slope_delta, intercept = fit_logistic(
        calibration_matrix, _get_targets(holdout_set), ridge=4.0, offset=logits
    )
    return _ViewClassifier(view, weights * (1 + slope_delta), intercept)


def _get_targets(rows: pa.Table) -> np.ndarray:
    return rows["truth"].to_numpy().astype(float)


def _build_design_matrix(features: Columns, view: str, n_ids: int) -> DesignMatrix:
    ids = features[f"{view}_ids"]
    numeric = flatten_lists(features[f"{view}_numbers"])
    return DesignMatrix(
        flatten_lists(ids),
        list_lengths(ids),
        n_ids,
        numeric.reshape(-1, _N_NUMERIC_FEATURES[view]),
    )


def _hash_categorical_features(prefix: str = "") -> Column:
    """Hash a document's source, language and log2 size into feature buckets."""
    log_size = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
    values = [F.col(f"{prefix}source"), F.col(f"{prefix}lang"), log_size]
    hashes = (F.hash(F.lit(index), value) for index, value in enumerate(values))
    return F.array(
        *(F.pmod(value, F.lit(_CATEGORY_BUCKETS)) for value in hashes)
    ).alias("categories")


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and document indices for all words and punctuation runs, then their stems."""
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = words._replace(
        starts=words.starts[long_words], ends=words.starts[long_words] + _STEM_BYTES
    )
    hashes = np.concatenate([words.hashes(), stems.hashes(1)])
    doc_indices = segment_ids(words.per_text)
    return hashes.view(np.int64), np.concatenate([doc_indices, doc_indices[long_words]])


def _select_discriminative_terms(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Select terms that are significantly more frequent in positive than in negative examples."""
    class_cols = [
        f"{target}_{label}" for target in TARGET_LABELS for label in ("yes", "no")
    ]
    flags = [
        F.col(target).eqNullSafe(label)
        for target in TARGET_LABELS
        for label in (True, False)
    ]
    examples = materialize(
        examples.select("text", *flags).toDF("text", *class_cols), "examples"
    )

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        hashes, doc_indices = _hash_terms(
            WordSpans.of(chunk["text"], PUNCTUATION_SPLIT_TABLE, lower=True)
        )
        terms = pc.dictionary_encode(pa.array(hashes))
        doc_indices, term_ids = _distinct_pairs(doc_indices, terms.indices.to_numpy())
        masks = {
            name: chunk[name].to_numpy(zero_copy_only=False)[doc_indices]
            for name in class_cols
        }
        n_terms = len(terms.dictionary)
        counts = {
            name: np.bincount(term_ids[mask], minlength=n_terms)
            for name, mask in masks.items()
        }
        return {"term": terms.dictionary, **counts}

    counts = map_text_chunks(
        examples,
        count_doc_frequencies,
        ", ".join(f"{name} bigint" for name in ("term", *class_cols)),
    )
    sums = [F.sum(F.col(name).cast("bigint")).alias(name) for name in class_cols]
    counts, totals = (
        materialize(counts.groupBy("term").agg(*sums), "terms"),
        examples.agg(*sums).first(),
    )

    def select_top_terms(target: str) -> np.ndarray:
        pos = F.col(f"{target}_yes")
        neg = F.col(f"{target}_no")
        total_pos = F.lit(totals[f"{target}_yes"] or 0)
        total_neg = F.lit(totals[f"{target}_no"] or 0)
        gain = (
            _entropy(total_pos, total_neg)
            - _entropy(pos, neg)
            - _entropy(total_pos - pos, total_neg - neg)
        )
        significant = counts.filter(
            (pos * total_neg > neg * total_pos) & (2 * gain >= config.min_evidence)
        )
        top_terms = significant.orderBy(gain.desc(), "term").limit(config.max_terms)
        return top_terms.select("term").toArrow()["term"].to_numpy()

    return np.unique(
        np.concatenate([select_top_terms(target) for target in TARGET_LABELS])
    )


def _entropy(a: Column, b: Column) -> Column:
    """Return the entropy, in nats, of class counts ``a`` and ``b``, multiplied by their total."""

    def n_log_n(n: Column) -> Column:
        return n * F.log(F.greatest(n, F.lit(1)))

    return n_log_n(a + b) - n_log_n(a) - n_log_n(b)


def _extract_features(chunk: pa.RecordBatch, terms: np.ndarray) -> Columns:
    words = WordSpans.of(chunk["text"], PUNCTUATION_SPLIT_TABLE)
    hashes, doc_indices = _hash_terms(words._replace(data=words.data.lower()))
    vocab_indices = pc.index_in(pa.array(hashes), pa.array(terms))
    in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    matched_docs, term_ids = _distinct_pairs(
        doc_indices[in_vocab], vocab_indices.drop_null().to_numpy()
    )
    repetition = _extract_repetition_features(
        hashes[: len(words.starts)].view(np.uint64), words.per_text
    )
    ones = np.ones(len(chunk))
    return {
        "has_words": words.per_text > 0,
        "text_ids": to_list_array(
            term_ids, np.bincount(matched_docs, minlength=len(chunk))
        ),
        "text_numbers": _stack_feature_columns(ones, *repetition),
        "page_ids": chunk["categories"],
        "page_numbers": _stack_feature_columns(ones, *_extract_layout_features(words)),
    }


def _extract_repetition_features(
    hashes: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return smoothed rates per 10 words of repeated words, adjacent repeats and repeated trigrams."""
    doc_indices = segment_ids(lengths)

    def count_repeats(values: np.ndarray) -> np.ndarray:
        pair_doc_indices, _ = _distinct_pairs(
            doc_indices, (values >> 32).view(np.int64)
        )
        return lengths - np.bincount(pair_doc_indices, minlength=len(lengths))

    adjacent_repeats = segment_sums(
        (hashes == np.roll(hashes, 1)) & (np.diff(doc_indices, prepend=-1) == 0),
        lengths,
    )
    # Pad each text with two zeros so that trigrams do not cross document boundaries.
    padded = np.insert(hashes, np.repeat(np.cumsum(lengths), 2), 0)
    trigrams = ngram_hashes(padded, 3)[np.arange(len(hashes)) + 2 * doc_indices]
    return [
        10 * n / (lengths + 20)
        for n in (count_repeats(hashes), adjacent_repeats, count_repeats(trigrams))
    ]


def _extract_layout_features(words: WordSpans) -> list[np.ndarray]:
    """Return smoothed rates per 20 bytes of words and of characters in each layout class."""
    classes = np.frombuffer(words.data.translate(_BYTE_TO_LAYOUT_CLASS), np.uint8)
    positions = np.flatnonzero(classes != 0)
    per_text, classes = (
        np.diff(np.searchsorted(positions, words.text_starts)),
        classes[positions],
    )
    counts = [
        segment_sums(classes == index + 1, per_text)
        for index in range(len(_LAYOUT_CLASSES))
    ]
    return [
        20 * n / (np.diff(words.text_starts) + 100) for n in (words.per_text, *counts)
    ]


def _distinct_pairs(
    doc_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (document index, 32-bit id) pairs."""
    pairs = np.sort(doc_indices << 32 | ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _stack_feature_columns(*columns: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.column_stack(columns).ravel(), np.full(len(columns[0]), len(columns))
    )
