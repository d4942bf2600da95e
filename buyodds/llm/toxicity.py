"""Score toxicity with a convolutional classifier and filter documents by thresholds calibrated per language."""

import hashlib
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import double
from buyodds.llm.fitting import (
    Sample,
    TrainingConfig,
    clean_binary_labels,
    fit_on_sample,
    sample_training_rows,
    score_text,
)
from buyodds.llm.frames import column, prepare_join_side, clean_text_column
from buyodds.llm.ragged import lengths_to_offsets
from buyodds.llm.shingles import hash_shingles
from buyodds.llm.text_cnn import CnnConfig, TextCnn
from buyodds.llm.texts import text_batch_slices
from buyodds.runtime import create_small_dataframe

TOXICITY_TRAINING_CONFIG = TrainingConfig(
    max_rows=12_000, max_bytes=32 << 20, rate=0.03
)
TOXICITY_CNN_CONFIG = CnnConfig()
DEFAULT_THRESHOLD = 0.7
PRIOR_ROWS = 50
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A text-only classifier and a ``(language, threshold)`` lookup table.

    Null languages and languages missing from the table use ``DEFAULT_THRESHOLD``.
    """

    network: TextCnn
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        training: TrainingConfig = TOXICITY_TRAINING_CONFIG,
        shape: CnnConfig = TOXICITY_CNN_CONFIG,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
        folds: int = 2,
        prior_rows: float = PRIOR_ROWS,
        near_duplicate_percent: int | None = 75,
    ) -> "ToxicityModel":
        """Train on a sample bounded by ``training``, then calibrate on all labelled documents. Label 1 means toxic.

        To avoid leakage, sampled documents are calibrated on out-of-fold scores from ``folds``-fold cross-validation.
        See ``calibrate_thresholds`` for ``prior_rows``. Near-duplicates would make all their words look predictive,
        so a sampled text is excluded from training if an earlier one has the same label, the same minimum shingle
        hash and a Jaccard similarity of at least ``near_duplicate_percent``. Pass None to disable this filter.

        Null ids, non-binary labels and conflicting labels are ignored, and duplicate rows are trained on once. Unless
        both classes remain, every score is the smoothed fraction of toxic labels, or 0.5 if there are no labels.
        """
        if folds < 2:
            raise ValueError("Calibration needs at least two folds")
        valid_labels = prepare_join_side(clean_binary_labels(labels, id_col, label_col))
        sample = sample_training_rows(docs, valid_labels, training, id_col, text_col)
        train_fn = partial(
            _CrossFitted.of,
            training=training,
            shape=shape,
            folds=folds,
            percent=near_duplicate_percent,
        )
        fitted = _CrossFitted(**fit_on_sample(train_fn, sample, valid_labels))
        network = TextCnn(**fitted.network)
        oof_df = create_small_dataframe(
            docs.sparkSession,
            fitted.unseen_scores.items(),
            "digest string, unseen double",
        )
        texts_df = docs.select(
            column(docs, id_col),
            clean_text_column(docs, text_col),
            column(docs, lang_col),
        )
        labelled = texts_df.toDF("id", "text", "language").join(valid_labels, "id")
        # The out-of-fold scores are small enough to broadcast: one row per sampled text.
        labelled = labelled.join(
            F.broadcast(oof_df), F.md5("text") == oof_df["digest"], "left"
        )
        scored = labelled.select(
            "language",
            "label",
            F.nvl("unseen", score_text(network, labelled)).alias("score"),
        )
        return cls(network, prepare_join_side(calibrate_thresholds(scored, prior_rows)))

    def score(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Add or replace ``score``, the language's ``threshold``, and ``rejected`` (``score >= threshold``).

        All rows are kept, including duplicates, and empty input gives empty output. Null and empty texts get the
        score of a text with no words. Long texts are not truncated.
        """
        joined, threshold = self._with_thresholds(docs, lang_col)
        other_cols = [
            column(docs, name)
            for name in docs.columns
            if name.lower() not in ("score", "threshold", "rejected")
        ]
        score = score_text(self.network, docs, text_col)
        scored = joined.select(
            *other_cols, score.alias("score"), threshold.alias("threshold")
        )
        return scored.withColumn("rejected", F.expr("score >= threshold"))

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Return the rows that score below their language's threshold, preserving the input schema."""
        joined, threshold = self._with_thresholds(docs, lang_col)
        return joined.filter(
            score_text(self.network, docs, text_col) < threshold
        ).select(docs["*"])

    def _with_thresholds(
        self, docs: DataFrame, lang_col: str
    ) -> tuple[DataFrame, Column]:
        joined = docs.join(
            self.thresholds,
            column(docs, lang_col) == self.thresholds["language"],
            "left",
        )
        return joined, F.coalesce(
            self.thresholds["threshold"], F.lit(DEFAULT_THRESHOLD)
        )


@dataclass(frozen=True)
class _CrossFitted:
    """The trained network's fields, and the out-of-fold score of each sampled text keyed by its MD5 digest."""

    network: dict
    unseen_scores: dict[str, float]

    @classmethod
    def of(
        cls,
        sample: Sample,
        training: TrainingConfig,
        shape: CnnConfig,
        folds: int,
        percent: int | None,
    ) -> "_CrossFitted":
        min_hashes, train_mask = _detect_near_duplicates(sample, percent)
        oof_scores = {}
        for fold in range(folds):
            network = TextCnn.train(
                sample.take(np.flatnonzero(train_mask & (min_hashes % folds != fold))),
                training,
                shape,
            )
            held_out = sample.texts.filter(min_hashes % folds == fold)
            for batch in text_batch_slices(held_out):
                digests = (
                    hashlib.md5(text.encode()).hexdigest()
                    for text in held_out[batch].to_pylist()
                )
                oof_scores.update(
                    zip(digests, network.predict(held_out[batch]).tolist(), strict=True)
                )
        return cls(
            vars(
                TextCnn.train(sample.take(np.flatnonzero(train_mask)), training, shape)
            ),
            oof_scores,
        )


def _detect_near_duplicates(
    sample: Sample, percent: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's minimum shingle hash, which near-duplicates tend to share, and a mask of non-duplicates."""
    min_hashes = []
    is_original = []
    buckets = defaultdict(list)

    def are_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_shared >= percent * (len(left) + len(right) - n_shared)

    for batch in text_batch_slices(sample.texts):
        shingles, sizes = hash_shingles(sample.texts[batch], 5)
        for label, hashes in zip(
            sample.labels[batch],
            np.split(shingles, lengths_to_offsets(sizes)[1:-1]),
            strict=True,
        ):
            min_hashes.append(int(hashes[:1].sum()))
            bucket = buckets[label, min_hashes[-1]]
            is_original.append(
                percent is None
                or not any(are_similar(hashes, other) for other in bucket)
            )
            bucket += [hashes] * is_original[-1]
    return np.array(min_hashes, np.uint64), np.array(is_original, bool)


def calibrate_thresholds(
    scored: DataFrame, prior_rows: float = PRIOR_ROWS
) -> DataFrame:
    """Compute a decision threshold per language from ``(language, label, score)`` rows.

    The threshold from 0.01 to 0.99 with the best F1 for label 1 is shrunk towards the default; the two have equal
    weight when the minority class has ``prior_rows`` rows. Ties go to the threshold nearest the default, then to the
    higher one. Rows are aggregated into a histogram before the shuffle, so large languages do not cause skew.
    """
    steps = _THRESHOLD_STEPS
    default_step = round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    histogram = (
        scored.filter("language IS NOT NULL")
        .groupBy("language", F.floor(F.col("score") * steps).alias("bin"))
        .agg(
            F.expr("count_if(label = 1) AS toxic"),
            F.expr("count_if(label = 0) AS clean"),
        )
    )
    f1_sql = "try_divide(2 * sum(if(bin >= step, toxic, 0)), sum(if(bin >= step, toxic + clean, 0)) + sum(toxic)) AS f1"
    return (
        histogram.selectExpr("*", f"explode(sequence(1, {steps - 1})) AS step")
        .groupBy("language", "step")
        .agg(F.expr(f1_sql), F.expr("least(sum(toxic), sum(clean)) AS rarer"))
        .groupBy("language")
        .agg(
            F.expr(f"max(struct(f1, -abs(step - {default_step}), step)).step AS best"),
            F.expr("max(rarer) AS rarer"),
        )
        .selectExpr(
            "*", f"nvl(try_divide(rarer, rarer + {double(prior_rows)}), 0) AS trust"
        )
        .selectExpr(
            "language",
            f"({default_step} + trust * (best - {default_step})) / {steps} AS threshold",
        )
    )
