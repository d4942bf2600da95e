"""Language identification using error-correcting output codes over character n-grams.

Each language is assigned a codeword, and one binary logistic classifier is trained per bit. The number of classifiers
therefore grows logarithmically with the number of languages, and decoding tolerates some bit errors. Scoring processes
full texts without a shuffle; only the size-limited training sample is shuffled.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.llm.fitting import release_memory
from buyodds.llm.frames import BroadcastObject, column, clean_text_column
from buyodds.llm.letter_grams import NUM_BUCKETS, MAX_TEXTS, LetterGrams
from buyodds.llm.output_codes import Decoder, build_code_matrix
from buyodds.llm.ragged import flatten_lists, batch_slices, to_lists
from buyodds.llm.texts import TEXT_BATCH_BYTES
from buyodds.models.logistic import sigmoid
from buyodds.runtime import checkpoint, create_small_dataframe
from buyodds.sources.outputs import OutputFolder

UNDETERMINED = "und"
_PREDICTION_TYPES = {
    "lang_pred": "string",
    "score": "float",
    "runner_up": "string",
    "runner_up_score": "float",
}
# Train on snippets of varying length so the classifiers are confident on long texts and still accurate on short ones.
_SNIPPET_CHARACTERS = (12, 24, 48, 96, 192)
_SNIPPETS_PER_STEP = 256
_MIN_STEPS = 100
_LEARNING_RATE = 0.5
_HOLDOUT_INTERVAL = 10
_OUTPUT_CODES_SCHEMA = "languages array<string>, signs array<array<double>>, loss_weights array<array<double>>, sharpness double"


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the deduplicated training sample. ``max_rows`` and ``max_bytes`` are split evenly across languages.

    Texts of at most ``max_text_bytes`` are sampled at random until a language's quota is reached. They are never
    truncated, so the last one may exceed the quota. More than ``max_languages`` labels are treated as an input error
    and fail the fit.
    """

    max_rows: int = 20_000
    max_bytes: int = 8 << 20
    max_text_bytes: int = 1 << 20
    max_languages: int = 512
    seed: int = 0


DEFAULT_SAMPLING = SamplingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: alphabetically sorted ``languages``, ``weights[bucket, bit]`` and a codeword decoder."""

    languages: tuple[str, ...]
    weights: np.ndarray
    decoder: Decoder

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sampling: SamplingConfig = DEFAULT_SAMPLING,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Fit on rows that have a language label and a text with at least one letter. Texts are deduplicated.

        If no rows qualify, the model has no languages. Training runs as a single deterministic task, so a retry after
        executor loss yields the same weights. Only the model parameters are collected to the driver.
        """

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = sorted(
                tuple(row.values()) for batch in batches for row in batch.to_pylist()
            )
            model = cls.train(
                [(language, text) for _, language, text in rows], sampling.seed
            )
            release_memory()
            yield pa.record_batch(
                {
                    "parts": [
                        pickle.dumps(
                            (model.languages, model.weights, vars(model.decoder))
                        )
                    ]
                }
            )

        sample_df = sample_texts(docs, sampling, text_col, lang_col)
        if not (
            model_rows := sample_df.coalesce(1)
            .mapInArrow(train_partition, "parts binary")
            .collect()
        ):
            return cls.train([], sampling.seed)
        languages, weights, decoder_params = pickle.loads(model_rows[0].parts)
        return cls(languages, weights, Decoder(**decoder_params))

    @classmethod
    def train(cls, examples: list[tuple[str, str]], seed: int = 0) -> "LanguageModel":
        """Train on ``(language, text)`` pairs, holding out every tenth text per language to fit the decoder."""
        languages = tuple(sorted({language for language, _ in examples}))
        rng = np.random.default_rng(seed)
        signs = build_code_matrix(max(len(languages), 1), seed)
        train_set = []
        holdout_set = []
        for class_id, language in enumerate(languages):
            for position, text in enumerate(
                (text for label, text in examples if label == language), 1
            ):
                split = train_set if position % _HOLDOUT_INTERVAL else holdout_set
                split += [
                    (class_id, snippet) for snippet in _split_into_snippets(text, rng)
                ]
        weights = _train_bit_classifiers(*_columns(train_set), signs, rng)
        labels, snippets = _columns(holdout_set)
        margins, has_letter = _compute_margins(snippets, weights)
        return cls(
            languages,
            weights,
            Decoder.fit(signs, margins[has_letter], labels[has_letter]),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "LanguageModel":
        """Load the most recently saved model from ``folder``."""
        bundle = folder.bundle("language_model")
        codes = bundle.read_table("codes").first()
        classifiers = bundle.read_table("classifiers").toArrow().sort_by("bit")
        decoder = Decoder(
            np.array(codes.signs), np.array(codes.loss_weights), codes.sharpness
        )
        weights = flatten_lists(classifiers["weights"])[0].reshape(
            decoder.signs.shape[1], NUM_BUCKETS
        )
        return cls(tuple(codes.languages), weights.T.copy(), decoder)

    def save(self, folder: OutputFolder) -> None:
        """Overwrite the ``language_model`` bundle with plain ``codes`` and ``classifiers`` (one row per bit) tables."""
        decoder = self.decoder
        bits = np.arange(self.weights.shape[1] + 1)
        codes = (
            self.languages,
            decoder.signs.tolist(),
            decoder.weights.tolist(),
            decoder.sharpness,
        )
        classifiers = pa.table(
            {
                "bit": bits[:-1],
                "weights": to_lists(self.weights.T.ravel(), bits * NUM_BUCKETS),
            }
        )
        with folder.new_bundle("language_model") as bundle:
            bundle.write_table(
                "codes",
                create_small_dataframe(folder.spark, [codes], _OUTPUT_CODES_SCHEMA),
            )
            bundle.write_table("classifiers", folder.spark.createDataFrame(classifiers))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the two most likely languages for each text, with probabilities. ``texts`` must not contain nulls."""
        margins, has_letter = _compute_margins(texts, self.weights)
        # Cast to float32 so identical texts tie in any batch. The padded class is a placeholder for a missing runner-up.
        probabilities = np.pad(
            self.decoder.probabilities(margins).astype(np.float32), ((0, 0), (0, 1))
        )
        top_classes = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        is_known = has_letter[:, None] & (top_classes < len(self.languages))
        scores = np.take_along_axis(probabilities, top_classes, axis=1) * is_known
        names = pa.array(self.languages, pa.string())
        best, runner_up = (
            names.take(pa.array(top_classes[:, rank], mask=~is_known[:, rank]))
            for rank in (0, 1)
        )
        columns = [best.fill_null(UNDETERMINED), scores[:, 0], runner_up, scores[:, 1]]
        return pa.StructArray.from_arrays(columns, list(_PREDICTION_TYPES))

    def identify(
        self, docs: DataFrame, text_col: str = "text", min_lead: float = 0.5
    ) -> DataFrame:
        """Add or replace the columns ``lang_pred``, ``score`` (its probability), ``runner_up`` and ``ambiguous``.

        A row is ambiguous unless its score exceeds the runner-up's by at least ``min_lead``. All rows, including
        duplicates, and all other columns are preserved. Only the text column is read, and it is never truncated. If
        the text is null or has no letters, or the model has no languages, the prediction is ``und`` with score 0 and
        no runner-up. Ties are broken alphabetically. Empty and streaming DataFrames are supported.
        """
        broadcast_model = BroadcastObject(docs.sparkSession, self)

        @F.arrow_udf(
            ", ".join(
                f"{name} {data_type}" for name, data_type in _PREDICTION_TYPES.items()
            )
        )
        def predict_languages(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.predict(texts)

        prediction = predict_languages(clean_text_column(docs, text_col))
        output_cols = {
            "lang_pred": prediction["lang_pred"],
            "score": prediction["score"].cast("double"),
            "runner_up": prediction["runner_up"],
            "ambiguous": prediction["score"] - prediction["runner_up_score"] < min_lead,
        }
        passthrough_cols = [
            column(docs, name)
            for name in docs.columns
            if name.lower() not in output_cols
        ]
        return docs.select(
            *passthrough_cols,
            *(value.alias(name) for name, value in output_cols.items()),
        )


def sample_texts(
    docs: DataFrame,
    sampling: SamplingConfig,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Sample distinct ``(draw, language, text)`` training rows, at least one per language that has a usable text.

    The corpus may be heavily skewed towards one language. Each language's approximate distinct count is therefore
    used to set a hash threshold that lets only about twice its quota reach the shuffle. Duplicates are removed
    map-side before they are shuffled.
    """
    labelled_df = (
        docs.select(
            column(docs, lang_col).cast("string").alias("language"),
            clean_text_column(docs, text_col).alias("text"),
        )
        .filter(
            rf"language IS NOT NULL AND octet_length(text) <= {sampling.max_text_bytes} AND text RLIKE '\\p{{L}}'"
        )
        .selectExpr(
            f"shiftrightunsigned(xxhash64(text, {sampling.seed}L), 1) AS draw",
            "language",
            "text",
        )
    )
    stats_df = labelled_df.groupBy("language").agg(
        F.approx_count_distinct("draw"), F.min("draw")
    )
    language_stats = stats_df.orderBy("language").take(sampling.max_languages + 1)
    if len(language_stats) > sampling.max_languages:
        raise ValueError(
            f"{lang_col} has over {sampling.max_languages} values; raise max_languages if that is meant"
        )
    n_languages = max(len(language_stats), 1)
    row_quota = max(sampling.max_rows // n_languages, 1)
    byte_quota = max(sampling.max_bytes // n_languages, 1)
    thresholds = [
        (name, max(min_hash, min(2**64 * row_quota // n_texts, 2**63 - 1)))
        for name, n_texts, min_hash in language_stats
    ]
    preceding_window = "OVER (PARTITION BY language ORDER BY draw, text ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return checkpoint(
        labelled_df.join(
            F.broadcast(
                create_small_dataframe(
                    docs.sparkSession, thresholds, "language string, cut bigint"
                )
            ),
            "language",
        )
        .filter("draw <= cut")
        .select("draw", "language", "text")
        .distinct()
        .selectExpr(
            "*",
            f"count(*) {preceding_window} AS n_rows",
            f"nvl(sum(octet_length(text)) {preceding_window}, 0) AS n_bytes",
        )
        .filter(f"n_rows < {row_quota} AND n_bytes < {byte_quota}")
        .select("draw", "language", "text")
    )


def _split_into_snippets(text: str, rng: np.random.Generator) -> Iterator[str]:
    """Split the text into consecutive snippets of random length, ending at word boundaries where possible."""
    start = 0
    while start < len(text):
        end = start + _SNIPPET_CHARACTERS[rng.integers(len(_SNIPPET_CHARACTERS))]
        end = max(end, text.find(" ", end, end + _SNIPPET_CHARACTERS[1]))
        yield text[start:end]
        start = end


def _columns(snippets: list[tuple[int, str]]) -> tuple[np.ndarray, pa.Array]:
    return np.array([class_id for class_id, _ in snippets], int), pa.array(
        [text for _, text in snippets], pa.string()
    )


def _train_bit_classifiers(
    labels: np.ndarray, snippets: pa.Array, signs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Train one logistic regression per bit with AdaGrad, using class-balanced sampling for one or a few epochs."""
    weights, squared_gradient_sums = np.zeros(
        (2, NUM_BUCKETS, signs.shape[1]), np.float32
    )
    if len(signs) < 2:
        return weights
    sample_weights = 1 / np.bincount(labels)[labels]
    n_steps = max(len(labels) // _SNIPPETS_PER_STEP, _MIN_STEPS)
    for batch in rng.choice(
        len(labels),
        (n_steps, _SNIPPETS_PER_STEP),
        p=sample_weights / sample_weights.sum(),
    ):
        ngrams = LetterGrams.of(snippets.take(batch))
        active_buckets, gradient = ngrams.gradient(
            sigmoid(ngrams.margins(weights)) - (signs[labels[batch]] > 0)
        )
        squared_gradient_sums[active_buckets] += gradient**2
        weights[active_buckets] -= (
            _LEARNING_RATE
            * gradient
            / np.sqrt(squared_gradient_sums[active_buckets] + 0.01)
        )
    return weights


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit margins and a mask of the texts that contain a letter."""
    margins = np.zeros((len(texts), weights.shape[1]))
    has_letter = np.zeros(len(texts), bool)
    for batch in batch_slices(
        np.asarray(pc.binary_length(texts)) + TEXT_BATCH_BYTES // MAX_TEXTS,
        TEXT_BATCH_BYTES,
    ):
        ngrams = LetterGrams.of(texts[batch])
        margins[batch], has_letter[batch] = (
            ngrams.margins(weights),
            np.diff(ngrams.bounds) > 0,
        )
    return margins, has_letter
