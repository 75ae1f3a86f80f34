"""Language identification with unigram models that marginalize over all segmentations.

Each language has a probability distribution over a shared SentencePiece vocabulary. The likelihood of a text is the
product of its piece probabilities, summed over all segmentations with the forward algorithm. The probabilities are
fitted by expectation-maximization (EM) on the same lattices.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import to_list_array
from seedcast.llm.arrays import lengths_to_row_indices, row_sums
from seedcast.llm.corpus import blocks, apply_text_udf, sample_per_label, sanitize_text
from seedcast.llm.lattice import Lattice, Pieces
from seedcast.llm.vocabularies import PIECE_MODEL, read_vocabulary
from seedcast.llm.words import WordCache
from seedcast.storage.workspace import stage

UNDETERMINED = "und"
LATTICE_BYTES = 1 << 19
SMOOTHING = 0.1
# Longer runs are separator lines or encoded data with no language signal. They are scored but excluded from training.
MAX_TRAINING_BYTES = 1024
_LOG_ZERO = -1e30
_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, familiarity: double>"


def compute_path_log_probs(
    lattice: Lattice, weights: np.ndarray, backward: bool = False
) -> np.ndarray:
    """Return each node's log probability, summed over all paths from its run's start (or to its end if `backward`).

    `weights` holds log probabilities, with one row per edge and one column per model.
    """
    log_probs = np.full((lattice.n_nodes, weights.shape[1]), _LOG_ZERO, weights.dtype)
    log_probs[lattice.lasts if backward else lattice.firsts] = 0
    for step in reversed(lattice.steps) if backward else lattice.steps:
        starts = lattice.starts[step]
        ends = lattice.ends[step]
        if backward:
            np.logaddexp.at(log_probs, starts, log_probs[ends] + weights[step])
        else:
            acc = log_probs.take(ends, axis=0)
            incoming = log_probs.take(starts, axis=0) + weights[step]
            # Several times faster than np.logaddexp, which does not use SIMD instructions.
            log_probs[ends] = np.maximum(acc, incoming) + np.log1p(
                np.exp(np.maximum(-np.abs(acc - incoming), -40))
            )
    return log_probs


def _split_runs(pieces: Pieces, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return pieces.cut(pc.replace_substring(pc.utf8_lower(texts), "\n", " "))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probs` has one row per piece and one column per language."""

    pieces: Pieces
    languages: list[str]
    log_probs: np.ndarray

    def _run_likelihoods(self, runs: pa.Array) -> pa.Array:
        lattice = self.pieces.lattice(runs)
        run_log_probs = compute_path_log_probs(
            lattice, self.log_probs.take(lattice.pieces, axis=0)
        )[lattice.lasts]
        return pa.FixedSizeListArray.from_arrays(
            run_log_probs.ravel(), len(self.languages)
        )

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that computes the log likelihoods of texts, with one column per language."""
        cache = WordCache(self._run_likelihoods, LATTICE_BYTES // len(self.languages))

        def score_texts(texts: pa.Array) -> np.ndarray:
            runs, counts = _split_runs(self.pieces, texts)
            cached_scores, indices = cache.lookup(runs)
            scores_by_language = (
                cached_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
            )
            return np.column_stack(
                [row_sums(scores[indices], counts) for scores in scores_by_language]
            )

        return score_texts

    def guesser(
        self,
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return a function that maps texts to the most likely language's index, posterior and familiarity.

        Familiarity is the per-piece log likelihood, scaled so that 0 corresponds to an unseen piece and 1 to a typical
        piece of the language. The piece count is estimated from the text's likelihood under an extra uniform model.
        """
        uniform = np.full(
            len(self.pieces), -np.log(len(self.pieces)), self.log_probs.dtype
        )
        extended = LanguageModel(
            self.pieces,
            [*self.languages, "uniform"],
            np.column_stack([self.log_probs, uniform]),
        )
        score_texts = extended.scorer()
        unseen = self.log_probs.min(axis=0)
        expected = np.average(
            self.log_probs, axis=0, weights=np.expm1(self.log_probs - unseen)
        )

        def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            *scores, uniform_score = score_texts(texts).T
            best_index = np.argmax(scores, axis=0)
            best_score = np.max(scores, axis=0)
            score_per_piece = best_score / np.maximum(uniform_score / uniform[0], 1)
            familiarity = np.clip(
                (score_per_piece - unseen[best_index])
                / (expected - unseen)[best_index],
                0,
                1,
            )
            return best_index, 1 / np.exp(scores - best_score).sum(axis=0), familiarity

        return predict


def _count_runs(sample: DataFrame, pieces: Pieces) -> DataFrame:
    def split_texts(texts: pa.Array) -> pa.Array:
        runs, counts = _split_runs(pieces, texts)
        return to_list_array(runs.cast(pa.binary()), counts)

    run_col = F.explode(
        apply_text_udf(lambda: split_texts, "array<binary>", F.col("text"))
    ).alias("run")
    training_runs = sample.select("language", run_col).filter(
        F.length("run") <= MAX_TRAINING_BYTES
    )
    return training_runs.groupBy("language", "run").count()


def _expected_counts(
    run_counts: DataFrame, pieces: Pieces, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language with the forward-backward algorithm (the E-step)."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probs.size)
        for chunk in (
            batch[block]
            for batch in batches
            for block in blocks(batch["run"], LATTICE_BYTES)
        ):
            lattice = pieces.lattice(chunk["run"])
            run_ids = lengths_to_row_indices(lattice.lasts + 1 - lattice.firsts)[
                lattice.starts
            ]
            cells = np.ravel_multi_index(
                (lattice.pieces, chunk["language"].to_numpy()[run_ids]), log_probs.shape
            )
            weights = log_probs.ravel()[cells, None]
            alpha = compute_path_log_probs(lattice, weights)
            beta = compute_path_log_probs(lattice, weights, backward=True)
            posteriors = np.exp(
                alpha[lattice.starts]
                + weights
                + beta[lattice.ends]
                - alpha[lattice.lasts[run_ids]]
            )
            np.add.at(
                totals, cells, posteriors.ravel() * chunk["count"].to_numpy()[run_ids]
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    summed = (
        run_counts.mapInArrow(accumulate_counts, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    return counts


def train(
    docs: DataFrame,
    model_path: str | None = None,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, sampling at most `docs_per_language` documents per language.

    Rows without an id or a language are ignored. A language is dropped if none of its texts contains a letter.
    """
    pieces = Pieces(read_vocabulary(model_path, PIECE_MODEL))
    sample, doc_counts = sample_per_label(docs, "lang", docs_per_language)
    languages = sorted(doc_counts)
    log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if not languages:
        return LanguageModel(pieces, [], log_probs)
    indexed_sample = sample.withColumn(
        "language", F.array_position(F.lit(languages), F.col("label")) - 1
    )
    run_counts = stage(
        _count_runs(indexed_sample.filter(F.col("text").rlike(_LETTER)), pieces)
    )
    for _ in range(iterations):
        counts = _expected_counts(run_counts, pieces, log_probs)
        log_probs = np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=0))
    observed = np.flatnonzero(counts.any(axis=0))
    return LanguageModel(
        pieces,
        [languages[i] for i in observed],
        log_probs.take(observed, axis=1).astype(np.float32),
    )


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(
            _PREDICTION_SCHEMA
        )

    def make_predictor() -> Callable[[pa.Array], pa.Array]:
        predict = model.guesser()

        def predict_block(texts: pa.Array) -> pa.Array:
            (best_index, *metrics), has_letter = predict(
                texts
            ), pc.match_substring_regex(texts, _LETTER)
            fields = [
                pc.if_else(
                    has_letter, pa.array(model.languages).take(best_index), UNDETERMINED
                )
            ]
            fields += [pc.if_else(has_letter, metric, 0.0) for metric in metrics]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "familiarity"]
            )

        return predict_block

    return apply_text_udf(make_predictor, _PREDICTION_SCHEMA, sanitize_text())


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the most likely language of its full text (`lang_pred`) and the posterior (`score`).

    Detection is case-insensitive, uses a uniform prior, and breaks ties by language sort order. Null texts and texts
    without letters get `und` and a score of 0, as do all texts if the model has no languages. Null and duplicate ids
    are preserved.
    """
    return docs.select("doc_id", _predict_language(model).alias("guess")).select(
        "doc_id", "guess.lang_pred", "guess.score"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.0,
) -> DataFrame:
    """Keep the rows that meet both thresholds. If the model has no languages, drop only texts without letters.

    The score is relative to the trained languages, so it can be high for a text that is in none of them. Familiarity
    is near 0 for such texts, for example other scripts or encoded data; see `LanguageModel.guesser`.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    prediction = _predict_language(model)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["familiarity"] >= min_familiarity)
    )
