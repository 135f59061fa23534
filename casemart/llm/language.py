"""Language identification for mixed-language text.

A word is a run of letters in a single script. Languages that do not use the script are excluded, and the rest are
scored on hashed character n-grams. Viterbi decoding then finds the word labels with the highest total score,
subtracting a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import arrays
from casemart.llm.corpus import limit_arrow_batch_size, character_table, readable
from casemart.llm.totals import sum_over_partitions
from casemart.operators.bounded import collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
_CLASSES = (
    *(rf"[\p{{L}}&&\p{{Script_Extensions={script}}}]" for script in _SCRIPTS),
    r"\p{L}",
    r"\p{M}",
)
_MARK = len(_CLASSES)

_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_MAX_BUCKET_BITS = 18
_MODEL_BITS = 23
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
_BATCH_BYTES = 2 << 20
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with ``languages`` in descending frequency. ``log_probs`` has a row per language and a column
    per n-gram bucket, 32 MiB at most. ``writes`` is a boolean matrix of the scripts each language uses.
    """

    languages: tuple[str, ...]
    log_probs: np.ndarray
    writes: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of rows with a non-null ``lang``. If there are none, the model is empty."""
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", readable("text").alias("text")
    )
    frequencies = collect_small(
        labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES
    )
    languages = tuple(
        lang for lang, _ in sorted(frequencies, key=lambda row: (-row[1], row[0]))
    )
    n_buckets = 1 << min(_MAX_BUCKET_BITS, _MODEL_BITS - len(languages).bit_length())
    script_table = character_table(*_CLASSES)

    def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for lang in batch["lang"].unique().to_pylist():
            ngram_counts, letter_counts = np.split(
                total[languages.index(lang)], [n_buckets]
            )
            for chunk in arrays.split_text_batch(
                batch.filter(pc.equal(batch["lang"], lang)), _BATCH_BYTES
            ):
                words = _TokenizedTexts(chunk["text"], script_table)
                form_counts = np.bincount(words.forms)
                letter_counts += np.bincount(
                    words.form_scripts, form_counts * words.form_lengths, _MARK
                )
                for form_ids, bucket_ids in words.ngrams(n_buckets):
                    ngram_counts += np.bincount(
                        bucket_ids, form_counts[form_ids], n_buckets
                    )

    counts = sum_over_partitions(
        labelled, (len(languages), n_buckets + _MARK), accumulate_counts
    )
    ngram_probs, script_shares = (
        part / np.maximum(part.sum(1, keepdims=True), 1)
        for part in np.hsplit(counts, [n_buckets])
    )
    background = (ngram_probs.sum(0) + 1 / n_buckets) / (len(languages) + 1)
    log_probs = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background)
    return LanguageModel(
        languages, log_probs.astype(np.float32), script_shares >= _MIN_SCRIPT_SHARE
    )


def identify_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a struct of the text's overall ``lang``, its ``score`` and per-language ``spans`` in code points.

    ``lang`` is the language whose spans contain the most letters; ties go to the more frequent language. ``score``
    is those spans' share of all letters times the probability of ``lang`` given the spans. Letters in a script that
    no language uses count towards none, so a text with only such letters scores 0. The result is ``und`` with
    score 0 and no spans if the text is null or has no letters, or if the model has no languages.
    """
    script_table = character_table(*_CLASSES)
    chunk_bytes = _BATCH_BYTES // max(1, len(model.languages) // 8)

    def identify(texts: pa.Array) -> pa.Array:
        # Viterbi is vectorized across the texts in a chunk, so it is fastest when their lengths are similar.
        lengths = arrays.byte_lengths(texts)
        by_length = np.argsort(lengths)
        results = [
            _label_texts(
                _TokenizedTexts(texts.take(by_length[chunk]), script_table),
                model,
                switch_penalty,
            )
            for chunk in arrays.batch_slices(lengths[by_length], chunk_bytes)
        ]
        return pa.concat_arrays(results).take(np.argsort(by_length))

    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    return F.arrow_udf(identify, _RESULT_SCHEMA)(readable(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep rows whose ``text`` contains letters and has a language score of at least ``min_score``.

    A model with no languages cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = identify_language("text", model)
    return docs.filter(
        (F.size(prediction["spans"]) > 0) & (prediction["score"] >= min_score)
    )


class _TokenizedTexts:
    """The lower-cased words of a batch of texts, dictionary-encoded so that each distinct form is scored once."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        code_points, self.text_starts = arrays.flatten_code_points(pc.utf8_lower(texts))
        script_ids = script_table[code_points]
        starts, ends = arrays.find_runs(script_ids == _MARK, self.text_starts)
        script_ids[script_ids == _MARK] = np.repeat(
            script_ids[starts - 1] * ~np.isin(starts, self.text_starts), ends - starts
        )

        self.starts, self.ends = arrays.find_runs(script_ids, self.text_starts)
        self.per_text = np.diff(np.searchsorted(self.starts, self.text_starts))
        forms, self.forms = arrays.dictionary_encode_slices(
            code_points[script_ids != 0],
            arrays.lengths_to_offsets(self.ends - self.starts),
        )
        self.form_letters = arrays.flatten_bytes(forms)[0].view(np.uint32)
        self.form_lengths = arrays.byte_lengths(forms) // 4
        self.form_scripts = np.zeros(len(forms), np.uint8)
        self.form_scripts[self.forms] = script_ids[self.starts]

    def ngrams(self, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the form ids and hash buckets of the n-grams of each length. Forms get a space at each end."""
        form_ids = arrays.parent_indices(self.form_lengths + 2)
        padded = np.full(len(form_ids), ord(" "), np.uint32)
        padded[
            np.arange(len(self.form_letters))
            + 2 * arrays.parent_indices(self.form_lengths)
            + 1
        ] = self.form_letters
        hashes = np.zeros(len(form_ids) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + padded[offset:]) * _HASH_FACTOR
            within_form = form_ids[: len(hashes)] == form_ids[offset:]
            yield form_ids[offset:][within_form], hashes[within_form] >> (
                33 - n_buckets.bit_length()
            )


def _score_word_forms(words: _TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Score each form for each language. The best candidate scores 0, and the rest are clipped to a lower bound."""
    scores = np.zeros((len(model.languages), len(words.form_lengths)), np.float32)
    for form_ids, bucket_ids in words.ngrams(model.log_probs.shape[1]):
        for row, log_probs in zip(scores, model.log_probs, strict=True):
            row += (
                np.bincount(form_ids, log_probs.take(bucket_ids), len(row))
                / _MAX_NGRAM_LENGTH
            )
    candidates = model.writes[:, words.form_scripts]
    best_scores = scores.max(0, where=candidates, initial=-np.inf)
    return np.where(
        candidates,
        np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE),
        _EXCLUDED_SCORE,
    ) * candidates.any(0)


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state (row) per column of ``scores``, which concatenates sequences of the given ``lengths``."""
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    columns = arrays.lengths_to_offsets(lengths)[longest_first][
        arrays.concat_ranges(0, active_counts)
    ] + arrays.parent_indices(active_counts)
    bounds = arrays.lengths_to_offsets(active_counts).tolist()
    steps = list(zip(bounds, bounds[1:], bounds[2:], strict=False))

    trellis = scores.take(columns, axis=1)
    for prev_start, start, end in steps:
        prev_step = trellis[:, prev_start : prev_start + end - start]
        trellis[:, start:end] += np.maximum(
            prev_step - prev_step.max(0), -switch_penalty
        )
    path = trellis.argmax(0)
    keep_state = trellis >= trellis.max(0) - switch_penalty
    for prev_start, start, end in reversed(steps):
        prev_step = np.arange(prev_start, prev_start + end - start)
        next_states = path[start:end]
        path[prev_step] = np.where(
            keep_state[next_states, prev_step], next_states, path[prev_step]
        )

    labels = np.empty_like(path)
    labels[columns] = path
    return labels


def _label_texts(
    words: _TokenizedTexts, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    """Compute the ``identify_language`` result for each text."""
    n_texts = len(words.per_text)
    n_languages = len(model.languages)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    scores = _score_word_forms(words, model).take(words.forms, axis=1)
    labels = viterbi(scores, words.per_text, switch_penalty)
    text_ids = arrays.parent_indices(words.per_text)
    word_lengths = words.ends - words.starts

    supported_lengths = (
        word_lengths * model.writes.any(0)[words.form_scripts][words.forms]
    )
    letter_counts = np.bincount(
        text_ids * n_languages + labels, supported_lengths, n_texts * n_languages
    ).reshape(n_texts, n_languages)
    top_lang = letter_counts.argmax(1)
    share = letter_counts.max(1) / np.maximum(
        np.bincount(text_ids, word_lengths, n_texts), 1
    )
    is_top_lang = labels == top_lang[text_ids]
    log_likelihoods = np.array(
        [np.bincount(text_ids, row * is_top_lang, n_texts) for row in scores]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(0))
    probability = odds[top_lang, np.arange(n_texts)] / odds.sum(0)

    word_bounds = arrays.lengths_to_offsets(words.per_text)
    run_starts, run_ends = arrays.find_runs(labels + 1, word_bounds)
    text_offsets = words.text_starts[text_ids[run_starts]]
    spans = arrays.structs(
        start=words.starts[run_starts] - text_offsets,
        end=words.ends[run_ends - 1] - text_offsets,
        lang=lang_codes.take(labels[run_starts]),
    )
    return arrays.structs(
        lang=lang_codes.take(np.where(words.per_text > 0, top_lang, n_languages)),
        score=share * probability,
        spans=arrays.to_list_array(np.searchsorted(run_starts, word_bounds), spans),
    )
