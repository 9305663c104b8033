"""Language identification by mixture inference over n-gram likelihoods.

Each language has smoothed probabilities of lower-cased byte trigrams.  A text is read as
segments of ``SEGMENT`` trigrams, each written in one language; expectation-maximisation
estimates the share of every language in the text.  Languages are added, the most likely first,
for as long as the likelihood less a penalty per further language rises.  The one with the largest
share is the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.textarrays import lower, per_text, text_slices

SAMPLE_DOCUMENTS = 20_000  # of each language
SEGMENT = 32
PENALTY = 6.0  # log-likelihood that a further language must gain, besides log(segments)
ROUNDS = 8
UNDETERMINED = "und"
_GRAMS = 1 << 15


@dataclass
class LanguageModel:
    """Log-probabilities of hashed trigrams: one row per language."""

    languages: list[str]
    log_p: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """A hashed trigram for every byte; digits, punctuation and white space count as a space."""
    data = lower(data)
    data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    code = np.full(len(data), 32 * 65793, dtype=np.uint32)
    code[2:] = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a NULL in either are ignored.

    Reads all rows of a language that has no more than ``sample``, and about ``sample`` of any
    other, chosen by a hash of ``doc_id``.  The counts that reach the driver are bounded by the
    number of languages times 32,768 trigrams.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    large = {lang: int(sample / total * (1 << 30)) + 1 for lang, total in totals.items() if total > sample}
    if large:
        most = F.create_map(*(F.lit(x) for pair in large.items() for x in pair))[F.col("lang")]
        labelled = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.coalesce(most, F.lit(1 << 30)))

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch, data, offsets in text_slices(batches):
            grams = _grams(data)
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                own = sums.setdefault(lang, np.zeros(_GRAMS, dtype=np.int64))
                own += np.bincount(grams[offsets[i] + 2:offsets[i + 1]], minlength=_GRAMS)
        for lang, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])],
                                             ["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(totals)
    table = np.full((len(languages), _GRAMS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    rows = np.array([place[x] for x in counts.column("lang").to_pylist()], dtype=np.int64)
    table[rows, counts.column("gram").to_numpy()] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(p: np.ndarray, owner: np.ndarray, firsts: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """EM estimate of each text's language shares, with only the ``allowed`` languages."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    segments = np.maximum(np.diff(firsts), 1)[:, None]
    for _ in range(ROUNDS):
        r = p * shares[owner]
        r /= r.sum(axis=1, keepdims=True) + 1e-300
        shares = np.stack([per_text(c, firsts) for c in r.T], axis=1) / segments
    return shares


def language_mixture(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the chosen languages per text of a slice, zeros where a text has no trigram, and how they fit.

    The fit is the mean log-likelihood of a trigram above that of chance, all trigrams being equal.
    """
    grams, lengths = _grams(data), np.diff(offsets)
    begins = offsets[:-1] + np.minimum(2, lengths)  # the first two bytes end no trigram
    counts = -(-(offsets[1:] - begins) // SEGMENT)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(lengths)), counts)
    starts = begins[owner] + (np.arange(len(owner)) - firsts[owner]) * SEGMENT
    shape = (len(lengths), len(model.languages))
    if not len(owner):
        return np.zeros(shape), np.zeros(len(lengths))
    logs = np.empty((len(owner), shape[1]))
    keep = np.ones(len(data), dtype=bool)
    for i in (0, 1):
        keep[np.minimum(offsets[:-1] + i, len(data) - 1)[lengths > i]] = False
    for k, row in enumerate(model.log_p):
        logs[:, k] = np.add.reduceat(np.where(keep, row[grams], 0), starts)
    top = logs.max(axis=1, keepdims=True)
    p = np.exp(logs - top)

    everything = np.ones(shape)
    order = np.argsort(-_shares(p, owner, firsts, everything), axis=1, kind="stable")
    best, chosen = np.full(shape[0], -np.inf), np.zeros(shape)
    above = np.zeros(shape[0])
    chance = per_text(top[:, 0], firsts) + np.maximum(lengths - 2, 0) * np.log(_GRAMS)
    for k in range(1, shape[1] + 1):
        allowed = np.zeros(shape)
        np.put_along_axis(allowed, order[:, :k], 1.0, axis=1)
        shares = _shares(p, owner, firsts, allowed) if k > 1 else allowed
        fit = per_text(np.log((p * shares[owner]).sum(axis=1) + 1e-300), firsts)
        less = fit - (k - 1) * (PENALTY + np.log(np.maximum(counts, 1)))
        better = less > best
        if not better.any():
            break
        best[better], chosen[better], above[better] = less[better], shares[better], (fit + chance)[better]
    chosen[counts == 0] = 0
    return chosen, above / np.maximum(lengths - 2, 1)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, fit`` for every document, from its text alone.

    ``score`` is the predicted language's share of the text.  ``fit`` tells how well all chosen languages
    explain it: a text that they explain less well than chance is below 0.  A text that is NULL or has no
    letter is ``und`` with score 0, as is every text if the model has no language.  Texts of
    one or two bytes take the first language with equal evidence.
    """
    def predict(batches):
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch, data, offsets in text_slices(batches):
            shares, fit = language_mixture(model, data, offsets) if model.languages else (np.zeros((batch.num_rows, 1)), np.zeros(batch.num_rows))
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best = np.where(letters, shares.argmax(axis=1), len(names) - 1)
            score = np.where(letters, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(fit)],
                                             ["doc_id", "lang_pred", "score", "fit"])

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double, fit double")


def held_out(folds: int, fold: int):
    """Whether a document falls in the fold that is kept from training (by CRC-32 of its id)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def languages_with_holdout(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out fold."""
    model = fit_languages(docs.filter(~held_out(folds, fold)))
    return identify_languages(docs, model).select("doc_id", held_out(folds, fold).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` that known languages explain better than chance, one or several; ``lang`` holds the main one.

    Texts without a letter go.  Texts of one or two bytes have no trigram to judge and stay.  The model is fit on the documents that have a language.  Without any, nothing is known and no
    document stays.
    """
    found = identify_languages(docs, fit_languages(docs))
    found = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("fit") >= 0))
    found = found.select("doc_id", F.col("lang_pred").alias("_found_lang"))
    return docs.join(found, "doc_id").withColumn("lang", F.col("_found_lang")).select(docs.columns)
