"""Dense features and lexicons for toxicity scoring."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtide.llm.arrays import to_bytes_and_offsets, lengths_to_run_ids
from railtide.llm.words import Words, split_words

# Common insults in English, German, French and Spanish, supplemented by the learned lexicon.
INSULTS = """
    asshole bastard bitch dumb dumbass fuck idiot idiots imbecile jerk loser moron scum shit stupid
    arschloch dummkopf mistkerl trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
"""
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton ta tes vous votre
    tú tus usted ustedes vosotros
"""
# Leetspeak characters and the letters they stand for.
DISGUISES, DISGUISED = b"013457@$*", b"oieastasu"
# Words are looked up both whole and by byte prefix, which also matches forms unseen in training.
STEM_BYTES = (4, 6, 8)
PROXIMITY_WINDOW_WORDS = 3

FEATURES = (
    "strongest_term",
    "term_weight",
    "distinct_term_weight",
    "term_density",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "second_person_density",
    "second_person_proximity",
    "addressed_term_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "elongation_rate",
    "log_words",
)

_DEOBFUSCATION_TABLE = bytes.maketrans(DISGUISES, DISGUISED)


class Lexicon(NamedTuple):
    """Word and stem hashes, each weighted up to 1 by how strongly it indicates toxicity."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's weight, or 0 if it is not in the lexicon."""
        indices = pc.index_in(terms, pa.array(self.terms, pa.int64())).fill_null(
            len(self.terms)
        )
        return np.append(self.weights, 0.0)[indices.to_numpy()]


def normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased, deobfuscated words and the byte positions where a leetspeak character precedes a letter."""
    data, offsets = to_bytes_and_offsets(_to_lowercase(texts))
    deobfuscated = np.frombuffer(
        data.tobytes().translate(_DEOBFUSCATION_TABLE), np.uint8
    )
    in_word = _in_char_range(deobfuscated, "a", "z") | (deobfuscated >= 0x80)
    # Non-ASCII symbols and punctuation are UTF-8 sequences starting with 0xC2 (two bytes) or 0xE2 (three bytes).
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        np.put(
            in_word,
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes),
            False,
            mode="clip",
        )
    is_letter = in_word & (deobfuscated == data)
    obfuscated_positions = np.flatnonzero((deobfuscated != data)[:-1] & is_letter[1:])
    return (
        split_words(deobfuscated, offsets, in_word),
        obfuscated_positions[~np.isin(obfuscated_positions + 1, offsets)],
    )


def hash_terms(words: Words) -> list[np.ndarray]:
    """Return the whole-word hashes, followed by the stem hashes for each length in ``STEM_BYTES``."""
    stem_hashes = (
        words._replace(ends=np.minimum(words.ends, words.starts + n_bytes)).hashes()
        + n_bytes
        for n_bytes in STEM_BYTES
    )
    return [hashes.view(np.int64) for hashes in (words.hashes(), *stem_hashes)]


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` over each full text. Null or empty texts produce all zeros."""
    words, obfuscated_positions = normalize_words(texts)
    text_ids = lengths_to_run_ids(words.counts)
    n_words = np.maximum(words.counts, 1)
    word_hashes, *stem_hashes = hash_terms(words)
    word_weights = lexicon.weigh(word_hashes)
    stem_weights = np.max([lexicon.weigh(hashes) for hashes in stem_hashes], axis=0)
    is_insult = _in_word_list(word_hashes, INSULTS)
    pronoun_positions = np.flatnonzero(_in_word_list(word_hashes, SECOND_PERSON))
    hits = np.flatnonzero(word_weights + stem_weights + is_insult)
    weights = np.max([word_weights[hits], stem_weights[hits], is_insult[hits]], axis=0)
    distances = _distance_to_nearest(hits, pronoun_positions, text_ids)
    distinct_idx = np.sort(
        np.unique(word_hashes[hits] + text_ids[hits], return_index=True)[1]
    )

    def sum_per_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[positions], values, len(texts))

    def max_per_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_ids[hits], values)
        return result

    features = {
        "strongest_term": max_per_text(weights),
        "term_weight": sum_per_text(hits, weights),
        "distinct_term_weight": sum_per_text(
            hits[distinct_idx], weights[distinct_idx] ** 2
        ),
        "term_density": sum_per_text(hits, weights) / n_words,
        "insult_density": sum_per_text(hits, is_insult[hits]) / n_words,
        "learned_word_density": sum_per_text(hits, word_weights[hits]) / n_words,
        "learned_stem_density": sum_per_text(hits, stem_weights[hits]) / n_words,
        "second_person_density": sum_per_text(pronoun_positions) / n_words,
        "second_person_proximity": max_per_text(weights / np.maximum(distances, 1)),
        "addressed_term_density": sum_per_text(
            hits, weights * (distances <= PROXIMITY_WINDOW_WORDS)
        )
        / n_words,
        "obfuscation_rate": sum_per_text(
            np.unique(np.searchsorted(words.ends, obfuscated_positions, "right"))
        )
        / n_words,
        "log_words": np.log1p(words.counts),
    } | _compute_character_rates(texts)
    return np.column_stack([features[name] for name in FEATURES])


def _compute_character_rates(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    is_upper = _in_char_range(data, "A", "Z")
    is_lower = _in_char_range(data, "a", "z")
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = data[1:] == data[:-1]
    is_repeat[offsets] = False
    masks = {
        "capital_rate": is_upper,
        "punctuation_rate": _in_char_range(data, "!", "~")
        & ~(is_upper | is_lower | _in_char_range(data, "0", "9")),
        "exclamation_rate": (data == ord("!")) | (data == ord("?")),
        "elongation_rate": (is_upper | is_lower) & is_repeat[:-1] & is_repeat[1:],
    }
    byte_lengths = np.maximum(np.diff(offsets), 1)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / byte_lengths
        for name, mask in masks.items()
    }


def _to_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase texts, first replacing any invalid UTF-8, which Spark allows in strings."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return pc.utf8_lower(texts)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    word_list_hashes = hash_terms(normalize_words(pa.array([word_list]))[0])[0]
    return pc.is_in(hashes, pa.array(word_list_hashes)).to_numpy(zero_copy_only=False)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    neighbours = targets.take(
        np.searchsorted(targets, positions) - np.array([[1], [0]]), mode="clip"
    )
    return np.where(
        text_ids[neighbours] == text_ids[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)
