"""Language identification by cross-parsing.

Each text is greedily split into the longest phrases that occur in a language's exemplar text. The
more similar the language, the fewer phrases are needed (Ziv and Merhav, "A measure of relative
entropy between individual sequences", 1993). A suffix automaton built from the exemplar finds the
phrases with one table lookup per byte.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tierlake.functions.draws import RandomDraws
from tierlake.llm.tables import (
    KEY_COLUMNS,
    doc_id,
    select_key_and_text,
    filter_by_keys,
    materialize,
    text_or_empty,
)
from tierlake.llm.tasks import as_job, get_or_build, ship_package, iter_slices
from tierlake.llm.words import pack_texts
from tierlake.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Texts are split into chunks of this size for vectorized parsing. Each chunk starts a new phrase.
PIECE_BYTES = 256

MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256))
_PADDING = 0
_SLICE_BYTES = 2 * 1024 * 1024
_EXCERPT_CHARS = 128

# Encoding a phrase costs one pointer into the exemplar plus one byte.
_BYTE_BITS = 8

# Raw code lengths give overconfident scores, so require this margin in bits to double the odds.
_BITS_PER_DOUBLING = 4


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return lower-cased UTF-8 with each run of non-letter ASCII collapsed to a single space."""
    data, offsets = pack_texts(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    extra_spaces = (
        np.flatnonzero((letters[1:] == _SPACE) & (letters[:-1] == _SPACE)) + 1
    )
    extra_spaces = extra_spaces[~np.isin(extra_spaces, offsets)]
    normalised = np.delete(letters, extra_spaces).tobytes()
    offsets = (offsets - np.searchsorted(extra_spaces, offsets)).tolist()
    return [normalised[start:end] for start, end in zip(offsets, offsets[1:])]


class SuffixAutomaton:
    """An automaton that matches every substring of an exemplar and restarts on a mismatch."""

    def __init__(self, exemplar: bytes):
        alphabet = sorted(set(exemplar))
        # Column 0 is reserved for padding and column 1 for bytes not in the exemplar.
        byte_to_column = {_PADDING: 0} | {
            byte: column for column, byte in enumerate(alphabet, 2)
        }
        self._columns = bytes(byte_to_column.get(byte, 1) for byte in range(256))
        transitions = self._moves(exemplar.translate(self._columns))

        # Each entry packs the next state's row offset with a phrase-start flag in the lowest bit.
        width = len(alphabet) + 2
        table = np.zeros((len(transitions), width), np.int32)
        for state, targets in enumerate(transitions):
            for column, target in targets.items():
                table[state, column] = 2 * width * target
        table[0] += 1
        table = np.where(table == 0, table[0], table)
        table[:, 0] = 0
        self._table = table.ravel()

    @staticmethod
    def _moves(symbols: bytes) -> list[dict[int, int]]:
        """Build each state's transitions using the online construction of Blumer et al."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for symbol in symbols:
            state, last = last, len(transitions)
            transitions.append({})
            lengths.append(lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
        return transitions

    def phrase_counts(self, chunks: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of a byte matrix."""
        symbols = np.frombuffer(chunks.tobytes().translate(self._columns), np.uint8)
        states = np.zeros(chunks.shape[1], np.int32)
        counts = np.zeros_like(states)
        for row in symbols.reshape(chunks.shape):
            entries = self._table.take(states + row)
            counts += entries & 1
            states = entries >> 1
        return counts


def phrase_counts(texts: list[bytes], exemplars: list[bytes]) -> np.ndarray:
    """Return phrase counts with one row per exemplar and one column per normalised text."""
    num_chunks = [len(text) // PIECE_BYTES + 1 for text in texts]
    padded = (
        text.ljust(n * PIECE_BYTES, bytes([_PADDING]))
        for text, n in zip(texts, num_chunks)
    )
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, PIECE_BYTES).T.copy()
    automata = (get_or_build(SuffixAutomaton, exemplar) for exemplar in exemplars)
    counts = np.array([automaton.phrase_counts(chunks) for automaton in automata])
    return np.add.reduceat(
        counts, np.cumsum(num_chunks) - num_chunks, axis=1, dtype=np.int64
    )


def _predict_languages(
    texts: pa.Array, exemplars: Mapping[str, bytes]
) -> pa.StructArray:
    normalised = normalise_texts(texts)
    lengths = np.array([len(text) for text in normalised])
    phrase_bits = (
        np.log2([len(exemplar) for exemplar in exemplars.values()]) + _BYTE_BITS
    )
    bits = phrase_counts(normalised, list(exemplars.values())) * phrase_bits[:, None]
    # Cap at the uncompressed size, so that exemplars that give no compression tie.
    bits = np.minimum(bits, lengths * _BYTE_BITS)
    min_bits = bits.min(axis=0)
    return pa.StructArray.from_arrays(
        [
            pa.array(list(exemplars)).take(bits.argmin(axis=0)),
            1 / np.exp2((min_bits - bits) / _BITS_PER_DOUBLING).sum(axis=0),
            min_bits / np.maximum(lengths, 1),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )


@dataclass(frozen=True)
class LanguageModel:
    """One normalised exemplar text per language. Workers cache the automata per job."""

    exemplars: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_docs: int = 500,
        exemplar_chars: int = 32_768,
    ) -> LanguageModel:
        """Build exemplars by sampling rows with `doc_id`, `text` and `lang` columns.

        For each language, excerpts are sampled from any position in about `sample_docs` documents.
        They total at most `exemplar_chars` characters, which bounds the model size. Rows with a
        null language or no letters are ignored. Raises `ValueError` if there are more than
        `MAX_LANGUAGES` languages.
        """
        lang = col("lang")
        random_value = RandomDraws(0, ["doc_id", "text"]).unit("sample")
        valid_docs = labelled_docs.select(
            lang.cast("string"), doc_id(), text_or_empty()
        )
        valid_docs = valid_docs.filter(
            lang.isNotNull() & col("text").rlike(_LETTER_PATTERN)
        )
        fraction = greatest(sample_docs / count("*"), F.min(random_value)).alias(
            "share"
        )
        fractions = (
            valid_docs.groupBy(lang).agg(fraction).limit(MAX_LANGUAGES + 1).toArrow()
        )
        if fractions.num_rows > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

        fractions = broadcast(labelled_docs.sparkSession.createDataFrame(fractions))
        sample = valid_docs.join(fractions, "lang").filter(random_value <= col("share"))
        excerpt_array = regexp_extract_all(
            "text", lit(f"[^\\n]{{1,{_EXCERPT_CHARS}}}"), 0
        )
        excerpts = sample.select("lang", explode(excerpt_array).alias("text")).groupBy(
            "text"
        )
        excerpts = excerpts.agg(
            count("*").alias("uses"), collect_set(lang).alias("lang")
        )
        # Rank repeated lines last: boilerplate such as a licence notice in one exemplar would bias
        # every document that contains it towards that language.
        order_by = ["uses", xxhash64("text"), "text"]
        max_excerpts = math.ceil(exemplar_chars / _EXCERPT_CHARS)
        selected = top_n_per_group(
            excerpts.withColumn("lang", explode(lang)), ["lang"], order_by, max_excerpts
        )
        exemplar_text = array_join(array_sort(collect_list("text")), " ").alias("text")
        texts = selected.groupBy("lang").agg(exemplar_text).toArrow().sort_by("lang")
        exemplars = normalise_texts(pa.array(texts["text"].to_pylist(), pa.string()))
        return cls(dict(zip(texts["lang"].to_pylist(), exemplars, strict=True)))

    def _verdict(self, spark: SparkSession) -> Column:
        unknown = struct(
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            lit(None).cast("double").alias("bits_per_byte"),
        )
        if not self.exemplars:
            return unknown
        ship_package(spark)
        exemplars = dict(self.exemplars)

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        @as_job
        def cross_parse(texts: pa.Array) -> pa.Array:
            slices = iter_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [_predict_languages(texts[s], exemplars) for s in slices]
            )

        text = text_or_empty()
        return when(text.rlike(_LETTER_PATTERN), cross_parse(text)).otherwise(unknown)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document.

        Returns one row per input row: `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

        Phrase counts are converted to bits based on each exemplar's size, and the language with
        the fewest bits is predicted. Ties are broken by language name. The score ranges from
        1 / (number of languages), when all tie, to 1 for a clear margin. Texts are not truncated.

        Null, empty and letterless texts are labelled `und` with score 0, as are all texts if the
        model has no languages. Rows are scored independently, so null and duplicate ids pass
        through. Other columns are ignored, and empty input returns no rows.
        """
        prediction = self._verdict(docs.sparkSession).alias("verdict")
        return docs.select(doc_id(), prediction).select("doc_id", "verdict.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows whose language score exceeds `min_score`, preserving all columns.

        Texts are scored eagerly in small batches, so reading the result runs no Python UDFs.
        """
        is_low_score = self._verdict(docs.sparkSession)["score"] <= min_score
        rejected_keys = materialize(
            select_key_and_text(docs).filter(is_low_score).select(KEY_COLUMNS),
            "unidentified",
        )
        return filter_by_keys(docs, rejected_keys, "left_anti")
