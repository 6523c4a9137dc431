"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text.
Fewer phrases indicate a better match. A suffix automaton of the reference finds each longest match
in one step per symbol.

Symbols are the UTF-8 bytes of the lowercased text, with each run of non-letter ASCII characters
collapsed to a single space.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from annals.llm.arrays import (
    iter_chunks,
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_sums,
)
from annals.llm.expressions import valid_utf8_text
from annals.llm.frames import collect_at_most, with_struct_fields

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, margin DOUBLE"
# Symbols per lane. Texts are split into lanes for vectorized parsing; phrases never span lanes.
LANE = 256
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class SuffixAutomaton:
    """The suffix automaton of a language's reference text. State 0 is the initial state.

    Attributes:
        lang: The language label.
        length: The number of symbols in the reference.
        edges: Transitions as int32 triples (state, symbol, next state); fewer than three per symbol.
    """

    lang: str
    length: int
    edges: bytes

    @classmethod
    def of(cls, lang: str, reference: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, one symbol at a time (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for symbol in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = transitions[state][symbol]
            if max_length[next_state] > max_length[state] + 1:
                transitions.append(dict(transitions[next_state]))
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = suffix_link[last] = len(transitions) - 1
                while state >= 0 and transitions[state][symbol] == next_state:
                    transitions[state][symbol] = len(transitions) - 1
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(lang, len(reference), np.array(edges, "<i4").tobytes())

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``lanes``. Symbol 0 is padding and is ignored.

        A symbol missing from the reference counts as its own phrase.
        """
        state, symbol, next_state = np.frombuffer(self.edges, "<i4").reshape(-1, 3).T
        alphabet = symbol[state == 0]
        # Column 0 of the transition table is for padding, and column 1 for unknown symbols.
        width = len(alphabet) + 2
        column = np.ones(256, np.int32)
        column[0], column[alphabet] = 0, np.arange(2, width)

        # Each entry is twice the next state's offset in the table, plus 1 if a new phrase starts.
        restart = np.ones(width, np.int32)
        restart[0] = 0
        restart[column[alphabet]] += 2 * width * next_state[state == 0]
        table = np.tile(restart, next_state.max() + 1)
        table[state * width + column[symbol]] = 2 * width * next_state + (state == 0)

        entry, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
        for symbols in lanes:
            entry = table.take((entry >> 1) + column.take(symbols))
            phrase_counts += entry & 1
        return phrase_counts


def fit_language_models(
    labelled_docs: DataFrame,
    excerpts: int = 128,
    excerpt_chars: int = 512,
    most_languages: int = 256,
) -> list[SuffixAutomaton]:
    """Build an automaton for each non-null ``lang`` that has a ``text`` containing a letter.

    A language's reference is a sample of at most ``excerpts`` substrings of ``excerpt_chars``
    characters, each from a different text, which limits an automaton to about 2 MB for Latin
    script. Sampling is based on text hashes, so it is deterministic and duplicates count once.
    Raises ``ValueError`` if there are more than ``most_languages`` languages.
    """
    text_hash = xxhash64("text")
    max_start = greatest(F.length("text") - excerpt_chars + 1, lit(1))
    start = pmod(xxhash64(text_hash), max_start) + 1
    excerpt = struct(
        text_hash, substring("text", start.cast("int"), excerpt_chars).alias("text")
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        reference, _ = to_symbols(
            pa.array([" ".join(sorted(sample["text"].to_pylist()))])
        )
        automaton = SuffixAutomaton.of(sample["lang"][0].as_py(), reference.tobytes())
        return pa.Table.from_pylist([vars(automaton)])

    automata = (
        labelled_docs.select(
            col("lang").cast("string"), valid_utf8_text().alias("text")
        )
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .select(
            "lang",
            pmod(text_hash, lit(excerpts)).alias("slot"),
            excerpt.alias("excerpt"),
        )
        .groupBy("lang", "slot")
        .agg(F.min("excerpt")["text"].alias("text"))
        .groupBy("lang")
        .applyInArrow(build_automaton, "lang STRING, length BIGINT, edges BINARY")
    )
    rows = collect_at_most(automata, most_languages, "languages")
    return sorted(
        (SuffixAutomaton(**row) for row in rows), key=lambda automaton: automaton.lang
    )


def identify_languages(
    docs: DataFrame, automata: Sequence[SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin``, using the full ``text`` and no other column.

    Each phrase costs the bits needed to encode its offset in the reference plus one byte for its
    length, which avoids bias towards long or short references. The lowest-cost language is chosen,
    with ties broken by order in ``automata``. The score is 1 minus the estimated cross-entropy in
    bytes per symbol: about 0.7 for prose, and near 0 for random letters or a different script. The
    margin is the relative cost reduction compared with the second-best language.

    Texts that are null or contain no letters get ``und`` with a score and margin of 0, as do all
    texts if ``automata`` is empty. Rows are classified independently without a shuffle, so ids,
    duplicate rows and empty input need no special handling.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(texts, _CHUNK_BYTES, row_bytes=LANE)
        return pa.concat_arrays([_identify_batch(chunk, automata) for chunk in chunks])

    text = valid_utf8_text()
    return with_struct_fields(
        docs, identify(when(text.rlike(_LETTER_PATTERN), text).otherwise(""))
    )


def to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized symbols and per-text offsets. Each text starts and ends with a space."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", lowered, "", " ")
    )
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    return np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], lengths_to_offsets(
        lengths
    )


def _identify_batch(texts: pa.Array, automata: Sequence[SuffixAutomaton]) -> pa.Array:
    symbols, offsets = to_symbols(texts)
    lengths = np.diff(offsets)
    lane_offsets = lengths_to_offsets(-(-lengths // LANE))
    lane_lengths = np.full(lane_offsets[-1], LANE)
    lane_lengths[lane_offsets[1:] - 1] = (lengths - 1) % LANE + 1
    lanes = np.zeros((len(lane_lengths), LANE), np.uint8)
    lanes[np.arange(LANE) < lane_lengths[:, None]] = symbols
    lanes = np.ascontiguousarray(lanes.T)

    best_index = np.zeros(len(texts), np.int32)
    score, margin = np.zeros((2, len(texts)))
    best_cost, second_cost = np.full((2, len(texts)), np.inf)
    for index, automaton in enumerate(automata, 1):
        phrase_counts = segment_sums(automaton.count_phrases(lanes), lane_offsets)
        offset_bytes = math.log2(automaton.length) / 8
        cost = phrase_counts * (offset_bytes + 1)
        entropy = (phrase_counts - 1) * offset_bytes / lengths
        is_better = (cost < best_cost) & (lengths > 1)
        best_index[is_better], score[is_better] = index, np.maximum(
            1 - entropy[is_better], 0
        )
        best_cost, second_cost = np.minimum(best_cost, cost), np.minimum(
            second_cost, np.maximum(best_cost, cost)
        )
    has_prediction = best_index > 0
    margin[has_prediction] = 1 - best_cost[has_prediction] / second_cost[has_prediction]
    labels = pa.array([UNDETERMINED, *(automaton.lang for automaton in automata)])
    return pa.StructArray.from_arrays(
        [labels.take(best_index), score, margin], ["lang_pred", "score", "margin"]
    )
