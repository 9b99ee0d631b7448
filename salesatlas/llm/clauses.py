"""Find clauses that match the abuse grammar."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from salesatlas.llm.grammar import LEXICON, Grammar, Symbol
from salesatlas.llm.words import WordBatch, code_points, find_text_indices

# A lexicon entry ending in this wildcard matches any longer word with the same prefix.
STEM_WILDCARD = "*"

_CLAUSE_DELIMITERS = code_points(".!?;\n。！？")
_QUOTES = code_points('"“”„«»')


class Clause(NamedTuple):
    """A scored clause spanning characters [`start`, `end`) of the text at index `text`."""

    text: int
    start: int
    end: int
    score: float


class ClauseMatcher:
    """Match clauses against the grammar using its built-in lexicon plus weighted `insults`."""

    def __init__(self, insults: Mapping[str, float]):
        entries = {term: (Symbol.INSULT, weight) for term, weight in insults.items()}
        for symbol, terms in LEXICON.items():
            entries |= dict.fromkeys(terms.split(), (symbol, 1.0))
        entry_words = WordBatch(list(entries))
        if (np.diff(entry_words.bounds) != 1).any():
            raise ValueError("each insult must be a single word or stem")
        is_stem = np.array([entry.endswith(STEM_WILDCARD) for entry in entries])

        self._grammar = Grammar()
        self._entries = pd.Index(
            np.where(is_stem, ~entry_words.hashes, entry_words.hashes)
        )
        self._stem_lengths = sorted(
            set(entry_words.lengths[is_stem].tolist()), reverse=True
        )
        self._stem_initials = np.unique(
            entry_words.letters.folded[entry_words.starts[is_stem]]
        )
        # Out-of-vocabulary words get index -1, so the default entry goes last.
        symbols, weights = zip(*entries.values(), (Symbol.WORD, 1.0))
        self._symbols = np.array(symbols, np.uint8)
        self._weights = np.array(weights)

    def match(self, words: WordBatch) -> Iterator[Clause]:
        """Yield clauses with a nonzero score, which requires an insult or a violent verb."""
        entry_indices = self._look_up(words)
        symbols = self._symbols[entry_indices]
        trigger_positions = words.starts[
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        ]
        if not len(trigger_positions):
            return
        characters = words.letters.characters
        text_starts = words.letters.bounds
        clause_ends = _find_mark_positions(_CLAUSE_DELIMITERS, characters)
        quote_positions = _find_mark_positions(_QUOTES, characters)
        line_ends = _find_mark_positions(code_points("\n"), characters)

        for clause_index in np.unique(clause_ends.searchsorted(trigger_positions)):
            span = slice(
                *words.starts.searchsorted(
                    clause_ends[clause_index - 1 : clause_index + 1]
                )
            )
            starts = words.starts[span]
            line_start = line_ends[line_ends.searchsorted(starts[0]) - 1] + 1
            quote_flags = (
                np.diff(quote_positions.searchsorted([line_start, *starts])) % 2
            )
            tokens = _insert_quote_symbols(
                symbols[span], self._weights[entry_indices[span]], quote_flags
            )
            if score := self._grammar.score(tokens):
                text_index = find_text_indices(text_starts, starts[0])
                end = starts[-1] + words.lengths[span.stop - 1]
                yield Clause(
                    text_index,
                    starts[0] - text_starts[text_index],
                    end - text_starts[text_index],
                    score,
                )

    def _look_up(self, words: WordBatch) -> np.ndarray:
        """Return each word's lexicon index by exact match, falling back to its longest stem."""
        entry_indices = self._entries.get_indexer(words.hashes)
        stem_candidates = np.flatnonzero(
            np.isin(words.letters.folded[words.starts], self._stem_initials)
        )
        for length in self._stem_lengths:
            unmatched = stem_candidates[
                (entry_indices[stem_candidates] < 0)
                & (words.lengths[stem_candidates] > length)
            ]
            entry_indices[unmatched] = self._entries.get_indexer(
                ~words.stem_hashes(unmatched, length)
            )
        return entry_indices


def _find_mark_positions(marks: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Return the positions of `marks` in `characters`, preceded by a -1 sentinel."""
    return np.concatenate(
        [[-1], np.flatnonzero(np.isin(characters, marks, kind="sort"))]
    )


def _insert_quote_symbols(
    symbols: Sequence[int], weights: Sequence[float], quote_flags: Sequence[int]
) -> Iterator[tuple[int, float]]:
    for symbol, weight, follows_quote in zip(symbols, weights, quote_flags):
        if follows_quote:
            yield Symbol.QUOTE, 1.0
        yield symbol, weight
