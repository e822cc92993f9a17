"""Exact BPE token counting that skips merges when the result is already known.

A string in the vocabulary does not always encode as one token: merges apply in a fixed order and
may split it differently. Each vocabulary string is therefore tokenized once up front. Pre-tokens
verified to encode as a single token count as one, and BPE merges run only on the rest.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers import Tokenizer
from tokenizers.models import BPE

from moodmill.llm.common.batches import Columns, map_text_slices
from moodmill.llm.common.frames import sanitize_text

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer's JSON definition and its known single-token pre-tokens."""

    definition: str
    whole: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a local `tokenizers` JSON file and precompute which strings encode as one token."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        model = tokenizer.model
        if (
            not isinstance(model, BPE)
            or model.dropout
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(
                f"{path} is not a BPE tokenizer with pre-tokens and without dropout"
            )
        suffix = model.end_of_word_suffix or ""
        vocab_strings = {token.removesuffix(suffix) for token in tokenizer.get_vocab()}
        return cls(
            definition,
            frozenset(s for s in vocab_strings if len(model.tokenize(s)) == 1),
        )

    def count(self, text: bytes) -> int:
        """Count the tokens in UTF-8 text without adding special tokens such as BOS or EOS."""
        cache = self._counts
        return sum(
            map(cache.__getitem__, text.split() if cache.drops_spaces else [text])
        )

    @cached_property
    def _counts(self) -> "_Counts":
        return _Counts(Tokenizer.from_str(self.definition), self.whole)


class _Counts(dict[bytes, int]):
    """Bounded cache of token counts per text segment, computed on demand."""

    def __init__(self, tokenizer: Tokenizer, single_token_strings: frozenset[str]):
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._whole = single_token_strings
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # If whitespace only separates pre-tokens, a word's token count is independent of context.
        probe_tokens = self._pre_tokens(self._normalize(" a\t\n\v\f\r b "))
        self.drops_spaces = list(probe_tokens) == ["a", "b"] and all(
            special.split() == [special] for special in self._specials
        )

    def __missing__(self, segment: bytes) -> int:
        count = self._count(segment.decode())
        if len(segment) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[segment] = count
        return count

    def _count(self, text: str) -> int:
        normalized = self._normalize(text)
        for special in self._specials:
            if special in text or special in normalized:
                return len(self._tokenizer.encode(text, add_special_tokens=False))
        return sum(
            1 if s in self._whole else len(self._merge(s))
            for s in self._pre_tokens(normalized)
        )

    def _pre_tokens(self, normalized: str) -> Iterable[str]:
        return (pre_token for pre_token, _ in self._split(normalized))


def count_tokens(
    docs_df: DataFrame, counter: TokenCounter, limit: int = 2048, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    Null text is treated as empty and has zero tokens. Text is never truncated, and a special token
    in the text counts as one. Duplicate rows are preserved, empty input gives empty output, and
    existing columns with the output names are replaced. No shuffle is needed, and the broadcast
    size is bounded by the vocabulary.
    """
    counter_bc = docs_df.sparkSession.sparkContext.broadcast(replace(counter))

    def count_batch(texts: pa.Array) -> Columns:
        return [list(map(counter_bc.value.count, texts.to_pylist()))]

    text = sanitize_text(text_col).cast("binary")
    n_tokens = map_text_slices(docs_df, count_batch, "n_tokens long", text)["n_tokens"]
    return docs_df.withColumns(
        {
            "n_bytes": length(text).cast("long"),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }
    )
